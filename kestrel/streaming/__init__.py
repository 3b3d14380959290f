"""Structured Streaming jobs that keep the football results current as the feed arrives."""
