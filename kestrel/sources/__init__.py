"""Readers and writers for the stored inputs and the published results."""
