"""kestrel: sketch, link-graph and football-feed analytics as Spark DataFrame jobs.

Every operator is a function from DataFrames to a DataFrame, built from Spark SQL
expressions so that Catalyst can prune, push down and fuse the work.  The
``plans`` package wires operators to stored tables, ``sources`` reads and writes
them, and ``streaming`` keeps the football results current as a feed arrives.
"""

__version__ = "0.1.0"
