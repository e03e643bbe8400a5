"""Spark jobs for road traffic, clickstreams, text logs, versioned keyed tables and follower feeds."""

__version__ = "0.1.0"
