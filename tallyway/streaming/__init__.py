"""Structured Streaming jobs and batch access to topics.

By default, no job drops late records, so results do not depend on arrival order or micro-batch boundaries.
"""
