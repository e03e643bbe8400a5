"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyway.plans.clickstream import queries as clickstream
from tallyway.plans.feed import queries as feed
from tallyway.plans.files import queries as files
from tallyway.plans.keyed import queries as keyed
from tallyway.plans.traffic import queries as traffic
from tallyway.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every ``queries`` module's public functions. Each takes a session and a directory of Parquet tables."""
    return {
        name: member
        for module in (traffic, clickstream, files, keyed, feed, streaming)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
