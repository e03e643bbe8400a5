"""Microblog queries over a directory of Parquet tables. Queries that write tables use a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyway.operators.merging import split_into_batches
from tallyway.plans.feed import follows, jobs, posts
from tallyway.sources.tables import read_table
from tallyway.sources.warehouse import Warehouse


def follow_relations(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Merge the logged actions in batches and return the follow graph in both directions."""
    warehouse = Warehouse.scratch(spark)
    for actions in split_into_batches(
        read_table(spark, data_dir, "feed_actions"), "action_id", batches
    ):
        jobs.merge_relations(warehouse, actions)
    return follows.to_bidirectional_relations(jobs.relation_table(warehouse).read())


def feed_inbox(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Apply the logged actions in batches and return every reader's inbox."""
    warehouse = Warehouse.scratch(spark)
    for actions in split_into_batches(
        read_table(spark, data_dir, "feed_actions"), "action_id", batches
    ):
        jobs.apply_actions(warehouse, actions)
    return jobs.read_inbox(warehouse)


def post_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inboxes each post was delivered to at publish time."""
    return posts.count_post_deliveries(read_table(spark, data_dir, "feed_actions"))


def home_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest posts in each reader's inbox, with their bodies."""
    actions = read_table(spark, data_dir, "feed_actions")
    post_events = posts.post_actions(actions)
    return posts.home_timeline(
        posts.build_inbox(follows.current_follows(actions), post_events), post_events
    )


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five accounts per user from those their followees follow."""
    return follows.suggest_follows(
        follows.current_follows(read_table(spark, data_dir, "feed_actions"))
    )


def follower_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's follower count and PageRank in the follow graph."""
    return follows.compute_influence(
        follows.current_follows(read_table(spark, data_dir, "feed_actions"))
    )
