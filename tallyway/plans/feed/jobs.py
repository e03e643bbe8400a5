"""Incrementally update the microblog tables. Batches may arrive out of order or be replayed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.joins import broadcast_if_small, lookup_join
from tallyway.operators.merging import latest_per_key
from tallyway.operators.summaries import checkpoint_and_count
from tallyway.plans.feed import follows, posts
from tallyway.session import run_concurrently
from tallyway.sources.changelog import ChangeLog
from tallyway.sources.warehouse import Warehouse

_INBOX_KEY = ["reader", "author"]


def relation_table(warehouse: Warehouse) -> ChangeLog:
    """Open the table holding the latest follow or unfollow for each pair of users."""
    schema = "follower string, followee string, ts bigint, action_id bigint, following boolean"
    return ChangeLog.open(warehouse, "relation", schema, follows.last_changes)


def content_table(warehouse: Warehouse) -> ChangeLog:
    """Open the table of post bodies, with one row per post key."""
    schema = "post_key string, author string, ts bigint, action_id bigint, body string"
    return ChangeLog.open(warehouse, "content", schema, posts.distinct_posts)


def inbox_table(warehouse: Warehouse) -> ChangeLog:
    """Open the inbox table of post timestamps per reader and author. ``times`` is null after an unfollow."""
    schema = "reader string, author string, times array<bigint>"
    return ChangeLog.open(
        warehouse,
        "inbox",
        schema,
        lambda changes: latest_per_key(changes, _INBOX_KEY, ["batches"]),
    )


def read_inbox(warehouse: Warehouse) -> DataFrame:
    """Read the inbox table as one row per reader and post."""
    entries = (
        inbox_table(warehouse).read().selectExpr(*_INBOX_KEY, "explode(times) AS ts")
    )
    return entries.selectExpr("*", posts.POST_KEY_EXPR)


def merge_relations(warehouse: Warehouse, actions: DataFrame) -> None:
    """Apply a batch's follows and unfollows to the relation table."""
    relation_table(warehouse).append(follows.follow_changes(actions))


def apply_actions(
    warehouse: Warehouse,
    actions: DataFrame,
    posts_per_author: int = posts.POSTS_PER_AUTHOR,
) -> None:
    """Apply a batch of posts, follows and unfollows to the content, relation and inbox tables.

    Inbox rows are recomputed only for pairs whose author posted or whose relation changed. This covers new
    posts, backfill after a follow and cleanup after an unfollow. Each author's latest posts are stored
    in a separate table to avoid scanning the content table.
    """
    new_posts = posts.post_actions(actions)
    changed_pairs = (
        follows.follow_changes(actions).select(follows.FOLLOW_KEY).distinct()
    )
    latest_posts_table = ChangeLog.open(
        warehouse,
        "newest",
        "author string, ts bigint",
        partial(posts.newest, count=posts_per_author),
    )
    run_concurrently(
        warehouse.spark,
        partial(merge_relations, warehouse, actions),
        partial(content_table(warehouse).append, new_posts),
        partial(latest_posts_table.append, new_posts.select(posts.POST_KEY_COLUMNS)),
    )
    actions_by_author = actions.groupBy(
        F.expr("if(verb = 'post', actor, followee) AS followee")
    )
    authors = broadcast_if_small(
        *checkpoint_and_count(
            actions_by_author.agg(F.expr("any(verb = 'post') AS posted"))
        )
    )
    relations = lookup_join(
        relation_table(warehouse).read(authors.select("followee")),
        authors,
        ["followee"],
    )
    affected_pairs = relations.join(
        changed_pairs.withColumn("changed", F.lit(True)), follows.FOLLOW_KEY, "left"
    )
    affected_pairs = affected_pairs.filter(
        "changed OR posted AND following"
    ).withColumnsRenamed(dict(zip(follows.FOLLOW_KEY, _INBOX_KEY)))
    posts_by_author = latest_posts_table.read(
        authors.selectExpr("followee AS author")
    ).groupBy("author")
    inbox_updates = lookup_join(
        affected_pairs,
        posts_by_author.agg(F.collect_list("ts").alias("times")),
        ["author"],
        "left",
    )
    inbox_table(warehouse).append(
        inbox_updates.selectExpr(*_INBOX_KEY, "if(following, times, NULL) AS times")
    )
