"""Extract and deduplicate posts, and fan them out to readers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.joins import lookup_join
from tallyway.operators.merging import latest_per_key
from tallyway.operators.ranking import top_per_group
from tallyway.operators.sequences import Sequences
from tallyway.plans.feed.follows import FOLLOW_KEY, follow_changes

POST_KEY_COLUMNS = ["author", "ts"]
POSTS_PER_AUTHOR = 2
POST_KEY_EXPR = "author || '_' || ts AS post_key"

_ACTION_ORDER = ["ts", "action_id"]


def post_actions(actions: DataFrame) -> DataFrame:
    """Extract post events and add a ``post_key`` to each."""
    posts = actions.filter("verb = 'post'").withColumnRenamed("actor", "author")
    return posts.selectExpr(POST_KEY_EXPR, *POST_KEY_COLUMNS, "action_id", "body")


def distinct_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate by post key (author and millisecond timestamp), keeping the last post received."""
    return latest_per_key(posts, POST_KEY_COLUMNS, ["action_id"])


def newest(posts: DataFrame, count: int) -> DataFrame:
    """Return the ``author`` and ``ts`` of each author's latest ``count`` posts."""
    return top_per_group(
        posts.select(POST_KEY_COLUMNS).distinct(), ["author"], [F.desc("ts")], count
    ).select(POST_KEY_COLUMNS)


def build_inbox(
    follows: DataFrame, posts: DataFrame, posts_per_author: int = POSTS_PER_AUTHOR
) -> DataFrame:
    """Return the latest posts of each author a reader follows. The per-author limit is applied before fan-out."""
    readers = follows.selectExpr("follower AS reader", "followee AS author")
    return lookup_join(readers, newest(posts, posts_per_author), ["author"]).selectExpr(
        "reader", *POST_KEY_COLUMNS, POST_KEY_EXPR
    )


def home_timeline(inbox: DataFrame, posts: DataFrame, length: int = 10) -> DataFrame:
    """Return each reader's latest ``length`` entries from ``build_inbox``, joining post bodies only to those entries."""
    latest_entries = top_per_group(inbox, ["reader"], [F.desc("ts"), "author"], length)
    bodies = distinct_posts(posts.select(*POST_KEY_COLUMNS, "action_id", "body"))
    return lookup_join(latest_entries, bodies, POST_KEY_COLUMNS).select(
        "reader", "rank_no", *POST_KEY_COLUMNS, "post_key", "body"
    )


def count_post_deliveries(actions: DataFrame) -> DataFrame:
    """Count the author's followers as of each post action.

    To avoid joining posts to followers, follows and unfollows that change state become +1 and -1 deltas.
    Each post takes the running sum of its author's deltas.
    """
    follower_deltas = (
        Sequences.of(follow_changes(actions), FOLLOW_KEY, _ACTION_ORDER)
        .with_previous(before="following")
        .rows()
        .selectExpr(
            "followee AS author",
            *_ACTION_ORDER,
            "int(following) - int(coalesce(before, false)) AS gain",
        )
        .filter("gain != 0")
    )
    post_events = (
        post_actions(actions)
        .select("author", *_ACTION_ORDER)
        .distinct()
        .withColumn("gain", F.lit(0))
    )
    authors = actions.selectExpr("if(verb = 'post', actor, followee) AS author")
    return (
        Sequences.of(
            follower_deltas.unionByName(post_events),
            ["author"],
            _ACTION_ORDER,
            sized_by=authors,
        )
        .with_running_sum("deliveries", "gain")
        .rows()
        .filter("gain = 0")
        .selectExpr("action_id", "author", POST_KEY_EXPR, "deliveries")
    )
