"""The microblog queries' results, stated as plainly as possible in DuckDB's SQL. Tests compare the two."""

_FOLLOWS = """
follows AS MATERIALIZED (
    SELECT actor AS follower, followee, ts AS since FROM feed_actions
    WHERE verb IN ('follow', 'unfollow') AND followee IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY actor, followee ORDER BY ts DESC, action_id DESC) = 1 AND verb = 'follow'
),
edges AS MATERIALIZED (FROM follows WHERE follower <> followee)"""

_INBOX = f"""{_FOLLOWS},
newest AS (
    SELECT actor AS author, ts, actor || '_' || ts AS post_key, last(body ORDER BY action_id) AS body
    FROM feed_actions WHERE verb = 'post' GROUP BY actor, ts
    QUALIFY row_number() OVER (PARTITION BY actor ORDER BY ts DESC) <= 2
),
inbox AS (SELECT follower AS reader, newest.* FROM follows JOIN newest ON author = followee)"""

FOLLOW_RELATIONS = f"""
WITH {_FOLLOWS}
SELECT follower AS user_id, 'attends' AS relation, followee AS other_id, since AS ts FROM follows
UNION ALL SELECT followee, 'fans', follower, since FROM follows
"""

FEED_INBOX = f"WITH {_INBOX} SELECT * EXCLUDE (body) FROM inbox"

HOME_TIMELINE = f"""
WITH {_INBOX}
SELECT reader, row_number() OVER (PARTITION BY reader ORDER BY ts DESC, author)::INT AS rank_no,
       author, ts, post_key, body
FROM inbox QUALIFY rank_no <= 10
"""

POST_FANOUT = """
WITH states AS (
    SELECT post.action_id, post.actor AS author, post.actor || '_' || post.ts AS post_key, change.actor AS reader,
           last(change.verb ORDER BY change.ts, change.action_id) AS state
    FROM (FROM feed_actions WHERE verb = 'post') post
    LEFT JOIN (FROM feed_actions WHERE verb IN ('follow', 'unfollow')) change
        ON change.followee = post.actor AND (change.ts, change.action_id) < (post.ts, post.action_id)
    GROUP BY ALL
)
SELECT action_id, author, post_key, count(*) FILTER (state = 'follow') AS deliveries FROM states GROUP BY ALL
"""

FOLLOW_SUGGESTIONS = f"""
WITH {_FOLLOWS}
SELECT a.follower AS user_id, b.followee AS candidate, count(*) AS shared_followees,
       row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, candidate)::INT AS rank_no
FROM edges a JOIN edges b ON a.followee = b.follower
WHERE a.follower <> b.followee AND NOT EXISTS (FROM edges WHERE follower = a.follower AND followee = b.followee)
GROUP BY user_id, candidate QUALIFY rank_no <= 5
"""

FOLLOWER_INFLUENCE = f"""
WITH RECURSIVE {_FOLLOWS},
accounts AS MATERIALIZED (
    SELECT user_id, (SELECT count(*) FROM edges WHERE followee = user_id) AS fans,
           (SELECT count(*) FROM edges WHERE follower = user_id) AS followees, count(*) OVER () AS n
    FROM (SELECT follower AS user_id FROM edges UNION SELECT followee FROM edges)
),
scores AS (
    SELECT *, 0 AS iteration, 1 / n AS score FROM accounts
    UNION ALL
    SELECT user_id, fans, followees, n, iteration + 1,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(followees = 0, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (SELECT followee AS user_id, sum(score / followees) AS received
                           FROM scores JOIN edges ON follower = user_id GROUP BY followee) USING (user_id)
    WHERE iteration < 20
)
SELECT user_id, fans, score FROM scores WHERE iteration = 20
"""
