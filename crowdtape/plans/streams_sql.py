"""DuckDB SQL reference queries that compute the final results of `streams` in a single batch."""

from crowdtape.plans.collection_sql import (
    ALL_POSTS,
    CREATED_AT,
    DEDUPLICATED_COMMENTS,
    DEDUPLICATED_SUBMISSIONS,
    NEW_POSTS,
    UNSTORED_COMMENTS,
    VALID_TIME,
    labelled_items_sql,
)
from crowdtape.plans.labels_sql import model_scores_sql, post_texts_sql
from crowdtape.plans.mentions_sql import mention_links_sql
from crowdtape.plans.prices_sql import bars_sql
from crowdtape.plans.signals_sql import MENTIONS, TOTAL_POSTS_PER_DAY, score

_FORUM_SUBMISSIONS = f"""
SELECT *, selftext AS post_text FROM ({DEDUPLICATED_SUBMISSIONS}) WHERE lower(subreddit) = 'squeezeyard' AND {VALID_TIME}"""

INCREMENTAL_REFRESH = labelled_items_sql(
    NEW_POSTS,
    f"FROM ({UNSTORED_COMMENTS}) WHERE parent_id IN (SELECT id FROM ({ALL_POSTS}))",
)

STREAM_DAILY_SENTIMENT = f"""
WITH arrived AS ({_FORUM_SUBMISSIONS})
SELECT symbol, {CREATED_AT}::DATE AS created_date, count(*) AS num_posts, avg({score("label")}) AS score
FROM arrived JOIN ({mention_links_sql(post_texts_sql("arrived"))}) USING (id)
JOIN ({model_scores_sql("SELECT id, 'title' AS text_column, title AS text FROM arrived")}) USING (id)
WHERE label IS NOT NULL GROUP BY ALL"""

STREAM_COMMENT_MENTIONS = f"""
WITH arrived AS (FROM ({DEDUPLICATED_COMMENTS}) WHERE {VALID_TIME})
SELECT symbol, date_trunc('hour', {CREATED_AT}) AS hour_start, count(*) AS num_comments,
       count(DISTINCT nullif(author, '[deleted]')) AS unique_authors
FROM arrived JOIN ({mention_links_sql("SELECT id, body AS text FROM arrived")}) USING (id) GROUP BY ALL"""

STREAM_THREAD_ACTIVITY = f"""
SELECT p.id, count(c.id) AS early_comments, count(DISTINCT nullif(c.author, '[deleted]')) AS early_authors,
       min(c.created_utc - p.created_utc) AS first_reply_seconds
FROM ({_FORUM_SUBMISSIONS}) p LEFT JOIN ({DEDUPLICATED_COMMENTS}) c
  ON link_id = 't3_' || p.id AND c.created_utc - p.created_utc >= 0 AND c.created_utc - p.created_utc < 86400
GROUP BY p.id"""

STREAM_POST_SHARE = f"""
SELECT symbol, created_date, count(*) AS num_posts, count(DISTINCT author) AS unique_authors, total_num_posts,
       count(*) / total_num_posts AS post_percentage
FROM ({MENTIONS}) JOIN ({TOTAL_POSTS_PER_DAY}) USING (created_date)
GROUP BY symbol, created_date, total_num_posts"""

STREAM_FORWARD_MEANS = f"""
SELECT symbol, trade_date, lead(trade_date, 5) OVER (PARTITION BY symbol ORDER BY trade_date) AS settled_on,
       COLUMNS('rolling_')
FROM ({bars_sql(2)}) QUALIFY settled_on IS NOT NULL"""
