"""DuckDB SQL reference queries for `threads`, plus the inputs for checking its percentiles and PageRank."""

from crowdtape.plans.collection_sql import DEDUPLICATED_COMMENTS
from crowdtape.plans.signals_sql import score

THREAD_SENTIMENT = f"""
SELECT p.id, count(*) AS num_stored, count(DISTINCT c.author) AS unique_commenters,
       count({score("roberta_score_body")}) AS num_labelled, avg({score("roberta_score_body")}) AS comment_score,
       max({score("roberta_score_title")}) AS title_score, comment_score - title_score AS score_gap
FROM posts p JOIN post_comments c ON c.parent_id = p.id GROUP BY p.id"""

COMMENT_DELAYS = """
SELECT date_trunc('month', p.created_at)::DATE AS month_start,
       (epoch_us(c.created_at) - epoch_us(p.created_at)) / 1e6 AS delay
FROM posts p JOIN post_comments c ON c.parent_id = p.id WHERE delay IS NOT NULL"""

AUTHOR_VOTES = """
SELECT c.author AS source, p.author AS target, count(*) AS weight
FROM posts p JOIN post_comments c ON c.parent_id = p.id WHERE c.author != p.author GROUP BY ALL"""

# Traverses top-down from comments with no parent comment in the data, so the recursion never enters a cycle.
_THREAD_HIERARCHY_CTE = f"""
WITH RECURSIVE records AS ({DEDUPLICATED_COMMENTS}),
descent AS (
    SELECT id, parent_id AS anchor, [id] AS path
    FROM records r WHERE NOT EXISTS (FROM records p WHERE 't1_' || p.id = r.parent_id)
    UNION ALL
    SELECT r.id, anchor, list_append(path, r.id) FROM descent d JOIN records r ON r.parent_id = 't1_' || d.id)"""

COMMENT_THREAD_ROOTS = f"""{_THREAD_HIERARCHY_CTE}
SELECT id, CASE WHEN path IS NULL THEN 'loop' WHEN starts_with(anchor, 't3_') THEN 'rooted' ELSE 'broken'
           END AS status,
       if(status = 'rooted', anchor[4:], NULL) AS post_id, if(status = 'rooted', path[1], NULL) AS top_comment_id,
       if(status = 'rooted', len(path), NULL)::INT AS depth
FROM records LEFT JOIN descent USING (id)"""

REPLY_SUBTREE_SIZES = f"""{_THREAD_HIERARCHY_CTE}
SELECT id, count(*) FILTER (distance = 1) AS direct_replies, count(*) - 1 AS all_replies,
       max(distance)::INT AS height
FROM (SELECT unnest(path) AS id, len(path) - generate_subscripts(path, 1) AS distance FROM descent) GROUP BY id"""
