"""DuckDB reference SQL for `collection`."""

from crowdtape.plans.labels_sql import (
    combined_labels_sql,
    labelled_comments_sql,
    labelled_posts_sql,
)

DEDUPLICATED_SUBMISSIONS = (
    "SELECT DISTINCT ON (id) * FROM raw_submissions ORDER BY id, retrieved_utc"
)
DEDUPLICATED_COMMENTS = (
    "SELECT DISTINCT ON (id) * FROM raw_comments ORDER BY id, retrieved_utc"
)

VALID_TIME = "created_utc >= 0 AND created_utc < 253402300800"
CREATED_AT = f"make_timestamp((if({VALID_TIME}, created_utc, NULL) * 1000000)::BIGINT)"

_SELECTED_SUBMISSIONS = f"""
SELECT *, {CREATED_AT} AS created_at FROM ({DEDUPLICATED_SUBMISSIONS})
WHERE lower(subreddit) = 'squeezeyard'
  AND created_utc >= epoch(DATE '2020-12-01') AND created_utc < epoch(DATE '2022-01-01')"""

LOADABLE_POSTS = f"""
FROM posts WHERE false
UNION ALL BY NAME
SELECT id, title, selftext AS post_text, nullif(author, '[deleted]') AS author, num_comments, created_at
FROM ({_SELECTED_SUBMISSIONS}) WHERE length(id) <= 7"""

NEW_POSTS = f"FROM ({LOADABLE_POSTS}) ANTI JOIN posts USING (id)"

UNSTORED_COMMENTS = f"""
FROM post_comments WHERE false
UNION ALL BY NAME
SELECT id, link_id[4:] AS parent_id, nullif(author, '[deleted]') AS author, body, {CREATED_AT} AS created_at
FROM ({DEDUPLICATED_COMMENTS}) ANTI JOIN post_comments USING (id)
WHERE length(id) <= 7 AND starts_with(link_id, 't3_')"""


def _pending_posts_sql(posts_sql: str) -> str:
    return f"FROM ({posts_sql}) p ANTI JOIN post_comments c ON c.parent_id = p.id WHERE num_comments > 0"


def _new_comments_sql(posts_sql: str) -> str:
    return f"FROM ({UNSTORED_COMMENTS}) WHERE parent_id IN (SELECT id FROM ({_pending_posts_sql(posts_sql)}))"


def labelled_items_sql(posts_sql: str, comments_sql: str) -> str:
    """Build SQL that labels the results of the posts and comments subqueries and unions them."""
    return f"""
    SELECT 'post' AS kind, id, NULL::VARCHAR AS parent_id, author, created_at, vader_score_title,
           roberta_score_title, vader_score_post_text AS vader_score_body,
           roberta_score_post_text AS roberta_score_body
    FROM ({labelled_posts_sql(posts_sql)})
    UNION ALL
    SELECT 'comment', id, parent_id, author, created_at, NULL, NULL, vader_score_body, roberta_score_body
    FROM ({labelled_comments_sql(comments_sql)})"""


ALL_POSTS = f"FROM posts UNION ALL ({NEW_POSTS})"

FORUM_REFRESH = labelled_items_sql(
    ALL_POSTS, f"FROM post_comments UNION ALL ({_new_comments_sql(ALL_POSTS)})"
)

INGEST_POSTS = (
    f"SELECT *, false AS added FROM posts UNION ALL SELECT *, true FROM ({NEW_POSTS})"
)

INGEST_COMMENTS = f"""
SELECT *, false AS added FROM post_comments UNION ALL SELECT *, true FROM ({_new_comments_sql("FROM posts")})"""

APPEND_COMMENTS = (
    f"FROM ({UNSTORED_COMMENTS}) WHERE parent_id IN (SELECT id FROM posts)"
)

LOAD_REJECTS = f"""
SELECT 'raw_submissions' AS source, id, 'id_too_long' AS reason FROM ({_SELECTED_SUBMISSIONS}) WHERE length(id) > 7
UNION ALL
SELECT 'raw_comments', id, if(length(id) > 7, 'id_too_long', 'unknown_post') FROM ({DEDUPLICATED_COMMENTS})
WHERE length(id) > 7 OR link_id IS NULL OR link_id NOT IN (SELECT 't3_' || id FROM ({ALL_POSTS}))"""

NORMALIZE_POSTS = f"""
SELECT id, title, selftext AS post_text, nullif(author, '[deleted]') AS author, num_comments,
       {CREATED_AT} AS created_at
FROM ({DEDUPLICATED_SUBMISSIONS})"""

NORMALIZE_COMMENTS = f"""
SELECT id, if(starts_with(link_id, 't3_'), link_id[4:], NULL) AS parent_id, nullif(author, '[deleted]') AS author,
       body, {CREATED_AT} AS created_at
FROM ({DEDUPLICATED_COMMENTS})"""

STORE_IMPORT = """
SELECT table_name, created_date, count(*) AS num_rows, sum(length(texts))::BIGINT AS text_chars
FROM (
    SELECT 'posts' AS table_name, created_at::DATE AS created_date,
           concat(id, title, post_text, author, *COLUMNS('_score_')) AS texts
    FROM posts
    UNION ALL
    SELECT 'post_comments', created_at::DATE, concat(id, parent_id, author, body, *COLUMNS('_score_'))
    FROM post_comments
    UNION ALL SELECT 'stocks', NULL, concat(symbol, name) FROM stocks
    UNION ALL SELECT 'posts_stocks_xref', NULL, concat(id, symbol) FROM posts_stocks_xref)
GROUP BY ALL"""


def _rule_sql(table: str, rule: str, violations_expr: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{rule}' AS rule, {violations_expr} AS violations,
        count(*) AS rows_checked FROM {table}"""


def _primary_key_rules_sql(table: str, key_column: str, max_length: int) -> list[str]:
    return [
        _rule_sql(table, "key_null", f"count(*) - count({key_column})"),
        _rule_sql(
            table, "key_repeated", f"count({key_column}) - count(DISTINCT {key_column})"
        ),
        _rule_sql(
            table,
            "key_too_long",
            f"count(*) FILTER (length({key_column}) > {max_length})",
        ),
    ]


def _post_reference_rules_sql(table: str, post_id_expr: str) -> list[str]:
    is_orphan = (
        f"{post_id_expr} IS NOT NULL AND {post_id_expr} NOT IN (SELECT id FROM posts)"
    )
    return [
        _rule_sql(
            table, "post_ref_too_long", f"count(*) FILTER (length({post_id_expr}) > 7)"
        ),
        _rule_sql(table, "post_missing", f"count(*) FILTER ({is_orphan})"),
    ]


_IS_UNLISTED_SYMBOL = "symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM stocks)"

INTEGRITY_AUDIT = "\nUNION ALL ".join(
    [
        *_primary_key_rules_sql("posts", "id", 7),
        *_primary_key_rules_sql("post_comments", "id", 7),
        *_primary_key_rules_sql("raw_submissions", "id", 7),
        *_primary_key_rules_sql("raw_comments", "id", 7),
        *_primary_key_rules_sql("stocks", "symbol", 5),
        *_post_reference_rules_sql("post_comments", "parent_id"),
        *_post_reference_rules_sql("posts_stocks_xref", "id"),
        *_post_reference_rules_sql(
            "raw_comments", "regexp_replace(link_id, '^t3_', '')"
        ),
        _rule_sql(
            "posts_stocks_xref",
            "symbol_too_long",
            "count(*) FILTER (length(symbol) > 5)",
        ),
        _rule_sql(
            "posts_stocks_xref",
            "symbol_missing",
            f"count(*) FILTER ({_IS_UNLISTED_SYMBOL})",
        ),
    ]
)

DAY_SLICES = f"""
WITH selected AS ({_SELECTED_SUBMISSIONS})
SELECT day::DATE AS slice_date, epoch(day)::BIGINT AS day_start, epoch(day)::BIGINT + 86400 AS day_end,
       (SELECT count(*) FROM selected WHERE created_at::DATE = day) AS dumped_posts,
       (SELECT count(*) FROM selected ANTI JOIN posts USING (id) WHERE created_at::DATE = day) AS missing_posts,
       (SELECT count(*) FROM posts WHERE created_at::DATE = day) AS stored_posts
FROM range(DATE '2020-12-01', DATE '2022-01-01', INTERVAL 1 DAY) days(day)"""

EARLIEST_POSTS_PER_DAY = f"""
SELECT id, created_at::DATE AS created_date,
       row_number() OVER (PARTITION BY created_at::DATE ORDER BY created_at, id)::INT AS day_rank,
       created_at, title
FROM ({_SELECTED_SUBMISSIONS}) QUALIFY day_rank <= 5"""

POSTS_MISSING_COMMENTS = f"""
SELECT id, row_number() OVER (ORDER BY id) AS queue_pos, num_comments FROM ({_pending_posts_sql("FROM posts")})"""

COMMENT_COVERAGE = f"""
SELECT *, CASE WHEN num_waiting = 0 AND num_stored >= coalesce(reported, 0) THEN 'complete'
               WHEN num_stored = 0 THEN 'missing' ELSE 'partial' END AS status
FROM (
    SELECT id, num_comments AS reported,
           (SELECT count(*) FROM post_comments WHERE parent_id = p.id) AS num_stored,
           (SELECT count(*) FROM ({UNSTORED_COMMENTS}) WHERE parent_id = p.id) AS num_waiting
    FROM posts p)"""

APPLY_REFETCHES = f"""
WITH stored AS (
    SELECT 'post' AS kind, id, author, title, post_text AS body, num_comments, vader_score_title, roberta_score_title,
           vader_score_post_text AS vader_score_body, roberta_score_post_text AS roberta_score_body FROM posts
    UNION ALL BY NAME
    SELECT 'comment' AS kind, id, author, body, vader_score_body, roberta_score_body FROM post_comments),
latest AS (
    SELECT DISTINCT ON (kind, id) * FROM (
        SELECT 'post' AS kind, id, retrieved_utc, author, title, selftext AS body, num_comments FROM raw_submissions
        UNION ALL BY NAME SELECT 'comment' AS kind, id, retrieved_utc, author, body FROM raw_comments)
    ORDER BY kind, id, retrieved_utc DESC),
edited AS (
    SELECT kind || id AS id, 'title' AS text_column, l.title AS text FROM stored s JOIN latest l USING (kind, id)
    WHERE coalesce(l.title, s.title) IS DISTINCT FROM s.title
    UNION ALL SELECT kind || id, 'body', l.body FROM stored s JOIN latest l USING (kind, id)
    WHERE coalesce(l.body, s.body) IS DISTINCT FROM s.body),
fresh AS ({combined_labels_sql("FROM edited")})
SELECT s.kind, s.id, if(l.author = '[deleted]', NULL, coalesce(l.author, s.author)) AS author,
       coalesce(l.title, s.title) AS title, coalesce(l.body, s.body) AS body,
       coalesce(l.num_comments, s.num_comments) AS num_comments,
       if(t.id IS NULL, vader_score_title, t.vader_score) AS vader_score_title,
       if(t.id IS NULL, roberta_score_title, t.roberta_score) AS roberta_score_title,
       if(b.id IS NULL, vader_score_body, b.vader_score) AS vader_score_body,
       if(b.id IS NULL, roberta_score_body, b.roberta_score) AS roberta_score_body
FROM stored s JOIN latest l ON s.kind = l.kind AND s.id = l.id
LEFT JOIN (FROM fresh WHERE text_column = 'title') t ON t.id = s.kind || s.id
LEFT JOIN (FROM fresh WHERE text_column = 'body') b ON b.id = s.kind || s.id
EXCEPT FROM stored"""
