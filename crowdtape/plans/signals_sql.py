"""DuckDB SQL reference queries for `signals`."""

from crowdtape.plans.labels_sql import LABELS, labelled_posts_sql
from crowdtape.plans.mentions_sql import TAG_POST_MENTIONS
from crowdtape.schemas import POST_LABEL_COLUMNS


def score(label_column: str) -> str:
    """Build a SQL expression that encodes a sentiment label as -1, 0 or 1."""
    return f"(list_position(['negative', 'neutral', 'positive'], {label_column}) - 2)::DOUBLE"


def _mentions_sql(posts: str = "posts", links: str = "posts_stocks_xref") -> str:
    return f"""
    SELECT id, symbol, author, created_at, created_at::DATE AS created_date, {", ".join(POST_LABEL_COLUMNS)}
    FROM {posts} JOIN {links} USING (id) WHERE symbol IS NOT NULL"""


def encoded_mentions_sql(posts: str = "posts", links: str = "posts_stocks_xref") -> str:
    """Build SQL for the mentions in complete posts, with labels encoded as numeric scores."""
    return f"""
    SELECT id, symbol, author, created_date, {", ".join(f"{score(name)} AS {name}" for name in POST_LABEL_COLUMNS)}
    FROM ({_mentions_sql(posts, links)}) m
    WHERE author IS NOT NULL AND created_at IS NOT NULL
      AND {" AND ".join(f"m.{name} IN {LABELS}" for name in POST_LABEL_COLUMNS)}"""


def daily_scores_sql(
    label_column: str = "roberta_score_title", mentions: str = encoded_mentions_sql()
) -> str:
    """Build SQL for the mean of `label_column` per symbol and day."""
    return f"SELECT symbol, created_date, avg({label_column}) AS score FROM ({mentions}) GROUP BY ALL"


def _daily_scores_long_sql(mentions: str) -> str:
    return f"""
    SELECT symbol, created_date, score_column, avg(score) AS score
    FROM ({mentions}) UNPIVOT (score FOR score_column IN ({", ".join(POST_LABEL_COLUMNS)})) GROUP BY ALL"""


MENTIONS = _mentions_sql()

POSTS_FOR_SYMBOLS = f"FROM ({MENTIONS}) SEMI JOIN cohorts USING (symbol)"

ENCODE_SENTIMENT = encoded_mentions_sql()

SENTIMENT_LONG = _daily_scores_long_sql(ENCODE_SENTIMENT)

TOTAL_POSTS_PER_DAY = "SELECT created_at::DATE AS created_date, count(*) AS total_num_posts FROM posts GROUP BY 1"

DAILY_POST_COUNT = f"""
SELECT basket_id, created_date, count(*) AS num_posts, count(DISTINCT id) AS distinct_posts
FROM ({MENTIONS}) JOIN cohorts USING (symbol) WHERE created_date IS NOT NULL GROUP BY ALL"""

DAILY_SYMBOL_POSTS = f"""
SELECT symbol, created_date, count(*) AS num_posts FROM ({MENTIONS}) WHERE created_date IS NOT NULL GROUP BY ALL"""

DAILY_MEAN_SENTIMENT = f"""
SELECT basket_id, created_date, avg(roberta_score_title) AS score
FROM ({ENCODE_SENTIMENT}) JOIN cohorts USING (symbol) GROUP BY ALL"""

DAILY_LABEL_COUNTS = f"""
SELECT symbol, created_date, score_column, label, count(*) AS num_posts
FROM ({MENTIONS}) UNPIVOT (label FOR score_column IN ({", ".join(POST_LABEL_COLUMNS)}))
WHERE created_date IS NOT NULL GROUP BY ALL"""

COMPLETE_CASE_LOSS = f"""
SELECT symbol, count(*) AS mentions, count(*) FILTER (fate = 1) AS no_time,
       count(*) FILTER (fate = 2) AS no_author, count(*) FILTER (fate = 3) AS no_title_label,
       count(*) FILTER (fate = 4) AS no_text_label, count(*) FILTER (fate = 5) AS kept,
       avg(score) FILTER (fate = 5) AS kept_score, avg(score) AS all_score
FROM (
    SELECT symbol, {score("roberta_score_title")} AS score,
           CASE WHEN created_at IS NULL THEN 1 WHEN author IS NULL THEN 2
                WHEN {score("vader_score_title")} + {score("roberta_score_title")} IS NULL THEN 3
                WHEN {score("vader_score_post_text")} + {score("roberta_score_post_text")} IS NULL THEN 4
                ELSE 5 END AS fate
    FROM ({MENTIONS}))
GROUP BY symbol"""

_BACKFILLED_MENTIONS = encoded_mentions_sql(
    f"({labelled_posts_sql('FROM posts')})",
    f"(FROM posts_stocks_xref UNION ALL ({TAG_POST_MENTIONS}))",
)

BACKFILL_DAILY_SENTIMENT = f"""
SELECT new.*, old.score AS old_score
FROM ({_daily_scores_long_sql(_BACKFILLED_MENTIONS)}) new LEFT JOIN ({SENTIMENT_LONG}) old USING (symbol, created_date, score_column)"""
