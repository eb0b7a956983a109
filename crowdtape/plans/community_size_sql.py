"""DuckDB reference queries for the `community_size` plans, including exact counts for the approximate plans."""

from crowdtape.plans.prices_sql import (
    BAR_COLUMNS,
    ROLLING_FIELDS,
    bars_sql,
    pooled_bars_sql,
)
from crowdtape.plans.sentiment_and_price_sql import pearson_matrix_sql
from crowdtape.plans.signals_sql import MENTIONS, TOTAL_POSTS_PER_DAY

DAILY_SHARES = f"""
SELECT symbol, created_date, count(*) AS num_posts, total_num_posts, count(*) / total_num_posts AS post_percentage
FROM ({MENTIONS}) JOIN ({TOTAL_POSTS_PER_DAY}) USING (created_date)
GROUP BY symbol, created_date, total_num_posts"""

_MENTIONS_WITH_AUTHOR_AND_DATE = (
    f"FROM ({MENTIONS}) WHERE author IS NOT NULL AND created_date IS NOT NULL"
)

EXACT_DAILY_AUTHORS = f"""
SELECT symbol, created_date, count(*) AS num_posts, count(DISTINCT author) AS unique_authors
FROM ({_MENTIONS_WITH_AUTHOR_AND_DATE}) GROUP BY ALL"""

POST_SHARE = f"SELECT s.*, {BAR_COLUMNS} FROM ({DAILY_SHARES}) s LEFT JOIN ({bars_sql(2)}) USING (symbol, created_date)"

POST_SHARE_POOLED = f"""
SELECT basket_id, cohort, s.symbol AS post_symbol, created_date, b.symbol AS price_symbol, post_percentage,
       {", ".join(ROLLING_FIELDS)}
FROM (FROM ({DAILY_SHARES}) JOIN cohorts USING (symbol)) s
LEFT JOIN ({pooled_bars_sql(2, "basket_id, cohort")}) b USING (basket_id, cohort, created_date)"""

POST_SHARE_CORRELATION = pearson_matrix_sql(
    f"FROM ({POST_SHARE}) JOIN cohorts USING (symbol)",
    "basket_id, cohort",
    ("post_percentage", *ROLLING_FIELDS),
)

POST_SHARE_CORRELATION_POOLED = pearson_matrix_sql(
    POST_SHARE_POOLED, "basket_id, cohort", ("post_percentage", *ROLLING_FIELDS)
)

POSTERS_PANEL = f"SELECT m.*, {BAR_COLUMNS} FROM ({MENTIONS}) m LEFT JOIN ({bars_sql(2)}) USING (symbol, created_date)"

DAILY_UNIQUE_AUTHORS = f"""
SELECT symbol, created_date, unique_authors, rolling_open, rolling_high, rolling_low, rolling_close
FROM ({EXACT_DAILY_AUTHORS}) JOIN ({bars_sql(2)}) USING (symbol, created_date)
WHERE rolling_open + rolling_high + rolling_low + rolling_close IS NOT NULL"""

COHORT_AUTHOR_DAYS = f"""
SELECT basket_id, cohort, count(unique_authors) AS symbol_days,
       coalesce(sum(unique_authors), 0)::BIGINT AS author_days
FROM cohorts LEFT JOIN ({DAILY_UNIQUE_AUTHORS}) USING (symbol) GROUP BY ALL"""

UNIQUE_AUTHORS_CORRELATION = pearson_matrix_sql(
    f"FROM ({DAILY_UNIQUE_AUTHORS}) JOIN cohorts USING (symbol)",
    "basket_id, cohort",
    ("unique_authors", *ROLLING_FIELDS[:4]),
)

POSTERS_SERIES = f"""
SELECT symbol, created_date, year(created_date)::INT AS year,
       row_number() OVER (PARTITION BY symbol, year(created_date) ORDER BY created_date)::INT AS point_no,
       unique_authors
FROM ({DAILY_UNIQUE_AUTHORS}) JOIN cohorts USING (symbol) WHERE year(created_date) IN (2021, 2022)"""

CRITICAL_MASS_RETURNS = f"""
SELECT cohort, pow(2, floor(log2(unique_authors)))::BIGINT AS size_floor, count(*) AS symbol_days,
       count(DISTINCT symbol) AS num_symbols, avg(rolling_close / close - 1) AS mean_return,
       median(rolling_close / close - 1) AS median_return
FROM ({EXACT_DAILY_AUTHORS}) JOIN ({bars_sql(2)}) USING (symbol, created_date) JOIN cohorts USING (symbol)
WHERE close > 0 AND rolling_close IS NOT NULL GROUP BY ALL"""

COMMUNITY_GROWTH = f"""
SELECT *, sum(new_authors) OVER (PARTITION BY symbol ORDER BY created_date)::BIGINT AS total_authors
FROM (
    SELECT symbol, created_date, count(DISTINCT author) AS unique_authors,
           count(DISTINCT author) FILTER (created_date = first_date) AS new_authors
    FROM (SELECT *, min(created_date) OVER (PARTITION BY symbol, author) AS first_date FROM ({_MENTIONS_WITH_AUTHOR_AND_DATE}))
    GROUP BY ALL)"""

COMMUNITY_MIGRATION = """
WITH written AS (
    SELECT id, author, created_at, row_number() OVER (PARTITION BY author ORDER BY created_at, id) AS place
    FROM posts WHERE author IS NOT NULL AND created_at IS NOT NULL),
named AS (
    SELECT DISTINCT author, place, created_at, symbol FROM written JOIN posts_stocks_xref USING (id)
    WHERE symbol IS NOT NULL),
joins AS (
    SELECT *, (SELECT max(place) FROM named e WHERE e.author = j.author AND e.place < j.place) AS from_place
    FROM (SELECT DISTINCT ON (author, symbol) * FROM named ORDER BY place) j),
sources AS (
    SELECT author, place AS from_place, symbol AS from_symbol, 1 / count(*) OVER (PARTITION BY author, place) AS part
    FROM named)
SELECT symbol, date_trunc('month', created_at)::DATE AS month_start,
       CASE WHEN place = 1 THEN 'newcomer' WHEN from_place IS NULL THEN 'forum' ELSE 'symbol' END AS origin,
       from_symbol, count(*) AS num_authors, sum(coalesce(part, 1)) AS weight
FROM joins LEFT JOIN sources USING (author, from_place) GROUP BY ALL"""

EXACT_COMMUNITY_SIZE = """
WITH activity AS (
    SELECT DISTINCT symbol, date_trunc('month', created_at)::DATE AS month_start, author
    FROM (SELECT id, author, created_at FROM posts UNION ALL SELECT parent_id, author, created_at FROM post_comments)
    JOIN posts_stocks_xref USING (id)
    WHERE symbol IS NOT NULL AND author IS NOT NULL AND created_at IS NOT NULL)
SELECT symbol, month_start, count(*) AS month_authors,
       (SELECT count(DISTINCT author) FROM activity e
        WHERE e.symbol = a.symbol AND e.month_start <= a.month_start) AS total_authors
FROM activity a GROUP BY symbol, month_start"""
