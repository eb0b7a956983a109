"""DuckDB reference SQL for `cohort_sentiment`. Omits p-values because DuckDB has no distribution functions."""

from crowdtape.plans.community_size_sql import EXACT_DAILY_AUTHORS
from crowdtape.plans.signals_sql import SENTIMENT_LONG, daily_scores_sql
from crowdtape.schemas import POST_LABEL_COLUMNS

PERIOD_MEAN_SENTIMENT = f"""
SELECT year(created_date)::INT AS year, symbol, score_column, count(*) AS num_days, avg(score) AS mean_score
FROM ({SENTIMENT_LONG}) WHERE year(created_date) IN (2021, 2022) GROUP BY ALL"""

SENTIMENT_SERIES = f"""
SELECT symbol, created_date, strftime(created_date, '%Y-%m-%d') AS date_label,
       row_number() OVER (PARTITION BY symbol ORDER BY created_date)::INT AS point_no, score
FROM ({daily_scores_sql()}) JOIN cohorts USING (symbol)"""

SQUEEZE_EVENT_STUDY = f"""
WITH bars AS (
    SELECT cohort, symbol, trade_date AS created_date, close,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS place
    FROM prices JOIN cohorts USING (symbol) WHERE close > 0),
peaks AS (
    SELECT DISTINCT ON (symbol) symbol, close AS peak_close, place AS peak_place FROM bars ORDER BY close DESC, place)
SELECT cohort, (place - peak_place)::INT AS bar_offset, count(*) AS num_symbols, count(score) AS num_scored,
       avg(score) AS mean_score, avg(coalesce(unique_authors, 0)) AS mean_posters,
       avg(close / peak_close) AS mean_close_ratio
FROM bars JOIN peaks USING (symbol)
LEFT JOIN ({daily_scores_sql()}) USING (symbol, created_date)
LEFT JOIN ({EXACT_DAILY_AUTHORS}) USING (symbol, created_date)
GROUP BY ALL"""

_SAMPLES = f"""
SELECT basket_id, if(cohort = 'successful', score, NULL) AS a, if(cohort = 'unsuccessful', score, NULL) AS b
FROM cohorts LEFT JOIN ({SENTIMENT_LONG}) USING (symbol)"""

_SAMPLES_BEFORE_PEAK = f"""
SELECT basket_id, score_column, if(cohort = 'successful' AND created_date < trade_date, score, NULL) AS a,
       if(cohort = 'unsuccessful', score, NULL) AS b
FROM (SELECT *, unnest({list(POST_LABEL_COLUMNS)}) AS score_column FROM cohorts)
LEFT JOIN ({SENTIMENT_LONG}) USING (symbol, score_column)
LEFT JOIN (SELECT DISTINCT ON (symbol) symbol, trade_date FROM prices WHERE close IS NOT NULL
           ORDER BY symbol, close DESC, trade_date) USING (symbol)"""


def _t_statistics_sql(samples_sql: str, group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, count(a) AS n1, count(b) AS n2, avg(a) AS mean1, avg(b) AS mean2,
           CASE WHEN count(DISTINCT a) > 1 OR count(DISTINCT b) > 1 THEN
               (mean1 - mean2) / sqrt((regr_sxx(a, a) + regr_sxx(b, b)) / (n1 + n2 - 2) * (1 / n1 + 1 / n2))
           END AS t_stat
    FROM ({samples_sql}) GROUP BY {group_keys}"""


COHORT_T_STATISTICS = _t_statistics_sql(_SAMPLES, "basket_id")

PRE_SQUEEZE_T_STATISTICS = _t_statistics_sql(
    _SAMPLES_BEFORE_PEAK, "basket_id, score_column"
)

COHORT_RANK_SUMS = f"""
SELECT basket_id, count(a) AS n1, count(b) AS n2,
       if(n2 > 0, sum(mid_rank) FILTER (a IS NOT NULL), NULL) AS rank_sum,
       (rank_sum - n1 * (n1 + n2 + 1) / 2) / sqrt(n1 * n2 * (n1 + n2 + 1) / 12) AS z
FROM (
    SELECT *, avg(place) OVER (PARTITION BY basket_id, round(coalesce(a, b), 6)) AS mid_rank
    FROM (SELECT *, row_number() OVER (PARTITION BY basket_id ORDER BY coalesce(a, b)) AS place FROM ({_SAMPLES})))
GROUP BY basket_id"""
