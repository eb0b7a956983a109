"""DuckDB reference queries for the `prediction` backtest and training data. The models are validated with NumPy."""

from crowdtape.plans.community_size_sql import EXACT_DAILY_AUTHORS, POST_SHARE
from crowdtape.plans.signals_sql import ENCODE_SENTIMENT, daily_scores_sql

FEATURE_DAYS = f"""
SELECT symbol, created_date, score, post_percentage AS share, rolling_close / close - 1 AS forward_return,
       round(rolling_close, 6) > round(close, 6) AS went_up
FROM ({daily_scores_sql()}) JOIN ({POST_SHARE}) USING (symbol, created_date)
WHERE close > 0 AND rolling_close IS NOT NULL"""

PEAK_AUTHORS = f"""
SELECT symbol, cohort, coalesce(max(unique_authors), 0) AS peak_authors
FROM stocks LEFT JOIN cohorts USING (symbol) LEFT JOIN ({EXACT_DAILY_AUTHORS}) USING (symbol) GROUP BY ALL"""

SENTIMENT_BACKTEST = f"""
WITH bars AS (
    SELECT *, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_date FROM prices),
signalled AS (
    SELECT b.symbol, trade_date, close / open - 1 AS bar_return, avg(roberta_score_title) AS signal
    FROM bars b LEFT JOIN ({ENCODE_SENTIMENT}) m
      ON m.symbol = b.symbol AND created_date >= previous_date AND created_date < trade_date
    WHERE open > 0 AND close > 0 GROUP BY ALL),
days AS (
    SELECT trade_date, count(*) AS num_tradable, count(*) FILTER (signal > 0) AS num_bought,
           coalesce(avg(bar_return) FILTER (signal > 0), 0) AS strategy_return, avg(bar_return) AS market_return
    FROM signalled GROUP BY ALL),
compounded AS (
    SELECT *, product(1 + strategy_return) OVER so_far AS strategy_value,
           product(1 + market_return) OVER so_far AS market_value
    FROM days WINDOW so_far AS (ORDER BY trade_date))
SELECT *, 1 - strategy_value / greatest(max(strategy_value) OVER (ORDER BY trade_date), 1) AS drawdown
FROM compounded"""
