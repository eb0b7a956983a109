"""DuckDB SQL reference queries for `sentiment_and_price`. The Granger tests are checked with NumPy instead."""

from collections.abc import Sequence

from crowdtape.plans.labels_sql import LABELS
from crowdtape.plans.mentions_sql import TAG_COMMENT_MENTIONS
from crowdtape.plans.prices_sql import (
    BAR_COLUMNS,
    FIELDS,
    ROLLING_FIELDS,
    bars_sql,
    pooled_bars_sql,
)
from crowdtape.plans.signals_sql import (
    ENCODE_SENTIMENT,
    SENTIMENT_LONG,
    daily_scores_sql,
    score,
)

# Aggregates columns a and b, which must be null on the same rows.
# A column whose range is within floating-point tolerance is treated as constant, giving a null correlation.
_PEARSON = """count(a) AS n,
    if(max(a) - min(a) > 1e-13 * max(abs(a)) AND max(b) - min(b) > 1e-13 * max(abs(b)), corr(a, b), NULL) AS corr"""


def _variable_pairs_sql(query: str, group_keys: str, variables: Sequence[str]) -> str:
    structs = ", ".join(
        f"{{'name': '{name}', 'value': {name}::DOUBLE}}" for name in variables
    )
    return f"""
    SELECT {group_keys}, x.name AS x, y.name AS y, if(y.value IS NULL, NULL, x.value) AS a,
           if(x.value IS NULL, NULL, y.value) AS b
    FROM (SELECT *, unnest(cells) AS y FROM (SELECT {group_keys}, [{structs}] AS cells, unnest(cells) AS x FROM ({query})))"""


def pearson_matrix_sql(query: str, group_keys: str, variables: Sequence[str]) -> str:
    """Build SQL for the Pearson correlation matrix of `variables` within each group of `query`."""
    return f"SELECT {group_keys}, x, y, {_PEARSON} FROM ({_variable_pairs_sql(query, group_keys, variables)}) GROUP BY ALL"


def panel_sql(scores_query: str, bars_query: str, end_date: str) -> str:
    """Build SQL that left-joins daily scores to price bars, from the study start to `end_date` (exclusive)."""
    return f"""
    SELECT symbol, created_date, score, {BAR_COLUMNS}
    FROM ({scores_query}) LEFT JOIN ({bars_query}) USING (symbol, created_date)
    WHERE created_date >= '2020-12-01' AND created_date < '{end_date}'"""


def pooled_panel_sql(label_column: str, window: int, end_date: str) -> str:
    """Build SQL that left-joins daily basket scores to price bars, from the study start to `end_date` (exclusive)."""
    return f"""
    SELECT basket_id, created_date, symbol_pos, symbol AS price_symbol, score, {BAR_COLUMNS}
    FROM (SELECT basket_id, created_date, avg({label_column}) AS score
          FROM ({ENCODE_SENTIMENT}) JOIN cohorts USING (symbol) GROUP BY ALL)
    LEFT JOIN ({pooled_bars_sql(window)}) USING (basket_id, created_date)
    WHERE created_date >= '2020-12-01' AND created_date < '{end_date}'"""


SENTIMENT_PRICE_PANEL = panel_sql(daily_scores_sql(), bars_sql(2), "2023-01-01")

SENTIMENT_PRICE_PANEL_POOLED = f"""
SELECT * EXCLUDE (symbol_pos) FROM ({pooled_panel_sql("roberta_score_title", 2, "2023-01-01")})"""

NEXT_SESSION_PANEL = f"""
SELECT m.symbol, trade_date, count(*) AS num_posts, count(*) FILTER (m.created_date < trade_date) AS carried_posts,
       avg(roberta_score_title) AS score, close, rolling_close
FROM ({ENCODE_SENTIMENT}) m ASOF JOIN ({bars_sql(2)}) b ON m.symbol = b.symbol AND m.created_date <= trade_date
WHERE trade_date - m.created_date <= 7 GROUP BY ALL"""

COMMENT_SENTIMENT_PANEL = f"""
SELECT days.*, close, rolling_close
FROM (
    SELECT symbol, created_at::DATE AS created_date, count(*) AS num_comments,
           count(DISTINCT author) AS unique_authors, avg({score("roberta_score_body")}) AS score
    FROM post_comments JOIN ({TAG_COMMENT_MENTIONS}) USING (id)
    WHERE author IS NOT NULL AND created_at IS NOT NULL
      AND vader_score_body IN {LABELS} AND roberta_score_body IN {LABELS}
    GROUP BY ALL) days
LEFT JOIN ({bars_sql(2)}) USING (symbol, created_date)"""

_SERIES_KEYS = "symbol, period_start"
_VARIABLES = ("score", *FIELDS, *ROLLING_FIELDS)
_PERIOD_DAYS = f"""
SELECT *, if(created_date < '2022-01-01', DATE '2020-12-01', DATE '2022-01-01') AS period_start
FROM ({panel_sql(daily_scores_sql(), bars_sql(2), "2022-11-01")})"""
_ROUNDED_PAIRS = f"""
SELECT * REPLACE (round(a, 6) AS a, round(b, 6) AS b) FROM ({_variable_pairs_sql(_PERIOD_DAYS, _SERIES_KEYS, _VARIABLES)})"""

SENTIMENT_PRICE_CORRELATION = pearson_matrix_sql(_PERIOD_DAYS, _SERIES_KEYS, _VARIABLES)


def _mid_rank_sql(column: str) -> str:
    return f"""if({column} IS NULL, NULL, rank() OVER (PARTITION BY {_SERIES_KEYS}, x, y ORDER BY {column})
        + (count(*) OVER (PARTITION BY {_SERIES_KEYS}, x, y, {column}) - 1) / 2) AS {column}"""


CORR_SPEARMAN = f"""
SELECT {_SERIES_KEYS}, x, y, {_PEARSON}
FROM (SELECT * REPLACE ({_mid_rank_sql("a")}, {_mid_rank_sql("b")}) FROM ({_ROUNDED_PAIRS})) GROUP BY ALL"""

CORR_KENDALL = f"""
WITH points AS ({_ROUNDED_PAIRS})
SELECT {_SERIES_KEYS}, x, y, sqrt(count(p.a - q.a))::BIGINT AS n,
       sum(sign(p.a - q.a) * sign(p.b - q.b))
       / nullif(sqrt(count(*) FILTER (p.a != q.a) * count(*) FILTER (p.b != q.b)), 0) AS corr
FROM points p JOIN points q USING ({_SERIES_KEYS}, x, y) GROUP BY ALL"""

BASKET_CORRELATION_POOLED = pearson_matrix_sql(
    SENTIMENT_PRICE_PANEL_POOLED, "basket_id", ("score", *ROLLING_FIELDS)
)

_HORIZONS = " UNION ALL ".join(
    f"""SELECT symbol, score_column, {window} AS w, if(rolling_close IS NULL, NULL, score) AS a, rolling_close AS b
    FROM scores LEFT JOIN ({bars_sql(window)}) USING (symbol, created_date)"""
    for window in (1, 2, 3, 5, 10)
)

CORRELATION_SWEEP = f"""
WITH scores AS ({SENTIMENT_LONG}) SELECT symbol, score_column, w, {_PEARSON} FROM ({_HORIZONS}) GROUP BY ALL"""

ROLLING_SENTIMENT_CORRELATION = f"""
WITH days AS (
    SELECT symbol, created_date, score AS a, rolling_close AS b
    FROM ({daily_scores_sql()}) JOIN ({bars_sql(2)}) USING (symbol, created_date) WHERE rolling_close IS NOT NULL)
SELECT d.symbol, d.created_date, {_PEARSON}
FROM (SELECT symbol, created_date FROM days) d
JOIN days e ON e.symbol = d.symbol AND d.created_date - e.created_date BETWEEN 0 AND 89
GROUP BY ALL"""
