"""DuckDB reference queries for the `prices` plans."""

FIELDS = ("open", "high", "low", "close", "volume")
ROLLING_FIELDS = tuple(f"rolling_{field}" for field in FIELDS)
BAR_COLUMNS = ", ".join(FIELDS + ROLLING_FIELDS)


def _forward_means_sql(window_size: int) -> str:
    offsets = range(2 * window_size, 3 * window_size)
    sum_exprs = {
        field: " + ".join(f"lead({field}::DOUBLE, {k}) OVER line" for k in offsets)
        for field in FIELDS
    }
    return ", ".join(
        f"({sum_expr}) / {window_size} AS rolling_{field}"
        for field, sum_expr in sum_exprs.items()
    )


def bars_sql(window_size: int, prices: str = "prices") -> str:
    """Build SQL for price bars with their forward means, aliasing `trade_date` as `created_date`."""
    return f"""
    SELECT *, trade_date AS created_date, {_forward_means_sql(window_size)} FROM {prices}
    WINDOW line AS (PARTITION BY symbol ORDER BY trade_date)"""


def pooled_bars_sql(window_size: int, partition_by: str = "basket_id") -> str:
    """Build SQL for price bars with forward means over the concatenated symbol histories in each partition."""
    return f"""
    SELECT *, trade_date AS created_date, {_forward_means_sql(window_size)} FROM prices JOIN cohorts USING (symbol)
    WINDOW line AS (PARTITION BY {partition_by} ORDER BY symbol_pos, symbol, trade_date)"""


FORWARD_ROLLING_MEAN = (
    f"SELECT symbol, trade_date, COLUMNS('rolling_') FROM ({bars_sql(5)})"
)

FORWARD_ROLLING_MEAN_POOLED = f"SELECT basket_id, symbol, trade_date, COLUMNS('rolling_') FROM ({pooled_bars_sql(5)})"

PRICE_CSV_SCAN = r"""
SELECT upper(split_part(file_name, '_', 1)) AS symbol, try_cast(f[1] AS DATE) AS trade_date,
       try_cast(f[2] AS DOUBLE) AS open, try_cast(f[3] AS DOUBLE) AS high, try_cast(f[4] AS DOUBLE) AS low,
       try_cast(f[5] AS DOUBLE) AS close, try_cast(f[6] AS BIGINT) AS volume
FROM (SELECT *, string_split(line, ',') AS f FROM price_files)
WHERE regexp_full_match(file_name, '[a-z]+_us_d\.csv') AND line_no != 1 AND year(trade_date) > 0
  AND regexp_full_match(line, '\d{4}-\d\d-\d\d(,(\d+(\.\d+)?)?){4},\d{0,18}')
QUALIFY line_no = max(line_no) OVER (PARTITION BY symbol, trade_date)"""

PRICE_UPSERT = f"""
WITH new AS ({PRICE_CSV_SCAN})
SELECT *, 'kept' AS action FROM prices ANTI JOIN new USING (symbol, trade_date)
UNION ALL SELECT *, 'inserted' FROM new ANTI JOIN prices USING (symbol, trade_date)
UNION ALL SELECT *, 'unchanged' FROM (FROM new INTERSECT FROM prices)
UNION ALL SELECT *, 'updated' FROM (FROM new EXCEPT FROM prices) SEMI JOIN prices USING (symbol, trade_date)"""
