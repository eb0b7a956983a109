"""Forward means of daily price bars, and joins between bars and daily signals.

A symbol has at most one bar per day, so a per-symbol window partition is bounded by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crowdtape.operators.partitioning import with_lookahead_columns
from crowdtape.operators.signals import SYMBOL_DAY_KEYS
from crowdtape.schemas import PRICE_FIELDS

ROLLING_FIELDS = tuple(f"rolling_{field}" for field in PRICE_FIELDS)
ROLLING_PRICES = tuple(name for name in ROLLING_FIELDS if name != "rolling_volume")


def symbol_history_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def required_lookahead(window_size: int) -> int:
    """Return the number of subsequent bars needed to compute a forward mean."""
    return 3 * window_size - 1


def forward_mean(field: str, window_size: int, window_spec: WindowSpec) -> Column:
    """Return the mean of `window_size` bars starting `2 * window_size` bars ahead, or null if any value is missing.

    The gap excludes the days right after a post, which may have prompted it, from "future" performance.
    """
    if window_size < 1:
        raise ValueError(f"the window must be at least one bar, not {window_size}")
    frame = window_spec.rowsBetween(2 * window_size, required_lookahead(window_size))
    return F.when(F.count(field).over(frame) == window_size, F.avg(field).over(frame))


def _forward_means(window_size: int, window_spec: WindowSpec) -> dict[str, Column]:
    return {
        name: forward_mean(field, window_size, window_spec)
        for name, field in zip(ROLLING_FIELDS, PRICE_FIELDS)
    }


def with_forward_means(prices: DataFrame, window_size: int) -> DataFrame:
    """Add the five `rolling_` columns to each bar, computed from later bars of the same symbol."""
    return prices.withColumns(_forward_means(window_size, symbol_history_window()))


def with_forward_close(prices: DataFrame, window_size: int) -> DataFrame:
    """Return only `close` and `rolling_close` for each symbol and trade date."""
    rolling_close = forward_mean("close", window_size, symbol_history_window()).alias(
        "rolling_close"
    )
    return prices.select("symbol", "trade_date", "close", rolling_close)


def with_pooled_forward_means(
    prices: DataFrame,
    cohorts: DataFrame,
    window_size: int,
    group_keys: Sequence[str] = ("basket_id",),
) -> DataFrame:
    """Return each group's bars with forward means computed over its symbols' concatenated histories.

    The windows of a symbol's last bars therefore extend into the next symbol's first bars. Work is still partitioned by symbol.
    """
    members = cohorts.select(*group_keys, "symbol", "symbol_pos")
    return with_lookahead_columns(
        prices.join(members, "symbol"),
        keys=group_keys,
        order_by=["symbol_pos", "symbol", "trade_date"],
        columns=lambda window_spec: _forward_means(window_size, window_spec),
        reach=required_lookahead(window_size),
        piece=F.col("symbol"),
    )


def join_same_day_bars(
    daily_df: DataFrame, bars: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each row to the bar for its `symbol` on its `created_date`."""
    renamed_bars = bars.withColumnRenamed("trade_date", "created_date")
    bar_columns = [name for name in renamed_bars.columns if name not in SYMBOL_DAY_KEYS]
    return daily_df.join(renamed_bars, SYMBOL_DAY_KEYS, how).select(
        *daily_df.columns, *bar_columns
    )


def join_pooled_bars(
    daily_df: DataFrame, pooled_bars: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Left-join each row to all of its group's bars for that day. The bar's symbol becomes `price_symbol`."""
    renamed_bars = pooled_bars.withColumnsRenamed(
        {"trade_date": "created_date", "symbol": "price_symbol"}
    )
    return daily_df.join(renamed_bars, [*group_keys, "created_date"], "left")


def asof_join_next_bar(
    daily_df: DataFrame, bars: DataFrame, max_wait_days: int
) -> DataFrame:
    """Join each row to its symbol's first bar on or after its date, dropping rows with none within `max_wait_days`.

    Each bar is exploded into the few dates it covers, which turns the as-of join into an equi-join.
    """
    day_after_previous = F.date_add(
        F.lag("trade_date").over(symbol_history_window()), 1
    )
    first_day = F.greatest(day_after_previous, F.date_sub("trade_date", max_wait_days))
    exploded_bars = bars.withColumn("_first_day", first_day).select(
        *bars.columns,
        F.explode(F.sequence("_first_day", "trade_date")).alias("created_date"),
    )
    return daily_df.join(exploded_bars, SYMBOL_DAY_KEYS)


def with_forward_return(prices: DataFrame, window_size: int) -> DataFrame:
    """Keep bars with a positive `close` and a non-null `rolling_close`, and add the relative change as `forward_return`."""
    valid_bars = with_forward_close(prices, window_size).filter(
        (F.col("close") > 0) & F.col("rolling_close").isNotNull()
    )
    return valid_bars.withColumn(
        "forward_return", F.col("rolling_close") / F.col("close") - 1
    )
