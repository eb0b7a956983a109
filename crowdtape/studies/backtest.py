"""Backtest of a trading strategy based on forum sentiment.

The strategy buys an equal-weighted portfolio of the symbols with favourable sentiment since their previous bar at the
open, and sells at the close. The benchmark buys every symbol. To avoid look-ahead bias, signals exclude posts from the
trading day itself. Transaction costs are not modelled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtape import settings
from crowdtape.functions.statistics import snap_to_zero


def compute_bar_signals(
    label_sums: DataFrame, prices: DataFrame, label_column: str = settings.TITLE_LABEL
) -> DataFrame:
    """Return each bar's `symbol`, `trade_date`, `open`, `close` and `signal`, using `signals.daily_label_sums` output.

    The signal is the mean score of the symbol's mentions from the date of its previous bar through the day before the
    current bar, so Monday includes the weekend. It is null for a symbol's first bar, or if there are no such mentions.
    """
    bars = prices.select(
        "symbol", "trade_date", "open", "close", F.lit(True).alias("is_bar")
    )
    daily_sums = label_sums.select(
        "symbol", F.col("created_date").alias("trade_date"), "num_scored", label_column
    )
    # Partition size is bounded by the number of calendar days. A bar sorts before the mentions on the same date.
    symbol_window = Window.partitionBy("symbol").orderBy(
        "trade_date", F.desc_nulls_last("is_bar")
    )

    def diff_from_previous_bar(name: str) -> Column:
        return F.col(name) - F.lag(name).over(symbol_window)

    return (
        bars.unionByName(daily_sums, allowMissingColumns=True)
        .withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(symbol_window))
                for name in ("num_scored", label_column)
            }
        )
        .filter(F.col("is_bar"))
        .withColumn(
            "signal",
            F.try_divide(
                diff_from_previous_bar(label_column),
                diff_from_previous_bar("num_scored"),
            ),
        )
        .select("symbol", "trade_date", "open", "close", "signal")
    )


def backtest_portfolio(bars: DataFrame, min_signal: float = 0.0) -> DataFrame:
    """Compute daily strategy and market returns and cumulative values (base 1) from `compute_bar_signals` output.

    A bar is tradable if its open and close are positive, and bought if its signal also exceeds `min_signal`. The
    strategy holds cash on days with no purchases. `drawdown` is its fractional decline from its running peak value.
    """
    bar_return = F.col("close") / F.col("open") - 1
    is_bought = snap_to_zero(F.col("signal") - min_signal) > 0
    daily_returns = (
        bars.filter((F.col("open") > 0) & (F.col("close") > 0))
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("num_tradable"),
            F.count_if(is_bought).alias("num_bought"),
            snap_to_zero(F.zeroifnull(F.avg(F.when(is_bought, bar_return)))).alias(
                "strategy_return"
            ),
            snap_to_zero(F.avg(bar_return)).alias("market_return"),
        )
    )
    # An unpartitioned window is safe here: there is one row per trading day, regardless of the number of symbols.
    cumulative_window = Window.orderBy("trade_date")
    value_columns = {
        f"{portfolio}_value": F.product(1 + F.col(f"{portfolio}_return")).over(
            cumulative_window
        )
        for portfolio in ("strategy", "market")
    }
    running_peak = F.greatest(
        F.max("strategy_value").over(cumulative_window), F.lit(1.0)
    )
    performance = daily_returns.withColumns(value_columns).withColumn(
        "drawdown", 1 - F.col("strategy_value") / running_peak
    )
    return performance.withColumns(
        {name: snap_to_zero(F.col(name)) for name in (*value_columns, "drawdown")}
    )
