"""Primary key, length and foreign key checks. Parquet enforces no constraints, so violations are counted."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtape.operators.records import thread_post_id
from crowdtape.schemas import (
    COMMENT_LINKS,
    COMMENTS,
    MAX_ID_LENGTH,
    MAX_SYMBOL_LENGTH,
    POST_LINKS,
    POSTS,
    RAW_COMMENTS,
    RAW_SUBMISSIONS,
    STOCKS,
    Table,
)

# Maximum key length for each table that has a unique key.
KEY_LENGTHS = {
    POSTS: MAX_ID_LENGTH,
    COMMENTS: MAX_ID_LENGTH,
    STOCKS: MAX_SYMBOL_LENGTH,
    RAW_SUBMISSIONS: MAX_ID_LENGTH,
    RAW_COMMENTS: MAX_ID_LENGTH,
}
# Rule names per referenced table: (value exceeds the key length, value has no matching key).
FOREIGN_KEY_RULES = {
    POSTS: ("post_ref_too_long", "post_missing"),
    COMMENTS: ("comment_ref_too_long", "comment_missing"),
    STOCKS: ("symbol_too_long", "symbol_missing"),
}


def audit(read_table: Callable[[Table], DataFrame], tables: list[Table]) -> DataFrame:
    """Return one row per table and rule with its `violations` and `rows_checked`, including rules that pass."""
    foreign_keys = [
        (COMMENTS, F.col("parent_id"), POSTS),
        (RAW_COMMENTS, F.coalesce(thread_post_id(), "link_id"), POSTS),
        (POST_LINKS, F.col("id"), POSTS),
        (POST_LINKS, F.col("symbol"), STOCKS),
        (COMMENT_LINKS, F.col("id"), COMMENTS),
        (COMMENT_LINKS, F.col("symbol"), STOCKS),
    ]
    reports = [
        _check_primary_key(table, read_table(table))
        for table in tables
        if table in KEY_LENGTHS
    ]
    reports += [
        _check_foreign_key(
            table,
            read_table(table).select(foreign_key.alias("value")),
            target,
            read_table(target),
        )
        for table, foreign_key, target in foreign_keys
        if table in tables
    ]
    return reduce(DataFrame.unionByName, reports)


def _check_primary_key(table: Table, df: DataFrame) -> DataFrame:
    value_counts = df.groupBy(F.col(table.key[0]).alias("value")).count()
    rules = {
        "key_null": F.when(F.isnull("value"), F.col("count")),
        "key_repeated": F.when(F.isnotnull("value"), F.col("count") - 1),
        "key_too_long": F.when(F.length("value") > KEY_LENGTHS[table], F.col("count")),
    }
    return _report(table, value_counts, rules)


def _check_foreign_key(
    table: Table, df: DataFrame, target: Table, target_df: DataFrame
) -> DataFrame:
    target_keys = (
        target_df.select(F.col(target.key[0]).alias("value"))
        .distinct()
        .withColumn("found", F.lit(True))
    )
    value_counts = df.groupBy("value").count().join(target_keys, "value", "left")
    too_long_rule, missing_rule = FOREIGN_KEY_RULES[target]
    rules = {
        too_long_rule: F.when(F.length("value") > KEY_LENGTHS[target], F.col("count")),
        missing_rule: F.when(F.isnotnull("value") & F.isnull("found"), F.col("count")),
    }
    return _report(table, value_counts, rules)


def _report(
    table: Table, value_counts: DataFrame, rules: dict[str, Column]
) -> DataFrame:
    """Sum each rule's violations over `value_counts`, which holds a row `count` for each distinct value."""
    count_exprs = {"rows_checked": F.col("count"), **rules}
    totals = value_counts.agg(
        *(
            F.coalesce(F.sum(expr), F.lit(0)).alias(name)
            for name, expr in count_exprs.items()
        )
    )
    by_rule = totals.unpivot("rows_checked", list(rules), "rule", "violations")
    return by_rule.select(
        F.lit(table.name).alias("table_name"), "rule", "violations", "rows_checked"
    )
