"""Materialize intermediate tables in the cluster's shared directory.

Writing a result and reading it back truncates its lineage, tolerates executor loss, and gives the
optimizer accurate size statistics, so that it is broadcast in joins only when it is small.
"""

from functools import partial
from itertools import count
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from crowdtape.files import TemporaryFolder
from crowdtape.session import run_concurrently, get_shared_dir


class Scratch:
    """A private temporary directory for intermediate tables.

    The directory is removed on exit when used as a context manager, otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = TemporaryFolder(spark, get_shared_dir(spark))
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def path(self, name: str) -> str:
        """Return a path in the scratch directory for the caller to write to."""
        return f"{self._folder.path}/{name}"

    def save(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to Parquet and return a DataFrame that reads them back."""
        path = self.path(f"table-{next(self._numbers)}")
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def save_split(self, rows: DataFrame, partition_column: str) -> DataFrame:
        """Like `save`, but partition by a low-cardinality column so that filters on it use partition pruning."""
        path = self.path(f"table-{next(self._numbers)}")
        rows.write.partitionBy(partition_column).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def save_all(self, *dfs: DataFrame) -> list[DataFrame]:
        """Call `save` on several independent DataFrames concurrently."""
        return run_concurrently(self._spark, *(partial(self.save, df) for df in dfs))

    def save_and_measure(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `save`, but also return aggregate metrics observed during the write."""
        observation = Observation()
        saved_df = self.save(
            rows.observe(
                observation, *(expr.alias(name) for name, expr in aggregates.items())
            )
        )
        return saved_df, observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and keep the result in scratch storage until the application ends."""
    return Scratch(rows.sparkSession).save(rows)
