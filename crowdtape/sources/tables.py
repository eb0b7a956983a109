"""Table sources: a directory of Parquet files, or an existing SQL database read in parallel over JDBC."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crowdtape.schemas import Table
from crowdtape.session import run_concurrently


class TableSource(Protocol):
    """Interface for reading tables from a Parquet directory, a database or a store."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared columns."""

    def stored_schema(self, table: Table) -> StructType:
        """Return the table's actual schema in the source."""


@dataclass(frozen=True)
class TableFolder:
    """A directory with one `<name>.parquet` file or subdirectory per table."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def stored_schema(self, table: Table) -> StructType:
        return self.spark.read.parquet(self.path(table)).schema


def check_schemas(source: TableSource, tables: Sequence[Table]) -> None:
    """Raise `SchemaMismatchError` if any table's actual schema differs from its declared schema."""
    actual_schemas = run_concurrently(
        source.spark, *(partial(source.stored_schema, table) for table in tables)
    )
    for table, schema in zip(tables, actual_schemas):
        table.check(schema)


@dataclass(frozen=True)
class Database:
    """A database at a JDBC `url`. The JDBC driver jar must be on Spark's classpath.

    `properties` holds connection properties such as the user. `table_names` maps table names to their names in
    the database, where they differ. `connections` is the maximum number of parallel connections per table read.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16

    def read(self, table: Table) -> DataFrame:
        return self._scan(self._name(table), self._key_ranges(table)).select(
            *table.columns
        )

    def stored_schema(self, table: Table) -> StructType:
        return self._scan(self._name(table)).schema

    def _name(self, table: Table) -> str:
        return self.table_names.get(table.name, table.name)

    def _scan(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )

    def _key_ranges(self, table: Table) -> list[str] | None:
        """Build predicates that split the table evenly, since Spark can't partition a JDBC read on a string key."""
        key = table.key[0]
        ntile_query = (
            f"SELECT {key}, NTILE({self.connections}) OVER (ORDER BY {key}) AS tile "
            f"FROM {self._name(table)} WHERE {key} IS NOT NULL"
        )
        upper_bounds_df = self._scan(
            f"(SELECT tile, MAX({key}) AS last_key FROM ({ntile_query}) t GROUP BY tile) ends"
        )
        split_keys = dict.fromkeys(
            last_key for _, last_key in sorted(upper_bounds_df.collect())[:-1]
        )
        bounds = ["'" + split_key.replace("'", "''") + "'" for split_key in split_keys]
        if not bounds:
            return None
        return [
            f"{key} IS NULL OR {key} <= {bounds[0]}",
            *(f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(bounds)),
            f"{key} > {bounds[-1]}",
        ]
