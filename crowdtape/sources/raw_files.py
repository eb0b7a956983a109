"""Readers and replay helpers for raw input files.

Forum archive dumps are JSON Lines files with one record per fetch of a post or comment. Daily prices
arrive as one `<symbol>_us_d.csv` per symbol, with a header line. Archived tables can be restored to these
formats to replay a load.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from crowdtape.files import FileSystem, bulk_file_listing
from crowdtape.schemas import PRICE_FIELDS, PRICES, STRING, Table
from crowdtape.scratch import Scratch
from crowdtape.session import get_shuffle_partitions

_JSON_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unreadable",
    "recursiveFileLookup": "true",
}

# The typical header. The first line of each file is skipped without validation.
PRICE_CSV_HEADER = "Date,Open,High,Low,Close,Volume"

_FILE_NAME_PATTERN = r"\A[a-z]+_us_d\.csv\z"
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2},"
_VALUES_PATTERN = r"\A[^,]*(,([0-9]+(\.[0-9]+)?)?){4},[0-9]{0,18}\z"


def read_dump(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Read the records from all plain or compressed files under `input_dir`.

    A line that doesn't match the schema or has no id produces a row of nulls, with the line in `unreadable`.
    """
    return _flag_corrupt_records(
        spark.read.schema(_build_read_schema(table))
        .options(**_JSON_READ_OPTIONS)
        .json(input_dir),
        table,
    )


def stream_dump(
    spark: SparkSession, input_dir: str, table: Table, max_bytes: int | None = None
) -> DataFrame:
    """Streaming version of `read_dump`. Reads new files oldest first, about `max_bytes` per micro-batch."""
    reader = spark.readStream.schema(_build_read_schema(table)).options(
        **_JSON_READ_OPTIONS
    )
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return _flag_corrupt_records(reader.json(input_dir), table)


def _build_read_schema(table: Table) -> StructType:
    return StructType([*table.schema, StructField("unreadable", STRING)])


def _flag_corrupt_records(lines: DataFrame, table: Table) -> DataFrame:
    missing_id_json = F.when(F.col("id").isNull(), F.to_json(F.struct(*table.columns)))
    flagged_df = lines.withColumn(
        "unreadable", F.coalesce("unreadable", missing_id_json)
    )
    masked_cols = [
        F.when(F.isnull("unreadable"), F.col(name)).alias(name)
        for name in table.columns
    ]
    return flagged_df.select(*masked_cols, "unreadable")


def read_price_lines(
    spark: SparkSession, input_dir: str, scratch: Scratch
) -> DataFrame:
    """Parse and materialize every data line of the price files under `input_dir`. Other files are ignored.

    Valid lines populate the price bar columns; invalid lines have the raw text in `line` and a `reason`. Files are
    read as text because Spark's CSV reader accepts input that the format forbids, such as signs and quotes.
    """
    with bulk_file_listing(spark):
        raw_df = spark.read.text(input_dir, recursiveFileLookup=True)
    # Spark writes a file as a `file_name=<name>` directory of part files, whose names sort in line order.
    path = F.col("_metadata.file_path")
    logical_path = F.regexp_replace(path, r"/file_name=([^/]*)/[^/]*$", "/$1")
    # Ids increase monotonically within each file split, so lines can be ordered without a shuffle.
    position = F.struct(
        path.alias("path"),
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("id"),
    )
    lines = (
        raw_df.select(
            logical_path.alias("file"),
            position.alias("position"),
            F.col("value").alias("line"),
        )
        .withColumn("file_name", F.substring_index("file", "/", -1))
        .filter(F.col("file_name").rlike(_FILE_NAME_PATTERN))
    )
    parsed_df = scratch.save(_parse_price_lines(lines))
    first_splits = parsed_df.filter(F.col("position.file_block_start") == 0).groupBy(
        "file", "position.path"
    )
    headers_df = (
        first_splits.agg(F.min("position.id").alias("id"))
        .groupBy("file")
        .agg(F.min_by("id", "path").alias("header"))
    )
    data_df = parsed_df.join(
        scratch.save(headers_df.select("header")),
        F.col("position.id") == F.col("header"),
        "left_anti",
    )
    return data_df.filter(~F.col("line").eqNullSafe(""))


def get_latest_bars(lines: DataFrame) -> DataFrame:
    """Deduplicate price bars by symbol and date, keeping the last valid line."""
    return (
        lines.filter(F.col("reason").isNull())
        .groupBy(*PRICES.key)
        .agg(F.max_by(F.struct(*PRICE_FIELDS), "position").alias("bar"))
        .select(*PRICES.key, "bar.*")
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct invalid lines of each file, with the rejection reason."""
    return (
        lines.filter(F.col("reason").isNotNull())
        .select("file_name", "line", "reason")
        .distinct()
    )


def read_price_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read price bars directly from a directory of price files, for studies that don't store them."""
    return get_latest_bars(read_price_lines(spark, input_dir, Scratch(spark)))


def _parse_price_lines(lines: DataFrame) -> DataFrame:
    line, fields = F.col("line"), F.col("fields")
    typed_cols = {
        name: F.get(fields, index).try_cast(PRICES.schema[name].dataType)
        for index, name in enumerate(("trade_date", *PRICE_FIELDS))
    }
    is_valid_date = line.rlike(_DATE_PATTERN) & F.coalesce(
        F.year("trade_date") > 0, F.lit(False)
    )
    reason = (
        F.when(F.size(fields) != len(typed_cols), "field_count")
        .when(~is_valid_date, "bad_date")
        .when(~line.rlike(_VALUES_PATTERN), "bad_number")
    )
    return (
        lines.withColumn("fields", F.split(line, ","))
        .withColumns(typed_cols)
        .withColumn("reason", reason)
        .select(
            F.upper(F.substring_index("file_name", "_", 1)).alias("symbol"),
            *typed_cols,
            "position",
            "file",
            "file_name",
            F.when(F.col("reason").isNotNull(), line).alias("line"),
            "reason",
        )
    )


@contextmanager
def restored_dump(records: DataFrame) -> Iterator[str]:
    """Write the records as JSON Lines files to a scratch directory and yield its path."""
    with Scratch(records.sparkSession) as scratch:
        records.write.json(scratch.path("dump"))
        yield scratch.path("dump")


@contextmanager
def restored_price_files(lines: DataFrame) -> Iterator[str]:
    """Write `file_name`, `line_no` and `line` rows as price files to a scratch directory and yield its path.

    Lines are written without validation, and large files are split into part files whose names sort in line order.
    If a file's first line is missing, an empty placeholder is added so that no data line is skipped as the header.
    """
    first_lines_df = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    placeholder_headers_df = first_lines_df.filter(F.col("line_no") > 1).withColumns(
        {"line_no": F.lit(1), "line": F.lit("")}
    )
    sorted_df = (
        lines.unionByName(placeholder_headers_df)
        .repartitionByRange(
            get_shuffle_partitions(lines.sparkSession), "file_name", "line_no"
        )
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", F.translate("line", "\r\n", "  ").alias("line"))
    )
    with Scratch(lines.sparkSession) as scratch:
        sorted_df.write.partitionBy("file_name").text(scratch.path("prices"))
        yield scratch.path("prices")


@contextmanager
def restored_class_file(lines: DataFrame) -> Iterator[str]:
    """Write a class list (only a few lines) as a single text file to a scratch directory and yield its path."""
    with Scratch(lines.sparkSession) as scratch:
        lines.coalesce(1).sortWithinPartitions("line_no").select("line").write.text(
            scratch.path("classes")
        )
        yield scratch.path("classes")


class StreamReplay:
    """Replays tables as file streams by moving one batch of files at a time into their input directories.

    Batches are roughly equal in size and ordered by `order`, a numeric column present in all the tables.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        order: Column,
        file_format: str,
        num_batches: int = 3,
    ):
        order_values_df = reduce(
            DataFrame.union, (df.select(order.alias("value")) for df in tables.values())
        )
        boundaries = order_values_df.agg(
            F.percentile_approx(
                "value", [k / num_batches for k in range(1, num_batches)], 100
            )
        ).first()[0]
        batch_id = sum(
            ((order > boundary).cast("int") for boundary in boundaries or ()), F.lit(0)
        )

        self._scratch = Scratch(order_values_df.sparkSession)
        self._files = FileSystem(
            order_values_df.sparkSession, self._scratch.path("inbox")
        )
        self._names = list(tables)
        self._waves = num_batches
        for name, df in tables.items():
            self._files.make_folder(self.inbox(name))
            writer = (
                df.withColumn("wave", batch_id)
                .write.partitionBy("wave")
                .format(file_format)
            )
            writer.save(self._scratch.path(f"waiting/{name}"))

    def inbox(self, name: str) -> str:
        """Return the streaming input directory for a table."""
        return self._scratch.path(f"inbox/{name}")

    def feed(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Deliver each batch and run a query that stops once caught up. The files are deleted at the end."""
        with self._scratch:
            for batch_id in range(self._waves):
                self._deliver(batch_id)
                start_query().awaitTermination()

    def _deliver(self, batch_id: int) -> None:
        for name in self._names:
            staging_dir = self._scratch.path(f"waiting/{name}/wave={batch_id}")
            if self._files.exists(staging_dir):
                self._files.rename(
                    staging_dir, f"{self.inbox(name)}/delivery-{batch_id}"
                )
