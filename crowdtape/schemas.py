"""Schemas, keys and partitioning for the tables that crowdtape reads and writes."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

MAX_ID_LENGTH = 7
MAX_SYMBOL_LENGTH = 5

# Forum ids are sequential base-36 numbers, so records that arrive together differ only in the last digits.
# Each range holds 36 ** 4 consecutive ids, and ranges are hashed into a fixed number of partitions.
ID_RANGE = "ID_RANGE"
ID_RANGE_DIGITS = 4
ID_RANGE_FOLDERS = 4096

POST_TEXT_COLUMNS = ("title", "post_text")
COMMENT_TEXT_COLUMNS = ("body",)
PRICE_FIELDS = ("open", "high", "low", "close", "volume")


def get_label_columns(*text_columns: str) -> tuple[str, ...]:
    """Return the lexicon and classifier label column names for each text column."""
    return tuple(
        f"{scorer}_score_{column}"
        for column in text_columns
        for scorer in ("vader", "roberta")
    )


POST_LABEL_COLUMNS = get_label_columns(*POST_TEXT_COLUMNS)
COMMENT_LABEL_COLUMNS = get_label_columns(*COMMENT_TEXT_COLUMNS)


class SchemaMismatchError(ValueError):
    """Raised when a table's columns or types do not match its declared schema."""


class PartitionSpec(NamedTuple):
    """Hive-style (`name=value`) partitioning, by `column` cast to `type` or by `ID_RANGE`."""

    name: str
    column: str
    type: str

    @property
    def value(self) -> Column:
        """The column expression that computes a row's partition value."""
        if self.type != ID_RANGE:
            return F.col(self.column).cast(self.type)
        leading_digits = F.left(self.column, F.length(self.column) - ID_RANGE_DIGITS)
        return F.crc32(leading_digits) % ID_RANGE_FOLDERS


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, primary key and partition spec."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition: PartitionSpec | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def check(self, actual_schema: StructType) -> None:
        """Raise `SchemaMismatchError` unless `actual_schema` has the declared columns and types, in any order."""
        expected = {field.simpleString() for field in self.schema}
        actual = {field.simpleString() for field in actual_schema}
        if expected != actual:
            raise SchemaMismatchError(
                f"{self.name}: missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
            )


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def partition_by_day(column: str) -> PartitionSpec:
    """Return a spec that partitions a date or timestamp column by day."""
    return PartitionSpec("day", column, "DATE")


def partition_by_id_range(column: str) -> PartitionSpec:
    """Return a spec that partitions by id range, for tables that serve lookups of a few recent ids."""
    return PartitionSpec("id_range", column, ID_RANGE)


# Raw input files

RAW_SUBMISSIONS = Table(
    "raw_submissions",
    columns(
        id=STRING,
        subreddit=STRING,
        author=STRING,
        title=STRING,
        selftext=STRING,
        num_comments=INT,
        created_utc=DOUBLE,
        retrieved_utc=BIGINT,
    ),
    key=("id",),
)
RAW_COMMENTS = Table(
    "raw_comments",
    columns(
        id=STRING,
        link_id=STRING,
        parent_id=STRING,
        author=STRING,
        body=STRING,
        created_utc=DOUBLE,
        retrieved_utc=BIGINT,
    ),
    key=("id",),
)
PRICE_FILES = Table("price_files", columns(file_name=STRING, line_no=INT, line=STRING))

# Stored tables

POSTS = Table(
    "posts",
    columns(
        id=STRING,
        title=STRING,
        post_text=STRING,
        author=STRING,
        num_comments=INT,
        created_at=TIMESTAMP,
        **dict.fromkeys(POST_LABEL_COLUMNS, STRING),
    ),
    key=("id",),
    partition=partition_by_day("created_at"),
)
# A comment's parent_id references the thread's post, not the comment it replies to.
COMMENTS = Table(
    "post_comments",
    columns(
        id=STRING,
        parent_id=STRING,
        author=STRING,
        body=STRING,
        created_at=TIMESTAMP,
        **dict.fromkeys(COMMENT_LABEL_COLUMNS, STRING),
    ),
    key=("id",),
    partition=partition_by_day("created_at"),
)
STOCKS = Table("stocks", columns(symbol=STRING, name=STRING), key=("symbol",))
POST_LINKS = Table(
    "posts_stocks_xref", columns(id=STRING, symbol=STRING), key=("id", "symbol")
)
COMMENT_LINKS = Table(
    "comments_stocks_xref", columns(id=STRING, symbol=STRING), key=("id", "symbol")
)
PRICES = Table(
    "prices",
    columns(
        symbol=STRING,
        trade_date=DATE,
        open=DOUBLE,
        high=DOUBLE,
        low=DOUBLE,
        close=DOUBLE,
        volume=BIGINT,
    ),
    key=("symbol", "trade_date"),
)

# Messages from the forum's live chat. This table is not part of the store.
CHAT_MESSAGES = Table("chat_messages", columns(id=BIGINT, message=STRING), key=("id",))

# Dead-letter tables: records the jobs could not process, with the reason

REJECTED_RECORDS = Table(
    "rejected_records",
    columns(source=STRING, id=STRING, reason=STRING, record=STRING),
    key=("source", "reason", "record"),
)
REJECTED_PRICE_LINES = Table(
    "rejected_price_lines",
    columns(file_name=STRING, line=STRING, reason=STRING),
    key=("file_name", "line"),
)
LABEL_FAILURES = Table(
    "label_failures",
    columns(table_name=STRING, id=STRING, text_column=STRING, reason=STRING),
    key=("table_name", "id", "text_column"),
)

# Configuration and scorer artifacts

COHORTS = Table(
    "cohorts",
    columns(symbol=STRING, cohort=STRING, basket_id=BIGINT, symbol_pos=INT),
    key=("symbol",),
)
LEXICON = Table(
    "lexicon", columns(token=STRING, kind=STRING, valence=DOUBLE), key=("token",)
)
LEXICON_PHRASES = Table(
    "lexicon_phrases",
    columns(phrase=STRING, kind=STRING, valence=DOUBLE),
    key=("phrase",),
)
TRANSFORMER_FILES = Table(
    "transformer_files",
    columns(file_name=STRING, content=BinaryType()),
    key=("file_name",),
)
MODEL_WEIGHTS = Table(
    "model_weights", columns(token=STRING, logits=ArrayType(DOUBLE)), key=("token",)
)
CLASS_NAMES = Table("class_names", columns(line_no=INT, line=STRING), key=("line_no",))
