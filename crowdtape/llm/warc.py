"""Write web pages as WARC archives (ISO 28500), and read archives with recovery from corruption.

The writer stores each record as a separate gzip member and deduplicates payloads: further pages with the same
payload become revisit records. The reader streams each file and validates every record. After a validation failure
it resumes at the record's declared end, or else searches for the next valid gzip member or version line, and reports
the skipped bytes as a gap. Intact records that can be decompressed from a corrupt member are still recovered.

A very large file is split across tasks. Record boundaries can't be identified from the bytes alone, since one record
may embed another. So each task first guesses the entry offset of its byte range and computes the resulting exit offset.
A guess is accepted if it equals the previous range's exit offset; otherwise the range is rescanned from that offset.
"""

import base64
import gzip
import hashlib
import re
import sys
from collections.abc import Generator, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import UTC, datetime
from itertools import takewhile
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from crowdtape.files import FileSystem
from crowdtape.llm.batches import BATCH_BYTES, map_batches
from crowdtape.llm.byte_cursors import (
    CHUNK_BYTES,
    ByteCursor,
    FileCursor,
    GzipMemberCursor,
)
from crowdtape.scratch import Scratch
from crowdtape.session import get_shuffle_partitions

GAP_RECORD_TYPE = "gap"
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "part": pa.int32(),
        "salvaged": pa.bool_(),
        "problem": pa.string(),
    }
)
# Broadcast up to this many revisits (two ids or one digest each) to avoid shuffling the pages.
MAX_BROADCAST_REVISITS = 1_000_000
# Payloads larger than this are split across multiple rows.
PART_BYTES = 2**25

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_CANDIDATE = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_HEADER_END = re.compile(_BLANK_LINE + b"|\0|" + _VERSION_LINE.pattern)
_HTTP_HEAD_END = re.compile(_BLANK_LINE)
_RECORD_PREFIX_BYTES = len(b"WARC/1.1\r\n")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PACK_BYTES = 2**20
# Approximate size of a row, excluding its url and payload.
_ROW_OVERHEAD_BYTES = 1000
_RENAME_THREADS = 32
_RANGE_BOUNDARIES_TYPE = pa.struct(
    {
        "stop": pa.int64(),
        "entry": pa.int64(),
        "exit": pa.int64(),
        "searches": pa.bool_(),
    }
)
_RANGE_TYPE = pa.struct(
    {"start": pa.int64(), "stop": pa.int64(), "has_searched": pa.bool_()}
)


class CorruptRecordError(Exception):
    """Raised when a record fails validation. `end` is the end of the record, if its declared length can be trusted."""

    def __init__(self, problem: str, end: ByteCursor | None = None):
        super().__init__(problem)
        self.end = end


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    crawl: str = "pages",
    date: datetime | None = None,
    file_bytes: int = 2**30,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to `.warc.gz` files in a new directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is written as
    the response and the others as revisits. Record ids are `<urn:crowdtape:CRAWL:PAGE_ID>`. Null html becomes an empty
    payload, and a null url `about:blank`. A page with a null id is always a response. Duplicate rows produce
    duplicate records, an empty table produces no records, and other columns are ignored.

    Each task rolls over to a new file after about `file_bytes`, counting a record larger than 1 MiB as 1 MiB.
    """
    spark = pages.sparkSession
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    pack_bytes = min(file_bytes, _PACK_BYTES)

    def pack_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, list[bytes]]]:
        buffer = bytearray()
        for row in (row for batch in batches for row in batch.to_pylist()):
            buffer += gzip.compress(
                _format_record(**row, crawl=crawl, date=timestamp),
                compresslevel=3,
                mtime=0,
            )
            if len(buffer) >= pack_bytes:
                yield {"members": [_strip_final_zero_byte(buffer)]}
                buffer.clear()
        if buffer:
            yield {"members": [_strip_final_zero_byte(buffer)]}

    with Scratch(spark) as scratch:
        digests = scratch.save(
            payloads.where(F.length("payload") >= min_revisit_bytes).select(
                "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
            )
        )
        originals = digests.groupBy("digest").agg(F.min("page_id").alias("original_id"))
        revisits, metrics = scratch.save_and_measure(
            digests.join(originals.hint("rebalance"), "digest")
            .where(F.col("page_id") != F.col("original_id"))
            .select("page_id", "original_id")
            .distinct(),
            ids=F.count("*"),
        )
        if metrics["ids"] <= MAX_BROADCAST_REVISITS:
            revisits = F.broadcast(revisits)

        # The text writer copies bytes verbatim, commits each task's file atomically on any file system,
        # and appends a separator to each value, which restores the zero byte stripped from the last member.
        packed_members = map_batches(
            payloads.join(revisits, "page_id", "left"), pack_members, "members binary"
        )
        writer = packed_members.select(F.col("members").cast("string")).write
        writer.option("maxRecordsPerFile", file_bytes // pack_bytes).text(
            output_dir, lineSep="\0"
        )
    fs = FileSystem(spark, output_dir)
    part_files = fs.glob(f"{output_dir}/part-*.txt")
    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        list(
            pool.map(
                fs.rename,
                part_files,
                (f"{path.removesuffix('.txt')}.warc.gz" for path in part_files),
            )
        )


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = 2**30
) -> DataFrame:
    """Read the plain or gzipped archives under `path` into a DataFrame with the columns of `RECORD_SCHEMA`.

    `offset` and `length` locate a record, or its gzip member, in the file. Bytes outside any valid record produce
    a row of type `gap`, with the first error in `problem`. A record is `salvaged` if it is in a corrupt member or
    follows a resync search: it passed validation, but may just be embedded in a corrupt record.

    `payload` is the body of an HTTP message, or else the whole block. A payload larger than `PART_BYTES` is split
    across rows, with `part` numbered from 0. A revisit has no payload, but reports the size and base32 SHA-1 of the
    payload it references.

    Files of any size are streamed from file systems that PyArrow can open, such as local mounts, HDFS and S3.
    A file of at least twice `range_bytes` is split across tasks, which requires a second pass and returns the same
    rows. A single gzip member is not splittable. On other file systems Spark loads each file whole, up to 2 GB.
    """
    if range_bytes < 1:
        raise ValueError("a range needs at least one byte")
    archives = spark.read.format("binaryFile").load(path)
    can_stream = all(map(_can_open, archives.inputFiles()[:1]))

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
        rows, buffered_bytes = [], 0
        for file_path, source, byte_range in (
            file for batch in batches for file in zip(*batch.columns, strict=True)
        ):
            with (
                _open_input_file(source.as_py())
                if can_stream
                else pa.BufferReader(source.as_buffer())
            ) as file:
                for row in scan_range(file, **byte_range.as_py()):
                    rows.append(row | {"path": file_path.as_py()})
                    buffered_bytes += (
                        _ROW_OVERHEAD_BYTES
                        + len(row.get("url") or "")
                        + len(row.get("payload") or b"")
                    )
                    if buffered_bytes >= BATCH_BYTES:
                        yield _rows_to_columns(rows)
                        rows, buffered_bytes = [], 0
        yield _rows_to_columns(rows)

    files = archives.select(
        "path",
        F.col("_metadata.file_path" if can_stream else "content").alias("source"),
        "length",
    )
    should_split = F.lit(can_stream) & (F.col("length") >= 2 * range_bytes)
    full_range = F.struct(F.lit(0), "length", F.lit(False)).cast(
        from_arrow_type(_RANGE_TYPE)
    )
    ranges = files.where(~should_split).select(
        "path", "source", full_range.alias("range")
    )
    if bytes_to_split := files.where(should_split).agg(F.sum("length")).first()[0]:
        ranges = ranges.union(
            _split_files(
                files.where(should_split), range_bytes, bytes_to_split // range_bytes
            )
        )
    return map_batches(ranges, scan_files, from_arrow_schema(RECORD_SCHEMA))


def resolve_revisits(records: DataFrame, share_bytes: int = 2**26) -> DataFrame:
    """Fill in each revisit in the output of `read_archives` with the payload it references, one row per part.

    Payloads are matched by digest across all archives. A revisit with a missing response or no declared digest
    keeps its null payload. All other rows, including duplicates, pass through unchanged, and extra columns are dropped.
    `records` is scanned several times, so it should be materialized.

    Only revisited payloads are shuffled. Revisits of a hot key, such as an error page, are salted into buckets of
    about `share_bytes` of output each. Spark would not split them itself, as they are small before the join.
    """
    records = records.select(*RECORD_SCHEMA.names)
    is_revisit = F.col("record_type") == "revisit"
    revisits = records.where(is_revisit).withColumn(
        "digest", F.coalesce("payload_digest", F.lit(""))
    )
    revisit_counts = revisits.groupBy("digest").agg(F.count("*").alias("revisits"))
    scratch = Scratch(records.sparkSession)
    num_partitions = get_shuffle_partitions(records.sparkSession)
    revisit_counts, metrics = scratch.save_and_measure(
        revisit_counts, digests=F.count("*")
    )
    non_revisits = records.where(~is_revisit).withColumnRenamed(
        "payload_digest", "digest"
    )
    digests = (
        F.broadcast(revisit_counts)
        if metrics["digests"] <= MAX_BROADCAST_REVISITS
        else revisit_counts
    )
    originals = scratch.save(
        non_revisits.join(digests, "digest", "left_semi")
        .select("digest", "payload_bytes", "part", "payload")
        .dropDuplicates(["digest", "part"])
    )

    output_bytes = F.col("revisits").cast("double") * (
        F.zeroifnull("payload_bytes") + _ROW_OVERHEAD_BYTES
    )
    salt_counts = revisit_counts.join(
        originals.where(F.col("part") == 0), "digest", "left"
    ).select(
        "digest",
        F.least("revisits", F.ceil(output_bytes / share_bytes)).alias("shares"),
    )
    salt = F.pmod(F.xxhash64("path", "offset", "record_id"), F.col("shares"))
    salted = (
        revisits.join(salt_counts.hint("rebalance"), "digest")
        .withColumn("share", salt)
        .drop("part", "payload")
    )
    salts = salt_counts.select(
        "digest", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")
    )
    replicas = originals.drop("payload_bytes").join(salts, "digest")
    resolved = salted.repartition(num_partitions, "digest", "share").join(
        replicas.hint("merge"), ["digest", "share"], "left"
    )
    return records.where(~is_revisit).union(
        resolved.fillna(0, "part").select(*records.columns)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to scratch space, read them back and return the record metadata. Any gap fails the query."""
    archive_dir = Scratch(spark).path("archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), archive_dir)

    def extract_page_id(record_id_col: str) -> Column:
        return F.regexp_extract(record_id_col, r":(-?\d+)>$", 1).try_cast("long")

    gap_error = F.raise_error(
        F.concat_ws(" ", F.lit("damaged archive:"), "path", "offset", "problem")
    )
    first_parts = read_archives(spark, archive_dir).where(F.zeroifnull("part") == 0)
    return first_parts.select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.when(F.col("record_type") == GAP_RECORD_TYPE, gap_error)
        .otherwise(F.col("record_type"))
        .alias("record_type"),
        extract_page_id("refers_to").alias("refers_to"),
        "url",
    )


def scan_records(
    cursor: ByteCursor,
    may_be_gzipped: bool = True,
    stop: int = sys.maxsize,
    has_searched: bool = False,
) -> Generator[dict, None, tuple[int, bool]]:
    """Yield the records and gaps of one archive in order. Together they cover every byte.

    Stops before the first readable record or member at or after `stop`, and returns the state needed to resume:
    the position, and whether any corruption so far has triggered a resync search.
    """
    gap = None
    while prefix := cursor.peek(len(_GZIP_MAGIC)):
        read_fn = (
            _read_member if may_be_gzipped and prefix == _GZIP_MAGIC else _read_record
        )
        try:
            rows, end, corruption = read_fn(cursor.fork())
        except CorruptRecordError as error:
            corruption = error
        else:
            if cursor.position >= stop:
                break
            if gap:
                yield gap | {"length": cursor.position - gap["offset"]}
            location = {
                "offset": cursor.position,
                "length": end.position - cursor.position,
            }
            for row in rows:
                yield row | location | (
                    {"salvaged": True} if has_searched or corruption else {}
                )
            cursor, gap = end, None
        if corruption:
            gap = gap or {
                "record_type": GAP_RECORD_TYPE,
                "offset": cursor.position,
                "problem": str(corruption),
            }
            if corruption.end:
                cursor = corruption.end
            else:
                cursor.skip(1).seek(_RECORD_START_CANDIDATE)
                has_searched = True
    if gap:
        yield gap | {"length": cursor.position - gap["offset"]}
    return cursor.position, has_searched


def scan_range(
    file: pa.NativeFile, start: int, stop: int, has_searched: bool = False
) -> Generator[dict, None, tuple[int, bool]]:
    """Run `scan_records` on a file from byte offset `start`."""
    return scan_records(
        FileCursor(file).skip(start), stop=stop, has_searched=has_searched
    )


def guess_range_boundaries(file: pa.NativeFile, start: int, stop: int) -> dict:
    """Guess the entry and exit offsets of a byte range, assuming the scan enters at its first valid record or member."""
    if not start:
        return _cross(file, 0, stop)
    cursor = FileCursor(file).skip(start)
    while (
        marker := cursor.seek(_RECORD_START_CANDIDATE, stop)
    ) and cursor.position < stop:
        with suppress(CorruptRecordError):
            (_read_member if marker == _GZIP_MAGIC else _read_record)(cursor.fork())
            return _cross(file, cursor.position, stop)
        cursor.skip(1)
    return {"stop": stop, "entry": None}


def resolve_ranges(file: pa.NativeFile, guesses: list[dict]) -> Iterator[dict]:
    """Yield `scan_range` arguments that cover a file, given the guessed boundaries of all but its last range."""
    position, has_searched = 0, False
    for guess in guesses:
        if position < guess["stop"]:
            yield {
                "start": position,
                "stop": guess["stop"],
                "has_searched": has_searched,
            }
            boundaries = (
                guess
                if guess["entry"] == position
                else _cross(file, position, guess["stop"])
            )
            position = boundaries["exit"]
            has_searched = has_searched or boundaries["searches"]
    yield {"start": position, "stop": file.size(), "has_searched": has_searched}


def _cross(file: pa.NativeFile, entry: int, stop: int) -> dict:
    rows = scan_range(file, entry, stop)
    try:
        while True:
            next(rows)
    except StopIteration as exc:
        position, has_searched = exc.value
    return {"stop": stop, "entry": entry, "exit": position, "searches": has_searched}


def _split_files(files: DataFrame, range_bytes: int, num_partitions: int) -> DataFrame:
    """Split files into one row per byte `range`. Only four values per range of a file are collected into one task."""

    @F.arrow_udf(from_arrow_type(_RANGE_BOUNDARIES_TYPE))
    def guess_boundaries_udf(sources: pa.Array, starts: pa.Array) -> pa.Array:
        boundaries = []
        for source, start in zip(sources.to_pylist(), starts.to_pylist(), strict=True):
            with _open_input_file(source) as file:
                boundaries.append(
                    guess_range_boundaries(file, start, start + range_bytes)
                )
        return pa.array(boundaries, _RANGE_BOUNDARIES_TYPE)

    @F.arrow_udf(from_arrow_type(pa.list_(_RANGE_TYPE)))
    def resolve_ranges_udf(sources: pa.Array, guesses: pa.Array) -> pa.Array:
        ranges = []
        for source, boundaries in zip(
            sources.to_pylist(), guesses.to_pylist(), strict=True
        ):
            with _open_input_file(source) as file:
                ranges.append(list(resolve_ranges(file, boundaries)))
        return pa.array(ranges, pa.list_(_RANGE_TYPE))

    starts = F.sequence(F.lit(0), F.col("length") - 2 * range_bytes, F.lit(range_bytes))
    return (
        files.select("path", "source", F.explode(starts).alias("start"))
        .repartition(num_partitions)
        .withColumn("guess", guess_boundaries_udf("source", "start"))
        .repartition(num_partitions, "path")
        .groupBy("path", "source")
        .agg(F.sort_array(F.collect_list("guess")).alias("guesses"))
        .select(
            "path",
            "source",
            F.explode(resolve_ranges_udf("source", "guesses")).alias("range"),
        )
        .repartition(num_partitions)
    )


def _read_member(
    cursor: ByteCursor,
) -> tuple[Iterator[dict], ByteCursor, CorruptRecordError | None]:
    """Return the rows, end cursor and error (if any) of a gzip member. A corrupt one ends at its last intact record."""
    content = GzipMemberCursor(cursor)
    # Prefill the buffer so that a typical member is decompressed only once.
    content.peek(CHUNK_BYTES)
    member_end = content.fork().skip(sys.maxsize)
    rows = scan_records(content.fork(), may_be_gzipped=False)
    if not member_end.problem:
        return rows, member_end.compressed.fork(), None

    records = (
        row
        for row in scan_records(content, may_be_gzipped=False)
        if row["record_type"] != GAP_RECORD_TYPE
    )
    valid_end = max((row["offset"] + row["length"] for row in records), default=0)
    if not valid_end:
        raise CorruptRecordError(member_end.problem)
    # zlib reads slightly ahead, possibly into a member that follows the corruption.
    consumed = (
        GzipMemberCursor(cursor).skip(valid_end).compressed.position
        - cursor.position
        - _RECORD_PREFIX_BYTES
    )
    return (
        takewhile(lambda row: row["offset"] < valid_end, rows),
        cursor.skip(consumed),
        CorruptRecordError(member_end.problem),
    )


def _read_record(cursor: ByteCursor) -> tuple[Iterator[dict], ByteCursor, None]:
    """Return the rows and end cursor of an uncompressed record. The payload is loaded only after validation."""
    if not _VERSION_LINE.match(cursor.peek(_RECORD_PREFIX_BYTES)):
        raise CorruptRecordError("no version line")
    # Stop at the next version line so that a run of malformed headers isn't rescanned once per header.
    block = cursor.fork().skip(1)
    if block.seek(_HEADER_END) != _BLANK_LINE:
        raise CorruptRecordError("unfinished header")
    header = _parse_header_fields(
        cursor.read(block.skip(len(_BLANK_LINE)).position - cursor.position)
    )
    block_bytes = _parse_content_length(header)
    if block_bytes is None:
        raise CorruptRecordError("missing header field")
    if cursor.skip(block_bytes).read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("wrong content length")

    next_prefix = cursor.peek(_RECORD_PREFIX_BYTES)
    trusted_end = (
        cursor
        if not next_prefix or _RECORD_START_CANDIDATE.match(next_prefix)
        else None
    )
    if not {"warc-type", "warc-record-id", "warc-date"} <= header.keys():
        raise CorruptRecordError("missing header field", trusted_end)
    http_header = b""
    if header.get("content-type", "").startswith("application/http"):
        body = block.fork()
        body.seek(_HTTP_HEAD_END)
        http_header = block.read(
            min(body.position + len(_BLANK_LINE) - block.position, block_bytes)
        )
    payload_bytes = block_bytes - len(http_header)
    block_hash = hashlib.sha1(http_header)
    payload_hash = hashlib.sha1()
    for chunk in block.fork().chunks(payload_bytes):
        block_hash.update(chunk)
        payload_hash.update(chunk)
    if _get_declared_digest(header, "warc-block-digest") not in (
        None,
        _encode_base32(block_hash.digest()),
    ):
        raise CorruptRecordError("wrong block digest", trusted_end)

    declared_digest = _get_declared_digest(header, "warc-payload-digest")
    digest = _encode_base32(payload_hash.digest())
    parts = (
        block.read(min(PART_BYTES, payload_bytes - offset))
        for offset in range(0, payload_bytes or 1, PART_BYTES)
    )
    record = {
        "record_type": header["warc-type"],
        "record_id": header["warc-record-id"],
        "refers_to": header.get("warc-refers-to"),
        "url": header.get("warc-target-uri"),
        "date": header["warc-date"],
        "payload_digest": digest,
        "payload_bytes": payload_bytes,
        "salvaged": False,
    }
    if header["warc-type"] == "revisit":
        record |= {
            "payload_digest": declared_digest,
            "payload_bytes": _parse_content_length(_parse_header_fields(http_header)),
        }
        parts = [None]
    # WARC writers disagree on whether the digest of a chunked body includes the chunk framing.
    elif declared_digest not in (
        None,
        digest,
    ) and "transfer-encoding" not in _parse_header_fields(http_header):
        raise CorruptRecordError("wrong payload digest", trusted_end)
    return (
        (record | {"part": index, "payload": part} for index, part in enumerate(parts)),
        cursor,
        None,
    )


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return fs.open_input_file(path)


def _can_open(uri: str) -> bool:
    try:
        _open_input_file(uri).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _rows_to_columns(rows: list[dict]) -> dict[str, list]:
    return {name: [row.get(name) for row in rows] for name in RECORD_SCHEMA.names}


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the `Name: value` lines of a WARC or HTTP header into a dict keyed by lowercase name."""
    lines = re.split(r"\r\n(?![ \t])", header.decode(errors="replace"))
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_content_length(fields: dict[str, str]) -> int | None:
    value = fields.get("content-length", "")
    return int(value) if re.fullmatch(r"[0-9]{1,18}", value) else None


def _get_declared_digest(fields: dict[str, str], name: str) -> str | None:
    """Return a digest field's value if it is a base32 SHA-1. Other algorithms are not verified."""
    match = re.fullmatch(r"SHA1:(\w{32})", fields.get(name, "").upper())
    return match and match[1]


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    crawl: str,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit record that keeps the HTTP header and omits the body."""
    is_revisit = original_id is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    # Escape the url so that it can't add line breaks to the header or have its end mistaken for a version line.
    target_uri = quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=").replace(
        "WARC/1.", "WARC/1%2E"
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:crowdtape:{quote(crawl)}:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{_encode_base32(hashlib.sha1(payload).digest())}",
        "WARC-Block-Digest": f"sha1:{_encode_base32(hashlib.sha1(block).digest())}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:crowdtape:{quote(crawl)}:{original_id}>",
        }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _strip_final_zero_byte(members: bytearray) -> bytes:
    """Return concatenated gzip members without their final zero byte.

    A member ends with the most significant byte of its uncompressed size. For a record of 16 MiB or more that byte
    is nonzero, so an empty member is appended first.
    """
    return bytes(
        (members + gzip.compress(b"", mtime=0) if members[-1] else members)[:-1]
    )
