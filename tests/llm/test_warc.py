"""Test that WARC archives round-trip and that corruption loses only the affected records.

The pages are synthetic, and the archives are deliberately corrupted.
"""

import base64
import gzip
import hashlib
import random
import time
import tracemalloc
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crowdtape.llm import byte_cursors, warc
from crowdtape.llm.byte_cursors import FileCursor
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, make_df, get_physical_plan

PAGES_SCHEMA = "page_id long, url string, html string"


def record(id, html=b"<p>text</p>"):
    return warc._format_record(
        id, f"http://example.org/{id}", html, None, "test", "2024-01-01T00:00:00Z"
    )


def recover_records(data):
    return list(warc.scan_records(FileCursor(pa.BufferReader(data))))


def summarise_records(data):
    id_by_url = {f"http://example.org/{id}": id for id in range(10)}
    return [
        row.get("problem") or id_by_url.get(row["url"]) for row in recover_records(data)
    ]


def test_edge_case_pages_round_trip(spark, tmp_path):
    payloads = [*EDGE_CASE_TEXTS, "word", "\r\n\r\n" + record(1).decode(), "x" * 2**24]
    urls = [
        None,
        "",
        "http://é.example/a b\r\nWARC-Type: fake",
        "http://example.org/WARC/1.0",
        "é" * 180_000,
    ]
    rows = [(5 - i, urls[i % len(urls)], html) for i, html in enumerate(payloads)]
    rows += [rows[3], (None, None, "word")]
    pages = make_df(spark, PAGES_SCHEMA, rows).withColumns(
        dict.fromkeys(["payload", "digest", "original_id"], F.lit("extra"))
    )
    pages.repartition(3).write.parquet(str(tmp_path / "pages.parquet"))

    expected = []
    for id, _, html in rows:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "") and other_id is not None
        )
        dedup_fields = (
            ("response", None)
            if id in (original_id, None)
            else ("revisit", original_id)
        )
        expected.append(
            (
                id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *dedup_fields,
            )
        )
    assert_rows_equal(warc.archived_pages(spark, str(tmp_path)).drop("url"), expected)


def test_writes_standard_gzip_and_does_not_deduplicate_small_payloads(spark, tmp_path):
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(id, None, html) for id, html in enumerate(["é", "é", "abc", "abc"])],
    )
    warc.write_archives(pages.coalesce(1), str(tmp_path / "out"), min_revisit_bytes=3)
    (file,) = (tmp_path / "out").glob("*.warc.gz")
    assert gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n") == 4
    actual = (
        warc.read_archives(spark, str(tmp_path / "out")).orderBy("offset").collect()
    )
    assert [row.payload for row in actual] == ["é".encode(), "é".encode(), b"abc", None]


@pytest.mark.parametrize("can_stream", [True, False])
def test_files_roll_over_and_are_readable_with_or_without_streaming(
    spark, tmp_path, monkeypatch, can_stream
):
    rng = random.Random(2)
    output_dir = tmp_path / "a crawl 100%"
    rows = [(id, None, rng.randbytes(500).hex()) for id in range(100)]
    warc.write_archives(
        make_df(spark, PAGES_SCHEMA, rows).coalesce(1),
        str(output_dir),
        file_bytes=10_000,
    )
    sizes = [file.stat().st_size for file in output_dir.glob("*.warc.gz")]
    assert len(sizes) > 5 and max(sizes) < 12_000
    if not can_stream:
        monkeypatch.setattr(warc, "_can_open", lambda uri: False)
    actual = warc.read_archives(spark, str(output_dir))
    assert ("content" in get_physical_plan(actual)) != can_stream
    assert_rows_equal(
        actual.select(F.col("payload").cast("string")), [(html,) for *_, html in rows]
    )


def test_empty_input_round_trips(spark, tmp_path):
    warc.write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "out"))
    assert warc.read_archives(spark, str(tmp_path / "out")).collect() == []


@pytest.mark.parametrize(
    "damaged, problem",
    [
        (b"noise", "no version line"),
        (record(2)[:40], "unfinished header"),
        (record(2).replace(b"WARC-Date", b"WARC-Dxte"), "missing header field"),
        (record(2)[:-9], "wrong content length"),
        (record(2).replace(b"text<", b"test<"), "wrong block digest"),
        (
            record(2).replace(b"text<", b"test<").replace(b"Block-", b"Other-"),
            "wrong payload digest",
        ),
        (gzip.compress(record(2))[:10] + b"\xff" * 30, "corrupt gzip member"),
    ],
)
def test_reader_recovers_from_each_corruption_type(damaged, problem):
    assert summarise_records(
        record(1) + damaged + record(3) + gzip.compress(record(4) + record(5))
    ) == [1, problem, 3, 4, 5]


def test_recovers_record_despite_corrupt_gzip_trailer():
    corrupt_member = gzip.compress(record(2))[:-6] + b"broken"
    assert summarise_records(record(1) + corrupt_member + record(3)) == [
        1,
        2,
        "corrupt gzip member",
        3,
    ]


@pytest.mark.parametrize("level", [0, 6])
def test_truncated_gzip_member_yields_each_intact_record_once(level):
    member = gzip.compress(
        b"".join(record(id, b"%d " % id * 400) for id in range(1000)), level
    )
    *records, gap = recover_records(member[:-30])
    assert [row["payload"] for row in records] == [
        b"%d " % id * 400 for id in range(999)
    ]
    assert all(row["salvaged"] for row in records)
    assert (gap["problem"], gap["offset"] + gap["length"]) == (
        "truncated gzip member",
        len(member) - 30,
    )
    assert summarise_records(member[:-30] + gzip.compress(record(7)))[-1] == 7


def test_record_embedded_in_payload_is_skipped_or_flagged_as_salvaged():
    outer_record = record(2, b"<pre>" + record(9) + b"</pre>")
    altered = record(1) + outer_record.replace(b"<pre>", b"<p?e>") + record(3)
    assert summarise_records(altered) == [1, "wrong block digest", 3]
    assert not any(row.get("salvaged") for row in recover_records(altered))

    shortened = record(1) + outer_record.replace(b"<pre>", b"") + record(3)
    assert summarise_records(shortened) == [
        1,
        "wrong content length",
        9,
        "no version line",
        3,
    ]
    assert [row.get("salvaged") for row in recover_records(shortened)] == [
        False,
        None,
        True,
        None,
        True,
    ]


@pytest.mark.parametrize("opener", [open, gzip.open])
def test_memory_is_bounded_for_large_files_records_and_gaps(
    tmp_path, monkeypatch, opener
):
    monkeypatch.setattr(warc, "PART_BYTES", 2**20)
    with opener(tmp_path / "large", "wb") as file:
        file.writelines(
            [
                record(1, b"x" * 40 * 2**20),
                b"WARC/1.1\r\n",
                bytes(2**25),
                record(2, b"y" * 2**16) * 600,
            ]
        )
    tracemalloc.start()
    with pa.OSFile(str(tmp_path / "large")) as file:
        actual = [
            (row.get("part"), len(row.get("payload", "")))
            for row in warc.scan_records(FileCursor(file))
        ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == [
        *((part, 2**20) for part in range(40)),
        (None, 0),
        *[(0, 2**16)] * 600,
    ]
    assert peak_bytes < 20 * 2**20


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize("chunk_bytes", [37, 2**20])
def test_recovers_all_intact_records_after_random_corruption(
    monkeypatch, pack, chunk_bytes
):
    monkeypatch.setattr(byte_cursors, "CHUNK_BYTES", chunk_bytes)
    rng = random.Random(1)
    members = [pack(record(id, rng.randbytes(200))) for id in range(8)]
    bounds = list(pairwise(accumulate(map(len, members), initial=0)))
    intact = b"".join(members)
    for _ in range(300):
        start = rng.randrange(len(intact))
        end = start + rng.randrange(900)
        data = intact[:start] + rng.randbytes(rng.randrange(30)) + intact[end:]
        assert {
            id
            for id, (lower, upper) in enumerate(bounds)
            if upper <= start or lower >= end
        } <= set(summarise_records(data))
        rows = recover_records(data)
        assert [row["offset"] for row in rows] + [len(data)] == [
            0,
            *accumulate(row["length"] for row in rows),
        ]


def test_consecutive_malformed_headers_are_not_rescanned():
    start_time = time.process_time()
    assert summarise_records(b"WARC/1.1\r\n" * 100_000 + record(1)) == [
        "unfinished header",
        1,
    ]
    assert time.process_time() - start_time < 5


def test_gap_rows_report_file_path_and_byte_range(spark, tmp_path):
    member = gzip.compress(record(1))
    (tmp_path / "cut.warc.gz").write_bytes(member + member[:50])
    gaps = warc.read_archives(spark, str(tmp_path)).filter(
        F.col("record_type") == warc.GAP_RECORD_TYPE
    )
    actual = gaps.select(
        F.substring_index("path", "/", -1), "offset", "length", "problem"
    )
    assert_rows_equal(
        actual, [("cut.warc.gz", len(member), 50, "truncated gzip member")]
    )


def recover_records_by_range(data, range_bytes):
    file = pa.BufferReader(data)
    candidates = [
        warc.guess_range_boundaries(file, *bounds)
        for bounds in pairwise(range(0, len(data), range_bytes))
    ]
    return [
        list(warc.scan_range(file, **byte_range))
        for byte_range in warc.resolve_ranges(file, candidates)
    ]


def make_corrupt_archive(rng, num_segments):
    """Build an archive that mixes plain, gzipped, nested and truncated records with random bytes."""
    builders = [
        lambda id: record(id, rng.randbytes(rng.randrange(300))),
        lambda id: gzip.compress(record(id) + record(id + 1)),
        lambda id: record(
            id, b"<pre>" + record(8) + gzip.compress(record(9)) + b"</pre>"
        ),
        lambda id: gzip.compress(record(id) * 3, compresslevel=0),
        lambda id: gzip.compress(b""),
        lambda id: rng.randbytes(rng.randrange(2000)),
    ]
    segments = (rng.choice(builders)(id) for id in range(num_segments))
    return b"".join(
        segment[: rng.randrange(2000)] if rng.random() < 0.2 else segment
        for segment in segments
    )


@pytest.mark.parametrize("range_bytes", [53, 700, 4000])
def test_range_scans_match_sequential_scan(monkeypatch, range_bytes):
    monkeypatch.setattr(byte_cursors, "CHUNK_BYTES", 256)
    rng = random.Random(range_bytes)
    for _ in range(60):
        data = make_corrupt_archive(rng, 15)
        assert sum(recover_records_by_range(data, range_bytes), []) == recover_records(
            data
        )


def test_valid_archive_splits_evenly_and_resolves_ranges_without_scanning(monkeypatch):
    data = b"".join(gzip.compress(record(id)) for id in range(1000))
    file = pa.BufferReader(data)
    offsets = [len(data) * i // 10 for i in range(10)]
    candidates = [
        warc.guess_range_boundaries(file, start, stop)
        for start, stop in pairwise(offsets)
    ]
    monkeypatch.delattr(warc, "_cross")
    record_counts = [
        len(list(warc.scan_range(file, **byte_range)))
        for byte_range in warc.resolve_ranges(file, candidates)
    ]
    assert sum(record_counts) == 1000 and max(record_counts) <= 102


def test_seek_stops_at_range_end_when_no_record_is_found():
    cursor = FileCursor(pa.BufferReader(bytes(2**24) + record(1)))
    assert (
        cursor.seek(warc._RECORD_START_CANDIDATE, stop=100) is None
        and cursor.position <= 2 * byte_cursors.CHUNK_BYTES
    )


def test_large_file_split_across_tasks_matches_unsplit_read(spark, tmp_path):
    rng = random.Random(5)
    (tmp_path / "a large one.warc").write_bytes(make_corrupt_archive(rng, 100))
    (tmp_path / "one member.warc.gz").write_bytes(
        gzip.compress(record(1, rng.randbytes(30_000)) + record(2))
    )
    (tmp_path / "small.warc").write_bytes(record(3))
    split_df = warc.read_archives(spark, str(tmp_path), range_bytes=10_000).withColumn(
        "task", F.spark_partition_id()
    )
    actual = split_df.collect()
    assert Counter(row[:-1] for row in actual) == Counter(
        map(tuple, warc.read_archives(spark, str(tmp_path)).collect())
    )
    assert len({row.task for row in actual if "large" in row.path}) > 3


def test_resolve_revisits_restores_all_pages_and_spreads_hot_key_across_partitions(
    spark, tmp_path
):
    payloads = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "alone", *["not found"] * 400]
    warc.write_archives(
        make_df(
            spark,
            PAGES_SCHEMA,
            [(id, f"{id}", html) for id, html in enumerate(payloads)],
        ),
        f"{tmp_path}/warc",
    )
    warc.read_archives(spark, f"{tmp_path}/warc").write.parquet(f"{tmp_path}/records")
    records = spark.read.parquet(f"{tmp_path}/records").withColumn(
        "share", F.lit("extra")
    )
    actual = (
        warc.resolve_revisits(records, share_bytes=10_000)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected = [(id, (html or "").encode()) for id, html in enumerate(payloads)]
    assert sorted((int(row.url), row.payload) for row in actual) == expected
    assert (
        max(Counter(row.task for row in actual if row.payload == b"not found").values())
        < 400 / 3
    )


def test_resolve_revisits_handles_multipart_payloads_missing_originals_and_empty_input(
    spark,
):
    parts = [("response", "long", 0, b"first"), ("response", "long", 1, b"second")]
    unchanged = [
        *parts,
        *parts,
        (warc.GAP_RECORD_TYPE, None, None, None),
        ("revisit", "lost", 0, None),
        ("revisit", None, 0, None),
    ]
    columns = "record_type", "payload_digest", "part", "payload"
    rows = [
        dict(zip(columns, row))
        for row in [*unchanged, *[("revisit", "long", 0, None)] * 2]
    ]
    records = spark.createDataFrame(pa.Table.from_pylist(rows, warc.RECORD_SCHEMA))
    restored = [("revisit", *row[1:]) for row in parts] * 2
    assert Counter(
        map(tuple, warc.resolve_revisits(records).select(*columns).collect())
    ) == Counter(unchanged + restored)
    assert warc.resolve_revisits(records.limit(0)).collect() == []
