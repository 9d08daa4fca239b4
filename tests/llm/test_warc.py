"""Tests for WARC round trips and the merged capture index. All pages and URLs are synthetic."""

import gzip
from pathlib import Path
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from pulseloom.llm import queries, statements
from pulseloom.llm.capture_index import build_capture_index, merge_runs, url_key
from pulseloom.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.support import assert_matches_sql, random_text, with_clashing_columns
from tests.support import collect_sorted_rows, table

CAPTURES_SCHEMA = "url string, fetched_ms bigint, archive string, offset bigint"


def pages(spark, rows):
    return with_clashing_columns(
        table(spark, "page_id bigint, url string, html string", rows)
    )


def test_pages_round_trip_and_are_readable_by_offset(spark, tmp_path):
    texts = [
        "é😀\r\n\r\nWARC/1.1\r\n\r\n",
        random_text(1, 600_000),
        *[random_text(n, 200) for n in range(2, 30)],
    ]
    pages_df = pages(
        spark, [(n, f"http://a.example/{n}", html) for n, html in enumerate(texts)]
    )
    timestamped_df = pages_df.withColumn("at", F.col("page_id") * 1001)
    archives_df = write_archives(
        timestamped_df.coalesce(1), str(tmp_path), time_column="at", archive_bytes=5000
    )
    records = sorted(
        read_archives(archives_df).collect(), key=lambda record: record.page_id
    )
    assert archives_df.count() > 3
    assert [record.payload.decode() for record in records] == texts
    assert all(record.fetched_ms == record.page_id * 1001 for record in records)
    for record in records:
        gzip_member = Path(record.archive.removeprefix("file:")).read_bytes()[
            record.offset : record.offset + record.length
        ]
        assert gzip.decompress(gzip_member).endswith(record.payload + b"\r\n\r\n")


def test_handles_edge_case_rows(spark, tmp_path):
    large_html, small_html = "é" * 50, "x" * 99
    rows = [
        (5, "u\r\nWARC-Type: forged", large_html),
        (3, None, large_html),
        (3, None, large_html),
        (None, "u", large_html),
    ]
    rows += [(6, "u", small_html), (7, "u", small_html), (8, "u", None), (9, "u", "")]
    records_df = read_archives(
        write_archives(pages(spark, rows), str(tmp_path / "odd"))
    ).cache()
    assert collect_sorted_rows(
        resolve_revisits(records_df),
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
    ) == [
        *[
            (None, "response", None, 100),
            *[(3, "response", None, 100)] * 2,
            (5, "revisit", 3, 100),
        ],
        *[
            (6, "response", None, 99),
            (7, "response", None, 99),
            (8, "response", None, 0),
            (9, "response", None, 0),
        ],
    ]
    assert {url for (url,) in collect_sorted_rows(records_df, "url")} == {
        "u",
        "about:blank",
        "u%0D%0AWARC-Type:%20forged",
    }
    assert (
        build_capture_index(
            read_archives(write_archives(pages(spark, []), str(tmp_path / "none")))
        ).count()
        == 0
    )


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    archives_df = write_archives(
        pages(spark, [(1, "u", random_text(1, 500))]), str(tmp_path)
    )
    (archive_path,) = tmp_path.glob("*.warc.gz")
    # Truncate the archive to simulate corruption.
    archive_path.write_bytes(archive_path.read_bytes()[:-20])
    with pytest.raises(PythonException, match=f"{archive_path.name} is damaged"):
        read_archives(archives_df).collect()


def test_index_is_globally_sorted_and_hot_key_spans_shards(spark):
    rng = Random(1)
    hosts = ["hot.example"] * 5 + [
        "b.example",
        "a.example.org",
        "a.example",
        "é.example",
        None,
    ]
    rows = [
        (rng.choice(hosts), rng.choice([None, *range(-50, 50)]), "file", n)
        for n in range(2000)
    ]
    captures_df = with_clashing_columns(
        table(spark, CAPTURES_SCHEMA, rows + rows[:9])
    ).repartition(7)
    index_rows = collect_sorted_rows(
        build_capture_index(captures_df, 100),
        "shard",
        "position",
        "url_key",
        "fetched_ms",
        "offset",
    )
    sort_keys = [
        (key, -99 if fetched_ms is None else fetched_ms, offset)
        for _, _, key, fetched_ms, offset in index_rows
    ]
    assert sort_keys == sorted(sort_keys)
    assert sorted(offset for *_, offset in sort_keys) == sorted(
        [*range(2000), *range(9)]
    )
    assert max(position for _, position, *_ in index_rows) < 300


def test_equivalent_urls_normalize_to_same_key(spark):
    urls = [
        "HTTPS://user@www.Shop.example:443/A?z=1&b=2#top",
        "shop.example/a?b=2&z=1",
        "http://shop.example:8080",
    ]
    keys_df = table(spark, "n int, url string", enumerate([*urls, None])).select(
        "n", url_key(F.col("url"))
    )
    assert [key for _, key in collect_sorted_rows(keys_df)] == [
        *["example,shop)/a?b=2&z=1"] * 2,
        "example,shop:8080)/",
        "",
    ]


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_query_matches_reference_sql(spark, medium_fleet):
    assert_matches_sql(
        queries.archived_pages(spark, medium_fleet),
        medium_fleet,
        statements.ARCHIVED_PAYLOADS,
    )
