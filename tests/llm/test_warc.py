"""Test reading and writing WARC archives. All pages and corrupt records are synthetic."""

import gzip
import io
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastegrid.llm.task_files import resolve_arrow_uri
from tastegrid.llm.warc_format import (
    frame_record,
    parse_http_payload,
    build_http_response,
    parse_records,
    split_bytes,
)
from tastegrid.llm.warc_reader import read_pages
from tastegrid.llm.warc_writer import WarcLayout, list_archives, write_pages
from tastegrid.session import create_local_dataframe
from tastegrid.sources.folders import Folder
from tests.llm.support import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import NO_BROADCAST, row_multiset, physical_plan, session_settings

TINY_LAYOUT = WarcLayout(chunk_bytes=37, segment_bytes=150, archive_bytes=2_000)
URL = "http://example.org/"


def write_test_archive(spark, tmp_path, rows, layout=TINY_LAYOUT):
    pages = create_local_dataframe(
        spark, rows, "page_id BIGINT, url STRING, html STRING"
    )
    return write_pages(
        with_conflicting_columns(pages), Folder(spark, f"{tmp_path}/my crawl"), layout
    )


def segments(page_id, block):
    origin_id, (first, *rest) = f"<urn:test:{page_id}>", split_bytes(block, 40)
    headers = {"WARC-Type": "response", "WARC-Record-ID": origin_id, "Page-ID": page_id}
    yield frame_record(headers | {"WARC-Segment-Number": 1}, first)
    for number, segment in enumerate(rest, start=2):
        total_length = len(block) if number > len(rest) else None
        segment_headers = {
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": total_length,
        }
        yield frame_record(
            {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": origin_id}
            | segment_headers,
            segment,
        )


@given(st.binary(), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert parse_http_payload(build_http_response(payload, chunk_bytes)) == payload


@pytest.mark.parametrize(
    "body, payload",
    [
        (
            b"4;name=value\r\nWiki\r\nA \r\n0123456789\r\n0\r\nExpires: never\r\n\r\n",
            b"Wiki0123456789",
        ),
        (b"4\r\nWiki\r\n", None),
        (b"9\r\nWiki\r\n0\r\n\r\n", None),
        (b"-1\r\n\r\n0\r\n\r\n", None),
    ],
)
def test_handles_chunk_extensions_trailers_and_malformed_chunks(body, payload):
    assert (
        parse_http_payload(
            b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n" + body
        )
        == payload
    )
    assert parse_http_payload(b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + body) == body


def test_parses_folded_headers_and_rejects_malformed_records():
    record = b"WARC/1.0\r\nNote: one\r\n two\r\ncontent-length: 2\r\n\r\nab\r\n\r\n"
    assert list(parse_records(io.BytesIO(record))) == [
        ({"note": "one two", "content-length": "2"}, b"ab")
    ]
    for malformed in (record[:-3], record[:20], b"junk\r\n" + record):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(malformed)))


def test_segmented_pages_round_trip_across_archives(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n0\r\n\r\n",
        *(random_text(seed, 30 * seed) for seed in range(12)),
    ]
    pages = read_pages(
        write_test_archive(
            spark,
            tmp_path,
            [(page_id, URL, html) for page_id, html in enumerate(htmls)],
        )
    )
    assert sorted(pages.collect()) == [
        (page_id, URL, "response", (html or "").encode(), None, None)
        for page_id, html in enumerate(htmls)
    ]
    first_record_headers = [
        next(parse_records(gzip.open(path)))[0] for path in tmp_path.rglob("*.warc.gz")
    ]
    assert "continuation" in {headers["warc-type"] for headers in first_record_headers}


def test_handles_large_page_and_edge_case_urls(spark, tmp_path):
    rows = [
        (1, None, "é" * 3_000_000),
        (None, "http://é.example/a b\r\nWARC-Type: x", ""),
        (3, "", ""),
    ]
    pages = read_pages(write_test_archive(spark, tmp_path, rows, WarcLayout()))
    assert row_multiset(
        pages.selectExpr("page_id", "url", "length(payload)")
    ).keys() == {
        (1, None, 6_000_000),
        (None, "http://é.example/a%20b%0D%0AWARC-Type:%20x", 0),
        (3, "", 0),
    }


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_large_duplicate_payloads_become_revisits_of_smallest_id(
    spark, tmp_path, settings
):
    large_html = "é" * 50
    small_html = "x" * 99
    same_id_html = random_text(0, 99)
    rows = [
        (9, large_html),
        (2, large_html),
        (None, large_html),
        (9, large_html),
        (3, small_html),
        (4, small_html),
        (5, same_id_html),
        (5, same_id_html),
    ]
    with session_settings(spark, settings):
        pages = read_pages(
            write_test_archive(
                spark, tmp_path, [(page_id, URL, html) for page_id, html in rows]
            )
        )
        actual = row_multiset(
            pages.selectExpr("page_id", "record_type", "refers_to", "string(payload)")
        )
    assert actual == {
        (2, "response", None, large_html): 1,
        (9, "revisit", 2, large_html): 2,
        (None, "revisit", 2, large_html): 1,
        (3, "response", None, small_html): 1,
        (4, "response", None, small_html): 1,
        (5, "response", None, same_id_html): 2,
    }


def test_many_revisits_respect_broadcast_threshold(spark, tmp_path, monkeypatch):
    html_expr = "repeat(CAST(if(id < 57500, id, (id - 57500) * 23) AS STRING) || ' ', 50) AS html"
    pages = spark.range(60_000).selectExpr(
        "id AS page_id", f"'{URL}' AS url", html_expr
    )
    archives = write_pages(pages, Folder(spark, str(tmp_path)))
    written_dfs = []
    original_write = Folder.write
    monkeypatch.setattr(
        Folder,
        "write",
        lambda *args, **kwargs: written_dfs.append(args[2])
        or original_write(*args, **kwargs),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        actual = read_pages(archives).selectExpr(
            "page_id", "string(payload) html", "refers_to"
        )
        plans = "".join(map(physical_plan, [*written_dfs, actual]))
        actual = actual.toPandas().sort_values("page_id")
    # Only the hot-key table is broadcast; its size is bounded by the partition count.
    assert set(re.findall(r"BroadcastExchange\nInput \[\d+\]: \[(\w{4})", plans)) == {
        "_key"
    }

    htmls = pages.toPandas().html.tolist()
    first_id_by_html = {}
    original_ids = [
        first_id_by_html.setdefault(html, page_id) for page_id, html in enumerate(htmls)
    ]
    assert actual.html.tolist() == htmls and actual.refers_to.count() == 2_500
    assert actual.refers_to.fillna(actual.page_id).tolist() == original_ids


def test_pages_round_trip_on_spark_only_filesystem(spark, mounted):
    htmls = [random_text(0, 99), random_text(0, 99), "\r\r\n\0", "x" * 17_000_000]
    rows = [(page_id, URL, html) for page_id, html in enumerate(htmls)]
    pages = create_local_dataframe(
        spark, rows, "page_id BIGINT, url STRING, html STRING"
    )
    archives = write_pages(pages, mounted, WarcLayout(segment_bytes=1 << 30))
    actual = read_pages(archives).toArrow().sort_by("page_id").to_pydict()
    assert resolve_arrow_uri(mounted) is None and actual["refers_to"] == [
        None,
        0,
        None,
        None,
    ]
    assert actual["payload"] == [html.encode() for html in htmls]


def test_ignores_partial_files_from_failed_attempts(spark, tmp_path):
    write_test_archive(spark, tmp_path, [(1, URL, "kept")])
    (tmp_path / "my crawl" / "archives" / "part-000000-failed.warc.gz").write_bytes(
        b"half a rec"
    )
    assert read_pages(list_archives(Folder(spark, f"{tmp_path}/my crawl"))).count() == 1


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives = write_test_archive(spark, tmp_path, [])
    assert archives.count() == read_pages(archives).count() == 0
