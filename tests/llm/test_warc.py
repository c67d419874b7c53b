import base64
import gzip
import hashlib
import io
import random
import re
from collections import Counter
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fitwright.llm import run_merge
from fitwright.llm.capture_index import index_archives, read_payloads, url_key
from fitwright.llm.jobs import archive_pages, archived_pages, capture_histories
from fitwright.llm.run_merge import (
    BLOCK_SCHEMA,
    split_into_blocks,
    loser_tree_merge,
    merge_runs,
)
from fitwright.llm.warc import NO_URL, CorruptArchiveError, read_records, write_archives
from fitwright.workspace import local_table
from tests.llm.corpus import sort_rows, table

PAGES_SCHEMA = "page_id bigint, url string, html string, fetched_at timestamp"
START = datetime(2025, 1, 1, tzinfo=UTC)
# Synthetic edge cases, including page bodies and URLs that mimic WARC syntax.
EDGE_CASE_PAGES = [
    (-5, None, None, None),
    (901, "", "", START),
    (
        902,
        "http://a.example/x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        START,
    ),
    (
        903,
        "http://é.example/a b",
        "é😀\x00" * 400_000,
        START + timedelta(microseconds=5),
    ),
    (904, "http://b.example/", "a repeated row", START),
    (904, "http://b.example/", "a repeated row", START),
    (905, "http://b.example/", "a repeated row", START),
    (None, "http://b.example/", "a repeated row", START),
    (None, "http://c.example/", "no id", None),
]


@pytest.fixture
def many_passes(monkeypatch):
    monkeypatch.setattr(run_merge, "FAN_IN", 3)
    monkeypatch.setattr(run_merge, "LINES_PER_PART", (1, 25))
    monkeypatch.setattr("fitwright.llm.capture_index.MAX_SORTED_LINES", 20)


def sha1(html) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def reference_records(pages, min_revisit_bytes=0) -> list[tuple]:
    first_id_by_html = {}
    for page_id, _, html, *_ in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        first_id_by_html.setdefault(html or "", page_id)
    records = []
    for page_id, _, html, *_ in pages:
        size = len((html or "").encode())
        original_id = first_id_by_html[html or ""]
        type_and_ref = (
            ("revisit", original_id)
            if size >= min_revisit_bytes and page_id != original_id
            else ("response", None)
        )
        records.append((page_id, size, sha1(html), *type_and_ref))
    return sort_rows(records)


def collect_records(index_df) -> list[tuple]:
    return sort_rows(
        index_df.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ).collect()
    )


def make_gzip_member(record_type: str, block: bytes, extra_headers: str = "") -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n{extra_headers}content-length: {len(block)}"
    return gzip.compress(header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


@given(
    st.lists(st.lists(st.text("abc", max_size=3), max_size=8), min_size=1, max_size=13)
)
def test_loser_tree_merges_runs_in_sorted_order(runs):
    assert list(loser_tree_merge([iter(sorted(run)) for run in runs])) == sorted(
        sum(runs, [])
    )


def test_multi_pass_merge_respects_fan_in_limit(spark, many_passes, monkeypatch):
    def merge_with_fan_in_check(runs):
        assert len(runs) <= 3
        return loser_tree_merge(runs)

    monkeypatch.setattr(run_merge, "BLOCK_CHARS", 9)
    monkeypatch.setattr(run_merge, "loser_tree_merge", merge_with_fan_in_check)
    rng = random.Random(0)
    runs = [
        sorted(
            "".join(rng.choices("abé", k=rng.randint(0, 4))) for _ in range(9 * run_id)
        )
        for run_id in range(14)
    ]
    blocks = [
        block
        for run_id, lines in enumerate(runs)
        for block in split_into_blocks(run_id, lines)
    ]
    blocks_df = local_table(spark, rng.sample(blocks, len(blocks)), BLOCK_SCHEMA)
    parts = sorted(
        merge_runs(
            blocks_df,
            lambda part, lines: [(part, [*lines])],
            "part int, all array<string>",
        ).collect()
    )
    assert len(parts) > 9 and [line for _, lines in parts for line in lines] == sorted(
        sum(runs, [])
    )


@pytest.mark.parametrize(
    "url, key",
    [
        (
            "https://user@WWW.Example.org:443/A/b/?z=1&a=2#top",
            "org,example)/a/b?a=2&z=1",
        ),
        ("http://blog.example.org", "org,example,blog)/"),
        ("http://example.org:8080?", "org,example:8080)/"),
        ("http://[::1/a b", "[::1)/a%20b"),
        ("Not a URL", "not%20a%20url"),
    ],
)
def test_url_key_canonicalizes_to_surt(url, key):
    assert url_key(url) == key


@pytest.mark.parametrize("min_revisit_bytes", [0, 7])
def test_pages_round_trip_and_index_is_sorted_by_url_and_time(
    spark, tmp_path, many_passes, min_revisit_bytes
):
    rng = random.Random(1)
    urls = ["http://hot.example/", "https://www.hot.example"] * 10 + [
        f"http://s{i}.example/p" for i in range(30)
    ]
    pages = EDGE_CASE_PAGES + [
        (
            page_id,
            rng.choice(urls),
            f"page {rng.choice([0, page_id % 90])}",
            START + timedelta(rng.randrange(40)),
        )
        for page_id in range(240)
    ]
    files_df = write_archives(
        table(spark, pages, PAGES_SCHEMA),
        str(tmp_path),
        min_revisit_bytes,
        archive_bytes=14_000,
    )
    assert files_df.count() > 3 and sum(
        row.n_records for row in files_df.collect()
    ) == len(pages)
    index_df = index_archives(files_df.union(files_df), str(tmp_path))
    assert collect_records(index_df) == reference_records(pages, min_revisit_bytes)

    captures = [
        (url_key(url or NO_URL), (timestamp or START.replace(1970)), page_id)
        for page_id, url, _, timestamp in pages
    ]
    visits, expected = Counter(), []
    for position, (key, timestamp, page_id) in enumerate(
        sorted(captures, key=lambda row: (*row[:2], row[2] is None, row[2]))
    ):
        visits[key] += 1
        expected.append((position, key, timestamp, page_id, visits[key]))
    actual = (
        index_df.select("position", "url_key", "captured_at", "page_id", "visit")
        .toArrow()
        .to_pylist()
    )
    assert sorted(tuple(row.values()) for row in actual) == expected

    payloads = (
        read_payloads(index_df, str(tmp_path)).select("page_id", "payload").collect()
    )
    assert sort_rows(payloads) == sort_rows(
        (page_id, (html or "").encode()) for page_id, _, html, _ in pages
    )


def test_archives_conform_to_warc_spec(spark, tmp_path):
    pages = [
        (2, "http://b.example/", "<p>é</p>", START + timedelta(1)),
        (1, "http://a.example/", "<p>é</p>", START),
    ]
    write_archives(local_table(spark, pages, PAGES_SCHEMA), str(tmp_path))
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    records = {}
    for record in content.split(b"WARC/1.1\r\n")[1:]:
        header, block = record.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n"))
        assert block[
            int(fields["Content-Length"]) :
        ] == b"\r\n\r\n" and block.startswith(b"HTTP/1.1 200 OK\r\n")
        assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
        assert fields["WARC-Payload-Digest"] == f"sha1:{sha1('<p>é</p>')}"
        records[fields["WARC-Type"]] = fields | {
            "payload": block.split(b"\r\n\r\n")[1].decode()
        }
    response = records["response"]
    revisit = records["revisit"]
    assert (response["payload"], response["WARC-Date"], revisit["payload"]) == (
        "<p>é</p>",
        "2025-01-01T00:00:00Z",
        "",
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://a.example/"


def test_indexes_third_party_archives(spark, tmp_path):
    headers = "WARC-Target-URI: http://a.example/\r\nContent-Type: application/http; msgtype=response\r\n"
    members = [
        make_gzip_member("warcinfo", b"software: other"),
        make_gzip_member("response", b"HTTP/1.0 200 OK\r\n\r\nhello", headers),
        make_gzip_member(
            "revisit",
            b"",
            f"{headers.replace('a.ex', 'b.ex')}WARC-Refers-To: <urn:elsewhere>\r\n",
        ),
    ]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(members))
    index_df = capture_histories(spark, str(tmp_path))
    assert collect_records(index_df) == [
        (None, None, None, "revisit", None),
        (None, 5, sha1("hello"), "response", None),
    ]
    assert [
        row.payload for row in sorted(read_payloads(index_df, str(tmp_path)).collect())
    ] == [b"hello", None]


def test_corruption_error_reports_file_and_byte_offset():
    # Deliberately corrupted test data.
    valid_member = make_gzip_member("response", b"hello")
    bad_digest_member = make_gzip_member(
        "response", b"hello", f"WARC-Payload-Digest: sha1:{sha1('other')}\r\n"
    )
    for corrupt_tail in (
        valid_member[:-3],
        b"not gzip",
        gzip.compress(b"not a record"),
        bad_digest_member,
    ):
        with pytest.raises(
            CorruptArchiveError, match=f"a.warc.gz at byte {len(valid_member)}"
        ):
            list(read_records(io.BytesIO(valid_member + corrupt_tail), "a.warc.gz"))


def test_empty_table_produces_no_archives(spark, tmp_path):
    files_df = write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert index_archives(files_df, str(tmp_path)).collect() == [] and not list(
        tmp_path.iterdir()
    )


def test_job_publishes_readable_archives(spark, corpus, output):
    pages = [
        tuple(page.values())
        for page in pq.read_table(f"{corpus}/pages.parquet").to_pylist()
    ]
    assert collect_records(archive_pages(spark, corpus, output)) == reference_records(
        pages
    )
    expected = [
        (page_id, url, html or "")
        for page_id, url, html in pages
        if ".example.org/" in (url or "")
    ]
    assert sort_rows(
        archived_pages(spark, output, "org,example").collect()
    ) == sort_rows(expected)
