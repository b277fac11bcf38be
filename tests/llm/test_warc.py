"""Tests for reading and writing WARC files. All pages and URLs are synthetic, and file corruption is simulated."""

import base64
import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from claimsift.llm.queries import warc_round_trip
from claimsift.llm.queries_sql import WARC_RECORDS_SQL
from claimsift.llm.warc import WarcSettings, read_warc, read_warc_pages, write_warc
from claimsift.runtime.locations import Location
from claimsift.runtime.session import session_settings
from tests.helpers import assert_matches_sql, row_multiset, collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

FIELDS = "page_id long, url string, html string"
SMALL_FILES = WarcSettings(max_file_bytes=8_000, n_shards=3)


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        (
            n,
            f"http://site{n % 7}.example/{n % 50}",
            generate_text(n if n % 3 else 0, 100),
        )
        for n in range(150)
    ]
    return spark.createDataFrame(rows, FIELDS)


def archive_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def sha1(data):
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def test_warc_round_trip(spark, sample_tables):
    assert_matches_sql(
        warc_round_trip(spark, sample_tables), sample_tables, WARC_RECORDS_SQL
    )


def test_records_conform_to_warc_spec(spark, tmp_path):
    rows = [(1, "http://a.example/", "é"), (2, "http://b.example/", "é")]
    pages_df = spark.createDataFrame(rows, FIELDS).withColumn(
        "at", lit(datetime(2025, 3, 4, 5, 6, 7, tzinfo=UTC))
    )
    write_warc(pages_df, tmp_path, captured_at="at")
    [data] = archive_files(tmp_path).values()
    records = []
    for member in gzip_members(data):
        header, _, body = member.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block = body.removesuffix(b"\r\n\r\n")
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2025-03-04T05:06:07Z")
        assert (int(fields["Content-Length"]), fields["WARC-Block-Digest"]) == (
            len(block),
            sha1(block),
        )
        records.append(fields | {"payload": block.partition(b"\r\n\r\n")[2]})
    _, revisit, response = records
    assert [record["WARC-Type"] for record in records] == [
        "warcinfo",
        "revisit",
        "response",
    ]
    assert (revisit["payload"], response["payload"]) == (b"", "é".encode())
    assert (
        revisit["WARC-Payload-Digest"]
        == response["WARC-Payload-Digest"]
        == sha1("é".encode())
    )
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert (
        revisit["WARC-Refers-To-Target-URI"]
        == response["WARC-Target-URI"]
        == "http://b.example/"
    )


def test_files_roll_over_by_size_in_url_order_and_match_manifest(pages, tmp_path):
    manifest = write_warc(pages, tmp_path, SMALL_FILES).collect()
    files = archive_files(tmp_path)
    assert {row.file: row.sha256 for row in manifest} == {
        name: hashlib.sha256(data).hexdigest() for name, data in files.items()
    }
    assert (
        len(files) > 6 and max(map(len, files.values())) <= SMALL_FILES.max_file_bytes
    )
    urls = re.findall(
        rb"\nWARC-Target-URI: (\S+)", gzip.decompress(b"".join(files.values()))
    )
    assert (
        urls == sorted(urls)
        and len(urls) == sum(row.n_records for row in manifest) == 150
    )
    assert not list(tmp_path.rglob("*.open"))


@pytest.mark.parametrize("settings", [SMALL_FILES, WarcSettings()])
def test_output_is_byte_identical_regardless_of_row_order_or_partitioning(
    spark, pages, tmp_path, settings
):
    write_warc(pages, tmp_path / "first", settings)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        write_warc(
            pages.repartition(5).sortWithinPartitions("html"),
            tmp_path / "second copy",
            settings,
        )
    assert archive_files(tmp_path / "first") == archive_files(tmp_path / "second copy")


def test_edge_case_pages_round_trip(spark, tmp_path):
    urls = [
        None,
        "",
        "about:blank",
        "http://é.example/a b",
        "http://x.example/\r\nWARC-Type: revisit",
        "%20\u2028",
    ]
    payloads = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n"]
    rows = [(n, urls[n % len(urls)], html) for n, html in enumerate(payloads)]
    rows += [
        (None, None, "a"),
        (50, "u", "twice"),
        (50, "u", "twice"),
        (49, "u", "twice"),
        (49, "u", "twice"),
    ]
    pages_df = spark.createDataFrame(rows, FIELDS)
    write_warc(
        with_clashing_columns(pages_df, "payload", "shard", "date"),
        tmp_path,
        SMALL_FILES,
    )
    assert row_multiset(read_warc_pages(spark, tmp_path)) == row_multiset(
        pages_df.fillna("", "html")
    )
    records_df = read_warc(spark, tmp_path)
    revisits_df = records_df.where("record_type = 'revisit'").select(
        "page_id", "refers_to", "payload_bytes"
    )
    assert collect_sorted(revisits_df) == [
        (None, 4, 1),
        (0, 1, 0),
        (49, 50, 5),
        (49, 50, 5),
    ]
    assert records_df.select("record_id").distinct().count() == len(rows)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "u", html) for n, html in enumerate(["ab", "ab", "abc", "abc"])], FIELDS
    )
    write_warc(pages_df, tmp_path, WarcSettings(min_revisit_bytes=3))
    assert collect_sorted(
        read_warc(spark, tmp_path).select("page_id", "refers_to").dropna()
    ) == [(2, 3)]


def test_empty_table_writes_empty_archive(spark, pages, tmp_path):
    write_warc(pages.limit(0), tmp_path)
    assert read_warc(spark, tmp_path).collect() == []


def test_interrupted_write_is_not_committed_and_can_be_retried(
    spark, pages, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "write_note", raise_interrupted)
        write_warc(pages, tmp_path, SMALL_FILES)
    with pytest.raises(FileNotFoundError):
        read_warc(spark, tmp_path)
    write_warc(pages, tmp_path, SMALL_FILES)
    assert read_warc(spark, tmp_path).count() == 150
    with pytest.raises(FileExistsError):
        write_warc(pages, tmp_path)


def test_read_fails_on_truncated_file(spark, pages, tmp_path):
    write_warc(pages.limit(3), tmp_path)
    [path] = tmp_path.glob("*.warc.gz")
    path.write_bytes(path.read_bytes()[:-9])
    with pytest.raises(PySparkException, match="bytes instead of"):
        read_warc(spark, tmp_path).collect()
