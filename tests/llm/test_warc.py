"""Round-trip tests for WARC archives, using synthetic pages and records."""

import gzip
import json
import random
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from bidwright.llm import queries, statements, warc
from tests.compare import assert_same_rows, query
from tests.llm.corpus import create_df, get_sample_folder

PAGE_SCHEMA = "page_id long, url string, html string"


def members(path):
    remaining = Path(path).read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(remaining)
        remaining = decompressor.unused_data


def make_warc_record(record_type, block, extra_headers=b""):
    return b"WARC/1.0\r\nwarc-type: %s\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        record_type,
        extra_headers,
        len(block),
        block,
    )


def test_round_trip_of_edge_case_pages(spark, tmp_path, either_size):
    duplicate_html = "é" * 50
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    rows = [
        *[
            (n, f"http://a.example/{n}", duplicate_html)
            for n in (5, 5, 9, 9, None, *range(100, 140))
        ],
        *[
            (1, None, None),
            (2, "", ""),
            (3, "u", "x" * 99),
            (4, "u", "x" * 99),
            (None, "ü", "y" * 200),
        ],
        *[
            (6, "http://b.example/\r\nPage-ID: 0", warc_like_html),
            (7, "long", random.Random(0).randbytes(1_500_000).hex()),
        ],
    ]
    folder = tmp_path / "with space"
    archives = warc.write_archives(
        create_df(spark, rows, PAGE_SCHEMA), str(folder / "whole"), file_bytes=3000
    )
    assert archives.count() > 3 and all(
        len(list(members(path))) == 1 for path in folder.glob("whole/*")
    )
    pages = warc.read_pages(
        warc.normalise_archives(archives, str(folder / "cut"))
    ).collect()

    def build_expected_row(page_id, url, html):
        type_and_ref = (
            ("revisit", 5)
            if html == duplicate_html and page_id != 5
            else ("response", None)
        )
        return (
            page_id,
            url and url.replace("\r\n", "%0D%0A"),
            *type_and_ref,
            (html or "").encode(),
        )

    assert_same_rows(
        [(*page[:4], bytes(page.payload)) for page in pages],
        [build_expected_row(*row) for row in rows],
    )
    with pytest.raises(FileExistsError):
        warc.normalise_archives(archives, str(folder / "cut"))


def test_normalising_external_archives_preserves_bytes_and_builds_valid_index(
    spark, tmp_path
):
    records = [
        make_warc_record(
            b"warcinfo", b"software: made up", b"Note: folded\r\n over two lines\r\n"
        ),
        make_warc_record(b"response", bytes(range(256)), b"WARC-Record-ID: <a>\r\n"),
        make_warc_record(b"revisit", b"", b"WARC-Refers-To: <elsewhere>\r\n"),
    ]
    raw_bytes = b"".join(records)
    two_member_gzip = gzip.compress(raw_bytes[:50]) + gzip.compress(raw_bytes[50:])
    for name, compressed in {
        "one": gzip.compress(raw_bytes),
        "two": two_member_gzip,
    }.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "same name.warc.gz").write_bytes(compressed)
    index_df = warc.normalise_archives(
        warc.list_archives(spark, f"{tmp_path}/in/*/*.gz"), str(tmp_path / "out")
    )

    paths = list(tmp_path.glob("out/*.warc.gz"))
    assert len(paths) == 2
    for path in paths:
        assert list(members(path)) == records
        entries = map(
            json.loads, Path(f"{path}{warc.INDEX_SUFFIX}").read_text().splitlines()
        )
        assert [
            gzip.decompress(path.read_bytes()[e["offset"] :][: e["length"]])
            for e in entries
        ] == records
    actual = (
        warc.read_pages(index_df).selectExpr("record_type", "length(payload)").collect()
    )
    assert_same_rows(actual, 2 * [("response", 256), ("revisit", None)])


# Deliberately corrupted archives.
CORRUPT_ARCHIVES = [
    b"plain",
    gzip.compress(b"HTTP/1.1"),
    gzip.compress(make_warc_record(b"resource", b"abcdef")[:-7]),
]


@pytest.mark.parametrize(
    "packed", CORRUPT_ARCHIVES, ids=["no gzip", "no record", "cut off"]
)
def test_corrupt_archive_error_includes_filename(spark, tmp_path, packed):
    (tmp_path / "bad.warc.gz").write_bytes(packed)
    with pytest.raises(PythonException, match="bad.warc.gz is damaged"):
        warc.normalise_archives(
            warc.list_archives(spark, f"{tmp_path}/*.gz"), str(tmp_path / "out")
        )
    assert not list(tmp_path.glob("out/bad*"))


def test_empty_table(spark, tmp_path):
    archives = warc.write_archives(
        create_df(spark, [], PAGE_SCHEMA), str(tmp_path / "whole")
    )
    assert (
        warc.read_pages(
            warc.normalise_archives(archives, str(tmp_path / "cut"))
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark):
    rows = queries.warc_round_trip(spark, get_sample_folder()).collect()
    assert_same_rows(rows, query(get_sample_folder(), statements.ARCHIVED_PAGES))
