"""Round-trip tests for WARC archives. The pages, malicious URLs and corrupt files are synthetic test data."""

import base64
import gzip
import hashlib
import re

import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_same_rows
from tests.llm.samples import pages, generate_text, with_conflicting_columns
from tickerlake.llm.corpus import read_corpus
from tickerlake.llm.warc import (
    archived_pages_query,
    coalesce_ranges,
    read_pages,
    read_records,
    write_archive,
)
from tickerlake.operators import lookup

ROWS = [
    (1, "http://a.example/1", "same é"),
    (9, "http://a.example/é 9\r\nWARC-Type: revisit", "same é"),
    (None, "http://a.example/none", "same é"),
    (2, None, None),
    (3, "", ""),
    (4, "http://a.example/4", "\r\n\r\nWARC/1.1\r\n\0\r\n\r\n"),
    (4, "http://a.example/4", "\r\n\r\nWARC/1.1\r\n\0\r\n\r\n"),
    (-5, "http://a.example/5", generate_text(5, 300_000)),
]


def expected_record(page_id, html, refers_to) -> tuple:
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "response" if refers_to is None else "revisit",
        refers_to,
    )


def test_archives_corpus_pages(spark, data):
    rows = sorted(read_corpus(spark, data, "pages").collect())
    max_ids = {row.html: row.page_id for row in rows}
    expected = [
        expected_record(
            page_id, html, None if max_ids[html] == page_id else max_ids[html]
        )
        for page_id, _, html in rows
    ]
    assert_same_rows(archived_pages_query(spark, data).collect(), expected)


@pytest.mark.parametrize(
    "broadcast_bytes", [lookup.BROADCAST_BYTES, -1], ids=["broadcast", "salted"]
)
def test_edge_case_rows_round_trip(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    warc_dir = str(tmp_path / "web archive")
    index_df = write_archive(
        with_conflicting_columns(pages(spark, ROWS)), warc_dir, file_bytes=500
    )
    expected = [
        expected_record(row[0], row[2], ref)
        for row, ref in zip(ROWS, [9, None, 9, 3, None, None, None, None])
    ]
    assert_same_rows(
        read_records(index_df, warc_dir).drop("url", "payload").collect(), expected
    )
    assert_same_rows(
        read_pages(index_df, warc_dir).collect(),
        [(page_id, url, html or "") for page_id, url, html in ROWS],
    )
    assert read_pages(index_df.filter("page_id = 1"), warc_dir).collect() == [ROWS[0]]


def test_files_are_valid_warc_and_fully_covered_by_index(spark, tmp_path):
    index = (
        write_archive(pages(spark, ROWS), str(tmp_path), min_revisit_bytes=1)
        .orderBy("file", "offset")
        .collect()
    )
    end_offsets, headers = {}, []
    for entry in index:
        assert entry.offset == end_offsets.get(entry.file, 0)
        end_offsets[entry.file] = entry.offset + entry.length
        gzip_member = (tmp_path / "records" / entry.file).read_bytes()[
            entry.offset : end_offsets[entry.file]
        ]
        header, _, body = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        headers.append(
            dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
        )
        assert (
            header.startswith(b"WARC/1.1")
            and body[int(headers[-1]["Content-Length"]) :] == b"\r\n\r\n"
        )
    assert end_offsets == {
        path.name: path.stat().st_size for path in (tmp_path / "records").iterdir()
    }
    (response_id,) = [
        header["WARC-Record-ID"] for header in headers if header.get("Page-ID") == "9"
    ]
    assert [
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    ] == [response_id] * 2


def test_reads_only_selected_records_and_detects_corruption(spark, tmp_path):
    index_df = write_archive(
        pages(spark, [(i, None, generate_text(i, 99)) for i in range(9)]).coalesce(1),
        str(tmp_path),
    )
    (file,) = (tmp_path / "records").iterdir()
    (tmp_path / "records" / "of-a-lost-task.warc.gz").write_bytes(
        file.read_bytes()[:100]
    )
    file.write_bytes(b"\0" * 50 + file.read_bytes()[50:])
    assert read_records(index_df.filter("page_id % 2 = 1"), str(tmp_path)).count() == 4
    with pytest.raises(PySparkException, match="gzip"):
        read_records(index_df, str(tmp_path)).collect()


def test_coalesces_nearby_ranges_up_to_size_limit():
    ranges = [(0, 10), (10, 10), (25, 5), (36, 4), (40, 20 << 20), (40 + (20 << 20), 1)]
    groups = coalesce_ranges(
        [{"offset": offset, "length": length} for offset, length in ranges],
        max_gap_bytes=5,
    )
    assert [len(group) for group in groups] == [3, 2, 1]


def test_empty_input(spark, tmp_path):
    assert (
        read_records(
            write_archive(pages(spark, []), str(tmp_path)), str(tmp_path)
        ).collect()
        == []
    )
