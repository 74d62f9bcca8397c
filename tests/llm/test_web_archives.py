"""Tests for ZIP-packaged web archives. All pages and file corruption are synthetic."""

import gzip
import json
import os
import zipfile
from collections import Counter

import pytest
from pyspark import TaskContext

from hourbook.llm.queries import archived_pages
from hourbook.llm.web_archives import reader
from hourbook.llm.web_archives.records import parse_record
from hourbook.llm.web_archives.stores import open_random_access
from hourbook.llm.web_archives.writer import write_archives
from hourbook.llm.web_archives.zip_directory import read_range, iter_zip_members
from tests.llm.corpus import with_colliding_columns
from tests.support import make_df, collect_sorted

WARC_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def make_pages_df(spark, rows):
    return with_colliding_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def build_archive_index(spark, folder):
    return reader.read_archive_index(
        reader.list_archive_members(reader.list_archives(spark, str(folder)))
    )


def read_raw_zip_members(path):
    with open_random_access(str(path)) as file:
        return {
            m.name: read_range(file, m.data_offset, m.stored_bytes)
            for m in iter_zip_members(file)
        }


@pytest.mark.parametrize("start", [0, 5 << 30])
def test_reads_members_with_zip_comment_and_offsets_beyond_4_gib(tmp_path, start):
    contents = {
        "archive/é.warc": b"one",
        "empty": b"",
        "nested.zip": b"PK\x05\x06" + bytes(18),
    }
    with open(tmp_path / "a.zip", "wb") as file:
        # Seeking creates a sparse file, so the skipped bytes use no disk space.
        file.seek(start)
        with zipfile.ZipFile(file, "w") as zip_file:
            zip_file.comment = b"a comment with PK\x05\x06" + bytes(18)
            for name, content in contents.items():
                with zip_file.open(name, "w", force_zip64=name == "empty") as member:
                    member.write(content)
    assert read_raw_zip_members(tmp_path / "a.zip") == contents


def test_reads_central_directory_with_more_than_65535_members(tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as zip_file:
        for number in range(66_000):
            zip_file.writestr(str(number), str(number))
    assert read_raw_zip_members(tmp_path / "a.zip") == {
        str(n): b"%d" % n for n in range(66_000)
    }


def test_rejects_corrupt_files_and_records(tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as zip_file:
        zip_file.writestr("x", "y")
    zip_bytes = (tmp_path / "a.zip").read_bytes()
    for corrupt in (
        b"",
        zip_bytes[:-1],
        zip_bytes[9:],
        zip_bytes.replace(b"PK\x01\x02", b"????"),
    ):
        (tmp_path / "b.zip").write_bytes(corrupt)
        with pytest.raises(ValueError):
            read_raw_zip_members(tmp_path / "b.zip")
    for corrupt in (
        b"",
        WARC_RECORD[1:],
        WARC_RECORD[:-6],
        gzip.compress(WARC_RECORD)[:-3],
    ):
        with pytest.raises(ValueError):
            parse_record(corrupt)


def test_pages_round_trip_and_duplicates_become_revisits_of_max_id(spark, tmp_path):
    duplicate_html = "é" * 500
    small_html = "x" * 999
    edge_case_html = "\r\n\r\nWARC/1.1\r\n\x00😀"
    rows = [
        (n, f"http://www.example.org/{n}", duplicate_html)
        for n in (1, 2, 3, 3, 2, None)
    ]
    rows += [
        (4, "http://a b/\r\nWARC-Type: x", small_html),
        (5, None, small_html),
        (-6, "", None),
    ]
    rows += [(7, "ü", ""), (8, "x", edge_case_html), (9, "x", "long " * 2_000_000)]
    folder = tmp_path / "with blank"
    write_archives(
        make_pages_df(spark, rows).coalesce(2), f"file://{folder}", archive_bytes=1000
    )

    index_df = build_archive_index(spark, folder)
    records = reader.resolve_revisits(
        reader.read_records(index_df), "payload"
    ).collect()
    actual = Counter(
        (r.page_id, r.payload.decode(), r.record_type, r.refers_to) for r in records
    )
    assert actual == Counter(
        (n, html or "", *(("revisit", 3) if n in (1, 2) else ("response", None)))
        for n, _, html in rows
    )
    assert {"urn:page:5", "http://a%20b/%0D%0AWARC-Type:%20x", "ü"} <= {
        r.url for r in records
    }
    assert collect_sorted(
        reader.read_records(index_df.filter("url = 'ü'")), "page_id"
    ) == [(7,)]

    zip_files = list(map(zipfile.ZipFile, folder.glob("*.wacz")))
    assert len(zip_files) > 2 and all(
        zip_file.testzip() is None for zip_file in zip_files
    )
    decompressed = b"".join(
        gzip.decompress(zf.read("archive/data.warc.gz")) for zf in zip_files
    )
    assert decompressed.count(duplicate_html.encode()) == 3


def test_reads_third_party_archives_and_reports_errors(spark, tmp_path):
    def make_index_line(filename, offset, length=len(WARC_RECORD)):
        entry = {
            "url": "u",
            "filename": filename,
            "offset": str(offset),
            "length": str(length),
        }
        return f"org,example)/ 20240101000000 {json.dumps(entry)}\n"

    invalid_lines = (
        make_index_line("a.warc", 1)
        + make_index_line("a.warc", 9999)
        + make_index_line("gone", 0)
        + make_index_line("b.warc", 0)
        + "?\n"
    )
    with zipfile.ZipFile(tmp_path / "crawl 1.wacz", "w") as zip_file:
        zip_file.writestr("archive/a.warc", WARC_RECORD * 2)
        zip_file.writestr("archive/b.warc", WARC_RECORD, zipfile.ZIP_DEFLATED)
        zip_file.writestr(
            "indexes/a.cdxj",
            "!meta 0 {}\n" + make_index_line("a.warc", 0),
            zipfile.ZIP_DEFLATED,
        )
        zip_file.writestr(
            "indexes/b.cdx", make_index_line("a.warc", len(WARC_RECORD)) + invalid_lines
        )
    index_df = build_archive_index(spark, tmp_path)
    records = reader.read_records(index_df, strict=False).collect()
    actual = Counter((record.payload, bool(record.error)) for record in records)
    assert actual == {(b"hello", False): 2, (None, True): 5}
    with pytest.raises(Exception, match="crawl 1.wacz"):
        reader.read_records(index_df).collect()


def test_write_task_retry_does_not_duplicate_records(spark, tmp_path, configured):
    def fail_once_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": 5})
    pages_df = (
        make_pages_df(spark, [(n, "u", f"{n} " * 50_000) for n in range(60)])
        .drop("a.b")
        .coalesce(1)
    )
    flaky_df = pages_df.mapInArrow(fail_once_after_last_batch, pages_df.schema)
    write_archives(flaky_df, str(tmp_path), archive_bytes=1)
    records_df = reader.read_records(build_archive_index(spark, tmp_path))
    assert collect_sorted(records_df, "page_id") == [(n,) for n in range(60)]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path))
    assert reader.read_records(build_archive_index(spark, tmp_path)).isEmpty()


def test_report_has_one_row_per_url_on_first_run_and_rerun(spark, tmp_path):
    chars = [*map(chr, range(256)), "\u2028", "\u3000", "😀"]
    urls = [
        *chars,
        *(f"http://a{char}b/{char}" for char in chars),
        "!meta",
        "!meta 0 {}",
        "!META",
    ]
    rows = [(n, url, "x" * n) for n, url in enumerate(urls)]
    make_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    output = os.path.relpath(tmp_path / "archives")
    for _ in range(2):
        report_df = archived_pages(spark, str(tmp_path), output)
        assert collect_sorted(report_df, "page_id", "payload_bytes") == [
            (n, n) for n in range(len(urls))
        ]
    assert build_archive_index(spark, output).filter(
        "error is null"
    ).count() == 2 * len(urls)


def test_third_party_index_key_resembling_metadata_resolves_to_record(spark, tmp_path):
    entry = json.dumps({"filename": "a.warc", "offset": 0, "length": len(WARC_RECORD)})
    lines = ['!meta 0 {"format": "cdxj"}', f"!meta 2024 {entry}", f"a\fb 2024 {entry}"]
    with zipfile.ZipFile(tmp_path / "a.wacz", "w") as zip_file:
        zip_file.writestr("archive/a.warc", WARC_RECORD)
        zip_file.writestr("indexes/index.cdxj", "\n".join(lines))
    records = reader.read_records(build_archive_index(spark, tmp_path)).collect()
    assert [bytes(record.payload) for record in records] == [b"hello"] * 2


def test_record_count_validation_detects_missing_record(spark, tmp_path):
    archives = write_archives(
        make_pages_df(spark, [(1, "a", ""), (2, "b", "")]).coalesce(1), str(tmp_path)
    )
    records_df = reader.read_records(build_archive_index(spark, tmp_path))
    reader.validate_record_counts(records_df, archives)
    with pytest.raises(ValueError, match="1 records were read of 2"):
        reader.validate_record_counts(records_df.filter("page_id = 1"), archives)
