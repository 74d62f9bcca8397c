"""Write pages to ZIP-packaged web archives (WACZ), deduplicating identical payloads."""

import gzip
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    replace,
    reverse,
    sha2,
    split,
    struct,
    unhex,
    when,
)

from hourbook.llm.joins import broadcast_if_small
from hourbook.llm.web_archives.records import format_record, compute_payload_digest
from hourbook.llm.web_archives.stores import create_file
from hourbook.llm.words import sanitize_text
from hourbook.operators.joins import join_lookup
from hourbook.sources.storage import Folder

MANIFEST = "manifest.parquet"

_WRITE_RESULT_SCHEMA = "name string, n_records bigint"
_WARC_NAME = "data.warc.gz"
_COMPRESSION_LEVEL = 3
# Limits memory use, since a task sorts each archive's index in memory.
_RECORDS_PER_ARCHIVE = 100_000
_ROWS_PER_BATCH = 256
# Characters left unescaped in index keys. Whitespace would end the key and "!" would mark metadata.
_INDEX_KEY_SAFE_CHARS = "#$%&'()*+,/:;=?@[]"


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    revisit_min_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Append one WARC record per (``page_id``, ``url``, ``html``) row to a shared folder.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``revisit_min_bytes`` are
    deduplicated: the page with the largest ID is written as a response and the others as revisits
    of it. All other pages are responses. Each task rolls over to a new archive after about
    ``archive_bytes``. ``folder`` follows Spark's path resolution. Returns the ``read_manifest``
    rows added by this call.

    Each task attempt writes to unique file names, and Spark commits only those of successful
    attempts to the folder's manifest, so executor loss cannot drop or duplicate records.

    Null HTML becomes an empty payload, and long HTML is never truncated. A null or empty URL
    becomes ``urn:page:<id>``; spaces, tabs and line breaks in other URLs are percent-encoded.
    Duplicate rows each get a record, and are all responses if they share the largest ID. A page
    with a null ID is always a response.
    """
    folder = Folder(pages.sparkSession, folder).qualified()
    run_id = uuid.uuid4().hex
    captures = pages.select(
        col("page_id").cast("bigint"),
        _target_uri().alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals = (
        captures.filter(length("payload") >= revisit_min_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("n_pages"),
        )
        .filter("n_pages > 1")
    )
    originals = broadcast_if_small(
        originals, octet_length("original.url") + length("content")
    )
    records = join_lookup(captures, originals, "content", "left").select(
        "page_id",
        "url",
        _index_key("url").alias("index_key"),
        "payload",
        expr("if(page_id < original.page_id, original, null) as original"),
    )
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    write = partial(
        _write_partition,
        folder=folder,
        archive_bytes=archive_bytes,
        moment=capture_time,
    )
    manifest = records.mapInArrow(write, _WRITE_RESULT_SCHEMA).withColumn(
        "run", lit(run_id)
    )
    manifest.write.mode("append").parquet(f"{folder}/{MANIFEST}")
    return read_manifest(pages.sparkSession, folder).filter(col("run") == run_id)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path``, ``n_records`` and ``run`` ID of each committed archive."""
    manifest = spark.read.schema(f"{_WRITE_RESULT_SCHEMA}, run string").parquet(
        f"{folder}/{MANIFEST}"
    )
    return manifest.select(
        concat(lit(f"{folder}/"), "name").alias("path"), "n_records", "run"
    )


def _target_uri() -> Column:
    url = sanitize_text("url")
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    return when(url != "", url).otherwise(concat_ws(":", lit("urn:page"), "page_id"))


def _index_key(url_col: str) -> Column:
    """The searchable form of a URL: ``http://www.example.org/A`` becomes ``org,example)/a``."""
    pattern = r"(?s)^\w+://(?:www\.)?([^/?#]*)(.*)"
    host, rest = (regexp_extract(lower(url_col), pattern, group) for group in (1, 2))
    reversed_host = array_join(reverse(split(host, r"\.")), ",")
    return when(host != "", concat(reversed_host, lit(")"), rest)).otherwise(
        lower(url_col)
    )


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str, archive_bytes: int, moment: datetime
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
        for page in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
    )
    for first_page in pages:
        name = f"part-{uuid.uuid4().hex}.wacz"
        with create_file(f"{folder}/{name}") as file, zipfile.ZipFile(
            file, "w"
        ) as archive:
            n_records = _write_archive_contents(
                archive, chain([first_page], pages), archive_bytes, moment
            )
        yield pa.record_batch({"name": [name], "n_records": [n_records]})


def _write_archive_contents(
    archive: zipfile.ZipFile, pages: Iterator[dict], target_bytes: int, moment: datetime
) -> int:
    """Fill an archive with records, write its index and metadata, and return the record count."""
    warc_date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    cdx_timestamp = f"{moment:%Y%m%d%H%M%S}"
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    with archive.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
        for page in pages:
            digest = compute_payload_digest(page["payload"])
            record = gzip.compress(
                format_record(page, digest, warc_date), _COMPRESSION_LEVEL, mtime=0
            )
            location = {"offset": size, "length": len(record), "filename": _WARC_NAME}
            mime = "warc/revisit" if page["original"] else "text/html"
            entry = {
                "url": page["url"],
                "mime": mime,
                "status": 200,
                "digest": digest,
                **location,
            }
            key = quote(page["index_key"], _INDEX_KEY_SAFE_CHARS)
            index_lines.append(f"{key} {cdx_timestamp} {json.dumps(entry)}\n".encode())
            size += warc.write(record)
            checksum.update(record)
            if size >= target_bytes or len(index_lines) == _RECORDS_PER_ARCHIVE:
                break

    resources = [
        _resource_descriptor(f"archive/{_WARC_NAME}", checksum.hexdigest(), size)
    ]
    metadata_files = {
        "indexes/index.cdx.gz": gzip.compress(
            b"".join(sorted(index_lines)), _COMPRESSION_LEVEL, mtime=0
        ),
        "pages/pages.jsonl": b'{"format": "json-pages-1.0", "id": "pages", "title": "Pages"}\n',
    }
    for path, content in metadata_files.items():
        archive.writestr(path, content)
        resources.append(
            _resource_descriptor(
                path, hashlib.sha256(content).hexdigest(), len(content)
            )
        )
    datapackage = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    archive.writestr("datapackage.json", json.dumps(datapackage))
    return len(index_lines)


def _resource_descriptor(path: str, sha256: str, size: int) -> dict:
    return {
        "name": path.split("/")[-1],
        "path": path,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }
