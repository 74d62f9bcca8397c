"""Read ZIP-packaged web archives in place: list members, read the index, then fetch byte ranges.

Each step returns a DataFrame. Filter the index to fetch only the matching records::

    index = read_archive_index(list_archive_members(list_archives(spark, folder)))
    records = read_records(index.where(F.col("url").contains("/news/")))

Archives are never extracted, and a single large archive is read in parallel by many tasks.
"""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    isnull,
    regexp_extract,
    regexp_replace,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourbook.llm.arrays import run_slices
from hourbook.llm.web_archives.records import RECORD_FIELDS, parse_record
from hourbook.llm.web_archives.stores import open_random_access
from hourbook.llm.web_archives.writer import MANIFEST, read_manifest
from hourbook.llm.web_archives.zip_directory import (
    DEFLATED,
    STORED,
    read_range,
    iter_zip_members,
)
from hourbook.operators.joins import join_lookup
from hourbook.sources.storage import Folder, materialize

_MEMBER_FIELDS = (
    "path string, name string, method int, data_offset bigint, stored_bytes bigint,"
    " full_bytes bigint"
)
# Offset and length are parsed as strings because indexes may or may not quote numbers.
_ENTRY_FIELDS = "url string, mime string, digest string, filename string, offset string, length string"
_INDEX_NAME_PATTERN = r"(^|/)indexes/[^/]*\.cdxj?(\.gz)?$"

_LINES_PER_BATCH = 10_000
_RANGE_BYTES = 4 << 20
_BATCH_BYTES = 8 << 20
# Reading through a gap up to this size is cheaper than issuing another request.
_GAP_BYTES = 64 << 10


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive's ``path`` from the manifest, falling back to all .wacz and .zip files."""
    archive_dir = Folder(spark, folder)
    if archive_dir.has(MANIFEST):
        return read_manifest(spark, archive_dir.qualified())
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return files.select("path")


def list_archive_members(archives: DataFrame) -> DataFrame:
    """List each archive's members with their ``name``, ZIP ``method``, ``data_offset`` and sizes.

    Null paths are ignored and duplicate paths are read once. An invalid or truncated ZIP file
    fails the job, with its path in the error message.
    """
    schema = StructType.fromDDL(_MEMBER_FIELDS)
    arrow_schema = to_arrow_schema(schema)

    def list_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            try:
                with open_random_access(path) as file:
                    members = [
                        {"path": path, **member._asdict()}
                        for member in iter_zip_members(file)
                    ]
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from error
            yield pa.RecordBatch.from_pylist(members, arrow_schema)

    paths = _spread(archives.select("path").dropna(), "path").distinct()
    return materialize(paths.mapInArrow(list_members, schema))


def read_archive_index(members: DataFrame) -> DataFrame:
    """Read stored, deflated or gzipped CDXJ indexes into one row per record entry.

    Returns ``path``, ``url``, ``mime``, ``digest``, and the record's ``offset`` and ``length`` in
    the ZIP file. ``error`` explains why an entry cannot be fetched: the line is malformed, or its
    WARC member is missing, too short, or ZIP-compressed, which prevents range reads.
    """
    indexes = _spread(
        members.where(col("name").rlike(_INDEX_NAME_PATTERN)), "path", "name"
    )
    entry = from_json(
        regexp_extract("line", r"(?s)^[^ ]+ \d+ (\{.*)", 1), _ENTRY_FIELDS
    )
    entries = (
        indexes.mapInArrow(_read_index_lines, "path string, line binary")
        .withColumn("entry", entry)
        .where("entry.offset is not null or not startswith(string(line), '!')")
        .select("path", "entry.*")
        .withColumns(
            {name: col(name).try_cast("bigint") for name in ("offset", "length")}
        )
    )
    # If a ZIP file has duplicate member names, keep the last member.
    filename = regexp_replace("name", "^archive/", "").alias("filename")
    warcs = members.groupBy("path", filename).agg(
        F.max(struct("data_offset", "stored_bytes", "method")).alias("member")
    )
    is_in_bounds = expr(
        "offset >= 0 and length > 0 and length <= member.stored_bytes - offset"
    )
    error = (
        when(isnull("member"), "The index line names no member of the archive.")
        .when(col("member.method") != STORED, "The WARC member is compressed by ZIP.")
        .when(
            ~is_in_bounds.eqNullSafe(True),
            "The index line names no range within its member.",
        )
    )
    offset = when(error.isNull(), col("member.data_offset") + col("offset"))
    return join_lookup(entries, warcs, ["path", "filename"], "left").select(
        "path",
        "url",
        "mime",
        "digest",
        offset.alias("offset"),
        "length",
        error.alias("error"),
    )


def read_records(index: DataFrame, *, strict: bool = True) -> DataFrame:
    """Fetch and parse the record for each ``read_archive_index`` row, including duplicates.

    Returns ``path``, ``offset``, the fields of ``records.parse_record`` and ``error``. A corrupt
    record or index line fails the job; if ``strict`` is False, it yields a row with ``error`` set
    and null record fields.
    """
    schema = StructType.fromDDL(
        f"path string, offset bigint, {RECORD_FIELDS}, error string"
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for record in (record for batch in batches for record in _fetch_records(batch)):
            if strict and record["error"]:
                raise ValueError(
                    f"{record['path']} at {record['offset']}: {record['error']}"
                )
            records.append(record)
            size += len(record.get("payload") or b"") + 1024
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, arrow_schema)
                records, size = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    range_bucket = coalesce(expr(f"offset div {_RANGE_BYTES}"), xxhash64("url")).alias(
        "stretch"
    )
    entries = _spread(
        index.select("path", range_bucket, "offset", "length", "error"),
        "path",
        "stretch",
    )
    return entries.sortWithinPartitions("path", "offset").mapInArrow(
        read_partition, schema
    )


def validate_record_counts(records: DataFrame, archives: DataFrame) -> None:
    """Raise ValueError if an archive's materialized record count differs from its ``n_records``."""
    counts = archives.join(records.groupBy("path").count(), "path", "left").fillna(
        {"count": 0}
    )
    if mismatch := counts.where("count != n_records").first():
        raise ValueError(
            f"{mismatch.path}: {mismatch['count']} records were read of {mismatch.n_records}."
        )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, whose ``page_id`` becomes ``refers_to``.

    ``records`` is scanned twice, so it should be materialized. If the response is missing, those
    columns are null. Skewed keys (responses with many revisits) are split across tasks.
    """
    responses = (
        records.where("record_type = 'response'")
        .dropDuplicates(["record_id"])
        .select(
            col("record_id").alias("wanted"),
            struct("page_id", *columns).alias("response"),
        )
    )
    # Non-revisit records use their own id as the join key to avoid skew on the null key.
    keyed = records.select(
        struct("*").alias("row"),
        coalesce("refers_to_record", "record_id").alias("wanted"),
    )
    is_revisit = col("row.record_type") == "revisit"
    row = col("row")
    for name in columns:
        original = col("row")[name]
        row = row.withField(
            name, when(is_revisit, col("response")[name]).otherwise(original)
        )
    row = row.withField("refers_to", when(is_revisit, col("response.page_id")))
    return (
        join_lookup(keyed, responses, "wanted", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count.

    The rows are small but expensive to process, so AQE must not coalesce their partitions.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *keys)


class _MemberStream(io.RawIOBase):
    """A streaming reader for the content of a stored or deflated ZIP member."""

    def __init__(self, file: pa.NativeFile, member: dict):
        if member["method"] not in (STORED, DEFLATED):
            raise ValueError(
                f"{member['path']}: {member['name']} has an unknown compression."
            )
        self._source = file.get_stream(member["data_offset"], member["stored_bytes"])
        self._inflater = (
            zlib.decompressobj(-15) if member["method"] == DEFLATED else None
        )

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = (
            self._inflate(len(buffer))
            if self._inflater
            else self._source.read(len(buffer))
        )
        buffer[: len(data)] = data
        return len(data)

    def _inflate(self, size: int) -> bytes:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._source.read(
                _RANGE_BYTES
            )
            if data := self._inflater.decompress(compressed, size):
                return data
            if not compressed and not self._inflater.eof:
                raise ValueError("A deflated index ends too early.")
        return b""


def _read_index_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for member in (member for batch in batches for member in batch.to_pylist()):
        with open_random_access(member["path"]) as file:
            stream = io.BufferedReader(_MemberStream(file, member), _RANGE_BYTES)
            if member["name"].endswith(".gz"):
                stream = gzip.GzipFile(fileobj=stream)
            lines = filter(bytes.strip, stream)
            while chunk := list(islice(lines, _LINES_PER_BATCH)):
                yield pa.record_batch(
                    {"path": [member["path"]] * len(chunk), "line": chunk}
                )


def _fetch_records(batch: pa.RecordBatch) -> Iterator[dict]:
    """Fetch records in offset order, coalescing nearby byte ranges into a single request."""
    yield from batch.filter(batch["error"].is_valid()).to_pylist()
    batch = batch.filter(batch["error"].is_null())
    for file_slice in run_slices(batch["path"].dictionary_encode().indices.to_numpy()):
        entries = batch[file_slice]
        path = entries["path"][0].as_py()
        starts = entries["offset"].to_numpy()
        ends = starts + entries["length"].to_numpy()
        gaps_before = np.cumsum(np.append(False, starts[1:] - ends[:-1] > _GAP_BYTES))
        with open_random_access(path) as file:
            for request_slice in run_slices(entries["stretch"].to_numpy(), gaps_before):
                range_start = int(starts[request_slice.start])
                data = read_range(
                    file, range_start, int(ends[request_slice].max()) - range_start
                )
                for start, end in zip(
                    starts[request_slice].tolist(), ends[request_slice].tolist()
                ):
                    record = _try_parse_record(
                        data[start - range_start : end - range_start]
                    )
                    yield {"path": path, "offset": start, **record}


def _try_parse_record(raw_record: bytes) -> dict:
    try:
        return parse_record(raw_record) | {"error": None}
    except ValueError as error:
        return {"error": str(error)}
