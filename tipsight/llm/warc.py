"""Write pages to sharded WARC archives with byte-for-byte reproducible output.

Pages are range-partitioned and sorted by URL and page ID. Each range is written by one task, which
rolls over to a new file whenever the compressed size would exceed the limit. Files are written to a
temporary path and renamed on completion, and the output is valid only once its manifest is
committed. Task retries are idempotent (same bytes, same names), so writes tolerate executor loss.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter
from typing import Any, BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tipsight.errors import InputError
from tipsight.llm.batches import map_slices, share
from tipsight.llm.columns import make_struct, text_or_empty, uniform_hash, utf8_bytes
from tipsight.llm.warc_records import (
    Page,
    build_info_record,
    build_page_record,
    read_pages,
)
from tipsight.operators.joins import join_many_to_one
from tipsight.session import get_shuffle_partitions
from tipsight.sources.storage import SharedPath, Workspace

MANIFEST_DIR = "manifest"

_SAMPLES_PER_RANGE = 32
_READ_BATCH_BYTES = 4 << 20
_MIN_ID = -(1 << 63)
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_url": pa.string(),
        "last_url": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "file": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """File size, partitioning and deduplication settings for WARC output.

    Files are capped at `file_bytes` compressed, unless they contain a single oversized page. Pages
    are split into up to `min_ranges` ranges, or more if needed to keep each near `range_bytes` of
    payload. Payloads smaller than `min_revisit_bytes` are not deduplicated. Records use `date` as
    their timestamp instead of the current time.
    """

    file_bytes: int = 1_000_000_000
    range_bytes: int = 8_000_000_000
    min_ranges: int = 32
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"


def write_archives(
    pages: DataFrame, output_dir: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html`, and return the stored manifest.

    Payloads are deduplicated: the row with the largest ID (then URL) becomes a response record, and
    the rest, including exact duplicates of that row, become revisit records. Null HTML is treated
    as empty, a null or empty URL becomes `about:blank`, and null IDs sort first. Other columns are
    ignored, and empty input produces an empty manifest.

    `output_dir` must be accessible to both Spark and PyArrow on every executor. Raises `InputError`
    if it already contains a committed manifest; a run that failed before committing is safe to retry.
    """
    spark = pages.sparkSession
    output_path = SharedPath(spark, output_dir).qualified()
    if _is_committed(output_path):
        raise InputError(f"{output_dir} already holds archives")
    output_path.make_folder()
    uri = output_path.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_id, rows in groupby(_iter_rows(batches), itemgetter("range")):
            entries = _write_range(
                uri, range_id, _encode_records(rows, settings), settings
            )
            yield pa.RecordBatch.from_pylist(list(entries), _MANIFEST_SCHEMA)

    # Deduplicate payloads by SHA-256, since SHA-1 is vulnerable to collision attacks.
    payloads_df = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.base64(F.unhex(F.sha2(utf8_bytes("html"), 256))).alias("content"),
        utf8_bytes("html").alias("payload"),
    )
    with Workspace(spark) as workspace:
        metadata_df = workspace.materialize(
            payloads_df.withColumn("size", F.length("payload")).drop("payload")
        )
        bounds = _compute_range_bounds(metadata_df, settings)
        # Each revisit marker sorts just before its page, so payloads are shuffled only once.
        sorted_df = (
            payloads_df.unionByName(
                _find_revisits(metadata_df, settings), allowMissingColumns=True
            )
            .withColumn("range", _range_partition_id(spark, bounds))
            .repartitionById(len(bounds) + 1, "range")
            .sortWithinPartitions(
                "range", "url", "page_id", "content", F.isnull("original")
            )
        )
        entries_df = sorted_df.mapInArrow(
            write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
        )
        manifest_df = (
            workspace.materialize(entries_df)
            .repartition(1)
            .sortWithinPartitions("file")
        )
        manifest_df.write.json((output_path / MANIFEST_DIR).uri, mode="append")
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each archive's `file` name, `records`, `bytes`, `sha256`, `first_url` and `last_url`."""
    archive_path = SharedPath(spark, archive_dir)
    if not _is_committed(archive_path):
        raise InputError(f"{archive_dir} holds no committed archives")
    return spark.read.json(
        (archive_path / MANIFEST_DIR).uri, from_arrow_schema(_MANIFEST_SCHEMA)
    ).distinct()


def read_archives(
    spark: SparkSession, archive_dir: str, with_payload: bool = True
) -> DataFrame:
    """Read the archives listed in the manifest, returning one row per page.

    A corrupt file or a checksum mismatch against the manifest fails the job.
    `payload_bytes` and `payload_digest` (base32 SHA-1) always describe the full payload. For revisit
    records, `payload` is null and `refers_to` is the `page_id` of the original response.
    """
    uri = SharedPath(spark, archive_dir).qualified().uri
    schema = (
        _RECORDS_SCHEMA
        if with_payload
        else _RECORDS_SCHEMA.remove(_RECORDS_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for entry in _iter_rows(batches):
            for page in _read_file(uri, entry):
                buffer.append(page)
                buffered_bytes += 1024 + len(page["payload"] or b"")
                if buffered_bytes >= _READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    manifest_df = read_manifest(spark, archive_dir)
    num_partitions = max(1, min(manifest_df.count(), 4 * get_shuffle_partitions(spark)))
    return manifest_df.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _is_committed(archive_path: SharedPath) -> bool:
    return (archive_path / MANIFEST_DIR / "part-*").exists()


def _sort_key() -> Column:
    page_id = F.coalesce("page_id", F.lit(_MIN_ID))
    return make_struct(url=text_or_empty("url"), id=page_id, content=F.col("content"))


def _compute_range_bounds(
    metadata_df: DataFrame, settings: ArchiveSettings
) -> list[tuple]:
    """Compute boundary keys for ranges of similar byte size, using a hash-based sample.

    Spark's range partitioner resamples on every run, which would make file boundaries nondeterministic.
    """
    record_bytes = F.col("size").cast("long") + 512
    total_bytes = metadata_df.agg(F.sum(record_bytes)).first()[0] or 1
    num_ranges = max(settings.min_ranges, -(-total_bytes // settings.range_bytes))
    sample_probability = record_bytes * (num_ranges * _SAMPLES_PER_RANGE / total_bytes)
    sample_df = metadata_df.where(uniform_hash(_sort_key()) < sample_probability)
    keys = sorted(
        tuple(key) for (key,) in sample_df.select(_sort_key()).distinct().collect()
    )
    return sorted(
        {keys[i * len(keys) // num_ranges] for i in range(1, num_ranges) if keys}
    )


def _range_partition_id(spark: SparkSession, bounds: list[tuple]) -> Column:
    broadcast_bounds = share(spark, bounds)

    def find_partition_ids(keys: pa.StructArray) -> pa.Array:
        key_tuples = zip(*(field.to_pylist() for field in keys.flatten()))
        return pa.array(
            [bisect_right(broadcast_bounds.value, key) for key in key_tuples],
            pa.int32(),
        )

    return map_slices(_sort_key(), find_partition_ids, pa.int32())


def _find_revisits(metadata_df: DataFrame, settings: ArchiveSettings) -> DataFrame:
    """Return revisit markers linking each duplicate page to the `original` that stores its payload."""
    page_key = F.struct("page_id", "url")
    eligible_df = metadata_df.where(F.col("size") >= settings.min_revisit_bytes).drop(
        "size"
    )
    original_col = F.when(F.count("*") > 1, F.max(page_key)).alias("original")
    originals_df = eligible_df.groupBy("content").agg(original_col).dropna()
    return join_many_to_one(eligible_df, originals_df, "content").where(
        page_key != F.col("original")
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _encode_records(
    rows: Iterable[dict], settings: ArchiveSettings
) -> Iterator[tuple[Page, bytes]]:
    """Yield each page and its compressed record from a sorted stream of pages and revisit markers."""
    for (page_id, url, _), group in groupby(
        rows, itemgetter("page_id", "url", "content")
    ):
        page = Page(page_id, url)
        original = None
        occurrences = count()
        for row in group:
            payload = row["payload"]
            if payload is None:
                original = Page(**row["original"])
                continue
            yield page, build_page_record(
                page, payload, settings.date, next(occurrences), original
            )
            if len(payload) >= settings.min_revisit_bytes:
                original = original or page


def _write_range(
    uri: str,
    range_id: int,
    records: Iterator[tuple[Page, bytes]],
    settings: ArchiveSettings,
) -> Iterator[dict[str, Any]]:
    """Write one range's records to size-limited files, yielding a manifest entry per file."""
    fs, output_dir = _resolve_filesystem(uri)
    page, record = next(records, (None, b""))
    part_ids = count()
    while record:
        file_name = f"pages-{range_id:05}-{next(part_ids):05}.warc.gz"
        temp_path = f"{output_dir}/.{file_name}.{uuid.uuid4().hex}.open"
        info_record = build_info_record(file_name, settings.date)
        entry = {"file": file_name, "records": 0, "first_url": page.target}
        checksum = hashlib.sha256(info_record)
        with fs.open_output_stream(temp_path, None, buffer_size=1 << 20) as stream:
            file_size = stream.write(info_record)
            while record and (
                not entry["records"] or file_size + len(record) <= settings.file_bytes
            ):
                file_size += stream.write(record)
                checksum.update(record)
                entry.update(records=entry["records"] + 1, last_url=page.target)
                page, record = next(records, (None, b""))
        fs.move(temp_path, f"{output_dir}/{file_name}")
        yield entry | {"bytes": file_size, "sha256": checksum.hexdigest()}


def _read_file(uri: str, entry: dict[str, Any]) -> Iterator[dict[str, Any]]:
    fs, archive_dir = _resolve_filesystem(uri)
    file_name, record_count = entry["file"], 0
    try:
        with fs.open_input_stream(
            f"{archive_dir}/{file_name}", None, buffer_size=1 << 20
        ) as stream:
            reader = _ChecksumReader(stream)
            for record_count, page in enumerate(read_pages(reader), 1):
                yield page | {"file": file_name}
    except (EOFError, zlib.error) as error:
        raise InputError(f"{file_name} is damaged: {error}") from error
    if record_count != entry["records"]:
        raise InputError(
            f"{file_name} is damaged: it holds {record_count} of {entry['records']} records"
        )
    if reader.checksum.hexdigest() != entry["sha256"]:
        raise InputError(
            f"{file_name} is damaged: its checksum is not the one in the manifest"
        )


class _ChecksumReader:
    """Checksums a file as it is read, since record digests do not cover headers such as the URL."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.checksum = hashlib.sha256()

    def read(self, size: int) -> bytes:
        data = self._stream.read(size)
        self.checksum.update(data)
        return data


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
