"""Write indexed WARC archives and read their records by byte range.

Writing produces ``records/*.warc.gz`` and a Parquet ``index`` with each record's file, offset, length,
URL and digest. Reading takes any subset of index rows, sorts their byte ranges and coalesces
nearby ranges into a single read. Finding a record never requires scanning an archive.

Tasks access the files through Arrow filesystems, so the location must be a shared path or a
``file``, ``hdfs``, ``s3`` or ``gs`` URI.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, sha1, struct

from cohortlens.llm.frames import salt_column, salted_lookup_join
from cohortlens.llm.warc_records import Capture, Record, decode_record, encode_record
from cohortlens.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_size,
    get_shuffle_partitions,
)
from cohortlens.sources.files import Location

INDEX_SCHEMA = (
    "file string, offset long, length long,"
    " page_id long, url string, digest string, record_type string, record_id string"
)
TARGET_FILE_BYTES = 1 << 30
# Records at most MAX_GAP_BYTES apart are coalesced into reads of up to MAX_READ_BYTES.
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 4 << 20

_RECORD_SCHEMA = (
    "record_type string, record_id string, refers_to_record string, payload binary"
)
_BATCH_BYTES = 8 << 20
_MAX_RECORDS_PER_FILE = 100_000


def write_archive(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compression_level: int = 1,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new archive, and return its index.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the row with the largest ``page_id`` is written as a response and the rest as revisits.
    Null ids sort lowest, and rows tied for the largest id are all responses. A null URL stays null in the index
    and is written as ``about:blank``. Other columns are ignored, and empty input produces an empty index.

    Each file is renamed to its content hash only once it is complete, and the index references only
    files from successful tasks, so failed or retried tasks cannot corrupt the archive.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    ).withColumns(
        {"digest": sha1("payload"), "salt": salt_column(pages, "page_id", "url")}
    )
    # Keep one row per digest and salt, so that the join spreads heavily duplicated payloads across tasks.
    digest_window = Window.partitionBy("digest")
    originals, metrics = materialize_with_size(
        captures.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest", "salt")
        .agg(F.max(struct("page_id", "url")).alias("last"), count("*").alias("copies"))
        .withColumns(
            {
                "last": F.max("last").over(digest_window),
                "copies": F.sum("copies").over(digest_window),
            }
        )
        .where("copies > 1")
        .selectExpr(
            "digest", "salt", "last.page_id AS original_id", "last.url AS original_url"
        )
    )
    write_partition = partial(
        _write_warc_files,
        folder=_get_records_uri(spark, location),
        date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        level=compression_level,
        file_bytes=file_bytes,
    )
    captures_with_originals = captures.join(
        broadcast_if_small(originals, metrics["size"]), ["digest", "salt"], "left"
    )
    captures_with_originals.drop("salt").mapInArrow(
        write_partition, INDEX_SCHEMA
    ).write.parquet(f"{location}/index")
    return read_index(spark, location)


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read the archive index, which has one ``INDEX_SCHEMA`` row per record. Filter it to select records to read."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{location}/index")


def read_pages(index_rows: DataFrame, location: str) -> DataFrame:
    """Read the records for ``index_rows`` as ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``.

    A revisit resolves to the payload of its original response, even if that response was not selected, with
    the response's ``page_id`` in ``refers_to``. Duplicate index rows produce duplicate output rows. A corrupt
    record fails the read with an error that reports its file and offset.
    """
    ranges = index_rows.selectExpr(
        "file", "offset", "length", "struct(page_id, url, record_type) AS page"
    )
    responses = read_records(
        ranges.where("page.record_type = 'response'"), location
    ).selectExpr(
        "page.page_id",
        "page.url",
        "record_type",
        "bigint(NULL) AS refers_to",
        "payload",
    )
    revisits = read_records(
        ranges.where("page.record_type = 'revisit'"), location
    ).selectExpr(
        "page.page_id", "page.url", "record_type", "refers_to_record AS record_id"
    )
    originals = (
        read_index(index_rows.sparkSession, location)
        .where("record_type = 'response'")
        .groupBy("record_id")
        .agg(F.min(struct("file", "offset", "length", "page_id")).alias("original"))
    )
    resolved_revisits = salted_lookup_join(
        materialize(revisits), originals, "record_id", "page_id"
    ).selectExpr(
        "original.file",
        "original.offset",
        "original.length",
        "struct(page_id, url, record_type, original.page_id AS refers_to) AS page",
    )
    # Include the page in the sort key to avoid skew: revisits of one response can then span many tasks.
    return responses.union(
        read_records(materialize(resolved_revisits), location, ["page"]).select(
            "page.*", "payload"
        )
    )


def read_records(
    ranges: DataFrame, location: str, extra_sort_cols: Sequence[str] = ()
) -> DataFrame:
    """Fetch and parse the records at ``file``, ``offset`` and ``length``, passing the ``page`` column through.

    The input is range-partitioned and sorted, so each task reads its own section of the archive sequentially.
    """
    sort_cols = ["file", "offset", *extra_sort_cols]
    # Each row is small but expands to a full record, so these partitions must not be coalesced.
    sorted_ranges = ranges.repartitionByRange(
        get_shuffle_partitions(ranges), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return sorted_ranges.mapInArrow(
        partial(_read_batches, folder=_get_records_uri(ranges.sparkSession, location)),
        f"page {ranges.schema['page'].dataType.simpleString()}, {_RECORD_SCHEMA}",
    )


def coalesce_ranges(
    ranges: Sequence[tuple[int, int]],
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Merge sorted ``(offset, length)`` pairs into larger reads, yielding ``(start, end, covered_ranges)``."""
    start, end, covered_ranges = 0, 0, []
    for offset, length in ranges:
        if (
            covered_ranges
            and offset + length > end
            and (offset - end > max_gap or offset + length - start > max_read)
        ):
            yield start, end, covered_ranges
            covered_ranges = []
        start, end = (
            (start, max(end, offset + length))
            if covered_ranges
            else (offset, offset + length)
        )
        covered_ranges.append((offset, length))
    if covered_ranges:
        yield start, end, covered_ranges


def _get_records_uri(spark: SparkSession, location: str) -> str:
    return re.sub(r"^s3[an]:", "s3:", Location(spark, f"{location}/records").uri)


def _write_warc_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    level: int,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    filesystem, path = FileSystem.from_uri(folder)
    records = chain.from_iterable(
        _encode_batch(batch, date, level) for batch in batches
    )
    for first_record in records:
        filesystem.create_dir(path)
        temp_path = f"{path}/.{uuid.uuid4().hex}.open"
        content_hash = hashlib.sha1()
        index_entries = []
        size = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for member, metadata in chain([first_record], records):
                file.write(member)
                content_hash.update(member)
                index_entries.append((size, len(member), *metadata))
                size += len(member)
                if size >= file_bytes or len(index_entries) >= _MAX_RECORDS_PER_FILE:
                    break
        filename = f"{content_hash.hexdigest()}.warc.gz"
        filesystem.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch(
            [[filename] * len(index_entries), *map(list, zip(*index_entries))],
            schema=_to_arrow_schema(INDEX_SCHEMA),
        )


def _encode_batch(
    batch: pa.RecordBatch, date: str, level: int
) -> Iterator[tuple[bytes, tuple]]:
    metadata_rows = zip(
        *(
            batch[name].to_pylist()
            for name in ("page_id", "url", "digest", "original_id", "original_url")
        )
    )
    for (page_id, url, digest, original_id, original_url), payload in zip(
        metadata_rows, batch["payload"]
    ):
        capture = Capture(page_id, url, digest)
        original = (
            None
            if original_id in (None, page_id)
            else Capture(original_id, original_url, digest)
        )
        member = encode_record(capture, payload.as_py(), date, original, level)
        yield member, (
            *capture,
            "revisit" if original else "response",
            capture.record_id,
        )


def _read_batches(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = FileSystem.from_uri(folder)
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for num_read, record in enumerate(_fetch_records(filesystem, path, batch), 1):
            buffer.append(record)
            buffered_bytes += len(record.payload)
            if buffered_bytes >= _BATCH_BYTES or num_read == len(batch):
                records = pa.record_batch(
                    list(map(list, zip(*buffer))),
                    schema=_to_arrow_schema(_RECORD_SCHEMA),
                )
                yield records.add_column(
                    0, "page", batch["page"][num_read - len(buffer) : num_read]
                )
                buffer, buffered_bytes = [], 0


def _fetch_records(
    filesystem: FileSystem, path: str, batch: pa.RecordBatch
) -> Iterator[Record]:
    rows = zip(*(batch[name].to_pylist() for name in ("file", "offset", "length")))
    for filename, file_rows in groupby(rows, key=lambda row: row[0]):
        if filename is None:
            raise ValueError("a revisit refers to a response that the index lacks")
        with filesystem.open_input_file(f"{path}/{filename}") as file:
            for start, end, covered_ranges in coalesce_ranges(
                [row[1:] for row in file_rows]
            ):
                chunk = memoryview(file.read_at(end - start, start))
                for offset, length in covered_ranges:
                    try:
                        yield decode_record(
                            chunk[offset - start : offset - start + length]
                        )
                    except ValueError as error:
                        raise ValueError(
                            f"{filename} at offset {offset}: {error}"
                        ) from error


def _to_arrow_schema(ddl: str) -> pa.Schema:
    arrow_types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema(
        {
            name: arrow_types[type_name]
            for name, type_name in map(str.split, ddl.split(","))
        }
    )
