"""Read and write CSV deliveries whose files have headers with different column orders.

Spark's CSV source applies one header to a whole directory and does not preserve row order. The loader
needs each file's own header and the source order, so the headers are read first, the files are then
scanned once as splittable text, and only the requested fields are staged as Parquet.

Driver memory use is one entry per file or input split, as with Spark's own scan planning.
"""

import json
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions import aggregates, literal, quoted
from cohortlens.runtime import (
    create_local_dataframe,
    logger,
    materialize_as_parquet,
    new_scratch_path,
)
from cohortlens.schema import DELIVERY_FIELDS
from cohortlens.sources.files import Location, escape_glob, require_path

LINES_PER_PART = 250_000

# Written by ``write_csv_files`` to map each partition directory to its original file name.
NAMES_FILE = "_names.json"

_CSV_NAME_PATTERN = (
    r"(?is)\A(?:.*\.csv(?:\.(?:gz|bz2|deflate|lz4|snappy|zst))?|part-\d+.*\.txt)$"
)
_MAX_CONCURRENT_HEADER_READS = 16

# Matches a comma and the following field, either double-quoted (with inner quotes doubled) or unquoted.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'
_SPLIT_FIELDS_SQL = f"""
    CASE WHEN NOT contains(value, '"') THEN split(value, ',')
         ELSE transform(
             regexp_extract_all(concat(',', value), {literal(_FIELD_PATTERN)}),
             field -> if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field))
    END"""


class _FilePart(NamedTuple):
    """A physical file and the name of the logical delivery file it belongs to."""

    file_name: str
    path: str
    location: Location


def read_csv_delivery(
    spark: SparkSession,
    path: str,
    fields: Sequence[str] = DELIVERY_FIELDS,
    scratch: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory into ``row_idx``, ``file_name`` and one string column per entry in ``fields``.

    In a directory, ``*.csv`` files are read, compressed or not, and other files are skipped with a warning.
    A CSV file that Spark would treat as hidden raises ``ValueError``. An entry may itself be a directory of
    part files, each with a header, which is how Spark and ``write_csv_files`` write large files.

    Rows are numbered from 1, ordered by file name, part and line. Empty lines are skipped, and fields missing
    from a line or header default to ``''``. Quoted fields may contain commas and quotes, but multiline records
    are not supported. The result is backed by a staged copy under ``scratch``, by default a new shared directory.
    """
    root = Location(spark, require_path(spark, path, "CSV input"))
    parts = _list_parts(spark, root)
    with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
        headers = list(pool.map(_read_header, parts))
    # If a header has duplicate column names, use the last occurrence.
    positions = [
        list(map({name: pos for pos, name in enumerate(header)}.get, fields))
        for header in headers
    ]
    mapping_rows = [
        (part.location.scan_uri, part_idx, positions[part_idx])
        for part_idx, part in enumerate(parts)
    ]
    column_mapping = create_local_dataframe(
        spark, "uri string, part int, places array<int>", mapping_rows
    )

    file_filter = (
        "true"
        if root.is_file()
        else f"_metadata.file_name RLIKE {literal(_CSV_NAME_PATTERN)}"
    )
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(escape_glob(root.absolute))
        .where(f"{file_filter} AND value != ''")
        .selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS _split",
            "monotonically_increasing_id() AS _line",
            f"{_SPLIT_FIELDS_SQL} AS cells",
        )
        .join(column_mapping.hint("broadcast"), "uri", "left")
        .selectExpr(
            "coalesce(part, raise_error('a file arrived while the delivery was being read: ' || uri)) AS _part",
            "_split",
            "_line",
            *(
                f"coalesce(get(cells, places[{index}]), '') AS {quoted(field)}"
                for index, field in enumerate(fields)
            ),
        )
    )
    # Materializing also pins the input splits and their row order, which the line IDs depend on.
    staged = materialize_as_parquet(
        lines, f"{scratch or new_scratch_path(spark, 'delivery')}/fields"
    )
    return (
        staged.join(
            _describe_splits(staged, parts, headers).hint("broadcast"),
            ["_part", "_split"],
        )
        .where("_line >= _first_line")
        .selectExpr(
            "_line - _first_line + _first_row AS row_idx",
            "_file_name AS file_name",
            *map(quoted, fields),
        )
    )


def _list_parts(spark: SparkSession, root: Location) -> list[_FilePart]:
    """List the files to read, in source order."""
    files, names = root.files(), {}
    if any(file.path == NAMES_FILE for file in files):
        names = json.loads(Location(spark, f"{root.absolute}/{NAMES_FILE}").read_text())
    parts, is_file = [], root.is_file()
    for file in files:
        segments = file.path.split("/")
        is_csv = is_file or re.match(_CSV_NAME_PATTERN, segments[-1])
        is_hidden = any(s[0] in "_." for s in segments)
        if is_csv and is_hidden:
            raise ValueError(
                f"Spark does not read names that begin with '_' or '.'; rename {file.location.absolute}"
            )
        if is_csv:
            parts.append(
                _FilePart(names.get(segments[0], segments[0]), file.path, file.location)
            )
        elif not is_hidden:
            logger.warning(
                "left out, because it is not named like a CSV file: %s",
                file.location.absolute,
            )
    return sorted(parts, key=lambda part: (part.file_name, part.path))


def _read_header(part: _FilePart) -> list[str]:
    line = part.location.first_line()
    names = re.findall(_FIELD_PATTERN, f",{line}") if line else []
    return [
        name[1:-1].replace('""', '"') if name.startswith('"') else name
        for name in names
    ]


def _describe_splits(
    staged: DataFrame, parts: Sequence[_FilePart], headers: Sequence[Sequence[str]]
) -> DataFrame:
    """Return each input split's file name and the line ID and row number of its first non-header line."""
    splits = (
        staged.groupBy("_part", "_split")
        .agg(*aggregates(first_line="min(_line)", lines="count(*)"))
        .collect()
    )
    split_offsets, next_row = [], 1
    for part, split, first_line, line_count in sorted(splits):
        header_lines = int(split == 0 and bool(headers[part]))
        split_offsets.append(
            (part, split, parts[part].file_name, first_line + header_lines, next_row)
        )
        next_row += line_count - header_lines
    schema = "_part int, _split bigint, _file_name string, _first_line bigint, _first_row bigint"
    return create_local_dataframe(staged.sparkSession, schema, split_offsets)


def write_csv_files(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write a DataFrame of ``file_name``, ``line_no`` and ``line`` to a new directory of CSV files.

    File names can be arbitrary strings, so each file is written to ``file=<rank>/part=<n>/`` and its name is
    recorded in ``NAMES_FILE``. Files are split into parts, each with the header, so no task writes a huge file.
    """
    spark = lines.sparkSession
    parts = lines.selectExpr(
        "file_name",
        f"lpad(greatest(line_no, 0) div {lines_per_part}, 19, '0') AS part",
        "line_no",
        "line",
    )
    first_lines = (
        parts.groupBy("file_name", "part")
        .agg(*aggregates(first="min(struct(line_no, line))"))
        .collect()
    )
    headers, repeated_headers = {}, []
    for name, part, first_line in sorted(first_lines):
        if headers.setdefault(name, first_line) != first_line:
            repeated_headers.append((name, part, *headers[name]))
    ranks = create_local_dataframe(
        spark, "file int, file_name string", list(enumerate(headers))
    )
    (
        parts.union(
            create_local_dataframe(
                spark,
                "file_name string, part string, line_no bigint, line string",
                repeated_headers,
            )
        )
        .join(ranks.hint("broadcast"), "file_name")
        .select("file", "part", "line_no", "line")
        .repartition("file", "part")
        .sortWithinPartitions("file", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("file", "part")
        .text(folder)
    )
    Location(spark, f"{folder}/{NAMES_FILE}").create(
        json.dumps({f"file={n}": name for n, name in enumerate(headers)})
    )
