"""Test CSV ingestion against Python's csv reader, using synthetic files that include edge-case lines."""

import csv
import gzip
import random

import pytest

from cohortlens.plans import ingestion, ingestion_sql
from cohortlens.schema import DELIVERY_FIELDS
from cohortlens.sources.csv_files import read_csv_delivery, write_csv_files
from tests.support import made_up
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_connection,
)


def reference_csv_scan(files: dict[str, list[str]], fields) -> list[tuple]:
    csv.field_size_limit(1_000_000)
    records = [
        (name, record)
        for name in sorted(files)
        for record in csv.DictReader(files[name])
    ]
    return [
        (row_idx, name, *(record.get(field) or "" for field in fields))
        for row_idx, (name, record) in enumerate(records, 1)
    ]


def test_archived_files_round_trip_when_split_into_parts(spark, tmp_path):
    archive = made_up.odd_trial()["csv_lines"]
    files = {}
    for name, _, line in sorted(archive):
        files.setdefault(name, []).append(line)
    output_dir = tmp_path / "unpacked here"

    write_csv_files(
        spark.createDataFrame(made_up.to_arrow_table("csv_lines", archive)),
        str(output_dir),
        lines_per_part=100,
    )

    parts = list(output_dir.glob(f"file={sorted(files).index('b.csv')}/*/part-*"))
    assert len(parts) > 2
    assert {part.read_text().splitlines()[0] for part in parts} == {files["b.csv"][0]}
    assert_same_rows(
        read_csv_delivery(spark, str(output_dir)),
        reference_csv_scan(files, DELIVERY_FIELDS),
    )


def test_preserves_row_order_across_input_splits(spark, tmp_path, configure):
    rng = random.Random(5)

    def make_random_line() -> str:
        cells = [
            "".join(rng.choices('ab ,"\\é#\t', k=rng.randrange(5)))
            for _ in range(rng.randrange(6))
        ]
        return made_up.csv_line(cells, rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))

    files = {
        "one+two 50%.csv": ["x,y,z", *(make_random_line() for _ in range(400))],
        "Second.csv": [
            '"z",note,x,x',
            *(make_random_line() for _ in range(400)),
            made_up.csv_line(['long, "very" ' * 20_000]),
        ],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text(
            "\r\n".join(lines), encoding="utf-8-sig", newline=""
        )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )

    assert_same_rows(
        read_csv_delivery(spark, str(tmp_path), "xyz"), reference_csv_scan(files, "xyz")
    )


def test_reads_single_file_with_empty_header(spark, tmp_path):
    (tmp_path / "only.csv").write_text("\nx\n1\n")
    df = read_csv_delivery(spark, str(tmp_path / "only.csv"), ["x"])
    assert_same_rows(df, [(1, "only.csv", ""), (2, "only.csv", "")])


@pytest.mark.parametrize(
    "query", [ingestion.csv_scan, ingestion.rebuild_store_from_csv]
)
def test_supports_arbitrary_archived_file_names(spark, tmp_path, query):
    names = [
        "",
        "A.csv",
        "_batch",
        ".",
        "../up",
        "x" * 200,
        "выгрузка_лаборатории_январь.csv" * 3,
        "検査室の一月の出力" * 12,
    ]
    lines = []
    for file_idx, name in enumerate(names):
        rows = [
            made_up.make_delivery_row(0, sample=sample, b_cell=str(file_idx))
            for sample in ("shared", f"own{file_idx}")
        ]
        records = [
            DELIVERY_FIELDS,
            *([row[field] for field in DELIVERY_FIELDS] for row in rows),
        ]
        lines += [
            (name, line_no, made_up.csv_line(record))
            for line_no, record in enumerate(records)
        ]
    data_dir = made_up.write_data_dir(tmp_path, {"csv_lines": lines})
    expected_sql = getattr(ingestion_sql, query.__name__.upper())
    assert_matches_sql(
        query(spark, data_dir).toArrow(),
        create_duckdb_connection(data_dir),
        expected_sql,
    )


def test_directory_scan_reads_csv_files_and_reports_skipped_files(
    spark, tmp_path, caplog
):
    (tmp_path / "партия [2].CSV").write_text("x\n2\n")
    (tmp_path / "batch3.csv.gz").write_bytes(gzip.compress(b"y,x\n0,3\n"))
    (tmp_path / "README.txt").write_text("x\nnot a row\n")
    expected = [(1, "batch3.csv.gz", "3"), (2, "партия [2].CSV", "2")]
    assert_same_rows(read_csv_delivery(spark, str(tmp_path), ["x"]), expected)
    assert "README.txt" in caplog.text

    (tmp_path / "_batch1.csv").write_text("x\n1\n")
    with pytest.raises(ValueError, match="rename .*_batch1.csv"):
        read_csv_delivery(spark, str(tmp_path), ["x"])


def test_staged_data_excludes_unknown_columns_and_file_paths(spark, tmp_path):
    (tmp_path / "only.csv").write_text("comment,x\na long remark,1\n")
    read_csv_delivery(
        spark, str(tmp_path / "only.csv"), ["x"], scratch=str(tmp_path / "scratch")
    )
    staged_df = spark.read.parquet(str(tmp_path / "scratch/fields"))
    assert [
        name for name, dtype in staged_df.dtypes if dtype not in ("int", "bigint")
    ] == ["x"]
