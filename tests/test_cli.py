"""End-to-end CLI tests that check each job's console output and written tables."""

import os

import pytest

from cohortlens.cli import COMMANDS, main
from cohortlens.jobs import reports
from cohortlens.operators.cohorts import CohortSnapshot
from cohortlens.plans import cohort_sql, frequencies_sql, inputs
from cohortlens.schema import DELIVERY_FIELDS, PANEL
from tests.support import made_up
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_connection,
)
from tests.support.expected_models import ExpectedModels
from tests.support.stores import SimulatedCrash, stopping


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", COMMANDS)
def test_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"cohortlens {command}" in capsys.readouterr().out


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert (
        main(
            [
                "rebuild",
                "--delivery",
                f"{tmp_path}/absent",
                "--store",
                f"{tmp_path}/store",
            ]
        )
        == 1
    )
    assert (
        main(
            [
                "responders",
                "--store",
                f"{tmp_path}/store",
                "--output",
                f"{tmp_path}/output",
            ]
        )
        == 1
    )
    assert capsys.readouterr().err.count("cohortlens: no ") == 2
    assert os.listdir(tmp_path) == []


def test_csv_files_are_loaded_and_appended(run, tmp_path):
    for name, samples in {
        "first.csv": ["s1", "s2"],
        "second.csv": ["s2", "s3"],
    }.items():
        rows = [made_up.make_delivery_row(0, sample=sample) for sample in samples] + [
            made_up.make_delivery_row(0, b_cell="?")
        ]
        lines = [
            DELIVERY_FIELDS,
            *([row[field] for field in DELIVERY_FIELDS] for row in rows),
        ]
        (tmp_path / name).write_text("\n".join(map(made_up.csv_line, lines)))

    store_arg = f"--store={tmp_path}/store"
    stdout = run("rebuild", "--delivery", tmp_path / "first.csv", store_arg)
    assert (
        "subjects: 1 rows\nsamples: 3 rows\ncell_counts: 2 rows\nskipped: 1 rows"
        in stdout
    )
    stdout = run(
        "append",
        "--delivery",
        tmp_path / "second.csv",
        "--delivery-format=csv",
        store_arg,
    )
    assert "|cell_counts|2|1|3|" in stdout.replace(" ", "")


def test_frequency_report_prints_row_count_and_preview(run, tiny_trial, tmp_path):
    lines = run(
        "frequencies", "--store", tiny_trial, "--output", tmp_path, "--show", 0
    ).splitlines()
    assert (lines[0], lines[2], len(lines)) == (
        "frequency_report: 50 rows",
        "smp01\t500\tb_cell\t100\t20.0",
        12,
    )
    assert set(os.listdir(tmp_path)) == {"frequency_report", "density_histogram"}


def test_baseline_report_writes_sorted_tables_for_selected_cohort(
    spark, run, tiny_trial, tmp_path
):
    def read_output(table: str) -> list[tuple]:
        return [
            tuple(row) for row in spark.read.parquet(str(tmp_path / table)).collect()
        ]

    run("baseline", "--store", tiny_trial, "--output", tmp_path)
    assert read_output("samples_by_project") == [("prj1", 6), ("prj2", 1)]
    assert read_output("subjects_by_response") == [("no", 3), ("yes", 4)]
    assert read_output("subjects_by_sex") == [("F", 2), ("M", 5)]
    assert read_output("avg_b_cell") == [("male_responders", 200.0)]

    run("baseline", "--store", tiny_trial, "--output", tmp_path, "--sample-type", "WB")
    assert (read_output("samples_by_project"), read_output("avg_b_cell")) == (
        [("prj1", 1)],
        [("male_responders", 10.0)],
    )


def test_responder_report_prints_findings_and_writes_tables(
    spark, run, odd_trial, tmp_path
):
    stdout = run("responders", "--store", odd_trial, "--output", tmp_path)
    assert "b_cell: significant trajectory difference" in stdout
    assert "b_cell on day 7: responders higher" in stdout
    assert [
        row.population
        for row in spark.read.parquet(str(tmp_path / "compare_responders")).collect()
    ] == list(PANEL)
    expected_tables = {
        "compare_responders",
        "cohort_percentages",
        "descriptive_summary",
        "box_summary",
        "box_outliers",
    }
    assert set(os.listdir(tmp_path)) == expected_tables


def test_dashboard_refresh_is_atomic(spark, run, tiny_trial, odd_trial, tmp_path):
    sql_by_table = {
        "overview": cohort_sql.DASHBOARD_OVERVIEW,
        "box_summary": cohort_sql.BOX_SUMMARY,
        "box_outliers": cohort_sql.BOX_OUTLIERS,
        "time_trend": cohort_sql.TIME_TREND,
        "baseline_summary": cohort_sql.BASELINE_SUMMARY,
        "frequency_report": frequencies_sql.RELATIVE_FREQUENCIES,
        "density_histogram": frequencies_sql.DENSITY_HISTOGRAM,
    }
    for store in (tiny_trial, odd_trial):
        run("dashboard", "--store", store, "--output", tmp_path)
    with stopping(CohortSnapshot, "__init__"), pytest.raises(SimulatedCrash):
        run("dashboard", "--store", tiny_trial, "--output", tmp_path)

    published = reports.read_dashboard(spark, str(tmp_path))
    assert set(published) == {*sql_by_table, "results_display"}
    for table, sql in sql_by_table.items():
        assert_matches_sql(
            published[table].toArrow(), create_duckdb_connection(odd_trial), sql
        )
    assert_same_rows(
        published["results_display"], ExpectedModels(odd_trial).results_display()
    )


def test_model_validation_writes_all_diagnostic_tables(spark, run, odd_trial, tmp_path):
    run("validate-model", "--store", odd_trial, "--output", tmp_path)
    expected = ExpectedModels(odd_trial)
    tables = set(os.listdir(tmp_path)) - {"key_figures"}
    assert len(tables) == 13
    for table in tables:
        actual = spark.read.parquet(str(tmp_path / table)).toArrow()
        if hasattr(expected, table):
            assert_same_rows(actual, getattr(expected, table)(), tolerance=1e-7)
        else:
            assert_matches_sql(
                actual,
                create_duckdb_connection(odd_trial),
                getattr(cohort_sql, table.upper()),
            )


def test_predefined_query_runs_by_name(spark, run, tiny_trial, tmp_path):
    run(
        "query",
        "--name",
        "cluster_size_distribution",
        "--data-dir",
        tiny_trial,
        "--output",
        tmp_path,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "cluster_size_distribution")),
        [(1, 6), (2, 1)],
    )


def test_query_accepts_only_supported_options(run, tiny_trial, capsys):
    def run_query(name: str, *options) -> list[list[str]]:
        stdout = run(
            "query", "--name", name, "--data-dir", tiny_trial, *options
        ).replace(" ", "")
        return [
            line.strip("|").split("|")
            for line in stdout.splitlines()
            if line.startswith("|")
        ][1:]

    visits = run_query("decoded_subjects", "--subject", "subj1")
    assert [(row[2], row[7], row[9], row[10]) for row in visits] == [
        ("melanoma", "smp01", "0", "100"),
        ("melanoma", "smp08", "0", "10"),
        ("melanoma", "smp09", "1", "80"),
    ]
    assert {
        row[1] for row in run_query("population_trend", "--population", "nk_cell")
    } == {"nk_cell"}
    page = run_query(
        "browse_frequencies",
        "--where",
        "true",
        "--sort-by",
        "count",
        "--no-descending",
        "--page",
        4,
    )
    assert [(int(row[0]), int(row[4])) for row in page] == list(
        enumerate([200, 200, 250, 300, 300], 46)
    )

    assert (
        main(["query", "--name", "time_trend", "--data-dir", tiny_trial, "--page", "2"])
        == 1
    )
    assert "time_trend has no option page" in capsys.readouterr().err


def test_stream_rerun_without_new_data_is_idempotent(run, odd_trial, tmp_path):
    args = (
        "stream-visits",
        "--inbox",
        inputs.delivery_path(odd_trial),
        "--output",
        tmp_path,
        "--show",
        1000,
    )
    first_stdout = run(*args)
    assert "p000" in first_stdout
    assert run(*args) == first_stdout
