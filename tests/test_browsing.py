import pytest
from pyspark.sql.functions import desc

from cohortlens.operators import browsing
from cohortlens.plans import frequencies, frequencies_sql
from cohortlens.sources.tables import open_trial
from tests.support import made_up
from tests.support.compare import assert_matches_sql, create_duckdb_connection


@pytest.fixture(scope="module")
def mostly_orphans(tmp_path_factory) -> str:
    """Write a trial whose orphan count rows (no matching sample) sort first by ID and by descending B cell count."""
    orphans = [(f"lost{index}", 900, 1, 1, 1, 1) for index in range(40)]
    trial = {
        **made_up.TINY_TRIAL,
        "cell_counts": made_up.TINY_TRIAL["cell_counts"] + orphans,
    }
    return made_up.write_data_dir(tmp_path_factory.mktemp("mostly-orphans"), trial)


def test_preview_skips_orphan_rows(spark, mostly_orphans):
    preview = frequencies.head_tail(spark, mostly_orphans).toArrow()
    assert_matches_sql(
        preview, create_duckdb_connection(mostly_orphans), frequencies_sql.HEAD_TAIL
    )


def test_pagination_returns_each_row_once_beyond_top_k_limit(
    spark, mostly_orphans, monkeypatch
):
    monkeypatch.setattr(browsing, "MAX_TOP_ROWS", 8)
    tables = open_trial(spark, mostly_orphans)
    predicate = "population = 'b_cell'"
    pages = [
        browsing.get_frequency_page(
            tables, page, predicate, [desc("count")], 4
        ).collect()
        for page in range(1, 5)
    ]

    assert [len(page) for page in pages] == [4, 4, 2, 0]
    all_rows = (
        frequencies.relative_frequencies(spark, mostly_orphans)
        .where(predicate)
        .collect()
    )
    expected = enumerate(
        sorted(all_rows, key=lambda row: (-row["count"], row.sample)), 1
    )
    assert [tuple(row) for page in pages for row in sorted(page)] == [
        (position, *row) for position, row in expected
    ]
    with pytest.raises(ValueError):
        browsing.get_frequency_page(tables, page=0)
