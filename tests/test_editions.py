from pathlib import Path

import pytest

from cohortlens.jobs.reports import read_dashboard
from cohortlens.sources.editions import get_current_version_path, new_edition
from tests.support.stores import SimulatedCrash


def test_version_becomes_current_only_after_commit(spark, tmp_path):
    base_path = str(tmp_path / "results")
    with new_edition(spark, base_path) as first_path:
        assert get_current_version_path(spark, base_path) is None
    with pytest.raises(SimulatedCrash), new_edition(
        spark, base_path
    ) as uncommitted_path:
        Path(uncommitted_path).mkdir()
        raise SimulatedCrash
    assert get_current_version_path(spark, base_path) == first_path

    Path(base_path, "edition-notes").mkdir()
    with new_edition(spark, base_path) as latest_path:
        assert first_path < uncommitted_path < latest_path
    assert get_current_version_path(spark, base_path) == latest_path


def test_concurrent_writers_get_distinct_directories(spark, tmp_path):
    with new_edition(spark, str(tmp_path)) as first_path, new_edition(
        spark, str(tmp_path)
    ) as second_path:
        assert first_path != second_path
    assert get_current_version_path(spark, str(tmp_path)) == max(
        first_path, second_path
    )


def test_reading_unpublished_dashboard_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no published dashboard"):
        read_dashboard(spark, str(tmp_path))
