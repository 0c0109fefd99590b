"""Versioned output directories for publishing multiple files or tables atomically.

::

    <location>/edition-<number>-<id>/...           output of one write attempt
    <location>/edition-<number>-<id>/_PUBLISHED    commit marker, written last

The current version is the last directory, by name, with a commit marker. Each attempt writes to its own
directory, isolating it from readers and other attempts. Old versions are retained; delete them once unused.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cohortlens.sources.files import Location

_VERSION_DIR_PATTERN = re.compile(r"edition-(\d{8})-[0-9a-f]{8}")
_PUBLISHED_MARKER = "_PUBLISHED"


@contextmanager
def new_edition(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a new output path and publish it as the current version if the block succeeds."""
    version = 1 + max(
        (
            int(_VERSION_DIR_PATTERN.fullmatch(name)[1])
            for name in _list_version_dirs(spark, location)
        ),
        default=0,
    )
    version_path = f"{location}/edition-{version:08d}-{uuid.uuid4().hex[:8]}"
    yield version_path
    Location(spark, f"{version_path}/{_PUBLISHED_MARKER}").create("")


def get_current_version_path(spark: SparkSession, location: str) -> str | None:
    """Return the path of the latest published version, or ``None`` if there is none."""
    version_paths = (
        f"{location}/{name}" for name in reversed(_list_version_dirs(spark, location))
    )
    return next(
        (
            path
            for path in version_paths
            if Location(spark, f"{path}/{_PUBLISHED_MARKER}").exists()
        ),
        None,
    )


def _list_version_dirs(spark: SparkSession, location: str) -> list[str]:
    return [
        name
        for name in Location(spark, location).subfolders()
        if _VERSION_DIR_PATTERN.fullmatch(name)
    ]
