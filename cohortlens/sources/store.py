"""A directory of Parquet tables with atomic multi-table loads.

::

    <location>/<table>/load=<n>/*.parquet    rows appended to the table by load n
    <location>/edition-<v>/<table>/...       same layout, used after the store has been replaced
    <location>/_loads/<version>.json         manifest; the latest records the active edition and committed loads

Spark commits one table at a time, but a load spans several. Readers therefore see only the loads in
the latest manifest, which is written last and is immutable. A load or replacement that fails before then
stays invisible and is overwritten by the next attempt. Only one writer per location is supported at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from copy import deepcopy
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from cohortlens.runtime import run_concurrently
from cohortlens.schema import BUCKET_KEYS
from cohortlens.sources.buckets import BucketSpec
from cohortlens.sources.files import Location


def _empty_state(edition: str = "") -> dict:
    return {
        "id": uuid.uuid4().hex,
        "edition": edition,
        "loads": 0,
        "progress": {},
        "tables": {},
    }


class Store:
    """A snapshot of the tables at ``location`` when opened, plus this instance's own writes.

    Tables used for key lookups during loads are bucketed by that key. The number of ``buckets`` is fixed
    when a table is created and defaults to one per core.

    Attributes:
        staged_rows: Row count of this instance's most recent write to each table.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.staged_rows: dict[str, int] = {}
        self._buckets = buckets or spark.sparkContext.defaultParallelism
        self._staged_bucketing: dict[str, BucketSpec | None] = {}
        self._version = self._newest_version()
        self._state = (
            json.loads(self._manifest(self._version).read_text())
            if self.exists
            else _empty_state()
        )

    @property
    def exists(self) -> bool:
        """Whether a manifest has been committed at this location."""
        return self._version > 0

    @property
    def id(self) -> str:
        """The store ID, which is stable across loads and changes when the store is replaced."""
        return self._state["id"]

    @property
    def loads(self) -> int:
        """The number of committed loads, which is also the next load ID."""
        return self._state["loads"]

    @property
    def progress(self) -> Mapping[str, int]:
        """The committed offset of each source, such as a stream's last batch ID."""
        return self._state["progress"]

    @property
    def keys(self) -> dict[str, str | None]:
        """The bucket key of each table, or ``None`` for unbucketed tables."""
        return {
            table: (bucket_spec := self._bucketing(table)) and bucket_spec.key
            for table in self._state["tables"]
        }

    def has(self, table: str) -> bool:
        """Return whether any committed load has written the table."""
        return table in self._state["tables"]

    def folder(self, table: str) -> str:
        """Return the directory containing the table's load partitions."""
        return "/".join(
            filter(None, [self.location, self._state.get("edition"), table])
        )

    def read(self, table: str, since: int = 0) -> DataFrame:
        """Read rows from load ``since`` onward, with their ``load`` column. Other partitions are never listed."""
        if not self.has(table):
            raise FileNotFoundError(
                f"no finished load has written {table} to {self.location}"
            )
        metadata = self._state["tables"][table]
        table_path = self.folder(table)
        schema = StructType.fromJson(metadata["schema"]).add("load", "long")
        ranges = [
            (max(first, since), last)
            for first, last in metadata["load_ranges"]
            if last >= since
        ]
        load_ids = [
            load_id for first, last in ranges for load_id in range(first, last + 1)
        ]
        if not load_ids:
            return self.spark.createDataFrame([], schema)
        if bucket_spec := self._bucketing(table):
            load_filter = " OR ".join(
                f"load BETWEEN {first} AND {last}" for first, last in ranges
            )
            return bucket_spec.read(
                self.spark, table_path, schema, load_ids, self.id
            ).where(load_filter)
        partition_paths = (f"{table_path}/load={load_id}" for load_id in load_ids)
        return (
            self.spark.read.schema(schema)
            .option("basePath", table_path)
            .parquet(*partition_paths)
        )

    def read_latest(self, table: str) -> DataFrame:
        """Read the latest snapshot of a table that every load writes in full."""
        return self.read(table, since=self.loads - 1).drop("load")

    def stage(
        self,
        tables: Mapping[str, DataFrame],
        keys: Mapping[str, str | None] = BUCKET_KEYS,
    ) -> dict[str, DataFrame]:
        """Write tables for the next load and read them back. Other readers see them only after ``commit``.

        A new table is bucketed by its entry in ``keys``.
        """

        def stage_table(table: str, df: DataFrame) -> DataFrame:
            path = f"{self.folder(table)}/load={self.loads}"
            observation = Observation()
            if bucket_spec := self._staged_bucketing[table]:
                bucket_spec.write(
                    bucket_spec.dealt(df).observe(
                        observation, expr("count(*) AS rows")
                    ),
                    path,
                )
            else:
                df.observe(observation, expr("count(*) AS rows")).write.parquet(
                    path, mode="overwrite"
                )
            self.staged_rows[table] = observation.get["rows"]
            return self.spark.read.schema(df.schema).parquet(path)

        self._require_current()
        for table in tables:
            new_spec = (
                BucketSpec(keys[table], self._buckets) if keys.get(table) else None
            )
            self._staged_bucketing[table] = (
                self._bucketing(table) if self.has(table) else new_spec
            )
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark,
                    *(partial(stage_table, *item) for item in tables.items()),
                ),
            )
        )

    def commit(
        self, staged: Mapping[str, DataFrame], progress: Mapping[str, int] | None = None
    ) -> None:
        """Atomically commit the staged load together with the source offsets in ``progress``."""
        state = deepcopy(self._state)
        for table, df in staged.items():
            new_entry = {
                "schema": df.schema.jsonValue(),
                "bucketing": self._staged_bucketing.get(table),
                "load_ranges": [],
            }
            ranges = state["tables"].setdefault(table, new_entry)["load_ranges"]
            first = (
                ranges.pop()[0]
                if ranges and ranges[-1][1] == self.loads - 1
                else self.loads
            )
            ranges.append([first, self.loads])
        state["loads"] += 1
        state["progress"].update(progress or {})
        self._require_current()
        self._manifest(self._version + 1).create(json.dumps(state))
        self._version, self._state = self._version + 1, state

    def append(
        self, tables: Mapping[str, DataFrame], progress: Mapping[str, int] | None = None
    ) -> None:
        """Append rows to multiple tables in a single atomic load."""
        self.commit(self.stage(tables), progress)

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        progress: Mapping[str, int] | None = None,
        keys: Mapping[str, str | None] = BUCKET_KEYS,
    ) -> None:
        """Atomically replace the store's contents with ``tables`` as its only load.

        The new tables are written alongside the old ones, which stay readable until the new manifest is committed.
        Old files are retained for active readers; delete them once those readers have finished.
        """
        previous_state, self._state = self._state, _empty_state(
            f"edition-{self._version + 1}" if self.exists else ""
        )
        try:
            self.commit(self.stage(tables, keys), progress)
        finally:
            if not self.loads:
                self._state = previous_state

    def _bucketing(self, table: str) -> BucketSpec | None:
        stored_spec = self._state["tables"][table].get("bucketing")
        return stored_spec and BucketSpec(*stored_spec)

    def _manifest(self, version: int) -> Location:
        return Location(self.spark, f"{self.location}/_loads/{version:08d}.json")

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous from 1, so no listing is needed."""
        upper_bound = 1
        while self._manifest(upper_bound).exists():
            upper_bound *= 2
        versions = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            versions, True, key=lambda version: not self._manifest(version).exists()
        )

    def _require_current(self) -> None:
        """Raise if another writer has committed, so that a stale writer cannot overwrite that load."""
        if self._manifest(self._version + 1).exists():
            raise RuntimeError(
                f"another job has changed the store at {self.location}; run this one again"
            )
