"""An exactly-once streaming sink for ``Store``, with merge-on-read upserts.

Parquet does not support in-place updates, so each batch writes only the keys it changed and sets
``replaces`` on those written by an earlier batch. Use ``read_current_rows`` to read such a table.
"""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortlens.functions import aggregates
from cohortlens.runtime import materialize_lookup
from cohortlens.sources.store import Store

_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    _PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


class MicroBatch(NamedTuple):
    """A micro-batch, the store as of the previous batch, and the query ID, which is stable across restarts.

    Entries that a stage adds to ``progress`` are committed atomically with its load.
    """

    rows: DataFrame
    store: Store
    stream_id: str
    progress: dict[str, int]


# Callback that stages a batch's tables in its store and returns them in the same form as ``Store.stage``.
Stage = Callable[[MicroBatch], Mapping[str, DataFrame]]


def write_to_store(
    stream: DataFrame,
    location: str,
    checkpoint: str,
    stage: Stage,
    mode: str = "update",
    interval: str | None = None,
    after_commit: Callable[[Store], None] | None = None,
) -> StreamingQuery:
    """Start a query that commits the tables staged by ``stage`` as one load per micro-batch.

    With an ``interval`` such as ``"1 minute"`` the query keeps running; otherwise it stops after processing
    all available data. ``after_commit`` runs after every load and runs again on restart if it was interrupted.
    """
    spark = stream.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(spark, location)
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if batch_id <= store.progress.get(stream_id, -1):
            # The load was committed but the checkpoint was not. Consume the replayed batch so Spark saves its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            batch = MicroBatch(batch_df, store, stream_id, {stream_id: batch_id})
            store.commit(stage(batch), batch.progress)
        if after_commit is not None:
            after_commit(store)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    with _settings_lock, _use_rocksdb_state_store(spark):
        return writer.foreachBatch(write_batch).start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use RocksDB unless a state store provider is configured, as per-sample state outgrows the heap."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
    ]
    override_keys = unset_keys if _PROVIDER_SETTING in unset_keys else []
    for key in override_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in override_keys:
            spark.conf.unset(key)


def earliest_per_key(
    stream: DataFrame,
    key: str,
    order_exprs: Mapping[str, str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Track the minimum of each of ``order_exprs`` per key, emitting a key only when a batch lowers a minimum.

    ``value_cols`` come from the row that minimizes the first ordering expression. There is no watermark,
    because duplicates can arrive arbitrarily late. Spark gives all rows in a batch the same timestamp, even
    on replay, so the state uses it to distinguish the current batch from earlier ones.
    """
    primary_order = next(iter(order_exprs.values()))
    changed_condition = " OR ".join(
        f"min_by(_batch, {expr}) = max(_batch)" for expr in order_exprs.values()
    )
    agg_exprs = aggregates(
        **{name: f"min({expr})" for name, expr in order_exprs.items()},
        **{column: f"min_by({column}, {primary_order})" for column in value_cols},
        replaces="min(_batch) < max(_batch)",
        _changed=changed_condition,
    )
    timestamped = stream.selectExpr("*", "current_timestamp() AS _batch")
    return timestamped.groupBy(key).agg(*agg_exprs).where("_changed").drop("_changed")


def read_current_rows(store: Store, table: str, key: str) -> DataFrame:
    """Read a table without its superseded rows. The table is not shuffled as long as few keys were updated."""
    history = store.read(table)
    latest_loads = materialize_lookup(
        history.where("replaces").groupBy(key).agg(*aggregates(_newest="max(load)"))
    )
    current = history.join(latest_loads, key, "left").where(
        "load = coalesce(_newest, load)"
    )
    return current.drop("load", "replaces", "_newest")
