"""Cluster execution helpers: reliable checkpoints, size-checked broadcasts and concurrent actions."""

import logging
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.functions import quoted

logger = logging.getLogger("cohortlens")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_BYTES = 32 * 1024 * 1024

_FIXED_WIDTH = ("boolean", "int", "bigint", "double")
_folder_lock = threading.Lock()
_marked_for_broadcast: WeakSet[DataFrame] = WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="cohortlens-")
            )
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(
    frame: DataFrame, folder: str, *partition_by: str
) -> DataFrame:
    """Materialize ``frame`` as Parquet in a new ``folder`` to allow column and partition pruning."""
    # Dictionary encoding costs more than it saves on a table that is read only a few times.
    frame.write.option("parquet.enable.dictionary", "false").partitionBy(
        *partition_by
    ).parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def create_local_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as a file listing, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = [list(column) for column in zip(*rows)] or [[]] * len(struct_type)
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(struct_type)), struct_type
    )


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize_with_metrics(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and evaluate the named SQL aggregates over it in the same pass."""
    observation = Observation()
    metrics = [
        expr(f"{aggregate} AS {quoted(name)}") for name, aggregate in aggregates.items()
    ]
    return materialize(frame.observe(observation, *metrics)), observation.get


def materialize_with_size(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Call ``materialize_with_metrics`` with an extra ``size`` metric, the DataFrame's size in bytes."""
    return materialize_with_metrics(frame, size=_total_bytes_sql(frame), **aggregates)


def measure_size_bytes(frame: DataFrame) -> int:
    """Compute the same size in bytes as ``materialize_with_size`` without materializing ``frame``."""
    return frame.selectExpr(_total_bytes_sql(frame)).first()[0]


def _total_bytes_sql(frame: DataFrame) -> str:
    size_exprs = [str(8 * len(frame.columns))]
    variable_width_columns = (
        quoted(name) for name, dtype in frame.dtypes if dtype not in _FIXED_WIDTH
    )
    size_exprs += [
        f"coalesce(octet_length(string({name})), 0)" for name in variable_width_columns
    ]
    return f"coalesce(sum({' + '.join(size_exprs)}), 0)"


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which for a scan is based on file sizes."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def will_broadcast(frame: DataFrame) -> bool:
    """Return whether ``frame`` was hinted by ``broadcast_if_small`` or is within the auto-broadcast threshold."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return frame in _marked_for_broadcast or estimate_size_bytes(frame) <= threshold


def fits_broadcast_limit(size: int) -> bool:
    """Return whether ``size`` bytes is within the broadcast limit."""
    return size <= BROADCAST_BYTES


def broadcast_if_small(frame: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if the measured ``size`` is within the limit; otherwise joins shuffle ``frame``."""
    if not fits_broadcast_limit(size):
        return frame
    hinted_df = frame.hint("broadcast")
    _marked_for_broadcast.add(hinted_df)
    return hinted_df


def materialize_lookup(frame: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and broadcast it only if its measured size is within the limit."""
    materialized_df, metrics = materialize_with_size(frame)
    return broadcast_if_small(materialized_df, metrics["size"])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
