"""Parquet tables bucketed and sorted by a key, so that joins on that key avoid a shuffle.

Spark reads bucketing metadata only from its catalog. The tables registered here are external, so no
data is lost when their catalog entries are dropped, as happens when a session without a metastore ends.
"""

import hashlib
import threading
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens.functions import literal, quoted
from cohortlens.sources.files import Location

_TABLE_PREFIX = "spark_catalog.default.cohortlens_"
_catalog_lock = threading.Lock()


class BucketSpec(NamedTuple):
    """A table's bucketing column and number of buckets."""

    key: str
    buckets: int

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the bucket key into one partition per bucket."""
        return df.repartition(self.buckets, self.key)

    def write(self, df: DataFrame, folder: str) -> None:
        """Write bucketed, sorted Parquet files: one per bucket if ``df`` was repartitioned with ``dealt``."""
        spark = df.sparkSession
        table_name = _TABLE_PREFIX + uuid.uuid4().hex
        writer = df.write.bucketBy(self.buckets, self.key).sortBy(self.key)
        writer.saveAsTable(
            table_name, "parquet", "overwrite", path=Location(spark, folder).absolute
        )
        spark.sql(f"DROP TABLE {table_name}")

    def read(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        load_ids: Sequence[int],
        store_id: str,
    ) -> DataFrame:
        """Read a bucketed table with at least the given ``load=<n>`` partitions registered.

        ``store_id`` distinguishes stores that have used the same path.
        """
        location = Location(spark, folder).absolute
        table_name = (
            _TABLE_PREFIX + hashlib.sha1(f"{store_id} {location}".encode()).hexdigest()
        )
        key = quoted(self.key)
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        with _catalog_lock:
            spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING parquet PARTITIONED BY (load)
                    CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS LOCATION {literal(location)}"""
            )
            spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(f'PARTITION (load={n})' for n in load_ids)}"
            )
            return spark.table(table_name)
