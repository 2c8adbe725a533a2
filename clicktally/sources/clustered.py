"""Tables bucketed by click id, so joins on that key avoid a shuffle."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.sources.tables import Table


class ClickBucketedTable(Table):
    """A table bucketed by ``click_id``, with the bucket spec stored in the catalog for readers.

    Each bucket is read by one task, so null click ids and the hot keys in ``hot_ids`` would cause
    skew. Those rows are written to an overflow partition that is read without bucketing.
    ``buckets`` and ``hot_ids`` only affect writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        buckets: int = 1,
        hot_ids: Collection[int] = (),
    ):
        super().__init__(spark, name)
        self._buckets = buckets
        self._hot_ids = list(hot_ids)

    def read(self) -> DataFrame:
        return self._scan().drop("overflow")

    def bucketed_rows(self) -> DataFrame:
        """Read the non-overflow rows, which are evenly distributed across the buckets."""
        return self._scan().filter(~F.col("overflow")).drop("overflow")

    def overflow_rows(self) -> DataFrame:
        """Read the overflow rows as plain Parquet files, so tasks are split by size."""
        unbucketed_df = self.spark.read.schema(self._scan().schema).parquet(
            self.location()
        )
        return unbucketed_df.filter("overflow").drop("overflow")

    def _storage(self, columns: Sequence[str]) -> str:
        return (
            "USING parquet PARTITIONED BY (overflow) "
            f"CLUSTERED BY (click_id) SORTED BY (click_id) INTO {self._buckets} BUCKETS"
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        is_overflow = F.isnull("click_id") | F.col("click_id").isin(self._hot_ids)
        # Tasks get whole buckets, giving one file per bucket; overflow rows keep their distribution.
        shuffle_key = F.when(is_overflow, F.spark_partition_id()).otherwise(
            F.col("click_id")
        )
        keyed_df = df.withColumns({"overflow": is_overflow, "route": shuffle_key})
        return keyed_df.hint("rebalance", self._buckets, "route").drop("route")
