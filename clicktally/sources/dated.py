"""Date-partitioned catalog tables that support reading, overwriting and deleting by date."""

from collections.abc import Collection, Sequence
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktally.periods import Days
from clicktally.session import temporarily
from clicktally.sources.schemas import enforce_schema
from clicktally.sources.scratch import cached
from clicktally.sources.tables import COMPLETE_PROPERTY, CombineFn, Table

# With dynamic partition overwrite, INSERT OVERWRITE replaces only the partitions it has rows for.
PARTITIONED_PARQUET = "USING parquet OPTIONS (partitionOverwriteMode 'dynamic')"
MONTH_COLUMN = "stored_month"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_LAST_BATCH_PROPERTY = "clicktally.last_batch"
_EMPTIED_PARTITIONS_PROPERTY = "clicktally.emptied"


class PartitionGranularity(Enum):
    """The time span of one partition. Use months to avoid the small files problem in small tables."""

    DAY = "day"
    MONTH = "month"


def partition_day(value: str) -> date | None:
    """Parse a catalog partition value as a date, or return None for the null partition."""
    return None if value == NULL_PARTITION else date.fromisoformat(value)


class DatePartitionedTable(Table):
    """A date-partitioned table whose updates rewrite only the affected partitions.

    Args:
        spark: The Spark session whose catalog contains the table.
        name: The table name in the catalog.
        date_column: The date column to partition by. Its values may be null.
        grain: Partition granularity for a new table. An existing table keeps its partitioning.
        column_order: Column order on read. Unlisted columns come last.
        sort_by: Columns to sort by within each date, so that filters on them can skip data.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        date_column: str,
        grain: PartitionGranularity = PartitionGranularity.DAY,
        column_order: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, name)
        self.date_column = date_column
        self.grain = grain
        self._column_order = column_order
        self._sort_by = sort_by
        # Cached per write operation. Each one starts with ``recover``, which resets the cache.
        self._stored_partitioning: str | None = None

    def read(self, date_range: Days | None = None) -> DataFrame:
        """Read all rows, or only those in ``date_range`` using partition pruning."""
        df = self._scan()
        if date_range is not None:
            df = df.filter(date_range.covers(self.date_column))
            if MONTH_COLUMN in df.columns:
                df = df.filter(date_range.whole_months().covers(MONTH_COLUMN))
        return self._presented(df)

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Read the rows for the given dates, which need not be contiguous."""
        df = self._read_partitions(self._partitions_holding(dates))
        return df.filter(F.col(self.date_column).isin(*dates))

    def read_undated(self) -> DataFrame:
        """Read the rows with a null date."""
        return self._read_partitions({None})

    def replace_days(self, df: DataFrame, date_range: Days) -> None:
        """Overwrite ``date_range`` with ``df``, creating the table if needed.

        Dates with no new rows are cleared. Any row outside ``date_range`` fails the write before
        the table is modified.
        """
        df = df.withColumn(self.date_column, date_range.enforced_on(self.date_column))
        self.recover()
        if not self.exists():
            self.replace(df)
            return
        full_partitions, partial_partitions = self._partitions_of(date_range)
        retained_df = self._read_partitions(partial_partitions).filter(
            ~date_range.covers(self.date_column)
        )
        merged_df = retained_df.unionByName(
            enforce_schema(df, retained_df.schema, self.name)
        )
        self._rewrite(
            merged_df, full_partitions | partial_partitions, retained_df.schema
        )

    def replace_dates(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite ``dates`` with the matching rows of ``df``, ignoring its other rows."""
        date_filter = F.col(self.date_column).isin(*dates)
        self.recover()
        if not self.exists():
            self.replace(df.filter(date_filter))
        elif dates:
            partitions = self._partitions_holding(dates)
            retained_df = self._read_partitions(partitions).filter(~date_filter)
            self._rewrite(
                retained_df.unionByName(df.filter(date_filter)),
                partitions,
                retained_df.schema,
            )

    def replace_tail(self, df: DataFrame) -> None:
        """Overwrite all dates from the earliest in ``df`` onward. Empty input changes no rows."""
        self.recover()
        with cached(df):
            min_date = df.agg(F.min(self.date_column)).first()[0]
            if min_date is not None or not self.exists():
                self.replace_days(df, Days(min_date))

    def delete_days(self, date_range: Days) -> None:
        """Delete the rows in ``date_range``, rewriting only partially covered partitions."""
        self.recover()
        full_partitions, partial_partitions = self._partitions_of(date_range)
        if partial_partitions:
            retained_df = self._read_partitions(partial_partitions).filter(
                ~date_range.covers(self.date_column)
            )
            self._rewrite(
                retained_df, full_partitions | partial_partitions, retained_df.schema
            )
        else:
            self._drop_partitions(full_partitions)

    def delete_undated(self) -> None:
        """Delete the rows with a null date."""
        self.recover()
        self._drop_partitions(self._partitions(self.name) & {None})

    def merge(
        self, batch_df: DataFrame, combine: CombineFn, batch_id: int | None = None
    ) -> None:
        """Rewrite the affected partitions by applying ``combine`` to their rows plus ``batch_df``.

        If given, ``batch_id`` is committed with the data. This keeps the merge idempotent when a
        stream replays its last batch after a restart.
        """
        self.recover()
        batch_properties = {} if batch_id is None else {_LAST_BATCH_PROPERTY: batch_id}
        if not self.exists():
            self.replace(combine(batch_df), batch_properties)
            return
        if batch_id is not None:
            last_batch_id = int(
                self._properties(self.name).get(_LAST_BATCH_PROPERTY, -1)
            )
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"{self.name} is at batch {last_batch_id}; its checkpoint is older"
                )
            if batch_id == last_batch_id:
                return
        with cached(batch_df):
            date_rows = batch_df.select(self.date_column).distinct().collect()
            if affected_partitions := self._partitions_holding(
                [day for (day,) in date_rows]
            ):
                existing_df = self._read_partitions(affected_partitions)
                self._rewrite(
                    combine(existing_df.unionByName(batch_df)),
                    affected_partitions,
                    existing_df.schema,
                    batch_properties,
                )

    def recover(self) -> None:
        super().recover()
        self._stored_partitioning = None
        if not self.spark.catalog.tableExists(self._pending):
            return
        properties = self._properties(self._pending)
        if COMPLETE_PROPERTY in properties:
            self._drop_partitions(
                [
                    *map(
                        partition_day,
                        properties.get(_EMPTIED_PARTITIONS_PROPERTY, "").split(),
                    )
                ]
            )
            self._write(self.name, self.spark.table(self._pending), overwrite=True)
            if _LAST_BATCH_PROPERTY in properties:
                self._mark_complete(
                    self.name, {_LAST_BATCH_PROPERTY: properties[_LAST_BATCH_PROPERTY]}
                )
        self.spark.sql(f"DROP TABLE {self._pending}")

    def register_partitions(self) -> None:
        """Register partitions that an interrupted append committed but did not add to the catalog."""
        self.spark.catalog.recoverPartitions(self.name)

    @property
    def _pending(self) -> str:
        return f"{self.name}__pending"

    def _storage(self, columns: Sequence[str]) -> str:
        partition_column = MONTH_COLUMN if MONTH_COLUMN in columns else self.date_column
        return f"{PARTITIONED_PARQUET} PARTITIONED BY ({partition_column})"

    def _arrange(self, df: DataFrame) -> DataFrame:
        # Rebalancing coalesces small partitions into one task and splits skewed ones across many.
        partition_column = self._partition_column()
        if partition_column == MONTH_COLUMN:
            df = df.withColumn(MONTH_COLUMN, F.trunc(self.date_column, "month"))
        sort_columns = dict.fromkeys(
            (partition_column, self.date_column, *self._sort_by)
        )
        return df.hint("rebalance", partition_column).sortWithinPartitions(
            *sort_columns
        )

    def _write(self, name: str, df: DataFrame, overwrite: bool = False) -> None:
        # Opening a small file costs more than writing it, so use all cores even for small writes.
        with temporarily(df.sparkSession, _MIN_PARTITION_SIZE_CONF, "8k"):
            super()._write(name, df, overwrite)

    def _presented(self, df: DataFrame) -> DataFrame:
        data_columns = [name for name in df.columns if name != MONTH_COLUMN]
        leading_columns = [name for name in self._column_order if name in data_columns]
        return df.to(
            StructType(
                [
                    df.schema[name]
                    for name in dict.fromkeys(leading_columns + data_columns)
                ]
            )
        )

    def _partition_column(self) -> str:
        if self._stored_partitioning:
            return self._stored_partitioning
        if not self.exists():
            return (
                MONTH_COLUMN
                if self.grain is PartitionGranularity.MONTH
                else self.date_column
            )
        metadata = self._describe(self.name)
        partition_columns = metadata.get("partition_columns")
        options = {
            (k.lower(), v.lower())
            for k, v in metadata.get("storage_properties", {}).items()
        }
        has_dynamic_overwrite = ("partitionoverwritemode", "dynamic") in options
        if not has_dynamic_overwrite or partition_columns not in (
            [MONTH_COLUMN],
            [self.date_column],
        ):
            raise ValueError(
                f"days of {self.name} cannot be replaced alone; rebuild it first"
            )
        self._stored_partitioning = partition_columns[0]
        return partition_columns[0]

    def _partitions(self, name: str) -> set[date | None]:
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        return {partition_day(spec.partition("=")[2]) for (spec,) in partition_rows}

    def _partitions_holding(self, dates: Collection[date | None]) -> set[date | None]:
        is_monthly = self._partition_column() == MONTH_COLUMN
        return {day.replace(day=1) if day and is_monthly else day for day in dates}

    def _partitions_of(self, date_range: Days) -> tuple[set[date], set[date]]:
        """Return the existing partitions that ``date_range`` covers fully and partially."""
        existing_partitions = self._partitions(self.name)
        if self._partition_column() != MONTH_COLUMN:
            return {day for day in existing_partitions if day in date_range}, set()
        months = [
            Days(day, day).whole_months()
            for day in existing_partitions
            if day in date_range.whole_months()
        ]
        full_partitions = {
            month.first
            for month in months
            if month.first in date_range and month.last in date_range
        }
        return full_partitions, {month.first for month in months} - full_partitions

    def _read_partitions(self, partitions: Collection[date | None]) -> DataFrame:
        column = F.col(self._partition_column())
        partition_filter = column.isin([day for day in partitions if day is not None])
        if None in partitions:
            partition_filter |= column.isNull()
        return self._presented(self._scan().filter(partition_filter))

    def _drop_partitions(self, partitions: Collection[date | None]) -> None:
        if partitions:
            column = self._partition_column()
            values = ("NULL" if day is None else f"'{day}'" for day in partitions)
            specs = ", ".join(f"PARTITION ({column} = {value})" for value in values)
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs}")

    def _rewrite(
        self,
        df: DataFrame,
        partitions: set[date | None],
        table_schema: StructType,
        properties: dict | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop the rest of ``partitions``.

        The whole change, including the partitions to drop, is staged before the table is modified.
        """
        self._write(
            self._pending, self._arrange(enforce_schema(df, table_schema, self.name))
        )
        emptied_partitions = partitions - self._partitions(self._pending)
        serialized_partitions = " ".join(
            str(day or NULL_PARTITION) for day in emptied_partitions
        )
        self._mark_complete(
            self._pending,
            {_EMPTIED_PARTITIONS_PROPERTY: serialized_partitions, **(properties or {})},
        )
        self.recover()
