"""Append-only tables with idempotent writes: a replayed batch overwrites only its own partitions.

Each partition holds a range of batches, initially a single batch. Every sixteen ranges of equal
size are compacted into one, so the partition count grows logarithmically with the number of
batches. The compacted range is written before its source partitions are dropped, and reads skip any
range contained in another, so compaction is safe to interrupt at any point.
"""

from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.periods import Days
from clicktally.session import temporarily
from clicktally.sources.dated import MONTH_COLUMN, NULL_PARTITION, PARTITIONED_PARQUET
from clicktally.sources.tables import CombineFn, Table

RUNS_PER_COMPACTION = 16
RUN = ("first_batch", "last_batch")
# A task that writes more months than this sorts its remaining rows, which bounds its memory usage.
OPEN_FILES_PER_TASK = 64


def _with_batch_range(df: DataFrame, first: int, last: int) -> DataFrame:
    range_columns = {
        name: F.lit(batch_id).cast("long") for name, batch_id in zip(RUN, (first, last))
    }
    return df.withColumns(range_columns)


def _with_month(entries_df: DataFrame) -> DataFrame:
    return entries_df.withColumn(MONTH_COLUMN, F.trunc("entry_date", "month"))


class BatchLog(Table):
    """An append-only table that tags each row with the ``batch_id`` that wrote it.

    Args:
        spark: The session whose catalog holds the table.
        name: The table name in the catalog.
        combine: Aggregates rows during compaction. The result gets the last batch ID of the range.
    """

    _partitioned_by: tuple[str, ...] = RUN

    def __init__(
        self, spark: SparkSession, name: str, combine: CombineFn | None = None
    ):
        super().__init__(spark, name)
        self._combine = combine

    def record(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch. Earlier batches may be compacted and can no longer be replayed."""
        range_size = RUNS_PER_COMPACTION
        while batch_id and batch_id % range_size == 0 and self.exists():
            self._compact(batch_id - range_size, batch_id - 1)
            range_size *= RUNS_PER_COMPACTION
        self._store(
            df.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id, batch_id
        )

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Return all rows, or only those of ``batch_id`` if given."""
        df = self._live_rows()
        if batch_id is not None:
            in_range = F.lit(batch_id).between(*map(F.col, RUN))
            df = df.filter(in_range & (F.col("batch_id") == batch_id))
        return df.drop(*RUN)

    def _store(self, df: DataFrame, first: int, last: int) -> None:
        self._write(
            self.name, self._arrange(_with_batch_range(df, first, last)), overwrite=True
        )

    def _compact(self, first: int, last: int) -> None:
        in_range = (F.col("first_batch") >= first) & (F.col("last_batch") <= last)
        is_smaller_range = F.col("last_batch") - F.col("first_batch") < last - first
        df = self._live_rows().filter(in_range & is_smaller_range)
        if self._combine:
            df = self._combine(df).withColumn("batch_id", F.lit(last).cast("long"))
        self._store(df, first, last)
        if superseded := self._covered():
            specs = ", ".join(
                f"PARTITION ({', '.join(map('='.join, spec))})" for spec in superseded
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs}")

    def _live_rows(self) -> DataFrame:
        superseded = [
            f"struct({', '.join(value for _, value in spec)})"
            for spec in self._covered()
        ]
        if not superseded:
            return self._scan()
        partition_cols = ", ".join(f"string({name})" for name in self._partitioned_by)
        return self._scan().filter(
            f"NOT array_contains(array({', '.join(superseded)}), struct({partition_cols}))"
        )

    def _covered(self) -> list[list[tuple[str, str]]]:
        """Return partitions superseded by a wider batch range, as (column, SQL literal) pairs."""
        ranges_by_prefix = defaultdict(list)
        for (spec,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect():
            *prefix, first, last = (part.partition("=")[2] for part in spec.split("/"))
            ranges_by_prefix[tuple(prefix)].append((int(first), int(last)))
        return [
            [
                (name, "NULL" if value == NULL_PARTITION else f"'{value}'")
                for name, value in zip(self._partitioned_by, (*prefix, *bounds))
            ]
            for prefix, ranges in ranges_by_prefix.items()
            for bounds in ranges
            if any(
                other != bounds and other[0] <= bounds[0] and bounds[1] <= other[1]
                for other in ranges
            )
        ]

    def _storage(self, columns: Sequence[str]) -> str:
        return (
            f"{PARTITIONED_PARQUET} PARTITIONED BY ({', '.join(self._partitioned_by)})"
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance")


def to_journal_entries(df: DataFrame, topic: str, date_column: str) -> DataFrame:
    """Add ``topic`` and ``entry_date`` columns, so that topics can be unioned into one stream."""
    return df.withColumns({"topic": F.lit(topic), "entry_date": F.col(date_column)})


class Journal(BatchLog):
    """A batch log of ``to_journal_entries`` rows, partitioned by topic and month for pruning.

    Within a month, rows are sorted by ``sort_by`` to enable data skipping on that column.
    """

    _partitioned_by = ("topic", MONTH_COLUMN, *RUN)

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        combine: CombineFn | None = None,
        sort_by: str = "entry_date",
    ):
        super().__init__(spark, name, combine)
        self._sort_by = sort_by

    def entries(
        self,
        topic: str,
        days: Days | Collection[date] | None = None,
        batch_id: int | None = None,
    ) -> DataFrame:
        """Return a topic's entries, optionally filtered by a range or set of days and by batch."""
        df = self.read(batch_id).filter(F.col("topic") == topic)
        if isinstance(days, Days):
            df = df.filter(
                days.covers("entry_date") & days.whole_months().covers(MONTH_COLUMN)
            )
        elif days is not None:
            months = {day.replace(day=1) for day in days}
            df = df.filter(
                F.col("entry_date").isin(*days) & F.col(MONTH_COLUMN).isin(*months)
            )
        return df.drop("topic", "entry_date", MONTH_COLUMN)

    def dates(self, batch_id: int) -> dict[str, set[date]]:
        """Return the distinct non-null entry dates in a batch, keyed by topic."""
        dates_by_topic = defaultdict(set)
        topic_dates_df = (
            self.read(batch_id).select("topic", "entry_date").dropna().distinct()
        )
        for topic, day in topic_dates_df.collect():
            dates_by_topic[topic].add(day)
        return dates_by_topic

    def _arrange(self, df: DataFrame) -> DataFrame:
        return (
            _with_month(df)
            .hint("rebalance", "topic", MONTH_COLUMN)
            .sortWithinPartitions(*self._partitioned_by, self._sort_by)
        )


class RawEventJournal(Journal):
    """A journal for raw event feeds that writes incoming batches without a shuffle.

    Shuffling and sorting raw events costs more than writing them. Each task therefore writes its
    rows to one file per month in arrival order; files are merged and sorted only on compaction.
    """

    def _store(self, df: DataFrame, first: int, last: int) -> None:
        if first < last:
            super()._store(df, first, last)
            return
        max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
        with temporarily(df.sparkSession, max_writers_key, OPEN_FILES_PER_TASK):
            self._write(
                self.name,
                _with_month(_with_batch_range(df, first, last)),
                overwrite=True,
            )
