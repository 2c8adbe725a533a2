"""Catalog tables whose writes can be safely interrupted and retried.

Plain Parquet has no transactions, so each change is fully written to a staging table before it is
applied to the target. All operations use standard table statements: the catalog manages the files,
and this module never accesses paths directly.
"""

import json
import secrets
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktally.session import temporarily
from clicktally.sources.schemas import enforce_schema

CombineFn = Callable[[DataFrame], DataFrame]

# Table property that marks a staged write as complete.
COMPLETE_PROPERTY = "clicktally.complete"

_ATTEMPT_ID_CONF = "mapreduce.job.application.attempt.id"


class TableExistsError(RuntimeError):
    """Raised when creating a table that already exists."""


class Table:
    """An unpartitioned Parquet table. Subclasses provide other physical layouts."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the current rows, including those written by other sessions."""
        return self._scan()

    def location(self) -> str:
        """Return the directory containing the table's files."""
        return self._describe(self.name)["location"]

    def files(self) -> DataFrame:
        """Return the ``file_size`` and ``row_count`` of each non-empty data file."""
        return (
            self._scan()
            .select("_metadata.file_path", "_metadata.file_size")
            .groupBy("file_path", "file_size")
            .agg(F.count("*").alias("row_count"))
        )

    def properties(self) -> dict[str, str]:
        """Return the table properties committed with the data."""
        return self._properties(self.name)

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``. An interrupted run leaves no partially written table."""
        self.require_absent()
        self.replace(df)

    def require_absent(self) -> None:
        """Raise ``TableExistsError`` if the table exists or is fully staged and awaiting the swap."""
        self.recover()
        if self.exists():
            raise TableExistsError(f"{self.name} exists already")

    def replace(
        self, df: DataFrame, properties: Mapping[str, object] | None = None
    ) -> None:
        """Overwrite the table with ``df``. The old data stays readable until the write completes."""
        with self.replacing(df, properties):
            pass

    @contextmanager
    def replacing(
        self, df: DataFrame, properties: Mapping[str, object] | None = None
    ) -> Iterator[Self]:
        """Write ``df`` to a staging table, yield that table, and swap it in if the block succeeds."""
        self.recover()
        staging_table = copy(self)
        staging_table.name = self._next
        self._write(self._next, staging_table._arrange(df))
        yield staging_table
        self._mark_complete(self._next, properties)
        self.recover()

    def append(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by name. Any schema mismatch rejects the whole write.

        This is the only write that is not idempotent: retrying it would add duplicate rows.
        """
        self.recover()
        if self.exists():
            df = enforce_schema(df, self.read().schema, self.name)
        # Randomize the attempt ID: a commit publishes all files under it, even a killed append's.
        with temporarily(df.sparkSession, _ATTEMPT_ID_CONF, secrets.randbits(30)):
            self._write(self.name, self._arrange(df))

    def add_columns(self, columns: StructType) -> None:
        """Add columns without rewriting data files. They read as null for existing rows."""
        self.recover()
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD COLUMNS ({columns.toNullable().toDDL()})"
        )

    def merge(self, batch_df: DataFrame, combine: CombineFn) -> None:
        """Rewrite the table by applying ``combine`` to its rows plus ``batch_df``."""
        self.recover()
        self.replace(
            combine(self.read().unionByName(batch_df) if self.exists() else batch_df)
        )

    def recover(self) -> None:
        """Commit a staged write if it is complete, and discard it otherwise."""
        if not self.spark.catalog.tableExists(self._next):
            return
        if COMPLETE_PROPERTY in self._properties(self._next):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            self.spark.sql(f"ALTER TABLE {self._next} RENAME TO {self.name}")
        else:
            self.spark.sql(f"DROP TABLE {self._next}")

    @property
    def _next(self) -> str:
        return f"{self.name}__next"

    def _storage(self, columns: Sequence[str]) -> str:
        """Return the storage clause that follows the column list in CREATE TABLE."""
        return "USING parquet"

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` for writing. Subclasses override this to repartition or sort."""
        return df

    def _scan(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _declare(self, name: str, schema: StructType) -> None:
        columns_ddl = schema.toNullable().toDDL()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) {self._storage(schema.names)}"
        )

    def _write(self, name: str, df: DataFrame, overwrite: bool = False) -> None:
        # Create the table before inserting so the catalog can clean up after an interrupted write.
        self._declare(name, df.schema)
        df.to(self.spark.table(name).schema).write.insertInto(name, overwrite)

    def _describe(self, name: str) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
        )

    def _properties(self, name: str) -> dict[str, str]:
        return self._describe(name).get("table_properties", {})

    def _mark_complete(
        self, name: str, properties: Mapping[str, object] | None
    ) -> None:
        table_properties = {COMPLETE_PROPERTY: "true", **(properties or {})}
        properties_sql = ", ".join(
            f"'{key}' = '{value}'" for key, value in table_properties.items()
        )
        self.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({properties_sql})")
