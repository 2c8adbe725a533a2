"""Load the ten input tables from Parquet files, the catalog or a JDBC database."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.periods import Days
from clicktally.session import run_concurrently
from clicktally.sources.database import JdbcDatabase
from clicktally.sources.schemas import (
    DECLARED_SCHEMAS,
    FEED_DATE_COLUMNS,
    SCHEMAS,
    enforce_schema,
)


class Inputs:
    """Input tables by name, loaded lazily and validated against their declared schemas.

    Args:
        spark: The Spark session the tables belong to.
        loader: Returns the table with the given name. Extra columns are ignored.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._load = loader
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, path: str) -> Inputs:
        """Load tables from ``<path>/<name>.parquet``, each a file or a partitioned directory."""
        return cls(spark, lambda name: spark.read.parquet(f"{path}/{name}.parquet"))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Inputs:
        """Load tables by name from a database in the session catalog."""
        return cls(spark, lambda name: spark.table(f"{database}.{name}"))

    @classmethod
    def from_database(
        cls, database: JdbcDatabase, date_ranges: Mapping[str, Days] | None = None
    ) -> Inputs:
        """Load tables over JDBC, reading the event feeds in parallel, partitioned by date.

        Partition bounds default to a feed's min and max dates. Override them with ``date_ranges``
        if a job needs only that range. Rows outside it are still read, but over two connections.
        """

        def load_table(name: str) -> DataFrame:
            if name not in FEED_DATE_COLUMNS:
                return database.read(name)
            return database.read_by_date(
                name, FEED_DATE_COLUMNS[name], (date_ranges or {}).get(name)
            )

        return cls(database.spark, load_table)

    @classmethod
    def of(cls, spark: SparkSession, source: InputSource) -> Inputs:
        """Return ``source`` if it is already an ``Inputs``, or load from it as a directory."""
        return source if isinstance(source, Inputs) else cls.from_folder(spark, source)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            expected_schema = DECLARED_SCHEMAS[name]
            self._opened[name] = enforce_schema(
                self._load(name), expected_schema, name, allow_extra=True
            )
        return self._opened[name]

    def checked(self, names: Iterable[str] = SCHEMAS) -> Inputs:
        """Eagerly load and validate the named tables, so bad input fails a job before it writes."""
        run_concurrently(self.spark, self.__getitem__, set(names) - set(self._opened))
        return self

    def replacing(self, **overrides: DataFrame) -> Inputs:
        """Return a copy of these inputs with the given tables overridden."""
        return Inputs(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )

    def loaded_before(self, cutoff_date: date) -> Inputs:
        """Filter the feeds to rows loaded before ``cutoff_date``, making past runs reproducible."""
        is_before_cutoff = F.col("loaded_at") < F.lit(cutoff_date).cast("timestamp_ntz")
        return Inputs(
            self.spark,
            lambda name: (
                self[name].filter(is_before_cutoff)
                if name in FEED_DATE_COLUMNS
                else self[name]
            ),
        )


InputSource = str | Inputs


def read_tables(
    spark: SparkSession, source: InputSource, *names: str
) -> list[DataFrame]:
    """Load and validate the named input tables, returning them in the requested order."""
    inputs = Inputs.of(spark, source).checked(names)
    return [inputs[name] for name in names]
