"""Read and write SQL database tables over JDBC."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from clicktally.periods import Days
from clicktally.sources.scratch import cached

MAX_STAGING_ATTEMPTS = 3


class JdbcDatabase:
    """A JDBC database supporting parallel reads and atomic date range overwrites.

    Args:
        spark: The Spark session used for reads and writes.
        url: The JDBC URL.
        properties: Connection properties, such as ``user`` and ``password``. They are passed only
            to the connection.
        max_connections: Maximum number of concurrent connections per read or write.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 16,
    ):
        self.spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._connections = max_connections

    def read(self, table: str, **options: object) -> DataFrame:
        """Read a small table over one connection, with predicate and column pushdown."""
        reader = self.spark.read.options(
            preferTimestampNTZ=True, fetchsize=10_000, **options
        )
        return reader.jdbc(self._url, table, properties=self._properties)

    def read_by_date(
        self, table: str, date_column: str, date_range: Days | None = None
    ) -> DataFrame:
        """Read a whole table in parallel, partitioned over ``date_range`` or its min/max dates."""
        date_range = date_range or self._span(table, date_column)
        if date_range is None:
            return self.read(table)
        return self.read(
            table,
            partitionColumn=date_column,
            lowerBound=date_range.first,
            upperBound=date_range.widened(after=1).last,
            numPartitions=min(
                (date_range.last - date_range.first).days + 1, self._connections
            ),
        )

    def read_days(self, table: str, date_column: str, date_range: Days) -> DataFrame:
        """Read the rows in a closed date range in parallel, partitioned by date."""
        return self.read_by_date(table, date_column, date_range).filter(
            date_range.covers(date_column)
        )

    def write(self, df: DataFrame, table: str, mode: str = "errorifexists") -> None:
        """Write ``df`` in parallel. Each executor commits independently."""
        writer = df.write.options(numPartitions=self._connections, batchsize=10_000)
        writer.jdbc(self._url, table, mode, self._properties)

    def replace_days(
        self, df: DataFrame, table: str, date_column: str, date_range: Days
    ) -> None:
        """Atomically overwrite ``date_range`` in ``table`` with ``df``, creating the table if needed.

        The rows are written to a staging table in parallel. A single transaction then deletes the
        old rows and inserts the new ones, so an interrupted run leaves the table unchanged.
        """
        staging_table = f"{table}_staging"
        self._stage(
            df.withColumn(date_column, date_range.enforced_on(date_column)),
            staging_table,
        )
        self.write(df.limit(0), table, "append")
        with self._transaction() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            columns = ", ".join(f"{quote}{name}{quote}" for name in df.columns)
            with closing(connection.createStatement()) as statement:
                statement.executeUpdate(
                    f"DELETE FROM {table} WHERE {quote}{date_column}{quote} "
                    f"BETWEEN {{d '{date_range.first}'}} AND {{d '{date_range.last}'}}"
                )
                statement.executeUpdate(
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
                )

    def _span(self, table: str, date_column: str) -> Days | None:
        with self._transaction() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        quoted_column = f"{quote}{date_column}{quote}"
        min_date, max_date = self.read(
            f"(SELECT MIN({quoted_column}) AS a, MAX({quoted_column}) AS b FROM {table}) t"
        ).first()
        return min_date and Days(min_date, max_date)

    def _stage(self, df: DataFrame, staging_table: str) -> None:
        # If an executor is lost just after committing, its task is retried and writes duplicates.
        with cached(df):
            expected_count = df.count()
            for _ in range(MAX_STAGING_ATTEMPTS):
                self.write(df, staging_table, "overwrite")
                if (
                    self.read(f"(SELECT COUNT(*) AS n FROM {staging_table}) t").first()[
                        0
                    ]
                    == expected_count
                ):
                    return
        raise RuntimeError(
            f"{staging_table} does not hold the {expected_count} rows written to it"
        )

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        java_properties = java.util.Properties()
        java_properties.update(self._properties)
        with closing(
            java.sql.DriverManager.getConnection(self._url, java_properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()
