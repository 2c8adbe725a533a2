"""CSV extracts that round-trip losslessly.

Nulls are written as empty fields and empty strings as ``""``. Quotes are escaped by doubling, and
strings keep their line breaks and leading and trailing whitespace.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicktally.sources.tables import Table

COMPLETION_MARKER = "_SUCCESS"

# Multiline CSV files are not splittable, so keep them small.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class IncompleteExtractError(RuntimeError):
    """Raised when an extract directory has no completion marker."""


class CsvExtract(Table):
    """A CSV directory managed as a table, so that only a completed export replaces it."""

    def read(self) -> DataFrame:
        return read_extract(self.spark, self.location(), self._scan().schema)

    def _storage(self, columns: Sequence[str]) -> str:
        options = {**_CSV_OPTIONS, "maxRecordsPerFile": ROWS_PER_FILE}
        options_sql = ", ".join(f"{name} '{value}'" for name, value in options.items())
        return f"USING csv OPTIONS ({options_sql})"


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a completed extract, failing on a mismatched header or a malformed row."""
    marker_path = spark._jvm.org.apache.hadoop.fs.Path(path, COMPLETION_MARKER)
    if not marker_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(
        marker_path
    ):
        raise IncompleteExtractError(f"{path} has no {COMPLETION_MARKER} marker")
    # Spark reads an empty field as `nullValue`, then converts that string to null. With the default
    # `nullValue` (the empty string), quoted empty strings would also become null.
    null_sentinel = uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        path, nullValue=null_sentinel, mode="FAILFAST", enforceSchema=False
    )
