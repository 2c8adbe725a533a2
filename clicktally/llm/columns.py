"""Column expressions for text, and helpers that add result columns while preserving the others."""

from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def to_valid_text(column: str) -> Column:
    """Convert null to an empty string and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def to_bytes(column: str) -> Column:
    """Cast a text column to its raw bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return F.transform(F.array(value), func)[0]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns."""
    temp_name = temp_column_name()
    return _flatten_struct(df.withColumn(temp_name, struct_col), temp_name)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Join the non-key columns of ``lookup_df``, which must have one row per key, onto ``df``.

    ``on`` lists the lookup's join keys, or maps each one to an expression over ``df``. The join is
    null-safe. Spark broadcasts the lookup only if its measured size is small, and otherwise splits
    skewed partitions.
    """
    join_keys = on if isinstance(on, Mapping) else {key: F.col(key) for key in on}
    temp_name = temp_column_name()
    values = F.struct(
        *(column for column in lookup_df.columns if column not in join_keys)
    )
    packed_df = lookup_df.select(
        *(F.col(key).alias(temp_name + key) for key in join_keys),
        values.alias(temp_name),
    )
    joined_df = df.join(
        packed_df,
        [
            key_expr.eqNullSafe(F.col(temp_name + key))
            for key, key_expr in join_keys.items()
        ],
        how,
    )
    return _flatten_struct(
        joined_df.drop(*(temp_name + key for key in join_keys)), temp_name
    )


def _flatten_struct(df: DataFrame, column: str) -> DataFrame:
    fields = df.schema[column].dataType.names
    return df.withColumns({field: F.col(column)[field] for field in fields}).drop(
        column
    )
