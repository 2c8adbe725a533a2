"""Sums and ratios. Monetary amounts stay exact decimals until division or final output."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, StructField, StructType

from clicktally.layout import DEVICES


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``. Null amounts and empty sums count as 0."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return coalesce_zero(F.sum(amount if where is None else F.when(where, amount)))


def sum_measures(measures: Iterable[str]) -> list[Column]:
    """Sum each measure, defaulting to 0 and keeping its column name."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures]


def sum_across_devices(measure: str, devices: Sequence[str] = DEVICES) -> Column:
    """Return the row-wise sum of a sales measure's per-device columns."""
    return reduce(add, (coalesce_zero(f"{measure}_{device}") for device in devices))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null on division by zero."""
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def skew_factor(size_column: str) -> Column:
    """Return an aggregate for skew: the percentage by which the mean size is below the maximum."""
    return 100 - 100 * safe_divide(F.avg(size_column), F.max(size_column))


def cast_decimals(df: DataFrame, target_type: DataType) -> DataFrame:
    """Cast every decimal column to ``target_type``."""
    fields = [
        (
            StructField(field.name, target_type)
            if isinstance(field.dataType, DecimalType)
            else field
        )
        for field in df.schema
    ]
    return df.to(StructType(fields))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for final output, as charts and notebooks expect."""
    return cast_decimals(df, DoubleType())
