"""Sort keys for selecting one row per group with an aggregate.

``min`` over a sort key is partially aggregated before the shuffle, so a hot key with millions of
duplicates does not cause skew. A ``row_number`` window would send all of them to a single task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(*columns: str) -> Column:
    """Build a struct that sorts by ``columns``, nulls last, and exposes each as a named field."""
    fields = []
    for column in columns:
        fields += [F.isnull(column).alias(f"no_{column}"), column]
    return F.struct(*fields)
