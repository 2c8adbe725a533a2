"""Code values used in the event feeds, and column expressions that interpret them.

Traffic, sales and spend each define "mobile" differently, and the definitions disagree on some
codes. Predicates return null for a null code unless documented otherwise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code values assigned by the upstream source systems.
UNKNOWN_ID = -999
VALID_REASON_CODE = 0
AFFILIATE_CHANNEL = 6
NON_DUPLICATE_FLAG = 0
DESKTOP_SOURCE = 0
MOBILE_SOURCES = (1, 2, 3)
DESKTOP_DEVICE = 1
MOBILE_DEVICES = (2, 3)
NEW_OR_REACTIVATED_BUYERS = (1, 2)


def coalesce_unknown_id(id_column: str) -> Column:
    """Replace a null id with ``UNKNOWN_ID``, keeping the column name."""
    return F.coalesce(id_column, F.lit(UNKNOWN_ID)).alias(id_column)


def is_known(id_column: str) -> Column:
    """Check whether an id is neither null nor ``UNKNOWN_ID``."""
    return F.col(id_column) != UNKNOWN_ID


def is_valid() -> Column:
    """Check whether an impression or click has the valid reason code."""
    return F.col("reason_code") == VALID_REASON_CODE


def is_rejected() -> Column:
    """Check whether the report excludes an impression or click. True for a null reason code."""
    return ~F.col("reason_code").eqNullSafe(VALID_REASON_CODE)


def is_mobile_traffic() -> Column:
    """Check whether an impression or click comes from one of the ``MOBILE_SOURCES``."""
    return F.col("traffic_source").isin(*MOBILE_SOURCES)


def is_mobile_spend() -> Column:
    """Check whether an earnings record comes from a non-desktop source."""
    return F.col("traffic_source") != DESKTOP_SOURCE


def sale_device() -> Column:
    """Map a transaction line's device to ``desktop``, ``mobile`` or ``other``; null if missing."""
    device = F.col("device_type")
    return (
        F.when(device == DESKTOP_DEVICE, "desktop")
        .when(device.isin(*MOBILE_DEVICES), "mobile")
        .when(device.isNotNull(), "other")
    )


def in_channel(channel: int = AFFILIATE_CHANNEL) -> Column:
    """Check whether a transaction line belongs to the given marketing channel."""
    return F.col("channel_id") == channel


def is_non_duplicate() -> Column:
    """Check whether a transaction line is flagged as a non-duplicate."""
    return F.col("dup_flag") == NON_DUPLICATE_FLAG


def is_norb() -> Column:
    """Check whether a transaction line is from a new or reactivated buyer (NORB)."""
    return F.col("buyer_type").isin(*NEW_OR_REACTIVATED_BUYERS)
