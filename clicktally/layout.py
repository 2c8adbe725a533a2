"""Column definitions for the daily table and the weekly summary.

Measures are named ``<metric>_<device>``. The metrics are ``impr`` (impressions), ``click``
(clicks), ``gmb`` (gross sales value), ``igmb`` (incremental gross sales value), ``txn`` (distinct
purchase lines), ``norb`` (lines from new or reactivated buyers) and ``spend`` (publisher earnings).
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(28, 2)

DAILY_KEY = ("cal_date", "program_id", "publisher_id", "tool_id")
LABELLED_DAILY_KEY = (
    "cal_date",
    "program_id",
    "program_name",
    "publisher_id",
    "publisher_name",
    "business_model",
    "sub_business_model",
    "tool_id",
    "tool_name",
    "category_name",
)
LABELLED_WEEKLY_KEY = (
    "week_end_date",
    "program_id",
    "program_name",
    "tool_id",
    "tool_name",
    "category_name",
)

MAIN_DEVICES = ("desktop", "mobile")
DEVICES = (*MAIN_DEVICES, "other")
SALES_METRICS = ("gmb", "igmb", "txn", "norb")


def sales_measures(devices: Sequence[str]) -> tuple[str, ...]:
    """Return the four sales column names for each device, grouped by device."""
    return tuple(f"{metric}_{device}" for device in devices for metric in SALES_METRICS)


IMPRESSION_MEASURES = ("impr_mobile", "impr_all")
CLICK_MEASURES = ("click_mobile", "click_all")
TRAFFIC_MEASURES = (*IMPRESSION_MEASURES, *CLICK_MEASURES)
SALES_MEASURES = sales_measures(DEVICES)
SPEND_MEASURES = ("spend_mobile", "spend_desktop", "spend_all")

# One control total per feed, used by audits. Here `gmb` is summed across all devices.
HEADLINE_MEASURES = ("impr_all", "click_all", "gmb", "spend_all")

# The dashboard expects a placeholder, always 0, after each desktop and mobile sales measure.
RESERVED_COLUMNS = {
    measure: f"{measure}_reserved" for measure in sales_measures(MAIN_DEVICES)
}


class Layout(Enum):
    """The devices that have sales columns. The legacy layout omits the ``other`` device."""

    TWO_DEVICES = MAIN_DEVICES
    THREE_DEVICES = DEVICES

    @classmethod
    def of(cls, columns: Sequence[str]) -> "Layout":
        """Infer the layout of a daily or weekly table from its column names."""
        return cls.THREE_DEVICES if "gmb_other" in columns else cls.TWO_DEVICES

    @property
    def devices(self) -> tuple[str, ...]:
        return self.value

    @property
    def daily_columns(self) -> tuple[str, ...]:
        sales_columns = []
        for measure in sales_measures(self.devices):
            sales_columns += (
                [measure, RESERVED_COLUMNS[measure]]
                if measure in RESERVED_COLUMNS
                else [measure]
            )
        return (*LABELLED_DAILY_KEY, *TRAFFIC_MEASURES, *sales_columns, *SPEND_MEASURES)

    @property
    def weekly_measures(self) -> tuple[str, ...]:
        sales_columns = sales_measures(self.devices)
        return (
            *CLICK_MEASURES,
            *IMPRESSION_MEASURES,
            *sales_columns,
            "spend_mobile",
            "spend_desktop",
        )

    @property
    def weekly_columns(self) -> tuple[str, ...]:
        total_columns = (f"tot_{measure}" for measure in self.weekly_measures)
        return (*LABELLED_WEEKLY_KEY, *self.weekly_measures, *total_columns)
