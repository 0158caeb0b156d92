"""Unit conversions for DataFrames with ``site_id`` and ``meter`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from wattmill.functions.numeric import scale_where, unscale_where
from wattmill.schema import KBTU_METER, KBTU_SITE, KWH_PER_KBTU


def reports_in_kbtu() -> Column:
    """Return a null-safe predicate that is true where the meter reports in kBTU instead of kWh."""
    return col("site_id").eqNullSafe(KBTU_SITE) & col("meter").eqNullSafe(KBTU_METER)


def to_kwh(reading: Column) -> Column:
    """Convert a reading from the meter's native unit to kWh."""
    return scale_where(reports_in_kbtu(), reading, KWH_PER_KBTU)


def from_kwh(energy_kwh: Column) -> Column:
    """Convert a value from kWh to the meter's native unit."""
    return unscale_where(reports_in_kbtu(), energy_kwh, KWH_PER_KBTU)
