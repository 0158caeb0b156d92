"""Table schemas, keys and constants for the metering domain."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Meter types: electricity, cooling, steam and hot water.
METER_CODES = (0, 1, 2, 3)

# Electricity at site 0 is reported in kBTU; multiply by KWH_PER_KBTU to convert it to kWh.
KBTU_SITE = 0
KBTU_METER = 0
KWH_PER_KBTU = 0.2931

WEATHER_MEASURES = (
    "air_temperature",
    "cloud_coverage",
    "dew_temperature",
    "precip_depth_1_hr",
    "sea_level_pressure",
    "wind_direction",
    "wind_speed",
)
CALENDAR_FEATURES = ("hour", "month", "dayofyear", "dayofweek")
METER_COUNT_COLUMNS = tuple(f"has_meter_{code}" for code in METER_CODES)
NUMERIC_FEATURES = (
    *METER_COUNT_COLUMNS,
    "square_feet",
    "year_built",
    *WEATHER_MEASURES,
    *CALENDAR_FEATURES,
)

BUILDING_HOUR_KEY = ("building_id", "timestamp")
BUILDING_METER_KEY = ("building_id", "meter")
METER_HOUR_KEY = ("building_id", "meter", "timestamp")
SITE_HOUR_KEY = ("site_id", "timestamp")


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by a nullable field for each keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


BUILDINGS_SCHEMA = build_schema(
    building_id=LongType(),
    site_id=LongType(),
    primary_use=StringType(),
    square_feet=LongType(),
    year_built=DoubleType(),
    floor_count=DoubleType(),
)
REQUESTS_SCHEMA = build_schema(
    row_id=LongType(),
    building_id=LongType(),
    meter=IntegerType(),
    timestamp=TimestampNTZType(),
)
READINGS_SCHEMA = build_schema(*REQUESTS_SCHEMA, meter_reading=DoubleType())
WEATHER_SCHEMA = build_schema(
    row_id=LongType(),
    site_id=LongType(),
    timestamp=TimestampNTZType(),
    **dict.fromkeys(WEATHER_MEASURES, DoubleType()),
)
DELIVERIES_SCHEMA = build_schema(
    file_id=LongType(),
    kind=StringType(),
    file_name=StringType(),
    content=StringType(),
)
