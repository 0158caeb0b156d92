from tests.support import NAN, assert_same_rows, timestamp_at, table
from wattmill.plans.meter_faults import find_outages, find_stuck_runs
from wattmill.schema import READINGS_SCHEMA

# Relative to this offset, hour 2 is skipped by the daylight saving time transition.
MARCH_10_HOUR_OFFSET = 69 * 24


def meter(spark, *hours_and_values):
    records = [
        (row_id, 1, 0, timestamp_at(MARCH_10_HOUR_OFFSET + hour), value)
        for row_id, (hour, value) in enumerate(hours_and_values)
    ]
    return table(
        spark,
        READINGS_SCHEMA,
        [*records, (99, 2, 0, timestamp_at(MARCH_10_HOUR_OFFSET + 2), 5.0)],
    )


def test_outage_spans_missing_null_and_nan_readings(spark):
    readings_df = meter(
        spark, (0, 1.0), (1, None), (2, NAN), (4.5, 1.0), (7, 1.0), (20, None)
    )
    assert_same_rows(
        find_outages(readings_df, min_hours=3),
        [
            (
                1,
                0,
                timestamp_at(MARCH_10_HOUR_OFFSET + 1),
                timestamp_at(MARCH_10_HOUR_OFFSET + 3),
                3,
            )
        ],
    )


def test_stuck_run_uses_corrected_readings_and_ends_at_gap_or_value_change(spark):
    readings_df = meter(
        spark,
        (0, 5.0),
        (1, 9.0),
        (2, 5.0),
        (1, 5.0),
        (4, 5.0),
        (5, 5.0),
        (6, 0.0),
        (7, 5.0),
    )
    assert_same_rows(
        find_stuck_runs(readings_df, min_hours=3),
        [
            (
                1,
                0,
                5.0,
                timestamp_at(MARCH_10_HOUR_OFFSET),
                timestamp_at(MARCH_10_HOUR_OFFSET + 2),
                3,
            )
        ],
    )
