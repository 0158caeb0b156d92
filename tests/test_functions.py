import csv
import io
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, log1p

from tests.support import assert_same_rows, table
from wattmill.functions.calendar import calendar_columns, month_start
from wattmill.functions.csv_fields import parse_leniently, parse_strictly, split_fields
from wattmill.functions.numeric import clip_at_zero
from wattmill.functions.units import from_kwh, to_kwh
from wattmill.ml.labels import LabelTransform


def values(df, column):
    return [value for (value,) in df.select(column).collect()]


def test_calendar_columns_ignore_session_time_zone(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 59, 999999)
    df = table(
        spark,
        "timestamp timestamp_ntz",
        [(dst_gap_timestamp,), (datetime(2016, 12, 31),), (None,)],
    )
    assert_same_rows(
        df.select(*calendar_columns().values(), month_start()),
        [
            (date(2024, 3, 10), "02:30:59", 2, 3, 70, 6, date(2024, 3, 1)),
            (date(2016, 12, 31), "00:00:00", 0, 12, 366, 5, date(2016, 12, 1)),
            (None,) * 7,
        ],
    )


def test_clip_at_zero_preserves_nulls(spark):
    df = table(spark, "x double", [(-3.0,), (0.0,), (5.0,), (None,)])
    assert values(df, clip_at_zero(col("x"))) == [0.0, 0.0, 5.0, None]


def test_only_electricity_at_site_zero_is_converted(spark):
    df = table(
        spark, "site_id long, meter int", [(0, 0), (0, 1), (1, 0), (None, 0), (0, None)]
    )
    assert values(df, to_kwh(lit(100.0))) == pytest.approx([29.31, 100, 100, 100, 100])
    assert values(df, from_kwh(to_kwh(lit(100.0)))) == pytest.approx([100] * 5)


def test_label_transform_inverts_log_then_clips_then_converts_units(spark):
    df = table(
        spark,
        "site_id long, meter int, x double",
        [(0, 0, 29.31), (1, 0, 7.0), (0, 0, -0.5)],
    )
    reading = LabelTransform(log_label=True, fix_units=True).to_reading(log1p("x"))
    assert values(df, reading) == pytest.approx([100, 7, 0])


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a,"\\ é'), min_size=2, max_size=5), min_size=20, max_size=40
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = table(
        spark, "line string", [(line,) for line in buffer.getvalue().splitlines()]
    )
    assert values(lines_df, split_fields(col("line"))) == records


def test_split_fields_keeps_long_quoted_field_intact(spark):
    text = 'a ""b"", ' * 5000
    lines_df = table(spark, "line string", [(f'1,"{text}",2',)])
    assert values(lines_df, split_fields(col("line"))) == [
        ["1", text.replace('""', '"'), "2"]
    ]


@pytest.mark.parametrize(
    ("type_name", "accepted", "refused"),
    [
        ("int", {"-7": -7, "+07": 7}, ["7.0", " 7", "7\n", "2147483648", "٧"]),
        (
            "double",
            {"1e3": 1000.0, ".5": 0.5, "-2.": -2.0},
            ["NaN", "inf", "1d", "0x1p3", "1.2.3"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2023-02-29 00:00:00",
                "2024-01-01",
                "2024-1-1 0:00:00",
                "2024-01-01 23:59:60",
            ],
        ),
    ],
)
def test_strict_parsing(spark, type_name, accepted, refused):
    df = table(spark, "text string", [(text,) for text in [*accepted, *refused]])
    parsed = values(df, parse_strictly(col("text"), type_name))
    assert parsed == [*accepted.values(), *[None] * len(refused)]


def test_lenient_parsing_accepts_integers_written_as_decimals(spark):
    df = table(spark, "text string", [("70.0",), ("70",), ("7.5",)])
    assert values(df, parse_leniently(col("text"), "bigint")) == [70, 70, None]
