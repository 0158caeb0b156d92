"""A small synthetic dataset covering the data quality issues that the jobs must handle."""

import random
from datetime import datetime, timedelta

from tests.support import NAN, write_tables

BIG_ID = 2**40

BUILDINGS = [
    (1, 0, "Teaching", 1000, 1950.0, None),
    (2, 0, "Teaching", 2000, None, None),
    (3, 0, "Teaching", 0, 1961.0, 2.0),
    (4, 2, "TEACHING", 4000, NAN, NAN),
    (5, 10, 'Lab. annex, "north" `wing`', None, 2001.0, None),
    (6, None, " Shop", 6000, None, None),
    (7, 2, None, 7000, 1990.0, None),
    (8, 10, "", -5, None, None),
    (BIG_ID, 2, "École", 9000, 1890.0, None),
    # The remaining buildings have requests but no readings.
    (20, 100, "École", 500, None, None),
    (21, 100, "\U0001f3ed", 800, 2010.0, None),
    (22, -1, "Ａ", 900, None, None),
]
METERED_BUILDING_IDS = [1, 2, 3, 4, 5, 6, 7, 8, BIG_ID, 999, None]

# Synthetic CSV files that are deliberately malformed.
CSV_FILES = [
    (
        "readings",
        "building_id,meter,timestamp,meter_reading\n1,0,2024-03-10 02:30:00,1.5e2\n"
        * 2,
    ),
    (
        "readings",
        '\r\nnote,timestamp,meter,building_id\r\n"a, ""b""",,"3",+7\r\n\r\n,,,\r\nx,1',
    ),
    (
        "readings",
        "meter_reading,building_id,meter,timestamp\n"
        "NaN,1,0,\n 1,1,0,\n1d,1,0,\n.5,1.0,0,\n5.,9223372036854775807,2147483647,\n"
        "1,9223372036854775808,0,\n1,1,2147483648,\n1,1,0,2023-02-29 00:00:00\n"
        "1,1,0,2024-01-01 24:00:00\n1,1,0,2024-01-01\n1,1,0,2024-01-01T00:00:00\n"
        "-2,1,0,2024-02-29 23:59:59\n-2,1,0,2024-02-29 23:59:59\n1,1,0,,\n \n",
    ),
    ("readings", "building_id,meter,timestamp"),
    ("readings", ""),
    ("readings", "Building_ID,meter\n5,1\n"),
    (
        "weather",
        ",site_id,timestamp,wind_speed,air_temperature\n0,3,2024-01-01 00:00:00,1.5,-2\n"
        "1,3,2024-01-01 00:00:00,,ERR\n2,,,,\n",
    ),
    ("weather", "\n\n"),
    (
        "buildings",
        "site_id,building_id,primary_use,square_feet,year_built,floor_count\n"
        '1,1,"Lab. annex, ""north"" wing",10,1999,2.0\n1,2, Shop ,10,,\n1,3,"",,,\n'
        '1,,Nobody,1,,\n1,4,Twice,1,,\n1,5,5" pipe works,1,,\n1,6,Once readable,1,,\n',
    ),
    (
        "buildings",
        "building_id,primary_use,square_feet\r\n4,Twice,1\r\n6,Bad,1.5\r\n7,倉庫,2\r\n",
    ),
]


def write_edge_case_tables(data_dir):
    rng = random.Random(7)
    # Cover December in two different years, a leap day and the spring-forward DST transition.
    training_timestamps = _generate_timestamps(
        (2023, 12, 30), (2024, 2, 28), (2024, 3, 9), (2024, 12, 30)
    )
    scoring_timestamps = _generate_timestamps((2025, 1, 31), (2025, 3, 8), (2026, 1, 1))
    csv_records = [
        (file_id, kind, f"{kind}.csv", text)
        for file_id, (kind, text) in enumerate(CSV_FILES, start=8)
    ]
    return write_tables(
        data_dir,
        buildings=BUILDINGS,
        meter_readings=_assign_row_ids(
            rng, _generate_readings(rng, training_timestamps)
        ),
        training_weather=_assign_row_ids(
            rng, _generate_weather(rng, [0, 2, 10, None], training_timestamps)
        ),
        scoring_requests=_assign_row_ids(
            rng,
            _generate_meter_hour_keys(
                rng, [*METERED_BUILDING_IDS, 20, 21, 22], scoring_timestamps, 400
            ),
        ),
        scoring_weather=_assign_row_ids(
            rng, _generate_weather(rng, [0, 2, 100, None], scoring_timestamps)
        ),
        csv_files=csv_records + csv_records[::3],
    )


def _generate_timestamps(*start_dates):
    offsets = [
        timedelta(days=day, hours=hour) for day in (0, 1) for hour in (0, 2, 3, 14, 23)
    ]
    hourly = [datetime(*day) + offset for day in start_dates for offset in offsets]
    unaligned = [
        hourly[0] + timedelta(minutes=30),
        hourly[1] + timedelta(microseconds=500),
    ]
    sentinels = [datetime(1, 1, 1), datetime(9999, 12, 31, 23)]
    return [*hourly, *unaligned, *sentinels, None]


def _generate_meter_hour_keys(rng, building_ids, timestamps, count):
    meters = rng.choices([0, 1, 2, 3, 9, -1, None], [40, 20, 14, 9, 1, 1, 1], k=count)
    keys = [
        (rng.choice(building_ids), meter, rng.choice(timestamps)) for meter in meters
    ]
    return keys + [(1, 0, timestamps[0])] * (count // 2)


def _generate_readings(rng, timestamps):
    def generate_reading(building_id, meter):
        if building_id == 8:
            return rng.choice([None, NAN]) if meter == 3 else 0.1
        if rng.random() < 0.2:
            return rng.choices(
                [None, NAN, 0.0, -0.5, -1.0, -3.0, 9000.0], [9, 9, 3, 2, 2, 2, 1]
            )[0]
        return round(
            30 * ((building_id or 0) % 9) + 40 * (meter or 0) + rng.uniform(0, 9), 2
        )

    return [
        (*key, generate_reading(*key[:2]))
        for key in _generate_meter_hour_keys(
            rng, METERED_BUILDING_IDS, timestamps, 1000
        )
    ]


def _generate_weather(rng, site_ids, timestamps):
    def generate_measurement(site_id, timestamp, column_index):
        missing_for_site = site_id == 2 and column_index in (1, 6)
        missing_for_month = (
            timestamp
            and site_id == 0
            and timestamp.month == 3
            and column_index in (2, 4)
        )
        missing_for_day = timestamp and timestamp.day == 31 and column_index in (0, 3)
        if (
            missing_for_site
            or missing_for_month
            or missing_for_day
            or rng.random() < 0.15
        ):
            return rng.choice([None, None, NAN])
        return round(rng.uniform(-1, 20), 1)

    keys = [
        (site_id, timestamp)
        for site_id in site_ids
        for timestamp in timestamps
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    return [
        (*key, *(generate_measurement(*key, column_index) for column_index in range(7)))
        for key in keys
    ]


def _assign_row_ids(rng, records):
    """Prepend a unique row ID to each record. IDs are non-contiguous and unrelated to file order."""
    ids = rng.sample(range(BIG_ID, BIG_ID + 3 * len(records)), len(records))
    return [(row_id, *record) for row_id, record in zip(ids, records)]
