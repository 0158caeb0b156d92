"""Tests that compare approximate query results with exact values."""

from collections import defaultdict

import pytest

from tests.support import run_sql, fetch_sql_rows
from wattmill.queries.consumption import approx_reading_quantiles
from wattmill.queries.imputation import approx_impute_group_median
from wattmill.queries.preparation import approx_feature_defaults
from wattmill.queries.preparation_sql import ENRICHED_TRIMMED_READINGS, READINGS
from wattmill.queries.quality import approx_reporting_coverage
from wattmill.schema import NUMERIC_FEATURES

READINGS_WITH_SITE_SQL = f"""SELECT row_id, site_id, meter, meter_reading, building_id, timestamp
              FROM ({READINGS}) LEFT JOIN buildings USING (building_id)"""


@pytest.fixture(params=["odd_dir", "sample_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_percentile(estimate, values, percentile):
    # Spark and DuckDB sum in different orders, so imputed means match only after rounding.
    estimate, values = round(estimate, 9), [round(value, 9) for value in values]
    assert estimate in values
    assert 100 * sum(value < estimate for value in values) <= (percentile + 0.5) * len(
        values
    )
    assert 100 * sum(value <= estimate for value in values) >= (percentile - 0.5) * len(
        values
    )


def readings_by_site_and_meter(data_dir):
    groups = defaultdict(list)
    for _, site, meter, value, *_ in fetch_sql_rows(data_dir, READINGS_WITH_SITE_SQL):
        if None not in (site, meter, value):
            groups[site, meter].append(value)
    return dict(groups)


def test_approx_feature_defaults_are_near_exact_medians(spark, data_dir):
    columns, rows = run_sql(data_dir, ENRICHED_TRIMMED_READINGS)
    estimates = approx_feature_defaults(spark, data_dir).collect()
    assert sorted(row.feature for row in estimates) == sorted(NUMERIC_FEATURES)
    for feature, count, estimate in estimates:
        values = [
            value for row in rows if (value := row[columns.index(feature)]) is not None
        ]
        assert count == len(values)
        if values:
            assert_near_percentile(estimate, values, 50)
        else:
            assert estimate is None


def test_approx_quantiles_are_near_exact_percentiles(spark, data_dir):
    groups = readings_by_site_and_meter(data_dir)
    estimates = approx_reading_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*group, percentile)
        for group in groups
        if 0 <= group[1] <= 3
        for percentile in (1, 25, 50, 75, 95, 99)
    )
    for site, meter, percentile, count, estimate in estimates:
        assert count == len(groups[site, meter])
        assert_near_percentile(estimate, groups[site, meter], percentile)


def test_missing_readings_are_imputed_with_approx_group_median(spark, data_dir):
    groups = readings_by_site_and_meter(data_dir)
    fill_values = {}
    result = approx_impute_group_median(spark, data_dir).collect()
    assert sorted(row[:4] for row in result) == sorted(
        row[:4] for row in fetch_sql_rows(data_dir, READINGS_WITH_SITE_SQL)
    )
    for _, site, meter, reading, imputed, was_imputed in result:
        assert was_imputed == (reading is None and (site, meter) in groups)
        assert imputed == (
            fill_values.setdefault((site, meter), imputed) if was_imputed else reading
        )
    for group, fill_value in fill_values.items():
        assert_near_percentile(fill_value, groups[group], 50)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for _, site, meter, _, building, timestamp in fetch_sql_rows(
        data_dir, READINGS_WITH_SITE_SQL
    ):
        if building is not None and timestamp and meter in range(4):
            groups[site, timestamp.date().replace(day=1)].append(
                (building, meter, timestamp)
            )
    result = approx_reporting_coverage(spark, data_dir).collect()
    assert len(result) == len(groups)
    for site, month, row_count, building_count, meter_hour_count in result:
        keys = groups[site, month]
        assert row_count == len(keys)
        assert building_count == pytest.approx(len({key[0] for key in keys}), rel=0.05)
        assert meter_hour_count == pytest.approx(len(set(keys)), rel=0.05)
