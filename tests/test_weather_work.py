"""Tests that scoring weather is deduplicated and imputed in a single shuffle. All observations are synthetic."""

import pytest

from tests.support import (
    NAN,
    assert_same_rows,
    timestamp_at,
    get_executed_plan,
    settings,
    table,
    write_tables,
)
from wattmill.operators import imputation
from wattmill.operators.imputation import FillLevel, Imputation
from wattmill.plans import preparation
from wattmill.queries.preparation import build_scoring_features


def test_scoring_features_shuffle_weather_once_during_preparation(
    spark, tmp_path, monkeypatch
):
    materialized_dfs = []
    original_materialize = preparation.materialized
    monkeypatch.setattr(
        preparation,
        "materialized",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    observations = [
        (0, timestamp_at(0), 1.0),
        (0, timestamp_at(1), 3.0),
        (0, timestamp_at(0), None),
        (None, timestamp_at(0), 9.0),
        (0, None, 9.0),
    ]
    data_dir = write_tables(
        tmp_path,
        buildings=[(7, 0, "Office", 10, 1990.0, 1.0), (8, None, None, 10, 1990.0, 1.0)],
        scoring_requests=[
            (1, 7, 0, timestamp_at(0)),
            (1, 7, 0, timestamp_at(0)),
            (2, 8, 0, timestamp_at(0)),
            (3, None, 0, timestamp_at(0)),
        ],
        scoring_weather=[
            (row_id, site_id, timestamp, *[value] * 7)
            for row_id, (site_id, timestamp, value) in enumerate(observations)
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        features = build_scoring_features(spark, data_dir)
        plan = get_executed_plan(
            next(df for df in materialized_dfs if "wind_speed" in df.columns)
        )
    assert_same_rows(
        features.select("row_id", "wind_speed"), [(1, 2.0), (1, 2.0), (2, None)]
    )
    # One exchange for the observations and one for the daily fill values.
    assert plan.count("Exchange") == 2


@pytest.mark.parametrize("crowded_rows", [4, 100])
def test_dropped_rows_contribute_to_imputation_in_regular_and_skewed_groups(
    spark, monkeypatch, crowded_rows
):
    def deduplicate(df, partitioned_by):
        if partitioned_by:
            partitioned_site_ids.update(row.site_id for row in df.collect())
        return preparation.current_weather(df, partitioned_by)

    monkeypatch.setattr(imputation, "CROWDED_GROUP_ROWS", crowded_rows)
    revised_rows = [
        (1, 0, timestamp_at(0), 1.0),
        (4, 0, timestamp_at(0), NAN),
        (2, 0, timestamp_at(0), 2.0),
        (3, 0, timestamp_at(1), 6.0),
    ]
    edge_case_rows = [
        *[(5, 1, timestamp_at(0), 5.0)] * 2,
        (6, 1, None, 7.0),
        (7, None, timestamp_at(0), 8.0),
        (8, 2, timestamp_at(0), None),
    ]
    weather_df = table(
        spark,
        "row_id long, site_id long, timestamp timestamp_ntz, wind double",
        revised_rows + edge_case_rows,
    )
    partitioned_site_ids = set()
    imputed_df = Imputation(
        weather_df, ["wind"], [FillLevel("site", "mean", ("site_id",))]
    ).filled(choose=deduplicate)
    assert_same_rows(
        imputed_df.select("row_id", "wind"), [(4, 3.0), (3, 6.0), (5, 5.0), (8, None)]
    )
    assert partitioned_site_ids == ({1, 2} if crowded_rows == 4 else {0, 1, 2})
