"""Check that scoring avoids unnecessary feature vectors and passes over the data. All readings are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NAN,
    assert_same_rows,
    timestamp_at,
    get_executed_plan,
    table,
    write_tables,
)
from tests.test_block_boosting import create_training_df
from wattmill.ml import model
from wattmill.ml.boosting import BoostingSettings
from wattmill.operators import imputation
from wattmill.plans.preparation import Dimensions
from wattmill.sources.tables import DataFolder


@pytest.mark.parametrize("depth", [0, 5])
def test_small_model_matches_mllib_predictions_without_udfs(spark, monkeypatch, depth):
    df = create_training_df(spark, 900)
    fitted_model = model.EnergyModel.fit(
        df.filter("site_id > 150"), BoostingSettings(3, depth, 0.3, 2.0)
    )
    edge_cases = {
        "meter": "nullif(int(row_id % 6), 5)",
        "square_feet": "IF(row_id % 9 = 0, double('NaN'), square_feet)",
    }
    requests_df = df.withColumns(
        {name: F.expr(expr) for name, expr in edge_cases.items()}
    )
    predictions_df = fitted_model.predict(requests_df, ["row_id", "air_temperature"])
    assert "UDF" not in get_executed_plan(predictions_df)
    monkeypatch.setattr(model, "MAX_FORMULA_NODES", 0)
    mllib_predictions_df = fitted_model.predict(
        requests_df, ["row_id", "air_temperature"]
    )
    assert "UDF" in get_executed_plan(mllib_predictions_df)
    assert_same_rows(predictions_df, mllib_predictions_df)


def test_global_weather_medians_are_computed_from_distinct_values(
    spark, tmp_path, monkeypatch
):
    input_row_counts = []
    original_group_medians = imputation.group_medians

    def spy_group_medians(df, *args, **kwargs):
        input_row_counts.append(df.count())
        return original_group_medians(df, *args, **kwargs)

    monkeypatch.setattr(imputation, "group_medians", spy_group_medians)
    weather = [(i, 0, timestamp_at(i), *[float(i % 2)] * 7) for i in range(200)] + [
        (200, 1, timestamp_at(5), *[None] * 7)
    ]
    data = DataFolder(spark, write_tables(tmp_path, scoring_weather=weather))
    imputed_df = Dimensions.prepare(data["buildings"], data["scoring_weather"]).weather
    assert_same_rows(
        imputed_df.filter("site_id = 1").select("cloud_coverage", "wind_speed", "hour"),
        [(0.5, None, 5)],
    )
    assert max(input_row_counts) <= 9


def test_medians_of_recurring_values_include_duplicates_and_previously_imputed_rows(
    spark,
):
    records = [(0, 1.0)] * 3 + [
        (1, 9.0),
        (1, None),
        (1, NAN),
        (1, None),
        (2, None),
        (None, 2.0),
        (None, None),
    ]
    df = table(spark, "site long, value_read double", records)
    levels = [
        imputation.FillLevel("site", "median", ("site",)),
        imputation.FillLevel("all", "median"),
    ]
    imputed_df = imputation.Imputation(
        df, ["value_read"], [replace(level, recurring=True) for level in levels]
    ).filled()
    assert_same_rows(
        imputed_df,
        [(0, 1.0)] * 3 + [(1, 9.0)] * 4 + [(2, 5.5), (None, 2.0), (None, 5.5)],
    )
