"""Test the output rows and prediction quality of the model queries on the sample tables."""

import math
from collections import Counter, defaultdict
from statistics import correlation

import pytest

from tests.support import assert_same_rows, r_squared, fetch_sql_rows
from wattmill.queries import models
from wattmill.queries.ingestion_sql import LOADED_READINGS
from wattmill.queries.preparation_sql import TRIMMED_READINGS, VALID_READINGS
from wattmill.session import map_concurrently

QUERIES = [
    models.train_energy_model,
    models.train_energy_model_log_oversampled,
    models.feature_importance,
    models.boosting_early_stopping,
    models.search_boosting_grid,
    models.cross_validate_model,
    models.evaluate_untouched_holdout,
    models.backtest_later_period,
    models.validate_on_unseen_sites,
    models.train_per_meter_models,
    models.compare_training_options,
    models.daily_excess_consumption,
    models.training_loss_history,
    models.score_request_files,
    models.forecast_site_demand,
    models.explain_predictions,
]
MIN_CORRELATIONS = {
    models.score_meter_requests: 0.4,
    models.score_with_saved_settings: 0.3,
    models.score_requests_with_restart: 0.4,
    models.stream_score_requests: 0.4,
}


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Collect the rows of each query. Queries run concurrently because overhead dominates on data this small."""
    return dict(
        zip(
            QUERIES,
            map_concurrently(
                spark, lambda query: query(spark, sample_dir).collect(), QUERIES
            ),
        )
    )


@pytest.fixture(scope="module")
def kept(sample_dir):
    """Map row ID to (meter, value) for each reading that remains after trimming."""
    return {
        row[0]: (row[2], row[4]) for row in fetch_sql_rows(sample_dir, TRIMMED_READINGS)
    }


@pytest.fixture(scope="module")
def balanced_count(kept):
    return 4 * min(Counter(meter for meter, _ in kept.values()).values())


def compute_r_squared(rows):
    assert all(0 <= row.predicted < math.inf for row in rows)
    return r_squared([(row.actual, row.predicted) for row in rows])


def group_rows_by(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def holdout_size(count):
    return count - count * 4 // 5


def test_training(results, kept, balanced_count):
    rows = results[models.train_energy_model]
    assert (
        len({row.row_id for row in rows}) == len(rows) == holdout_size(balanced_count)
    )
    assert all(kept[row.row_id] == (row.meter, row.actual) for row in rows)
    assert compute_r_squared(rows) >= 0.5


def test_training_with_log_label_and_oversampling(results, kept):
    rows = results[models.train_energy_model_log_oversampled]
    majority_count = max(
        Counter(meter for meter, value in kept.values() if value > -1).values()
    )
    assert (
        len({row[:2] for row in rows}) == len(rows) == holdout_size(4 * majority_count)
    )
    assert all(
        row.predicted == pytest.approx(max(math.expm1(row.model_output), 0))
        for row in rows
    )
    assert all(
        len({row.predicted for row in copies}) == 1
        for copies in group_rows_by(rows, "row_id").values()
    )
    assert (
        r_squared([(math.log1p(row.actual), row.model_output) for row in rows]) >= 0.4
    )


def test_feature_importance(results):
    importances = {
        row.feature: row.importance for row in results[models.feature_importance]
    }
    assert sum(importances.values()) == pytest.approx(100)
    assert importances["square_feet"] > 0


def test_learning_curve(results):
    rows = sorted(results[models.boosting_early_stopping])
    (best,) = [row for row in rows if row.is_best]
    assert best == min(rows, key=lambda row: row.validation_rmse)
    last_round = min(best.round_limit, best.round_no + best.patience)
    assert [row.round_no for row in rows] == list(range(1, last_round + 1))
    assert [row.train_rmse for row in rows] == sorted(
        (row.train_rmse for row in rows), reverse=True
    )
    assert best.validation_rmse <= 0.75 * best.baseline_rmse


def test_grid_search(results):
    rows = sorted(
        results[models.search_boosting_grid], key=lambda row: row.candidate_rank
    )
    assert [row.candidate_rank for row in rows] == [1, 2, 3, 4]
    assert rows == sorted(rows, key=lambda row: (row.validation_rmse, *row[:4]))
    assert rows[0].validation_rmse <= 0.75 * rows[0].baseline_rmse


def test_cross_validation(results, balanced_count):
    rows = results[models.cross_validate_model]
    assert len({row.row_id for row in rows}) == len(rows) == balanced_count
    assert all(
        compute_r_squared(group_rows_by(rows, "fold")[fold]) >= 0.5 for fold in range(3)
    )


def test_untouched_holdout(results, sample_dir, kept):
    rows = results[models.evaluate_untouched_holdout]
    assert len(rows) == holdout_size(len(fetch_sql_rows(sample_dir, VALID_READINGS)))
    assert any(row.row_id not in kept for row in rows)
    assert compute_r_squared([row for row in rows if row.row_id in kept]) >= 0.4


def test_backtest(results, sample_dir, kept):
    rows = results[models.backtest_later_period]
    test_period_sql = f"""
        SELECT * FROM ({VALID_READINGS}) WINDOW own AS (PARTITION BY building_id, meter)
        QUALIFY 5 * (epoch_us(timestamp) - min(epoch_us(timestamp)) OVER own)
              > 4 * (max(epoch_us(timestamp)) OVER own - min(epoch_us(timestamp)) OVER own)"""
    assert_same_rows(
        [row[:5] for row in rows], fetch_sql_rows(sample_dir, test_period_sql)
    )
    assert compute_r_squared([row for row in rows if row.row_id in kept]) >= 0.3


def test_unseen_sites(results, sample_dir):
    rows = results[models.validate_on_unseen_sites]
    folds_sql = f"""
        SELECT row_id, site_id, meter, (dense_rank() OVER (ORDER BY site_id) - 1) % 3, meter_reading
        FROM ({TRIMMED_READINGS}) JOIN buildings USING (building_id) WHERE site_id IS NOT NULL"""
    assert_same_rows([row[:5] for row in rows], fetch_sql_rows(sample_dir, folds_sql))
    assert all(
        len({row.predicted for row in fold}) > 1
        for fold in group_rows_by(rows, "fold").values()
    )


def test_per_meter_models(results, kept):
    rows_by_meter = group_rows_by(results[models.train_per_meter_models], "meter")
    for meter, count in Counter(meter for meter, _ in kept.values()).items():
        assert len(rows_by_meter[meter]) == holdout_size(count)
        assert compute_r_squared(rows_by_meter[meter]) >= 0.5


def test_compare_training_options(results, kept):
    rows = results[models.compare_training_options]
    assert len({row[:2] for row in rows}) == 4
    assert {row.test_rows for row in rows} == {
        holdout_size(sum(value > -1 for _, value in kept.values()))
    }
    train_sizes = {row.balancing: row.train_rows for row in rows}
    assert train_sizes["undersample"] < len(kept) < train_sizes["oversample"]
    assert all(row.mae <= row.rmse for row in rows)
    assert min(rows, key=lambda row: row.rmse).r2 == max(row.r2 for row in rows) >= 0.5


def test_daily_excess(results, sample_dir):
    rows_by_key = {row[:3]: row for row in results[models.daily_excess_consumption]}
    expected_days = fetch_sql_rows(
        sample_dir,
        f"""SELECT building_id, meter, timestamp::DATE, count(*), sum(meter_reading),
                   bool_and(row_id IN (SELECT row_id FROM ({TRIMMED_READINGS})))
            FROM (SELECT * FROM ({VALID_READINGS})
                  QUALIFY row_id = max(row_id) OVER (PARTITION BY building_id, meter, timestamp))
            GROUP BY ALL""",
    )
    assert_same_rows(
        [row[:5] for row in rows_by_key.values()], [day[:5] for day in expected_days]
    )
    inlier_days = [rows_by_key[day[:3]] for day in expected_days if day[5]]
    assert (
        correlation(
            [r.actual_energy for r in inlier_days],
            [r.expected_energy for r in inlier_days],
        )
        >= 0.6
    )


def test_loss_history(results):
    rows_by_stage = group_rows_by(results[models.training_loss_history], "stage")
    search_fits, fold_fits, (refit,) = (
        [sorted(fit) for fit in group_rows_by(rows_by_stage[stage], "fit_no").values()]
        for stage in ("search", "fold", "refit")
    )
    assert (len(search_fits), len(fold_fits)) == (4, 3)
    for fit in [*search_fits, *fold_fits, refit]:
        assert [row.round_no for row in fit] == list(range(1, len(fit) + 1))
        assert fit[-1].train_rmse < fit[0].train_rmse
        assert all((row.validation_rmse is None) == (fit is refit) for row in fit)
    assert (
        len({fit[-1].train_rmse for fit in search_fits if fit[0].leaf_penalty == 2})
        == 2
    )
    best = min(
        rows_by_stage["search"],
        key=lambda row: (row.validation_rmse, *row[2:6], row.round_no),
    )
    assert {fit[-1][2:8] for fit in [*fold_fits, refit]} == {best[2:8]}


def test_request_files(results, sample_dir):
    rows = results[models.score_request_files]
    assert (
        len({row[:2] for row in rows})
        == len(rows)
        >= len(fetch_sql_rows(sample_dir, LOADED_READINGS))
    )
    records = [
        dict(zip(row.header, [*row.fields, row.predicted], strict=True)) for row in rows
    ]
    assert all(
        (r["predicted"] is None) == (not r["building_id"] or not r["timestamp"])
        for r in records
    )


def test_site_demand(results, sample_dir):
    rows = results[models.forecast_site_demand]
    counts_sql = """
        SELECT site_id, meter, hour::DATE, count(*), count(DISTINCT building_id), count(DISTINCT hour)
        FROM (SELECT DISTINCT building_id, meter, date_trunc('hour', timestamp) AS hour FROM scoring_requests)
        LEFT JOIN buildings USING (building_id)
        WHERE building_id IS NOT NULL AND hour IS NOT NULL AND meter BETWEEN 0 AND 3 GROUP BY ALL"""
    assert_same_rows([row[:6] for row in rows], fetch_sql_rows(sample_dir, counts_sql))
    assert all(
        row.total_energy / row.hour_count - 1e-9 <= row.peak_energy <= row.total_energy
        for row in rows
    )


def test_explanations(results, sample_dir):
    rows = results[models.explain_predictions]
    valid_requests = fetch_sql_rows(
        sample_dir,
        "FROM scoring_requests WHERE building_id IS NOT NULL AND timestamp IS NOT NULL",
    )
    assert_same_rows([row[:4] for row in rows], valid_requests)
    assert all(
        row.base_value + sum(row.contributions) == pytest.approx(row.model_output)
        for row in rows
    )
    areas = dict(
        fetch_sql_rows(
            sample_dir,
            "SELECT building_id, square_feet FROM buildings WHERE square_feet > 0",
        )
    )
    pairs = [
        (areas[row.building_id], row.contributions[4])
        for row in rows
        if row.building_id in areas
    ]
    assert correlation(*zip(*pairs), method="ranked") > 0


def test_predictions_correlate_with_historical_meter_means(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    means_sql = f"SELECT building_id, meter, avg(meter_reading) FROM ({TRIMMED_READINGS}) GROUP BY ALL"
    historical_means = {row[:2]: row[2] for row in fetch_sql_rows(data_dir, means_sql)}

    def assert_correlated(query):
        predicted_means = (
            query(spark, data_dir)
            .groupBy("building_id", "meter")
            .avg("predicted")
            .dropna()
            .collect()
        )
        pairs = [
            (row[2], historical_means[row[:2]])
            for row in predicted_means
            if row[:2] in historical_means
        ]
        assert (
            len(pairs) >= 100 and correlation(*zip(*pairs)) >= MIN_CORRELATIONS[query]
        )

    map_concurrently(spark, assert_correlated, MIN_CORRELATIONS)


def test_scoring_inverts_saved_label_transform(spark, odd_dir):
    site_zero_building_ids = {
        row[0] for row in fetch_sql_rows(odd_dir, "FROM buildings WHERE site_id = 0")
    }
    for row in models.score_with_saved_settings(spark, odd_dir).collect():
        if row.building_id is None or row.timestamp is None:
            assert row.model_output is None and row.predicted is None
        else:
            conversion_factor = (
                0.2931
                if row.meter == 0 and row.building_id in site_zero_building_ids
                else 1
            )
            assert row.predicted == pytest.approx(
                max(math.expm1(row.model_output), 0) / conversion_factor
            )


def test_restarted_and_streaming_scoring_match_batch_scoring(spark, odd_dir):
    queries = (
        models.score_meter_requests,
        models.score_requests_with_restart,
        models.stream_score_requests,
    )
    batch_df, *other_dfs = map_concurrently(
        spark, lambda query: query(spark, odd_dir), queries
    )
    for other_df in other_dfs:
        assert_same_rows(other_df.select(*batch_df.columns), batch_df)
