import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from tests.support import assert_same_rows, fetch_sql_rows, table
from wattmill.errors import InputError
from wattmill.operators import sampling
from wattmill.queries import sampling as queries
from wattmill.queries.preparation_sql import READINGS, TRIMMED_READINGS

KNOWN_METERS_SQL = f"SELECT * FROM ({READINGS}) WHERE meter BETWEEN 0 AND 3"


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def create_labeled_df(spark, **class_sizes):
    labels = [label for label, size in class_sizes.items() for _ in range(size)] + [
        None
    ]
    return table(spark, "row_id long, label string", enumerate(labels))


def group_ids_by_meter(rows):
    return {
        meter: sorted(row[0] for row in rows if row[2] == meter) for meter in range(4)
    }


def split_into_quarters(ids):
    return [set(ids[len(ids) * i // 4 : len(ids) * (i + 1) // 4]) for i in range(4)]


@pytest.mark.parametrize(
    "balance", [sampling.undersample, sampling.oversample, sampling.undersample_roughly]
)
def test_sample_depends_on_seed_but_not_on_order_or_partitioning(spark, balance):
    df = create_labeled_df(spark, a=300, b=40, c=90)
    sampled_rows = sorted(balance(df, "label").collect())
    assert (
        sorted(balance(df.orderBy(desc("row_id")).repartition(5), "label").collect())
        == sampled_rows
    )
    assert sorted(balance(df, "label", seed=1).collect()) != sampled_rows


@pytest.mark.parametrize(
    "balance", [sampling.undersample, sampling.oversample, sampling.undersample_roughly]
)
def test_drops_rows_with_null_label(spark, balance):
    assert balance(create_labeled_df(spark), "label").count() == 0
    assert balance(create_labeled_df(spark, only=3), "label").count() == 3


def test_oversample_distributes_copies_of_one_row_across_partitions(spark):
    balanced_df = sampling.oversample(
        create_labeled_df(spark, common=30_000, rare=1), "label"
    )
    copies = (
        balanced_df.filter("label = 'rare'")
        .select("copy_no", spark_partition_id())
        .collect()
    )
    assert sorted(copy_no for copy_no, _ in copies) == list(range(30_000))
    expected_partition_size = 30_000 / min(spark.sparkContext.defaultParallelism, 8)
    assert (
        max(Counter(partition_id for _, partition_id in copies).values())
        < 2.5 * expected_partition_size
    )


@pytest.mark.parametrize(
    ("count", "share", "chosen"),
    [(11, 0.8, 8), (100, 0.29, 29), (1, 0.8, 0), (5, 1, 5)],
)
def test_exact_sample_selects_exact_row_count(spark, count, share, chosen):
    df = spark.range(count).toDF("row_id")
    flags = [
        flag
        for (flag,) in df.select(
            sampling.exact_sample_condition(df, share, "test")
        ).collect()
    ]
    assert (flags.count(True), flags.count(False)) == (chosen, count - chosen)


def test_stratified_sample_with_composite_key(spark):
    df = sampling.oversample(create_labeled_df(spark, a=21, b=2), "label")
    is_sampled = sampling.exact_sample_condition(
        df, 0.8, "test", ["row_id", "copy_no"], by="label"
    )
    assert sampling.count_rows_by_class(df.filter(is_sampled), "label") == {
        "a": 16,
        "b": 16,
    }


def test_samples_for_different_purposes_are_independent(spark):
    df = spark.range(4000).toDF("row_id")
    in_both = sampling.exact_sample_condition(
        df, 0.5, "test"
    ) & sampling.exact_sample_condition(df, 0.5, "validation")
    assert df.filter(in_both).count() == pytest.approx(1000, abs=100)


@pytest.mark.parametrize("draw", ["xxhash64(id)", "id", "-id * id"])
def test_finds_hash_threshold_with_coarse_histograms_and_outside_initial_range(
    spark, monkeypatch, draw
):
    monkeypatch.setattr(sampling, "_HISTOGRAM_BINS", 4)
    df = spark.range(500).withColumn("draw", expr(draw))
    is_sampled = sampling._lowest_hashes_condition(
        df, lit("a"), col("draw"), {"a": 500}, {"a": 123}
    )
    assert_same_rows(df.filter(is_sampled), df.orderBy("draw").limit(123))


def test_rejects_high_cardinality_class_column(spark):
    with pytest.raises(InputError, match="not a class column"):
        sampling.count_rows_by_class(spark.range(sampling.MAX_CLASSES + 1), "id")


def test_undersample_by_meter(spark, data_dir):
    source_rows = fetch_sql_rows(data_dir, KNOWN_METERS_SQL)
    sample = [
        tuple(row) for row in queries.undersample_by_meter(spark, data_dir).collect()
    ]
    minority_size = min(map(len, group_ids_by_meter(source_rows).values()))
    assert len(set(sample)) == len(sample) and set(sample) <= set(source_rows)
    for meter, ids in group_ids_by_meter(sample).items():
        assert len(ids) == minority_size
        for quarter in split_into_quarters(group_ids_by_meter(source_rows)[meter]):
            assert len(quarter & set(ids)) == pytest.approx(
                minority_size / 4, abs=3 * minority_size**0.5
            )


def test_oversample_by_meter(spark, data_dir):
    source_rows = fetch_sql_rows(data_dir, KNOWN_METERS_SQL)
    sample = queries.oversample_by_meter(spark, data_dir).collect()
    id_counts = Counter(row.row_id for row in sample)
    assert_same_rows(
        sample,
        [
            (*row, copy_no)
            for row in source_rows
            for copy_no in range(max(id_counts[row[0]], 1))
        ],
    )
    majority_size = max(map(len, group_ids_by_meter(source_rows).values()))
    for ids in group_ids_by_meter(source_rows).values():
        num_draws = majority_size - len(ids)
        assert sum(id_counts[row_id] for row_id in ids) == majority_size
        for quarter in split_into_quarters(ids):
            quarter_draws = sum(id_counts[row_id] - 1 for row_id in quarter)
            assert quarter_draws == pytest.approx(
                num_draws * len(quarter) / len(ids), abs=3 * num_draws**0.5
            )
        num_undrawn = sum(id_counts[row_id] == 1 for row_id in ids)
        expected_undrawn_with_replacement = len(ids) * math.exp(-num_draws / len(ids))
        assert num_undrawn == pytest.approx(
            expected_undrawn_with_replacement, abs=2 * len(ids) ** 0.5
        )


def test_approx_balanced_sample(spark, data_dir):
    source_rows = fetch_sql_rows(data_dir, TRIMMED_READINGS)
    sample = [
        tuple(row) for row in queries.approx_balanced_sample(spark, data_dir).collect()
    ]
    minority_ids = min(group_ids_by_meter(source_rows).values(), key=len)
    assert len(set(sample)) == len(sample) and set(sample) <= set(source_rows)
    assert minority_ids in group_ids_by_meter(sample).values()
    for ids in group_ids_by_meter(sample).values():
        assert len(ids) == pytest.approx(
            len(minority_ids), abs=5 * len(minority_ids) ** 0.5
        )


@pytest.mark.parametrize(
    ("query", "shares"),
    [
        (queries.split_train_test, {"train": 0.8, "test": 0.2}),
        (queries.assign_folds, dict.fromkeys(range(3), 1 / 3)),
    ],
)
def test_splits_cover_all_readings_in_expected_proportions(
    spark, data_dir, query, shares
):
    source_rows = fetch_sql_rows(data_dir, READINGS)
    result = query(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in result], [(row[0], row[2]) for row in source_rows]
    )
    split_by_id = {row_id: split for row_id, _, split in result}
    assert set(split_by_id.values()) == set(shares)
    for ids in [
        *group_ids_by_meter(source_rows).values(),
        *split_into_quarters(sorted(split_by_id)),
    ]:
        counts = Counter(split_by_id[row_id] for row_id in ids)
        for split, fraction in shares.items():
            assert counts[split] == pytest.approx(
                fraction * len(ids), abs=3 * len(ids) ** 0.5
            )
    if "train" in shares:
        assert Counter(split_by_id.values())["train"] == len(source_rows) * 4 // 5
