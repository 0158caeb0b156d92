"""Regression metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, var_pop, when

from wattmill.functions.columns import all_not_null
from wattmill.functions.numeric import safe_divide


def compute_regression_metrics(
    df: DataFrame,
    actual_col: str = "actual",
    predicted_col: str = "predicted",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute row count, MSE, RMSE, MAE, R2 and NRMSE, overall or per group, for batch or streaming input.

    ``nrmse`` is the RMSE as a percentage of the range of the actual values. Both ``nrmse`` and ``r2`` are
    null when the actual values are constant. Rows with a null actual or predicted value are skipped.
    """
    error = col(actual_col) - col(predicted_col)
    mse = avg(error * error)
    actual_range = F.max(actual_col) - F.min(actual_col)
    return (
        df.filter(all_not_null([actual_col, predicted_col]))
        .groupBy(*by)
        .agg(
            count("*").alias("row_count"),
            mse.alias("mse"),
            sqrt(mse).alias("rmse"),
            avg(F.abs(error)).alias("mae"),
            when(actual_range > 0, 1 - safe_divide(mse, var_pop(actual_col))).alias(
                "r2"
            ),
            safe_divide(100 * sqrt(mse), actual_range).alias("nrmse"),
        )
    )


def compute_overall_metrics(predictions_df: DataFrame) -> dict[str, float | None]:
    """Return the overall metrics of ``predicted`` against ``actual``, keyed by metric name."""
    return compute_regression_metrics(predictions_df).first().asDict()
