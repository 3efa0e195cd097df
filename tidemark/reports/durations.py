"""Predict extraction duration from change count and flag unusually slow runs."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

SLOW_FACTOR = 5


def fit_duration_model(runs: DataFrame) -> DataFrame:
    """Fit ln(1 + seconds) to ln(1 + changes) by least squares. Empty if there are no valid runs."""
    training_data = _filter_valid_runs(runs).selectExpr(
        "log1p(change_count) AS x", "log1p(duration_s) AS y"
    )
    return (
        training_data.selectExpr(
            "count(*) AS training_runs",
            "avg(x) AS mean_x",
            "avg(y) AS mean_y",
            "IF(min(x) = max(x), 0D, regr_slope(y, x)) AS slope",
        )
        .filter("training_runs > 0")
        .selectExpr("mean_y - slope * mean_x AS intercept", "slope", "training_runs")
    )


def score_durations(runs: DataFrame, model: Row | None) -> DataFrame:
    """Return ``predicted_s`` and a ``slow`` flag for each valid run. Empty if ``model`` is None."""
    intercept, slope = (model.intercept, model.slope) if model else (0.0, 0.0)
    predicted = F.expm1(intercept + slope * F.log1p("change_count"))
    return (
        _filter_valid_runs(runs)
        .filter(F.lit(model is not None))
        .select("run_id", "entity_id", "duration_s", predicted.alias("predicted_s"))
        .withColumn(
            "slow", F.expr(f"1D + duration_s > {SLOW_FACTOR} * (1 + predicted_s)")
        )
    )


def _filter_valid_runs(runs: DataFrame) -> DataFrame:
    return runs.filter("change_count >= 0 AND duration_s >= 0")
