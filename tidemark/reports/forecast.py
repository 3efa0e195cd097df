"""Forecast next-day change counts per entity, to size polling and retention.

Daily counts are short time series with rare, very large commits. Each entity's level is therefore
an exponentially weighted mean of ln(1 + changes), which is robust to these outliers. The decay
factor and the margin for the upper prediction bound are fitted across all entities by backtesting:
each day of the last week is forecast from all days before it.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.changes import deduplicate_changes
from tidemark.sources.scratch import materialize

BACKTEST_DAYS = 7
# Candidate weights of a day relative to the following day; 1 weights all days equally.
DECAY_FACTORS = (1.0, 0.9, 0.7, 0.5, 0.3, 0.1)
INTERVAL_COVERAGE = 0.95


def forecast_changes(
    journal: DataFrame, entities: DataFrame, day: date | None = None
) -> DataFrame:
    """Forecast each entity's change count for ``day`` from all earlier history.

    ``typical_changes`` is the point forecast for a single table. ``mean_changes`` includes the rare
    large commits, so use it when summing across tables. ``high_changes`` is an upper bound covering
    about 95% of days; it is null if there is only one day of history.

    A change whose commit time is after its landing time (clock skew) is counted on its landing
    date. ``day`` defaults to the day after the latest change.
    """
    dated_changes = journal.withColumn(
        "day", F.to_date(F.least("commit_ts", "landed_ts"))
    )
    if day:
        dated_changes = dated_changes.filter(F.col("day") < day)
    daily_counts = materialize(
        deduplicate_changes(dated_changes, "day").groupBy("entity_id", "day").count()
    )
    first_day, last_day = daily_counts.agg(F.min("day"), F.max("day")).first()
    day = day or (last_day and last_day + timedelta(days=1))
    history_days = (day - first_day).days if first_day else 0

    # ``age`` is the number of days before ``day``, and ``target`` is the age of a day to forecast.
    # Days without changes have no row: they add zero to sums and are weighted via ``history_days``.
    forecast_date = F.lit(day).cast("date")
    target_ages = F.lit(list(range(min(history_days, BACKTEST_DAYS + 1)))).cast(
        "array<int>"
    )
    series = (
        entities.select("entity_id", "authority_id")
        .join(
            daily_counts.withColumn("age", F.datediff(forecast_date, "day")),
            "entity_id",
            "left",
        )
        .withColumn("target", F.explode(target_ages))
        .withColumn("days_before", history_days - F.col("target"))
    )
    decay, margin = _fit_decay_and_margin(series.filter("target > 0"))
    level = _exp_weighted_mean(F.log1p("count"), decay)
    return (
        series.filter("target = 0")
        .groupBy(
            "entity_id",
            "authority_id",
            forecast_date.alias("forecast_date"),
            "days_before",
        )
        .agg(
            F.expr("sum(IF(age = 1, count, 0)) AS last_day_changes"),
            F.expm1(level).alias("typical_changes"),
            _exp_weighted_mean(F.col("count"), decay).alias("mean_changes"),
            F.expm1(level + F.lit(margin).cast("double")).alias("high_changes"),
        )
        .drop("days_before")
    )


def _fit_decay_and_margin(backtest_series: DataFrame) -> tuple[float, float | None]:
    """Return the decay with the lowest mean absolute backtest error, and its upper-bound margin."""
    candidate_forecasts = (
        F.struct(
            F.lit(decay).alias("decay"),
            _exp_weighted_mean(F.log1p("count"), decay).alias("level"),
        )
        for decay in DECAY_FACTORS
    )
    # Rounding errors to hundredths limits cardinality, so the exact percentile is cheap and repeatable.
    best_fit = (
        backtest_series.groupBy("entity_id", "days_before")
        .agg(
            F.expr("sum(IF(age = target, count, 0)) AS actual"),
            F.array(*candidate_forecasts).alias("tried"),
        )
        .select("actual", F.inline("tried"))
        .selectExpr(
            "decay", "CAST(round(100 * (log1p(actual) - level)) AS INT) AS error"
        )
        .groupBy("decay")
        .agg(
            F.sum(F.abs("error")).alias("total"),
            F.percentile("error", INTERVAL_COVERAGE).alias("margin"),
        )
        .orderBy("total", F.desc("decay"))
        .first()
    )
    return (
        (best_fit.decay, max(best_fit.margin / 100, 0.0))
        if best_fit
        else (DECAY_FACTORS[0], None)
    )


def _exp_weighted_mean(value: Column, decay: float) -> Column:
    """Aggregate ``value`` into an exponentially weighted mean over all days before the target."""
    history_days = F.col("days_before")
    gap_days = F.col("age") - F.col("target") - 1
    total_weight = (
        history_days if decay == 1 else (1 - F.pow(decay, history_days)) / (1 - decay)
    )
    return (
        F.sum(F.when(gap_days >= 0, F.pow(decay, gap_days) * value).otherwise(0))
        / total_weight
    )
