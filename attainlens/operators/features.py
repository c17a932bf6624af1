"""Model features: scoring and retraining matrices, scaling and assembly.

Features are bound by name and kept in model order (``schemas.FEATURES``).
Min-max statistics are grouped aggregates joined back (one row for the
whole batch, or one per class), never a window over a whole class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attainlens.functions.times import export_hour_instant, instant_to_ntz_utc
from attainlens.operators.numbering import running_totals
from attainlens.schemas import COUNTERS, FEATURES, K, LABEL, RAW_FEATURES, SCALED_FEATURES


def _q(name: str):
    return F.col(f"`{name}`")


def scoring_features(snapshot: DataFrame) -> DataFrame:
    """The 13 raw features per enrolment from its working snapshot rows.

    Row count, means of level, seconds spent and seconds early, the sum of
    passes and of the seven counters.  The stored snapshot keeps no
    submission ids, so ``total_submission`` is the row count too.
    """
    return snapshot.groupBy(*K).agg(
        F.count(F.lit(1)).alias("activity_count_per_class"),
        F.avg("level").alias("avglevel"),
        F.avg("spent_time").alias("avgspent_time"),
        F.avg("seconds_early").alias("avgseconds_early"),
        F.sum("expectation_met_count").alias("expectation_met_count"),
        *[F.sum(_q(c)).alias(c) for c in COUNTERS],
        F.count(F.lit(1)).alias("total_submission"),
    ).select(*K, *[_q(c).cast("double").alias(c) for c in RAW_FEATURES])


def _min_max(df: DataFrame, by: list[str]) -> DataFrame:
    aggs = []
    for raw, _ in FEATURES:
        aggs += [F.min(_q(raw)).alias(f"_lo_{raw}"), F.max(_q(raw)).alias(f"_hi_{raw}")]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def _scaled(raw: str):
    x, lo, hi = _q(raw).cast("double"), F.col(f"`_lo_{raw}`"), F.col(f"`_hi_{raw}`")
    # A null value stays null, so that it is noticed where features are assembled.
    return F.when(x.isNotNull() & (hi == lo), F.lit(0.0)).otherwise(F.try_divide(x - lo, hi - lo))


def scale_global(features: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Min-max scale each feature over the whole batch; a constant feature gives 0.

    The statistics are one row, broadcast to every task.
    """
    keep = keep if keep is not None else K
    stats = _min_max(features, []).withColumn("_one", F.lit(1))
    joined = features.withColumn("_one", F.lit(1)).join(F.broadcast(stats), "_one")
    return joined.select(*[_q(c) for c in keep],
                         *[_scaled(raw).alias(scaled) for raw, scaled in FEATURES])


def scale_per_class(features: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Min-max scale each feature within its class; a constant feature gives 0."""
    keep = keep if keep is not None else K
    stats = _min_max(features, ["class_id"])
    joined = features.join(stats, "class_id")
    return joined.select(*[_q(c) for c in keep],
                         *[_scaled(raw).alias(scaled) for raw, scaled in FEATURES])


def window_span_filter(events: DataFrame, windows: DataFrame) -> DataFrame:
    """Export rows whose file hour lies within the span of all windows.

    The span (one row, computed first) becomes a string range on ``site``
    that Parquet statistics and partition pruning can use, so a retraining
    run reads only its semester's files; the exact per-class bound follows
    in ``events_in_class_windows``.
    """
    span = windows.agg(F.date_format(instant_to_ntz_utc(F.min("lo")), "yyyy-MM-dd_HH").alias("lo"),
                       F.date_format(instant_to_ntz_utc(F.max("hi")), "yyyy-MM-dd_HH").alias("hi")).first()
    if span is None or span["lo"] is None:
        return events.where(F.lit(False))
    return events.where((F.col("site") >= F.lit(span["lo"])) & (F.col("site") < F.lit(span["hi"])))


def events_in_class_windows(signals: DataFrame, windows: DataFrame) -> DataFrame:
    """Signal rows, or counts per file, whose export hour lies in their own class's window ``[lo, hi)``."""
    hour = export_hour_instant("site")
    w = windows.select("class_id", "lo", "hi")
    return (signals.withColumn("_hour", hour).join(w, "class_id")
            .where((F.col("_hour") >= F.col("lo")) & (F.col("_hour") < F.col("hi")))
            .drop("_hour", "lo", "hi"))


def training_features(summary: DataFrame, engagement: DataFrame) -> DataFrame:
    """One-to-one inner join of assessment summaries and engagement on K."""
    return summary.join(engagement, K, "inner").select(
        *K, *[_q(c).cast("double").alias(c) for c in RAW_FEATURES],
        F.col(LABEL).cast("int").alias(LABEL))


def training_set(history: DataFrame, new: DataFrame) -> DataFrame:
    """Historical scaled rows followed by the new ones; no dedupe, no rescaling."""
    def shape(df: DataFrame, origin: str) -> DataFrame:
        return df.select(*[_q(c).cast("double").alias(c) for c in SCALED_FEATURES],
                         F.col(LABEL).cast("int").alias(LABEL), F.lit(origin).alias("origin"))
    return shape(history, "history").unionByName(shape(new, "new"))


def feature_array(df: DataFrame) -> DataFrame:
    """``features`` as the 13 scaled values in model order, ``label`` beside it.

    A null feature raises instead of being filled.
    """
    missing = F.exists(F.array(*[_q(c) for c in SCALED_FEATURES]), lambda v: v.isNull())
    feats = F.when(missing, F.raise_error(F.lit("a training row has a null feature")).cast(
        "array<double>")).otherwise(F.array(*[_q(c).cast("double") for c in SCALED_FEATURES]))
    return df.select(feats.alias("features"), F.col(LABEL).cast("int").alias("label"))


def distribution_distance(rows: DataFrame, columns: list[str], decimals: int = 9) -> DataFrame:
    """Per column, the means of the ``history`` and the ``new`` rows (told apart by ``origin``) and ``distance``: the
    greatest difference between the shares of both that lie at or below any one value.

    Values are rounded first; nulls and NaN are left out.  A side without values has no mean, and no distance.
    Rows are counted per distinct value before anything is sorted.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.round(_q(c).cast("double"), decimals).alias("value"))
                                 for c in columns]))
    side = {name: F.count(F.when(F.col("origin") == name, 1)).alias(name) for name in ("history", "new")}
    counts = (rows.select("origin", values.alias("v")).select("origin", "v.*")
              .where(F.col("value").isNotNull() & ~F.isnan("value"))
              .groupBy("feature", "value").agg(*side.values())).checkpoint()
    sides = (counts.groupBy("feature").agg(
        F.sum("history").alias("n_history"), F.sum("new").alias("n_new"),
        F.try_divide(F.sum(F.col("value") * F.col("history")), F.sum("history")).alias("history_mean"),
        F.try_divide(F.sum(F.col("value") * F.col("new")), F.sum("new")).alias("new_mean")))
    gap = F.abs(F.try_divide(F.col("history"), F.col("n_history")) - F.try_divide(F.col("new"), F.col("n_new")))
    distances = (running_totals(counts, ["feature"], "value", ["history", "new"])
                 .join(sides.select("feature", "n_history", "n_new"), "feature")
                 .groupBy("feature").agg(F.max(gap).alias("distance")))
    named = rows.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("feature"))
    return (named.join(sides, "feature", "left").join(distances, "feature", "left")
            .select("feature", "history_mean", "new_mean", "distance"))
