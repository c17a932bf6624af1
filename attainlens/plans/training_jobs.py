"""Retraining jobs: first-half features, the training set, splits and the model.

Retraining runs once a semester as of a local moment (default 2024-05-31
00:00, the end of the sample semester).  Models are saved under the shared
work folder as ``models/level/<yyyyMMdd>``; scoring uses the newest model
dated on or before its day.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attainlens.functions.times import export_hour, local_to_utc
from attainlens.operators import assessments as A
from attainlens.operators import clickstream as C
from attainlens.operators import features as FT
from attainlens.operators import model as M
from attainlens.operators.numbering import positions_in_order
from attainlens.plans.assessment_jobs import RETRAIN_AS_OF
from attainlens.plans.snapshot_jobs import STORED_DAY, run_moment, scoring_features
from attainlens.schemas import K, LABEL, SCALED_FEATURES
from attainlens.session import work_path
from attainlens.sources.tables import CourseTables, page_events, read_table


def _retrain_inputs(spark: SparkSession, tables_dir: str, as_of, known_only: bool = False,
                    course: CourseTables | None = None):
    t = course or CourseTables(spark, tables_dir)
    facts = A.assessment_facts(t, as_of=as_of)
    if known_only:
        moment = F.lit(A.moment_text(as_of)).cast("timestamp_ntz")
        facts = facts.where(F.col("submitted_at").isNull() | (F.col("submitted_at") < moment))
    facts = A.materialize(facts)
    classes = A.materialize(A.multi_activity_classes(facts))
    return t, facts, classes


def first_half_engagement(spark: SparkSession, tables_dir: str, as_of=RETRAIN_AS_OF,
                          distinct: str = "per_file") -> DataFrame:
    """Counters per enrolment over each retraining class's first-half window.

    ``distinct='per_file'`` sums per-hourly-file distinct counts, as the
    historical training rows were built; ``'exact'`` counts over the window.
    """
    _, facts, classes = _retrain_inputs(spark, tables_dir, as_of)
    windows = A.materialize(A.class_first_half_windows(facts, classes, A.mid_course_due(facts)))
    events = FT.window_span_filter(page_events(spark, tables_dir), windows)
    return _window_engagement(events, windows, distinct)


#: Class windows are 24 bytes each; up to this many are sent to every task.
MOST_WINDOWS_SENT = 1_000_000


def _window_engagement(events: DataFrame, windows: DataFrame, distinct: str = "per_file") -> DataFrame:
    """Counters inside each class's window.

    The windows go to the clickstream, which so stays where it is.  Only if there are too many of them are per-file
    counts made first and joined by class: one row per enrolment and file moves then.
    """
    signals = C.signal_rows(events, "product")
    if windows.count() <= MOST_WINDOWS_SENT:
        return C.period_engagement(FT.events_in_class_windows(signals, F.broadcast(windows)), distinct)
    if distinct == "per_file":
        return C.sum_files(FT.events_in_class_windows(C.file_engagement(signals), windows))
    return C.period_engagement(FT.events_in_class_windows(signals, windows), distinct)


def retrain_feature_matrix(spark: SparkSession, tables_dir: str, as_of=RETRAIN_AS_OF,
                           known_only: bool = False, course: CourseTables | None = None) -> DataFrame:
    """First-half features per enrolment of each multi-activity class, scaled
    within the class, with the first achieved level as label.

    ``known_only`` leaves out submissions and export hours from ``as_of`` on;
    ``course`` replaces the tables folder's course tables, for example by those
    of the database itself."""
    t, facts, classes = _retrain_inputs(spark, tables_dir, as_of, known_only, course)
    attached = A.attach_required_level(facts, A.required_levels(t, facts))
    rows = A.with_expectation_met(attached).join(classes.select("class_id"), "class_id", "left_semi")
    summary = A.training_summary(rows, "first")
    windows = A.materialize(A.class_first_half_windows(facts, classes, A.mid_course_due(facts)))
    events = FT.window_span_filter(page_events(spark, tables_dir), windows)
    if known_only:
        events = events.where(export_hour("site") < local_to_utc(F.lit(A.moment_text(as_of)).cast("timestamp_ntz")))
    engagement = _window_engagement(events, windows)
    # Scaling reads these rows twice, so they are stored first: one row per enrolment, where the clickstream has many.
    joined = A.materialize(FT.training_features(summary, engagement))
    return FT.scale_per_class(joined, keep=[*K, LABEL]).select(*K, *SCALED_FEATURES, LABEL)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "training_history")


def training_set_union(spark: SparkSession, tables_dir: str, as_of=RETRAIN_AS_OF) -> DataFrame:
    """Historical scaled rows plus the new semester's, tagged by origin."""
    new = retrain_feature_matrix(spark, tables_dir, as_of)
    return FT.training_set(_history(spark, tables_dir), new)


def training_rows(spark: SparkSession, tables_dir: str, as_of=RETRAIN_AS_OF, new: DataFrame | None = None,
                  history: DataFrame | None = None) -> DataFrame:
    """The training set with stable row ids (history by file position, then
    new rows by class and student).  ``new`` is the matrix if it has been built
    already, ``history`` an appended history to use instead of the table."""
    new = new if new is not None else retrain_feature_matrix(spark, tables_dir, as_of)
    h, n = M.with_row_ids(history if history is not None else _history(spark, tables_dir), new)

    def shape(df: DataFrame, origin: str) -> DataFrame:
        return df.select("row_id", *[F.col(c).cast("double").alias(c) for c in SCALED_FEATURES],
                         F.col(LABEL).cast("int").alias(LABEL), F.lit(origin).alias("origin"))
    return shape(h, "history").unionByName(shape(n, "new"))


def feature_vector_assembly(spark: SparkSession, tables_dir: str, as_of=RETRAIN_AS_OF) -> DataFrame:
    """The training set as model-ordered feature arrays with their labels."""
    return FT.feature_array(training_set_union(spark, tables_dir, as_of))


def seeded_random_split(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """The training rows split 80/20 by a seeded hash of their stable row ids."""
    rows = training_rows(spark, tables_dir)
    return M.random_split(rows, 0.2, seed).select(
        "row_id", F.col(LABEL).alias("label"), "is_test")


def stratified_split_exact(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """The training rows split 75/25 within each label with exact per-label test counts."""
    rows = training_rows(spark, tables_dir)
    return M.stratified_split_exact(rows, 0.25, seed).select(
        "row_id", F.col(LABEL).alias("label"), "is_test")


def stratified_split_approx(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """The training rows split about 75/25 within each label by per-row seeded sampling."""
    rows = training_rows(spark, tables_dir)
    return M.stratified_split_approx(rows, 0.25, seed).select(
        "row_id", F.col(LABEL).alias("label"), "is_test")


def _own_folder(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A folder that every run over the same tables finds again."""
    return work_path(spark, *parts, hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16])


def model_store(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> str:
    """The folder of saved models; by default each tables folder has its own."""
    return model_dir or _own_folder(spark, tables_dir, "models", "level")


def _day_key(moment) -> int:
    return int(A.moment_text(moment)[:10].replace("-", ""))


def fit_and_save(spark: SparkSession, tables_dir: str, as_of=RETRAIN_AS_OF, model_dir: str | None = None,
                 max_iter: int = 300, rows: DataFrame | None = None,
                 known_only: bool = False) -> tuple[str, DataFrame, list[int]]:
    """Fit the classifier on the training part of the exact stratified split and save it under the date of ``as_of``.

    Returns the model's path, the split rows and the labels.  ``rows`` are the training rows if they have been
    built already; ``known_only`` builds them without anything from ``as_of`` on.
    """
    if rows is None:
        rows = training_rows(spark, tables_dir, new=retrain_feature_matrix(spark, tables_dir, as_of, known_only))
    split = M.stratified_split_exact(rows, 0.25, 1).checkpoint(eager=True)
    train = split.where(~F.col("is_test"))
    labels = sorted(int(r[0]) for r in train.select(LABEL).distinct().collect())
    model = M.fit_level_model(train, labels, max_iter=max_iter)
    path = M.save_model(model, model_store(spark, tables_dir, model_dir), _day_key(as_of))
    return path, split, labels


def train_level_classifier(spark: SparkSession, tables_dir: str, as_of=RETRAIN_AS_OF,
                           model_dir: str | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Fit and save the level classifier; one row describing the saved model
    and its accuracy on the held-out rows."""
    path, split, labels = fit_and_save(spark, tables_dir, as_of, model_dir, rows=rows)
    scored = M.predict_levels(PipelineModel.load(path), split, 0, keep=["row_id", LABEL, "is_test", "origin"])
    hit = (F.col("predicted_label") == F.col(LABEL).cast("double")).cast("int")
    return scored.groupBy().agg(
        F.lit(path).alias("model_path"),
        F.lit(",".join(str(v) for v in labels)).alias("labels"),
        F.count(F.when(~F.col("is_test"), 1)).alias("train_rows"),
        F.count(F.when(F.col("is_test"), 1)).alias("test_rows"),
        F.avg(F.when(~F.col("is_test"), hit)).alias("train_accuracy"),
        F.avg(F.when(F.col("is_test"), hit)).alias("test_accuracy"))


HISTORY_PREFIX = "training_history_"
ADDED = "added_on"


def history_store(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> str:
    """The folder of stored training histories; by default each tables folder has its own."""
    return (history_dir or _own_folder(spark, tables_dir, "history")).rstrip("/")


def newest_history(spark: SparkSession, tables_dir: str, history_dir: str, before: int) -> DataFrame:
    """The newest stored history dated before ``before`` (``yyyyMMdd``), else the training history table."""
    days = [d for d in M.model_days(spark, history_dir, HISTORY_PREFIX) if d < before]
    if not days:
        return _history(spark, tables_dir)
    return spark.read.parquet(f"{history_dir.rstrip('/')}/{HISTORY_PREFIX}{days[-1]}")


def appended_history(history: DataFrame, new: DataFrame, day: int | None = None) -> DataFrame:
    """The training history with a semester's new rows appended, in the
    history layout: ``row_no`` (a row's index within its class block, as the
    history's index restarts per class), ``added_on`` (the retraining that
    appended the row, null for the original history), the 13 scaled features,
    the label."""
    columns = [*SCALED_FEATURES, F.col(LABEL).cast("bigint").alias(LABEL)]
    added = F.col(ADDED) if ADDED in history.columns else F.lit(None)
    numbered = positions_in_order(new, ["class_id"], [F.col("user_id").asc()], "_pos")
    return history.select("row_no", added.cast("int").alias(ADDED), *columns).unionByName(
        numbered.select((F.col("_pos") - 1).alias("row_no"), F.lit(day).cast("int").alias(ADDED), *columns))


def retrain_on(spark: SparkSession, tables_dir: str, new: DataFrame, as_of, model_dir: str | None = None,
               history_dir: str | None = None) -> DataFrame:
    """Retrain with a semester's new rows (``retrain_feature_matrix``) and describe the model and its history.

    The rows are appended to the newest earlier history and both are stored as ``training_history_<day>``, from which
    the next retraining goes on.  Repeating a retraining replaces its own version; earlier ones stay.
    """
    day = _day_key(as_of)
    folder = history_store(spark, tables_dir, history_dir)
    history = newest_history(spark, tables_dir, folder, day)
    new = A.materialize(new)
    target = f"{folder}/{HISTORY_PREFIX}{day}"
    appended_history(history, new, day).write.mode("overwrite").parquet(target)
    report = train_level_classifier(spark, tables_dir, as_of, model_dir,
                                    training_rows(spark, tables_dir, new=new, history=history))
    written = spark.read.parquet(target).count()
    return report.withColumn("history_path", F.lit(target)).withColumn("history_rows", F.lit(written))


def semester_retrain_job(spark: SparkSession, tables_dir: str, as_of=RETRAIN_AS_OF,
                         model_dir: str | None = None, history_dir: str | None = None,
                         course: CourseTables | None = None) -> DataFrame:
    """The once-a-semester job: build the new semester's matrix, append it to
    the stored history, fit the classifier on both and save it under its date."""
    new = retrain_feature_matrix(spark, tables_dir, as_of, course=course)
    return retrain_on(spark, tables_dir, new, as_of, model_dir, history_dir)


def holdout_evaluation(spark: SparkSession, tables_dir: str, seed: int = 1, max_iter: int = 300) -> DataFrame:
    """How often each level was predicted for the held-out rows of each true level.

    The classifier is fitted twice on the training part of the exact stratified split: on all features
    (``inputs='all'``), and without ``n_avglevel``, which nearly equals the label (``'no_avglevel'``).  Every pair of
    levels gets a row, also pairs that never occur.
    """
    split = A.materialize(M.stratified_split_exact(training_rows(spark, tables_dir), 0.25, seed))
    train, test = split.where(~F.col("is_test")), split.where("is_test")
    labels = sorted(r[0] for r in train.select(LABEL).distinct().collect())
    levels = F.array(*[F.lit(v).cast("int") for v in labels])
    held_out = test.groupBy(F.col(LABEL).alias("label")).agg(F.count("*").alias("label_rows"))
    tables = []
    for inputs, features in (("all", SCALED_FEATURES),
                             ("no_avglevel", [f for f in SCALED_FEATURES if f != "n_avglevel"])):
        model = M.fit_level_model(train, labels, max_iter=max_iter, features=features)
        seen = (M.predict_levels(model, test, 0, keep=["row_id", LABEL])
                .groupBy(F.col(LABEL).alias("label"), F.col("predicted_label").cast("int").alias("predicted_label"))
                .agg(F.count("*").alias("rows")))
        pairs = (spark.range(1).select(F.explode(levels).alias("label"))
                 .select("label", F.explode(levels).alias("predicted_label")))
        tables.append(pairs.join(seen, ["label", "predicted_label"], "left").join(held_out, "label", "left")
                      .select(F.lit(inputs).alias("inputs"), "label", "predicted_label",
                              F.coalesce("rows", F.lit(0)).alias("rows"),
                              F.coalesce("label_rows", F.lit(0)).alias("label_rows")))
    return tables[0].unionByName(tables[1])


def training_drift_check(spark: SparkSession, tables_dir: str, as_of=RETRAIN_AS_OF) -> DataFrame:
    """Per feature, and for the label, how far the new semester's rows lie from the historical ones."""
    return FT.distribution_distance(training_set_union(spark, tables_dir, as_of), [*SCALED_FEATURES, LABEL])


def ensure_model(spark: SparkSession, tables_dir: str, day: int, model_dir: str | None = None) -> str:
    """Path of the newest model dated on or before run day D.

    Without one, a model is trained as of D 00:00 on what was known by then, and saved under D.
    """
    path = M.newest_model_path(spark, model_store(spark, tables_dir, model_dir), day)
    return path or fit_and_save(spark, tables_dir, run_moment(day), model_dir, known_only=True)[0]


def predict_levels(spark: SparkSession, tables_dir: str, day: int = STORED_DAY,
                   model_dir: str | None = None) -> DataFrame:
    """Score stored snapshot day D with the newest model dated on or before D,
    trained first if there is none (see ``ensure_model``)."""
    model = PipelineModel.load(ensure_model(spark, tables_dir, day, model_dir))
    return M.predict_levels(model, FT.scale_global(scoring_features(spark, tables_dir, day)), day)
