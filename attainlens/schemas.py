"""Declared schemas, keys, feature order and fixed vocabulary.

Nothing here is inferred from data: every input is read with a declared
``StructType`` and features are bound to the model by name, in the order
listed in ``FEATURES``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The enrolment key: one student in one class.
K = ["user_id", "class_id"]

# Local zone of the course database and of the daily job (UTC+7, no DST).
LOCAL_TZ = "Asia/Bangkok"
LOCAL_OFFSET_HOURS = 7

# Course database vocabulary: the class type and outcome type the jobs use.
OUTCOME_BASED_CLASS_TYPE = "obem"
ULTIMATE_OUTCOME_TYPE = "ulti"
# The event type whose rows carry page signals (exact, case-sensitive).
PAGE_LOAD = "Page Load"
# Assessment lookback of the ongoing extract, in calendar months.
LOOKBACK_MONTHS = 4

# URL signal patterns (Java regex, case-sensitive, applied to the whole URL
# including its query string).
CLASS_PATTERN = r"class/(\d+)"
ACTIVITY_LIST_ENDING = "/activity"
ACTIVITY_PATTERN = r"activity/(\d+)"
MATERIAL_PATTERN = r"/learning-activities"
ACTIVITY_OR_QUIZ_PATTERN = r"(activity|quiz)/(\d+)"
SUBMIT_PATTERN = r"submission"

EVENT_PROPERTY_FIELDS = [
    "CURRENT_URL", "CLASS", "TEXT", "LOGIN_BY", "TIME_STAMP", "ID", "VALUE",
    "K_OBJ", "K_OBJ_WRAPPER", "NAME",
]
USER_PROPERTY_FIELDS = ["USERNAME", "EMAIL", "USER_ID", "UNIV_ID", "PROFILE"]

PAGE_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("client_event_time", T.TimestampType()),
    T.StructField("event_properties", T.StructType(
        [T.StructField(f, T.StringType()) for f in EVENT_PROPERTY_FIELDS])),
    T.StructField("user_properties", T.StructType(
        [T.StructField(f, T.StringType()) for f in USER_PROPERTY_FIELDS])),
    T.StructField("site", T.StringType()),
])
PAGE_EVENT_COLUMNS = [f.name for f in PAGE_EVENT_SCHEMA.fields]

# The 21 flat columns the jobs keep from an export row.
FLAT_EVENT_COLUMNS = (
    ["user_id", "client_event_time", "event_id", "session_id", "event_type", "site"]
    + [f"event_properties_{f}" for f in EVENT_PROPERTY_FIELDS]
    + [f"user_properties_{f}" for f in USER_PROPERTY_FIELDS]
)

# One graded (student, activity, criterion, submission, level) fact.
FACT_SCHEMA = T.StructType([
    T.StructField("course_id", T.LongType()),
    T.StructField("clo_id", T.LongType()),
    T.StructField("class_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("activity_id", T.LongType()),
    T.StructField("cri_id", T.LongType()),
    T.StructField("slug", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("submission_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("spent_time", T.StringType()),
    T.StructField("due_date", T.TimestampNTZType()),
    T.StructField("level", T.IntegerType()),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

REQUIRED_LEVEL_COLUMNS = ["cri_levels_id", "cri_id", "level", "flag", "activity_id"]

# Engagement counters of one enrolment.
COUNTERS = [
    "activity_page_view", "material_view", "act+quiz_view",
    "submit_button_clicked", "class_view_count", "specific_activity_view",
    "session_id_count",
]

# Measures kept in the stored daily snapshot, in stored order.
SNAPSHOT_MEASURES = [
    "spent_time", "level", "expectation_met_count", "seconds_early",
    "activity_page_view", "material_view", "act+quiz_view",
    "submit_button_clicked", "class_view_count", "specific_activity_view",
    "session_id_count",
]

# Raw features nested in a stored prediction, in stored order.
PREDICTION_MEASURES = [
    "avgspent_time", "avglevel", "expectation_met_count", "avgseconds_early",
    "activity_count_per_class", "activity_page_view", "material_view",
    "act+quiz_view", "submit_button_clicked", "class_view_count",
    "specific_activity_view", "total_submission", "session_id_count",
]

# The 13 model features, raw name -> scaled name, in model order.
FEATURES = [
    ("specific_activity_view", "n_specific_act_view"),
    ("activity_count_per_class", "n_activity_count"),
    ("total_submission", "n_total_submission"),
    ("session_id_count", "n_session_id_count"),
    ("class_view_count", "n_class_view_count"),
    ("activity_page_view", "n_activity_page_view"),
    ("material_view", "n_material_view"),
    ("avgspent_time", "n_avgspent_time"),
    ("avgseconds_early", "n_avgseconds_early"),
    ("act+quiz_view", "n_act_quiz_view"),
    ("submit_button_clicked", "n_submit_button_clicked"),
    ("expectation_met_count", "n_expectation_met_count"),
    ("avglevel", "n_avglevel"),
]
RAW_FEATURES = [raw for raw, _ in FEATURES]
SCALED_FEATURES = [scaled for _, scaled in FEATURES]
LABEL = "maxlevel"
