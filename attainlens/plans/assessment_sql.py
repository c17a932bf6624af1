"""Reference SQL (DuckDB dialect) for the assessment jobs, at their default
parameters.  Tables are views named after the course-database tables.  The
tests run each statement and compare it with the Spark job as a multiset.
"""

from __future__ import annotations


def _facts_cte(activity_filter: str, semester_filter: str = "TRUE") -> str:
    return f"""
live_activities AS (SELECT * FROM activities WHERE deleted_at IS NULL),
live_classes AS (SELECT *, lower(rtrim(code)) AS code_key FROM classes WHERE deleted_at IS NULL),
teaching AS (
  SELECT DISTINCT code_key, semester_id, type
  FROM live_classes SEMI JOIN live_activities ON live_activities.class_id = live_classes.id
),
chosen_classes AS (
  SELECT id AS class_id, semester_id FROM live_classes SEMI JOIN teaching USING (code_key, semester_id, type)
  WHERE type = 'obem'
),
named_classes AS (
  SELECT class_id, s.slug FROM chosen_classes JOIN semesters s ON s.id = semester_id WHERE {semester_filter}
),
outcomes AS (
  SELECT id AS outcome, course_id, clo_id, class_id FROM course_outcomes WHERE type = 'ulti' AND deleted_at IS NULL
),
tasks AS (
  SELECT id AS activity_id, class_id, type, start_date, due_date FROM activities a WHERE {activity_filter}
),
graded_criteria AS (SELECT id AS cri_id, clo_id AS outcome FROM criterias WHERE deleted_at IS NULL),
levels AS (SELECT id AS cri_level_id, level FROM cri_levels WHERE deleted_at IS NULL),
handed_in AS (
  SELECT id AS submission_id, user_id, activity_id, submitted_at, spent_time
  FROM activity_submissions WHERE deleted_at IS NULL
),
grades AS (
  SELECT user_id, activity_id, cri_id, outcome, level
  FROM act_sub_points JOIN graded_criteria USING (cri_id) JOIN levels USING (cri_level_id)
),
facts AS (
  SELECT DISTINCT course_id, clo_id, class_id, user_id, activity_id, cri_id, slug, type, start_date, submission_id,
         submitted_at, spent_time, due_date, level
  FROM grades JOIN handed_in USING (user_id, activity_id) JOIN tasks USING (activity_id)
  JOIN outcomes USING (outcome, class_id) JOIN named_classes USING (class_id)
)"""


def _recent(as_of: str) -> str:
    return f"a.start_date > TIMESTAMP '{as_of}' - INTERVAL 4 MONTH"


DAILY = "2024-04-29 00:00:00"
RETRAIN = "2024-05-31 00:00:00"

_REQUIRED = """
flagged AS (SELECT id AS cri_levels_id, cri_id, level, flag FROM cri_levels WHERE flag = 1 AND deleted_at IS NULL),
uses AS (
  SELECT DISTINCT cri_id, activity_id FROM act_sub_points
  SEMI JOIN activities ON activities.id = act_sub_points.activity_id
),
required AS (
  SELECT DISTINCT cri_levels_id, cri_id, level, flag, activity_id
  FROM flagged JOIN uses USING (cri_id) SEMI JOIN facts USING (cri_id)
)"""

_ATTACHED = """
attached AS (
  SELECT f.*, r.level AS required_level
  FROM facts f LEFT JOIN required r ON r.cri_id = f.cri_id
),
passed AS (
  SELECT *, coalesce(level >= required_level, false) AS pass,
         CAST(coalesce(level >= required_level, false) AS INTEGER) AS expectation_met_count
  FROM attached
)"""

_FACT_COLS = ("course_id, clo_id, class_id, user_id, activity_id, cri_id, slug, type, start_date, "
              "submission_id, submitted_at, spent_time, due_date, level")

ONGOING_FACTS_EXTRACT = f"WITH {_facts_cte(_recent(DAILY))}\nSELECT {_FACT_COLS} FROM facts"

SEMESTER_FACTS_EXTRACT = (f"WITH {_facts_cte('TRUE', "s.slug = '2/2023'")}\n"
                          f"SELECT {_FACT_COLS} FROM facts")

REQUIRED_LEVEL_EXTRACT = (f"WITH {_facts_cte(_recent(DAILY))},{_REQUIRED}\n"
                          "SELECT cri_levels_id, cri_id, level, flag, activity_id FROM required")

CLASSES_WITH_LIVE_ACTIVITIES = """
WITH active_keys AS (
  SELECT DISTINCT lower(rtrim(c.code)) AS code_key, c.semester_id, c.type
  FROM classes c
  WHERE c.deleted_at IS NULL
    AND EXISTS (SELECT 1 FROM activities x WHERE x.class_id = c.id AND x.deleted_at IS NULL)
)
SELECT c.id, c.code, c.semester_id, c.type
FROM classes c
WHERE EXISTS (SELECT 1 FROM active_keys k
              WHERE k.code_key = lower(rtrim(c.code)) AND k.semester_id = c.semester_id
                AND k.type = c.type)
"""

RECENT_ACTIVITIES = f"""
SELECT id, class_id, type, title, start_date, due_date, deleted_at
FROM activities a WHERE {_recent(DAILY)}
"""

ATTACH_REQUIRED_LEVEL = (f"WITH {_facts_cte(_recent(DAILY))},{_REQUIRED},{_ATTACHED}\n"
                         f"SELECT {_FACT_COLS}, required_level FROM attached")

_SPENT = ("CASE WHEN regexp_matches(spent_time, '^\\s*(\\d+ days?,\\s*)?\\d+:\\d{1,2}:\\d{1,2}(\\.\\d+)?\\s*$') "
          "THEN (coalesce(TRY_CAST(regexp_extract(spent_time, '^\\s*(\\d+) days?', 1) AS BIGINT), 0) * 86400 "
          "+ CAST(regexp_extract(spent_time, '(\\d+):(\\d{1,2}):(\\d{1,2})', 1) AS BIGINT) * 3600 "
          "+ CAST(regexp_extract(spent_time, '(\\d+):(\\d{1,2}):(\\d{1,2})', 2) AS BIGINT) * 60 "
          "+ CAST(regexp_extract(spent_time, '(\\d+):(\\d{1,2}):(\\d{1,2})', 3) AS BIGINT)) % 86400 "
          "ELSE 0 END")
_EARLY = "coalesce(CAST(epoch(due_date) - epoch(submitted_at) AS BIGINT), 0)"

ASSESSMENT_ROWS = (f"WITH {_facts_cte(_recent(DAILY))},{_REQUIRED},{_ATTACHED}\n"
                   f"SELECT {_FACT_COLS}, required_level, pass, expectation_met_count, "
                   f"{_EARLY} AS seconds_early, {_SPENT} AS spent_seconds FROM passed")

_ORDER = ("due_date ASC NULLS LAST, activity_id ASC NULLS FIRST, submitted_at ASC NULLS FIRST, "
          "submission_id ASC NULLS FIRST, cri_id ASC NULLS FIRST, level ASC NULLS FIRST, "
          "required_level ASC NULLS FIRST")

ASSESSMENT_ORDER = (f"WITH {_facts_cte(_recent(DAILY))},{_REQUIRED},{_ATTACHED}\n"
                    "SELECT user_id, class_id, activity_id, submission_id, cri_id, level, required_level, "
                    "due_date, submitted_at, "
                    f"row_number() OVER (PARTITION BY user_id, class_id ORDER BY {_ORDER}) AS position "
                    "FROM attached")

MULTI_ACTIVITY_CLASSES = (f"WITH {_facts_cte(_recent(RETRAIN))}\n"
                          "SELECT class_id, count(DISTINCT activity_id) AS activity_count FROM facts "
                          "GROUP BY class_id HAVING count(DISTINCT activity_id) <> 1")


def _first(col: str) -> str:
    key = ", ".join(f"{c} IS NOT NULL, {c}" for c in
                    ["activity_id", "submitted_at", "submission_id", "cri_id", "level", "required_level"])
    return (f"arg_min({col}, (due_date IS NULL, due_date, {key})) "
            f"FILTER (WHERE {col} IS NOT NULL) AS {col}")


_FIRSTS = ", ".join(_first(c) for c in ["level", "required_level", "expectation_met_count",
                                         "submission_id", "submitted_at", "due_date", "spent_time"])

FIRST_ASSESSMENT_VALUES = (f"WITH {_facts_cte(_recent(RETRAIN))},{_REQUIRED},{_ATTACHED}\n"
                           f"SELECT user_id, class_id, {_FIRSTS} FROM passed GROUP BY user_id, class_id")

TRAINING_SUMMARY = (f"WITH {_facts_cte(_recent(RETRAIN))},{_REQUIRED},{_ATTACHED},\n"
                    f"firsts AS (SELECT user_id, class_id, {_FIRSTS}, "
                    "count(submission_id) AS total_submission FROM passed GROUP BY user_id, class_id)\n"
                    "SELECT user_id, class_id, CAST(1 AS BIGINT) AS activity_count_per_class, "
                    "CAST(level AS DOUBLE) AS avglevel, "
                    f"CAST({_SPENT} AS DOUBLE) AS avgspent_time, "
                    f"CAST({_EARLY} AS DOUBLE) AS avgseconds_early, "
                    "CAST(expectation_met_count AS BIGINT) AS expectation_met_count, "
                    "CAST(total_submission AS BIGINT) AS total_submission, "
                    "CAST(level AS INTEGER) AS maxlevel FROM firsts")

UNMATCHED_REQUIRED_LEVELS = (
    f"WITH {_facts_cte(_recent(DAILY))},{_REQUIRED},\n"
    "per_cri AS (SELECT cri_id, count(*) AS r FROM required GROUP BY cri_id),\n"
    "f AS (SELECT facts.class_id, facts.cri_id, per_cri.r FROM facts LEFT JOIN per_cri USING (cri_id))\n"
    "SELECT class_id, CAST(count(*) AS BIGINT) AS fact_rows, "
    "CAST(count(*) FILTER (WHERE r IS NULL) AS BIGINT) AS unmatched_rows, "
    "CAST(count(DISTINCT cri_id) FILTER (WHERE r IS NULL) AS BIGINT) AS unmatched_criteria, "
    "CAST(count(DISTINCT cri_id) FILTER (WHERE r >= 2) AS BIGINT) AS shared_criteria, "
    "CAST(sum(coalesce(r, 1) - 1) AS BIGINT) AS extra_rows FROM f GROUP BY class_id")

MID_COURSE_DUE = (
    f"WITH {_facts_cte(_recent(RETRAIN))},\n"
    "numbered AS (SELECT class_id, due_date, "
    "row_number() OVER (PARTITION BY class_id ORDER BY due_date ASC NULLS LAST) AS rn, "
    "count(*) OVER (PARTITION BY class_id) AS n FROM facts)\n"
    "SELECT class_id, CAST(n AS BIGINT) AS fact_rows, due_date FROM numbered "
    "WHERE rn = greatest(1, CAST(round_even(n / 2, 0) AS BIGINT))")

CLASS_FIRST_HALF_WINDOWS = (
    f"WITH {_facts_cte(_recent(RETRAIN))},\n"
    "numbered AS (SELECT class_id, due_date, "
    "row_number() OVER (PARTITION BY class_id ORDER BY due_date ASC NULLS LAST) AS rn, "
    "count(*) OVER (PARTITION BY class_id) AS n FROM facts),\n"
    "mids AS (SELECT class_id, due_date FROM numbered "
    "WHERE rn = greatest(1, CAST(round_even(n / 2, 0) AS BIGINT)) AND due_date IS NOT NULL),\n"
    "multi AS (SELECT class_id FROM facts GROUP BY class_id HAVING count(DISTINCT activity_id) <> 1),\n"
    "starts AS (SELECT class_id, min(start_date) AS s FROM facts GROUP BY class_id)\n"
    "SELECT m.class_id, "
    "timezone('UTC', date_trunc('hour', starts.s - INTERVAL 7 HOUR)) AS lo, "
    "timezone('UTC', date_trunc('hour', mids.due_date + INTERVAL 1 HOUR - INTERVAL 7 HOUR) "
    "+ INTERVAL 1 HOUR) AS hi "
    "FROM multi m JOIN mids USING (class_id) JOIN starts USING (class_id)")
