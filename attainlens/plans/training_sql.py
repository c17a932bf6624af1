"""Reference SQL (DuckDB dialect) for the retraining jobs as of 2024-05-31 00:00."""

from __future__ import annotations

from attainlens.plans.assessment_sql import (
    _ATTACHED, _EARLY, _FIRSTS, _REQUIRED, _SPENT, _facts_cte, _recent,
)
from attainlens.plans.clickstream_sql import _COUNTERS, _HOUR, _PRODUCT
from attainlens.plans.snapshot_sql import _SCALED

_AS_OF = "2024-05-31 00:00:00"

_WINDOWS = """
numbered AS (SELECT class_id, due_date,
  row_number() OVER (PARTITION BY class_id ORDER BY due_date ASC NULLS LAST) AS rn,
  count(*) OVER (PARTITION BY class_id) AS n FROM facts),
mids AS (SELECT class_id, due_date FROM numbered
  WHERE rn = greatest(1, CAST(round_even(n / 2, 0) AS BIGINT)) AND due_date IS NOT NULL),
multi AS (SELECT class_id FROM facts GROUP BY class_id HAVING count(DISTINCT activity_id) <> 1),
starts AS (SELECT class_id, min(start_date) AS s FROM facts GROUP BY class_id),
windows AS (SELECT m.class_id,
  timezone('UTC', date_trunc('hour', starts.s - INTERVAL 7 HOUR)) AS lo,
  timezone('UTC', date_trunc('hour', mids.due_date + INTERVAL 1 HOUR - INTERVAL 7 HOUR)
           + INTERVAL 1 HOUR) AS hi
  FROM multi m JOIN mids USING (class_id) JOIN starts USING (class_id))"""

_COUNTER_NAMES = ["activity_page_view", "material_view", "act+quiz_view", "submit_button_clicked",
                  "class_view_count", "specific_activity_view", "session_id_count"]

_ENGAGEMENT = f"""
in_window AS (
  SELECT s.* FROM signals s JOIN windows w ON s.class_id = w.class_id
  WHERE s.user_id IS NOT NULL AND timezone('UTC', {_HOUR}) >= w.lo AND timezone('UTC', {_HOUR}) < w.hi
),
per_file AS (SELECT user_id, class_id, site, {_COUNTERS} FROM in_window
             GROUP BY user_id, class_id, site),
engagement AS (SELECT user_id, class_id, """ + ", ".join(
    f'CAST(sum("{c}") AS BIGINT) AS "{c}"' for c in _COUNTER_NAMES) + """
  FROM per_file GROUP BY user_id, class_id)"""

_BASE = f"{_facts_cte(_recent(_AS_OF))},{_REQUIRED},{_ATTACHED},{_WINDOWS},\n{_PRODUCT},{_ENGAGEMENT}"

FIRST_HALF_ENGAGEMENT = f"WITH {_BASE}\nSELECT * FROM engagement"

_RAW = ["specific_activity_view", "activity_count_per_class", "total_submission", "session_id_count",
        "class_view_count", "activity_page_view", "material_view", "avgspent_time",
        "avgseconds_early", "act+quiz_view", "submit_button_clicked", "expectation_met_count",
        "avglevel"]

_MATRIX = f"""{_BASE},
firsts AS (SELECT user_id, class_id, {_FIRSTS}, count(submission_id) AS total_submission
           FROM passed WHERE class_id IN (SELECT class_id FROM multi) GROUP BY user_id, class_id),
summary AS (SELECT user_id, class_id, 1 AS activity_count_per_class, CAST(level AS DOUBLE) AS avglevel,
                   CAST({_SPENT} AS DOUBLE) AS avgspent_time, CAST({_EARLY} AS DOUBLE) AS avgseconds_early,
                   expectation_met_count, total_submission, CAST(level AS INTEGER) AS maxlevel
            FROM firsts),
joined AS (SELECT s.user_id, s.class_id, """ + ", ".join(
    f'CAST("{c}" AS DOUBLE) AS "{c}"' for c in _RAW) + """, s.maxlevel
           FROM summary s JOIN engagement e USING (user_id, class_id)),
matrix AS (SELECT user_id, class_id, """ + ", ".join(
    f'coalesce(("{raw}" - min("{raw}") OVER w) / nullif(max("{raw}") OVER w - min("{raw}") OVER w, 0), 0.0)'
    f" AS {scaled}" for raw, scaled in zip(_RAW, _SCALED)) + """, maxlevel
           FROM joined WINDOW w AS (PARTITION BY class_id))"""

RETRAIN_FEATURE_MATRIX = f"WITH {_MATRIX}\nSELECT * FROM matrix"

_COLS = ", ".join(_SCALED)

_UNION = f"""{_MATRIX},
training AS (
  SELECT {_COLS}, CAST(maxlevel AS INTEGER) AS maxlevel, 'history' AS origin FROM training_history
  UNION ALL
  SELECT {_COLS}, CAST(maxlevel AS INTEGER) AS maxlevel, 'new' AS origin FROM matrix)"""

TRAINING_SET_UNION = f"WITH {_UNION}\nSELECT * FROM training"

FEATURE_VECTOR_ASSEMBLY = (f"WITH {_UNION}\nSELECT [{_COLS}] AS features, maxlevel AS label "
                           "FROM training")

# Both sides' shares at or below each value, by counting all values up to it.
TRAINING_DRIFT_CHECK = f"""WITH {_UNION},
cells AS (
  UNPIVOT (SELECT origin, """ + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in [*_SCALED, "maxlevel"]) + """
           FROM training) ON COLUMNS(* EXCLUDE origin) INTO NAME feature VALUE v
),
kept AS (SELECT feature, origin, round(v, 9) AS v FROM cells WHERE NOT isnan(v)),
shares AS (
  SELECT feature, v,
         sum(count(*) FILTER (WHERE origin = 'history')) OVER upto / sum(count(*) FILTER (WHERE origin = 'history')) OVER whole
           AS history,
         sum(count(*) FILTER (WHERE origin = 'new')) OVER upto / sum(count(*) FILTER (WHERE origin = 'new')) OVER whole AS new
  FROM kept GROUP BY feature, v WINDOW upto AS (PARTITION BY feature ORDER BY v), whole AS (PARTITION BY feature)
)
SELECT feature, (SELECT avg(v) FROM kept k WHERE k.feature = s.feature AND origin = 'history') AS history_mean,
       (SELECT avg(v) FROM kept k WHERE k.feature = s.feature AND origin = 'new') AS new_mean,
       max(abs(history - new)) AS distance
FROM shares s GROUP BY feature
"""
