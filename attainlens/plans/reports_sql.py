"""Reference SQL (DuckDB dialect) for the reports at their default parameters."""

from __future__ import annotations

from attainlens.plans.assessment_sql import _ATTACHED, _REQUIRED, DAILY, _facts_cte, _recent
from attainlens.plans.clickstream_sql import _HOUR, _LOADS, _id

_PREDICTED = f"""
readable AS (
  SELECT date_today, {_id('user_id')} AS user_id, {_id('class_id')} AS class_id, updated_at, predicted_label, predicted_prob
  FROM level_predictions
),
predicted AS (
  SELECT * FROM readable WHERE user_id IS NOT NULL AND class_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date_today, user_id, class_id ORDER BY updated_at DESC) = 1
)"""

_CLASS_LEVELS = f"""{_facts_cte(_recent(DAILY))},{_REQUIRED},{_PREDICTED},
class_levels AS (
  SELECT a.class_id, r.level AS required_level, count(DISTINCT r.cri_id) AS criteria
  FROM required r JOIN activities a ON a.id = r.activity_id GROUP BY ALL
)"""

LEVEL_SHORTFALL_ALERTS = f"""WITH {_CLASS_LEVELS}
SELECT user_id, class_id, required_level, predicted_label, criteria,
       coalesce(list_sum(predicted_prob[1:required_level - 1]), 0) AS risk
FROM predicted JOIN class_levels USING (class_id)
WHERE date_today = 20240428 AND required_level > predicted_label
"""

OUTCOME_ATTAINMENT_REPORT = f"""WITH {_facts_cte(_recent(DAILY))},{_REQUIRED},{_ATTACHED},
pairs AS (
  SELECT class_id, clo_id, user_id, cri_id, bool_or(required_level IS NOT NULL) AS graded, bool_or(pass) AS met
  FROM passed GROUP BY ALL
),
students AS (
  SELECT class_id, clo_id, user_id, count(*) FILTER (WHERE graded) AS graded, count(*) FILTER (WHERE met) AS met
  FROM pairs GROUP BY ALL
)
SELECT class_id, clo_id, count(*) AS students, CAST(sum(graded) AS BIGINT) AS graded, CAST(sum(met) AS BIGINT) AS met,
       count(*) FILTER (WHERE graded > 0 AND met = graded) AS full_students, sum(met) / nullif(sum(graded), 0) AS attainment
FROM students GROUP BY class_id, clo_id
"""

PREDICTION_BACKTEST = f"""WITH {_facts_cte('TRUE', "s.slug = '2/2023'")},{_PREDICTED},
achieved AS (SELECT user_id, class_id, max(level) AS achieved_level FROM facts GROUP BY ALL)
SELECT date_today, predicted_label, achieved_level, count(*) AS students,
       avg(predicted_prob[achieved_level]) AS mean_prob
FROM predicted LEFT JOIN achieved USING (user_id, class_id) GROUP BY date_today, predicted_label, achieved_level
"""

# Stored days are numbered; a short prediction starts an episode unless the student was short on the day numbered before.
RISK_EPISODE_LOG = f"""WITH {_CLASS_LEVELS},
stored_days AS (SELECT date_today, row_number() OVER (ORDER BY date_today) AS n
                FROM (SELECT DISTINCT date_today FROM level_predictions)),
targets AS (SELECT class_id, max(required_level) AS target FROM class_levels GROUP BY class_id),
short AS (SELECT user_id, class_id, date_today, n, target, predicted_label
          FROM predicted JOIN targets USING (class_id) JOIN stored_days USING (date_today) WHERE predicted_label < target),
starts AS (SELECT *, n - 1 IS DISTINCT FROM lag(n) OVER w AS starts_here FROM short
           WINDOW w AS (PARTITION BY user_id, class_id ORDER BY n)),
episodes AS (SELECT *, count(*) FILTER (WHERE starts_here) OVER (PARTITION BY user_id, class_id ORDER BY n) AS episode
             FROM starts)
SELECT user_id, class_id, min(date_today) AS first_day, max(date_today) AS last_day, count(*) AS days,
       any_value(target) AS target, min(predicted_label) AS lowest_label,
       max(n) = (SELECT max(n) FROM stored_days) AS is_open
FROM episodes GROUP BY user_id, class_id, episode
"""

STUDENT_ABSENCE_REPORT = f"""WITH {_facts_cte(_recent(DAILY))},{_PREDICTED},{_LOADS},
visits AS (
  SELECT user_id, CAST(unnest(regexp_extract_all(url, 'class/(\\d+)', 1)) AS BIGINT) AS class_id,
         CAST({_HOUR} + INTERVAL 7 HOUR AS DATE) AS day
  FROM loads
),
seen AS (SELECT user_id, class_id, max(day) AS last_seen FROM visits WHERE day < DATE '2024-04-29' GROUP BY ALL),
refreshed AS (
  SELECT {_id('user_id')} AS user_id, {_id('class_id')} AS class_id, max(last_updated_dt) AS last_refresh
  FROM daily_snapshots WHERE date_today = 20240428 GROUP BY ALL
)
SELECT user_id, class_id, last_seen, CAST(DATE '2024-04-28' - last_seen AS INTEGER) AS days_away, last_refresh,
       predicted_label
FROM (SELECT DISTINCT user_id, class_id FROM facts) LEFT JOIN seen USING (user_id, class_id)
LEFT JOIN refreshed USING (user_id, class_id)
LEFT JOIN (SELECT * FROM predicted WHERE date_today = 20240428) p USING (user_id, class_id)
"""

GRADE_LOSS_AUDIT = f"""WITH {_facts_cte(_recent(DAILY))},
reasons AS (
  SELECT a.class_id, g.user_id, CASE
    WHEN a.id IS NULL THEN 'activity'
    WHEN NOT coalesce({_recent(DAILY)}, false) THEN 'start'
    WHEN NOT EXISTS (SELECT 1 FROM live_classes c JOIN semesters s ON s.id = c.semester_id
                     WHERE c.id = a.class_id AND c.type = 'obem') THEN 'class'
    WHEN a.class_id NOT IN (SELECT class_id FROM chosen_classes) THEN 'siblings'
    WHEN g.cri_id NOT IN (SELECT cri_id FROM graded_criteria) THEN 'criterion'
    WHEN NOT EXISTS (SELECT 1 FROM graded_criteria c JOIN outcomes o USING (outcome)
                     WHERE c.cri_id = g.cri_id AND o.class_id = a.class_id) THEN 'outcome'
    WHEN NOT EXISTS (SELECT 1 FROM handed_in h WHERE h.user_id = g.user_id AND h.activity_id = g.activity_id) THEN 'submission'
    WHEN g.cri_level_id NOT IN (SELECT cri_level_id FROM levels) THEN 'level'
    ELSE 'kept' END AS reason
  FROM act_sub_points g LEFT JOIN activities a ON a.id = g.activity_id
)
SELECT class_id, reason, count(*) AS grades, count(DISTINCT user_id) AS students FROM reasons GROUP BY class_id, reason
"""
