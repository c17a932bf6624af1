"""Reference SQL (DuckDB dialect) for the daily-state jobs at their default
days: run day 20240429 (events of local day 2024-04-28) and stored day
20240428."""

from __future__ import annotations

from attainlens.plans.assessment_sql import (
    _ATTACHED, _EARLY, _REQUIRED, _SPENT, _facts_cte, _recent,
)
from attainlens.plans.clickstream_sql import _COUNTERS, _HOUR, _PRODUCT, _id

def day_filter(day_key: int) -> str:
    """Export hours of the local day before run day ``day_key`` (UTC+7)."""
    from datetime import datetime, timedelta
    run = datetime.strptime(str(day_key), "%Y%m%d")
    lo, hi = run - timedelta(days=1, hours=7), run - timedelta(hours=7)
    return (f"{_HOUR} >= TIMESTAMP '{lo:%Y-%m-%d %H:%M:%S}' "
            f"AND {_HOUR} < TIMESTAMP '{hi:%Y-%m-%d %H:%M:%S}'")


_COUNTER_NAMES = ["activity_page_view", "material_view", "act+quiz_view", "submit_button_clicked",
                  "class_view_count", "specific_activity_view", "session_id_count"]

_ORDER = ("due_date ASC NULLS LAST, activity_id ASC NULLS FIRST, submitted_at ASC NULLS FIRST, "
          "submission_id ASC NULLS FIRST, cri_id ASC NULLS FIRST, level ASC NULLS FIRST, "
          "required_level ASC NULLS FIRST")


def increment_ctes(day_key: int) -> str:
    """CTEs ending in ``increment``: run day ``day_key``'s daily increment."""
    as_of = f"{str(day_key)[:4]}-{str(day_key)[4:6]}-{str(day_key)[6:]} 00:00:00"
    engagement = f"""
engagement AS (
  SELECT user_id, class_id, {_COUNTERS}
  FROM signals WHERE user_id IS NOT NULL AND class_id IS NOT NULL AND {day_filter(day_key)}
  GROUP BY user_id, class_id
)"""
    return (
        f"{_facts_cte(_recent(as_of))},{_REQUIRED},{_ATTACHED},\n{_PRODUCT},{engagement},\n"
        "joined AS (SELECT p.*, "
        + ", ".join(f'e."{c}" AS "e_{c}"' for c in _COUNTER_NAMES)
        + f", row_number() OVER (PARTITION BY p.user_id, p.class_id ORDER BY {_ORDER}) AS pos "
        "FROM passed p JOIN engagement e ON e.user_id = p.user_id AND e.class_id = p.class_id),\n"
        f"increment AS (SELECT user_id, class_id, {int(day_key)} AS last_updated_dt, "
        f"CAST({_SPENT} AS DOUBLE) AS spent_time, "
        "CAST(expectation_met_count AS DOUBLE) AS expectation_met_count, "
        f"CAST({_EARLY} AS DOUBLE) AS seconds_early, "
        + ", ".join(f'CAST(CASE WHEN pos = 1 THEN "e_{c}" ELSE 0 END AS DOUBLE) AS "{c}"'
                    for c in _COUNTER_NAMES)
        + ", CAST(level AS DOUBLE) AS level, activity_id, submission_id FROM joined)")


_INCREMENT = increment_ctes(20240429)
_DAY_FILTER = day_filter(20240429)

DAILY_INCREMENT_JOIN = f"WITH {_INCREMENT}\nSELECT * FROM increment"

_CLASSES = "regexp_extract_all(event_properties.CURRENT_URL, 'class/(\\d+)', 1)"

INCREMENT_CONSISTENCY_CHECK = f"""WITH {_INCREMENT},
day_loads AS (
  SELECT user_id AS raw_user,
         TRY_CAST(unnest(CASE WHEN {_CLASSES} IS NULL OR len({_CLASSES}) = 0 THEN [NULL]
                              ELSE {_CLASSES} END) AS BIGINT) AS class_id
  FROM page_events WHERE event_type = 'Page Load' AND {_DAY_FILTER}
),
e AS (SELECT class_id, count(*) AS engaged_keys FROM engagement GROUP BY class_id),
i AS (SELECT class_id, count(*) AS joined_keys
      FROM (SELECT DISTINCT user_id, class_id FROM increment) GROUP BY class_id),
b AS (SELECT class_id, count(*) AS bad_ids FROM day_loads
      WHERE class_id IS NOT NULL AND NOT regexp_matches(raw_user, '^[0-9]+$') GROUP BY class_id)
SELECT coalesce(e.class_id, i.class_id) AS class_id,
       CAST(coalesce(engaged_keys, 0) AS BIGINT) AS engaged_keys,
       CAST(coalesce(joined_keys, 0) AS BIGINT) AS joined_keys,
       coalesce(joined_keys, 0) > coalesce(engaged_keys, 0) AS violation,
       CAST(coalesce(b.bad_ids, 0) AS BIGINT) AS bad_ids
FROM e FULL OUTER JOIN i ON e.class_id = i.class_id
LEFT JOIN b ON b.class_id = coalesce(e.class_id, i.class_id)
"""

COLLECT_HISTORY_LISTS = f"""
SELECT {_id('user_id')} AS user_id, {_id('class_id')} AS class_id,
       list(interactions.level ORDER BY updated_at) AS levels,
       list(interactions.spent_time ORDER BY updated_at) AS spent_times,
       list(interactions.seconds_early ORDER BY updated_at) AS seconds_early,
       list(interactions.expectation_met_count ORDER BY updated_at) AS expectation_met,
       list(updated_at ORDER BY updated_at) AS updated_ats
FROM daily_snapshots WHERE date_today = 20240428
GROUP BY 1, 2
"""

PREDICTION_LOOKUP = f"""
SELECT date_today, {_id('class_id')} AS class_id, {_id('user_id')} AS user_id,
       predicted_label, predicted_prob
FROM level_predictions WHERE date_today = 20240428
"""

_RAW = [("specific_activity_view", 'sum(specific_activity_view)'),
        ("activity_count_per_class", "count(*)"),
        ("total_submission", "count(*)"),
        ("session_id_count", "sum(session_id_count)"),
        ("class_view_count", "sum(class_view_count)"),
        ("activity_page_view", "sum(activity_page_view)"),
        ("material_view", "sum(material_view)"),
        ("avgspent_time", "avg(spent_time)"),
        ("avgseconds_early", "avg(seconds_early)"),
        ("act+quiz_view", 'sum("act+quiz_view")'),
        ("submit_button_clicked", "sum(submit_button_clicked)"),
        ("expectation_met_count", "sum(expectation_met_count)"),
        ("avglevel", "avg(level)")]

_SCALED = ["n_specific_act_view", "n_activity_count", "n_total_submission", "n_session_id_count",
           "n_class_view_count", "n_activity_page_view", "n_material_view", "n_avgspent_time",
           "n_avgseconds_early", "n_act_quiz_view", "n_submit_button_clicked",
           "n_expectation_met_count", "n_avglevel"]


def _scale(raw: str, scaled: str, over: str) -> str:
    x = f'"{raw}"'
    lo, hi = f"min({x}) OVER ({over})", f"max({x}) OVER ({over})"
    return f"coalesce(({x} - {lo}) / nullif({hi} - {lo}, 0), 0.0) AS {scaled}"


SCORING_FEATURE_MATRIX = (
    f"WITH s AS (SELECT {_id('user_id')} AS user_id, {_id('class_id')} AS class_id, interactions.* "
    "FROM daily_snapshots WHERE date_today = 20240428),\n"
    "f AS (SELECT user_id, class_id, "
    + ", ".join(f'CAST({expr} AS DOUBLE) AS "{raw}"' for raw, expr in _RAW)
    + " FROM s GROUP BY user_id, class_id)\n"
    "SELECT user_id, class_id, "
    + ", ".join(_scale(raw, scaled, "") for (raw, _), scaled in zip(_RAW, _SCALED))
    + " FROM f")


TAGGED_ITEM_IMPORT = "SELECT * FROM level_predictions WHERE date_today = 20240428"
