"""Reference SQL (DuckDB dialect) for the snapshot merge and the gap repair."""

from __future__ import annotations

from attainlens.plans.assessment_sql import _ATTACHED, _EARLY, _ORDER, _REQUIRED, _SPENT, _facts_cte
from attainlens.plans.clickstream_sql import _COUNTERS, _HOUR, _PRODUCT, _id
from attainlens.plans.snapshot_sql import _COUNTER_NAMES, increment_ctes

_MEASURES = ["spent_time", "level", "expectation_met_count", "seconds_early", "activity_page_view",
             "material_view", "act+quiz_view", "submit_button_clicked", "class_view_count",
             "specific_activity_view", "session_id_count"]
_WORKING = ["user_id", "class_id", "last_updated_dt", "spent_time", "expectation_met_count",
            "seconds_early", "activity_page_view", "material_view", "act+quiz_view",
            "submit_button_clicked", "class_view_count", "specific_activity_view",
            "session_id_count", "level", "activity_id", "submission_id"]


def merge_sql(run_day: int, previous_day: int, previous_from: str) -> str:
    """Snapshot ``previous_day`` (from the view ``previous_from``) merged with
    run day ``run_day``'s increment, in the working layout."""
    prev = (f"prev AS (SELECT {_id('user_id')} AS user_id, {_id('class_id')} AS class_id, last_updated_dt, "
            + ", ".join(f'interactions."{m}" AS "{m}"' for m in _MEASURES)
            + ", CAST(NULL AS BIGINT) AS activity_id, CAST(NULL AS BIGINT) AS submission_id "
            f"FROM {previous_from} WHERE date_today = {previous_day})")
    cols = ", ".join(f'"{c}"' for c in _WORKING)
    keep = ", ".join(f'"{c}"' if c in ("user_id", "class_id", "last_updated_dt") else f'coalesce("{c}", 0) AS "{c}"'
                     for c in _WORKING)
    return (f"WITH {increment_ctes(run_day)},\n{prev},\n"
            f"u AS (SELECT {cols} FROM prev UNION ALL SELECT {cols} FROM increment),\n"
            "m AS (SELECT *, max(last_updated_dt) OVER (PARTITION BY user_id, class_id) AS latest FROM u)\n"
            f"SELECT {keep} FROM m WHERE last_updated_dt = latest")


DAILY_SNAPSHOT_MERGE = merge_sql(20240429, 20240428, "daily_snapshots")

GAP_REPAIR = ("SELECT user_id, class_id, last_updated_dt, "
              + ", ".join(f'"{m}"' for m in _MEASURES)
              + f" FROM ({merge_sql(20240421, 20240420, 'daily_snapshots')})")

_RUN_DAY = f"CAST({_HOUR} + INTERVAL 7 HOUR AS DATE) + 1"


def _stored_name(measure: str) -> str:
    return measure.replace("+", "_")


# Every run day's snapshot: of all increments up to the day, each enrolment's last one.
SNAPSHOT_STORE_BACKFILL = (
    f"WITH {_facts_cte('TRUE')},{_REQUIRED},{_ATTACHED},\n{_PRODUCT},\n"
    "run_days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS run_day "
    f"FROM (SELECT {_RUN_DAY} AS d FROM page_events)),\n"
    f"engagement AS (SELECT user_id, class_id, {_RUN_DAY} AS increment_day, {_COUNTERS} FROM signals "
    "WHERE user_id IS NOT NULL AND class_id IS NOT NULL GROUP BY ALL),\n"
    "joined AS (SELECT p.*, increment_day, "
    + ", ".join(f'e."{c}" AS "e_{c}"' for c in _COUNTER_NAMES)
    + f", row_number() OVER (PARTITION BY p.user_id, p.class_id, increment_day ORDER BY {_ORDER}) AS pos "
    "FROM passed p JOIN engagement e USING (user_id, class_id) WHERE start_date > increment_day - INTERVAL 4 MONTH),\n"
    f"increments AS (SELECT user_id, class_id, increment_day, {_SPENT} AS spent_time, {_EARLY} AS seconds_early, "
    "level, expectation_met_count, "
    + ", ".join(f'CASE WHEN pos = 1 THEN "e_{c}" ELSE 0 END AS "{c}"' for c in _COUNTER_NAMES) + " FROM joined),\n"
    "standing AS (SELECT run_day, user_id, class_id, max(increment_day) AS increment_day FROM run_days "
    "JOIN (SELECT DISTINCT user_id, class_id, increment_day FROM increments) ON increment_day <= run_day GROUP BY ALL)\n"
    "SELECT CAST(strftime(run_day, '%Y%m%d') AS INTEGER) AS date_today, user_id, class_id, "
    "CAST(strftime(increment_day, '%Y%m%d') AS INTEGER) AS last_updated_dt, "
    + ", ".join(f'CAST(coalesce("{m}", 0) AS DOUBLE) AS "{_stored_name(m)}"' for m in _MEASURES)
    + " FROM standing JOIN increments USING (user_id, class_id, increment_day)")
