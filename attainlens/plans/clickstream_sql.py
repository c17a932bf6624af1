"""Reference SQL (DuckDB dialect) for the clickstream jobs at their default
parameters, over a ``page_events`` view.  ``client_event_time`` is a
``TIMESTAMPTZ`` there; the session zone of the check is UTC.
"""

from __future__ import annotations


def _id(x: str) -> str:
    d = f"TRY_CAST(trim({x}) AS DECIMAL(38,10))"
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST(floor({d}) AS BIGINT) END)"


def _list(expr: str) -> str:
    """A match list where an empty or null list contributes one null row."""
    return f"(CASE WHEN {expr} IS NULL OR len({expr}) = 0 THEN [NULL] ELSE {expr} END)"


_URL = "event_properties.CURRENT_URL"

_LOADS = f"""
loads AS (
  SELECT event_id, site, {_id('user_id')} AS user_id, session_id, client_event_time,
         {_URL} AS url
  FROM page_events WHERE event_type = 'Page Load'
)"""

_PRODUCT = _LOADS + f""",
s1 AS (SELECT *, unnest({_list("regexp_extract_all(url, 'class/(\\d+)', 1)")}) AS c FROM loads),
s2 AS (SELECT *, unnest({_list("regexp_extract_all(url, 'activity/(\\d+)', 1)")}) AS a FROM s1),
s3 AS (SELECT *, unnest({_list("regexp_extract_all(url, '/learning-activities', 0)")}) AS m FROM s2),
s4 AS (SELECT *, unnest({_list("regexp_extract_all(url, '(activity|quiz)/(\\d+)', 2)")}) AS q FROM s3),
s5 AS (SELECT *, unnest({_list("regexp_extract_all(url, 'submission', 0)")}) AS sb FROM s4),
signals AS (
  SELECT event_id, site, user_id, session_id, client_event_time,
         TRY_CAST(c AS BIGINT) AS class_id, TRY_CAST(a AS BIGINT) AS activity_id,
         TRY_CAST(q AS BIGINT) AS aq_id, m AS material, sb AS submit,
         coalesce(regexp_matches(url, '/activity$'), false) AS activity_list
  FROM s5
)"""

_SIGNAL_COLS = ("event_id, site, user_id, session_id, class_id, activity_id, aq_id, material, "
                "submit, activity_list")

URL_SIGNAL_ROWS = f"WITH {_PRODUCT}\nSELECT {_SIGNAL_COLS} FROM signals"


def _first(pattern: str, group: int) -> str:
    return (f"CASE WHEN regexp_matches(url, '{pattern}') "
            f"THEN regexp_extract(url, '{pattern}', {group}) END")


URL_SIGNAL_ROWS_ONCE = f"""WITH {_LOADS},
s1 AS (SELECT *, unnest({_list("regexp_extract_all(url, 'class/(\\d+)', 1)")}) AS c FROM loads)
SELECT event_id, site, user_id, session_id, TRY_CAST(c AS BIGINT) AS class_id,
       TRY_CAST({_first('activity/(\\d+)', 1)} AS BIGINT) AS activity_id,
       TRY_CAST({_first('(activity|quiz)/(\\d+)', 2)} AS BIGINT) AS aq_id,
       {_first('/learning-activities', 0)} AS material,
       {_first('submission', 0)} AS submit,
       coalesce(regexp_matches(url, '/activity$'), false) AS activity_list
FROM s1"""

_HOUR = "strptime(substr(site, 1, 13), '%Y-%m-%d_%H')"

_EVENT_COLS = ("event_id, user_id, session_id, event_type, client_event_time, event_properties, "
               "user_properties, site")

LOCAL_DAY_EVENTS = f"""
SELECT {_EVENT_COLS} FROM page_events
WHERE {_HOUR} >= TIMESTAMP '2024-04-27 17:00:00' AND {_HOUR} < TIMESTAMP '2024-04-28 17:00:00'
"""

VIEW_NUMBERING = f"""WITH {_PRODUCT}
SELECT user_id, class_id, event_id, site,
       row_number() OVER (PARTITION BY user_id, class_id
                          ORDER BY client_event_time, event_id, site) AS view_number
FROM signals WHERE user_id IS NOT NULL AND class_id IS NOT NULL"""

LATE_ARRIVAL_PROFILE = f"""
WITH r AS (
  SELECT *, {_HOUR} AS h, CAST({_HOUR} + INTERVAL 7 HOUR AS DATE) AS export_day
  FROM page_events
), d AS (
  SELECT export_day, count(*) AS rows,
         count(*) FILTER (WHERE event_type = 'Page Load') AS page_loads,
         count(*) FILTER (WHERE client_event_time < timezone('UTC', h) - INTERVAL 1 HOUR) AS late_rows,
         count(*) FILTER (WHERE client_event_time >= timezone('UTC', h) + INTERVAL 2 HOUR) AS ahead_rows,
         count(*) - count(DISTINCT (event_id, site)) AS repeated_rows
  FROM r WHERE export_day IS NOT NULL GROUP BY export_day
)
SELECT export_day, CAST(rows AS BIGINT) AS rows, CAST(page_loads AS BIGINT) AS page_loads,
       CAST(late_rows AS BIGINT) AS late_rows, CAST(ahead_rows AS BIGINT) AS ahead_rows,
       CAST(repeated_rows AS BIGINT) AS repeated_rows
FROM d"""

_EP = ["CURRENT_URL", "CLASS", "TEXT", "LOGIN_BY", "TIME_STAMP", "ID", "VALUE", "K_OBJ",
       "K_OBJ_WRAPPER", "NAME"]
_UP = ["USERNAME", "EMAIL", "USER_ID", "UNIV_ID", "PROFILE"]

EVENT_FLATTEN = (
    "SELECT user_id, client_event_time, event_id, session_id, event_type, site, "
    + ", ".join(f"event_properties.\"{f}\" AS event_properties_{f}" for f in _EP) + ", "
    + ", ".join(f"user_properties.\"{f}\" AS user_properties_{f}" for f in _UP)
    + " FROM page_events")

_COUNTERS = """
  count(*) FILTER (WHERE activity_list) AS activity_page_view,
  count(material) AS material_view, count(aq_id) AS "act+quiz_view",
  count(submit) AS submit_button_clicked, count(*) AS class_view_count,
  count(DISTINCT activity_id) AS specific_activity_view,
  count(DISTINCT session_id) AS session_id_count"""

PERIOD_ENGAGEMENT_EXACT = (f"WITH {_PRODUCT}\nSELECT user_id, class_id, {_COUNTERS}\n"
                           "FROM signals WHERE user_id IS NOT NULL AND class_id IS NOT NULL "
                           "GROUP BY user_id, class_id")

DAILY_ENGAGEMENT = (f"WITH {_PRODUCT}\nSELECT user_id, class_id, {_COUNTERS}\n"
                    f"FROM signals WHERE user_id IS NOT NULL AND class_id IS NOT NULL "
                    f"AND {_HOUR} >= TIMESTAMP '2024-04-27 17:00:00' "
                    f"AND {_HOUR} < TIMESTAMP '2024-04-28 17:00:00' GROUP BY user_id, class_id")

EVENT_STORE_BY_DAY = (f"SELECT {_EVENT_COLS}, CAST({_HOUR} + INTERVAL 7 HOUR AS DATE) AS export_day "
                      "FROM page_events")

CLASS_STUDY_TIME = f"""
WITH clicks AS (
  SELECT {_id('user_id')} AS user_id, session_id, client_event_time AS clicked_at,
         regexp_extract_all({_URL}, 'class/(\\d+)', 1) AS named
  FROM page_events
),
moments AS (
  SELECT user_id, session_id, clicked_at, date_diff('microsecond', clicked_at, lead(clicked_at) OVER (PARTITION BY user_id, session_id ORDER BY clicked_at)) AS pause
  FROM (SELECT DISTINCT user_id, session_id, clicked_at FROM clicks WHERE user_id IS NOT NULL)
),
places AS (SELECT DISTINCT user_id, session_id, clicked_at, CAST(unnest(named) AS BIGINT) AS class_id FROM clicks)
SELECT user_id, class_id, CAST(date_trunc('week', timezone('UTC', clicked_at) + INTERVAL 7 HOUR) AS DATE) AS week,
       sum(CASE WHEN pause <= 1800000000 THEN pause ELSE 0 END) / 1e6 AS seconds, count(DISTINCT session_id) AS sessions
FROM moments JOIN places USING (user_id, session_id, clicked_at) GROUP BY ALL
"""
