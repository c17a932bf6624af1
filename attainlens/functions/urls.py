"""URL signals of a page load.

Each pattern in ``attainlens.schemas`` is matched case-sensitively against
the whole URL, query string included.  ``*_matches`` return every match as
an array (null for a null URL); ``first_*`` return the leftmost match or
null.  ``regexp_extract`` returns ``''`` on a miss, which a ``count`` would
include, so misses are turned into nulls here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from attainlens.schemas import (
    ACTIVITY_LIST_ENDING, ACTIVITY_OR_QUIZ_PATTERN, ACTIVITY_PATTERN,
    CLASS_PATTERN, MATERIAL_PATTERN, SUBMIT_PATTERN,
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def all_matches(url: Column | str, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(_c(url), F.lit(pattern), F.lit(group))


def first_match(url: Column | str, pattern: str, group: int = 0) -> Column:
    u = _c(url)
    return F.when(u.rlike(pattern), F.regexp_extract(u, pattern, group))


def class_ids(url: Column | str) -> Column:
    return all_matches(url, CLASS_PATTERN, 1)


def activity_ids(url: Column | str) -> Column:
    return all_matches(url, ACTIVITY_PATTERN, 1)


def material_matches(url: Column | str) -> Column:
    return all_matches(url, MATERIAL_PATTERN, 0)


def activity_or_quiz_ids(url: Column | str) -> Column:
    return all_matches(url, ACTIVITY_OR_QUIZ_PATTERN, 2)


def submit_matches(url: Column | str) -> Column:
    return all_matches(url, SUBMIT_PATTERN, 0)


def is_activity_list(url: Column | str) -> Column:
    """True when the URL ends with ``/activity``; false for a null URL."""
    return F.coalesce(_c(url).endswith(ACTIVITY_LIST_ENDING), F.lit(False))


def first_activity_id(url: Column | str) -> Column:
    return first_match(url, ACTIVITY_PATTERN, 1)


def first_material(url: Column | str) -> Column:
    return first_match(url, MATERIAL_PATTERN, 0)


def first_activity_or_quiz_id(url: Column | str) -> Column:
    return first_match(url, ACTIVITY_OR_QUIZ_PATTERN, 2)


def first_submit(url: Column | str) -> Column:
    return first_match(url, SUBMIT_PATTERN, 0)
