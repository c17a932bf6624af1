"""Identifier normalisation.

Sources spell the same id as ``18234``, ``18234.0``, ``1.8234E4``,
`` 18234 `` or ``+18234``.  ``canonical_id`` maps every whole-number spelling to one
``bigint`` and anything else (``abc``, ``12.5``, empty text) to null, never
raising, so that sources join on equal values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: A power of ten that moves the decimal point further than this gives no 64-bit id.
LONGEST_NUMBER = 400


def canonical_id(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(c.cast("string"))
    # The text decides whether the number is whole: a cast to decimal or double would round a long fraction away.
    plain = F.regexp_extract(text, r"^([+-]?[0-9]+)(\.0*)?$", 1).try_cast("bigint")
    return F.coalesce(text.try_cast("bigint"), plain, _from_exponent(text))


def _from_exponent(text: Column) -> Column:
    """The whole number that ``1.8234E4`` and the like spell, worked out on its digits; null if it isn't whole."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, r"^([+-]?)([0-9]+)(?:\.([0-9]*))?[eE]([+-]?[0-9]+)$", i)

    digits = F.concat(part(2), part(3))
    point = F.try_add(F.length(part(2)).cast("bigint"), part(4).try_cast("bigint"))
    before = F.greatest(F.lit(0), F.least(point, F.lit(LONGEST_NUMBER + 1))).cast("int")
    whole = F.concat(part(1), F.lit("0"), F.rpad(F.substr(digits, F.lit(1), before), before, F.lit("0")))
    return F.when((point <= LONGEST_NUMBER) & F.substr(digits, before + 1).rlike("^0*$"), whole.try_cast("bigint"))


def digits_only(col: Column | str) -> Column:
    """True when the text is one or more ASCII digits (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"^[0-9]+$")
