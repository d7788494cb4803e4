"""Date texts, Sunday-start week numbers and weekday names as Spark column expressions.

Delivered dates are text.  Two readings exist:

* ``read_date`` reads purchase and offer dates: after optional white space the
  text must start with a four-digit year, a one- or two-digit month and day
  joined by ``-`` that form a real calendar date, followed by nothing, a
  space or ``T`` (a time of day).  Anything else is NULL.
* ``read_birth_date`` reads birth dates the way the age rule needs them: the
  date only has to be followed by something other than a digit, so
  ``1989-06-22 junk`` still gives 1989-06-22.

No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACES = " \t\n\v\f\r"
# A four-digit year, then one- or two-digit month and day; the group is what Spark casts to a date.
_BIRTH_DATE_TEXT = r"^\s*(\d{4}-\d{1,2}-\d{1,2})(?!\d)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_date(text: Column | str) -> Column:
    """Purchase or offer date text to a DATE, NULL when unreadable or not a real date."""
    t = F.ltrim(_col(text), F.lit(_SPACES))
    # The cast also reads a year or a month alone and years of more digits, so both dashes must be in place.  That is
    # cheaper than a regular expression, and every purchase passes here.
    dashes = (F.substring(t, 5, 1) == "-") & ((F.substring(t, 7, 1) == "-") | (F.substring(t, 8, 1) == "-"))
    return F.when(dashes, t.try_cast("date"))


def read_birth_date(text: Column | str) -> Column:
    """Birth date text to a DATE, NULL when it is missing or not a valid date."""
    return F.regexp_extract(_col(text), _BIRTH_DATE_TEXT, 1).try_cast("date")


def week_number(day: Column | str) -> Column:
    """Sunday-start week of the year, 1 to 53, with the week holding 1 January as week 1.

    A week is numbered by its Saturday: the Saturday on or after the day, its
    day of the year divided by seven and rounded up.  So 2020-12-27, a Sunday
    whose week ends on 2021-01-02, is week 1, and 2022-12-31 is week 53.
    ISO ``weekofyear`` gives different numbers and is not used.
    """
    d = _col(day)
    saturday = F.date_add(d, F.lit(7) - F.dayofweek(d))
    return F.ceil(F.dayofyear(saturday) / F.lit(7)).cast("int")


def weekday_name(day: Column | str) -> Column:
    """English three-letter weekday name, ``Sun`` to ``Sat``."""
    return F.date_format(_col(day), "E")


def week_start(day: Column | str) -> Column:
    """The Sunday on or before the day: a week key that keeps its year."""
    d = _col(day)
    return F.date_sub(d, F.dayofweek(d) - F.lit(1))
