"""Customer age and age band.

Age is the as-of year minus the birth year; month and day are ignored.  The
bands are closed ranges and deliberately leave gaps: 21 belongs to no band and
is ``unknown``, as is every age under 15 or over 31.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlens.functions.dates import read_birth_date

# Age bands as (lowest age, highest age, label), both ends included; other ages are 'unknown'.
AGE_BANDS = (
    (15, 20, "20_age_group"),
    (22, 25, "25_age_group"),
    (26, 31, "30_age_group"),
)
UNKNOWN_BAND = "unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_of_year(as_of: _dt.date | str | None) -> Column:
    if as_of is None:
        return F.year(F.current_date())
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of.year)


def age_in_years(birth_date: Column | str, as_of: _dt.date | str | None = None) -> Column:
    """As-of year minus the year of a DATE column; NULL when the date is NULL."""
    return (_as_of_year(as_of) - F.year(_col(birth_date))).cast("int")


def checked_age(dob_text: Column | str, as_of: _dt.date | str | None = None) -> Column:
    """Age from birth date text, failing the running job on a NULL or invalid birth date."""
    text = _col(dob_text)
    born = read_birth_date(text)
    return F.when(
        born.isNull(),
        F.raise_error(F.concat(F.lit("invalid birth date: "), F.coalesce(text, F.lit("NULL")))),
    ).otherwise(age_in_years(born, as_of)).cast("int")


def age_band(age: Column | str, bands=AGE_BANDS) -> Column:
    """Label of the band holding the age, ``unknown`` otherwise (NULL age included)."""
    a = _col(age)
    expr = None
    for low, high, label in bands:
        cond = a.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_BAND))
