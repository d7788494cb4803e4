"""Amounts and identifiers delivered as text, read without ever failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_WHOLE_NUMBER_TEXT = r"^[+-]?\d+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_amount(text: Column | str) -> Column:
    """Amount text (``25.40``, `` -3.5 ``) to a DOUBLE; junk such as ``abc``, ``12,50`` or ``-`` is NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))


def read_int(text: Column | str) -> Column:
    """Whole-number text to an INT after trimming spaces; other text or overflow is NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_WHOLE_NUMBER_TEXT), t.try_cast("int"))


def read_int_strict(text: Column | str) -> Column:
    """Whole-number text to an INT with no trimming: ``' 7'`` is NULL.  Used to order customer ids."""
    t = _col(text)
    return F.when(t.rlike(_WHOLE_NUMBER_TEXT), t.try_cast("int"))
