"""Column expressions shared by every operator: dates, weeks, amounts, ages and CSV fields."""

from basketlens.functions.dates import (
    read_birth_date,
    read_date,
    week_number,
    week_start,
    weekday_name,
)
from basketlens.functions.numbers import read_amount, read_int, read_int_strict
from basketlens.functions.ages import AGE_BANDS, age_band, age_in_years, checked_age

__all__ = [
    "AGE_BANDS",
    "age_band",
    "age_in_years",
    "checked_age",
    "read_amount",
    "read_birth_date",
    "read_date",
    "read_int",
    "read_int_strict",
    "week_number",
    "week_start",
    "weekday_name",
]
