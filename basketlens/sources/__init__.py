"""Readers for the delivered data: Parquet tables, headerless CSV feeds and the week list."""

from basketlens.sources.tables import read_table
from basketlens.sources.weeks import read_week_list_csv, week_numbers

__all__ = [
    "read_table",
    "read_week_list_csv",
    "week_numbers",
]
