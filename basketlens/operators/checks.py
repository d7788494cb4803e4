"""Argument checks shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame


def require_columns(df: DataFrame | None, name: str, columns) -> None:
    """Raise ``ValueError`` naming the input when it is missing or lacks any of ``columns``."""
    if df is None:
        raise ValueError(f"{name}: no input")
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{name}: missing columns {missing}")
