"""Standardisation to zero mean and unit population deviation.

Statistics come from one global aggregation, so the scaled columns stay a
single narrow projection over the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column, computed in one pass
    and returned to the driver as plain numbers (two per column). A column whose
    smallest value is its largest is constant: its deviation is 0, not what
    rounding leaves of it."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"), F.min(c).alias(f"a_{c}"), F.max(c).alias(f"b_{c}")]
    row = df.agg(*aggs).first()
    constant = {c: row[f"a_{c}"] is not None and row[f"a_{c}"] == row[f"b_{c}"] for c in cols}
    return {c: (float(row[f"a_{c}"]), 0.0) if constant[c] else (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def zscore(c: str, mean: Column | float, std: Column | float) -> Column:
    """(x - mean) / std, dividing by 1 when the deviation is 0 or undefined."""
    s = std if isinstance(std, Column) else F.lit(std)
    m = mean if isinstance(mean, Column) else F.lit(mean)
    div = F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(s)
    return (F.col(c) - m) / div
