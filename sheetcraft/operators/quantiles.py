"""Exact quantiles, medians and modes of columns with any number of distinct values.

Equal values are counted first.  A running total over their order tells
which ranks each value covers, and the values at the wanted ranks are picked
out.  No task holds all values of a column or of a group, however many differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetcraft.functions.naming import col
from sheetcraft.operators.ordering import running_sum


def exact_quantiles(df: DataFrame, keys: list[str], value: str, shares: list[float],
                    name: str = "quantiles") -> DataFrame:
    """Per key, the quantiles of ``value`` as an array of doubles in the order of ``shares``.

    A quantile between two ranks is interpolated.  Missing values do not
    count; a key with missing parts or without values has no row.
    """
    present = df.select(*[col(k).alias(f"_k{i}") for i, k in enumerate(keys)], col(value).cast("double").alias("_v"))
    names = [c for c in present.columns if c != "_v"]
    counts = present.dropna().groupBy(*names, "_v").agg(F.count(F.lit(1)).alias("_n"))
    upto = running_sum(counts, [*names, "_v"], "_n", "_upto")
    spans = upto.groupBy(*names).agg(F.min(F.col("_upto") - F.col("_n")).alias("_start"), F.max("_upto").alias("_end"))
    ranked = upto.join(spans, names)

    def place(share: float) -> Column:
        return (F.col("_end") - F.col("_start") - 1) * F.lit(float(share))

    def value_at(rank: Column) -> Column:
        at = F.col("_start") + rank
        return F.max(F.when((at >= F.col("_upto") - F.col("_n")) & (at < F.col("_upto")), F.col("_v")))

    picked = ranked.groupBy(*names).agg(
        *[value_at(F.floor(place(s))).alias(f"_low{i}") for i, s in enumerate(shares)],
        *[value_at(F.ceil(place(s))).alias(f"_high{i}") for i, s in enumerate(shares)],
        *[F.max(place(s) - F.floor(place(s))).alias(f"_part{i}") for i, s in enumerate(shares)])
    between = [F.col(f"_low{i}") * (1 - F.col(f"_part{i}")) + F.col(f"_high{i}") * F.col(f"_part{i}")
               for i in range(len(shares))]
    return picked.select(*[F.col(n).alias(k) for n, k in zip(names, keys)], F.array(*between).alias(name))


def column_quantiles(df: DataFrame, columns: list[str], shares: list[float]) -> DataFrame:
    """``(place, quantiles)`` of several columns from one reading; ``place`` is the column's index in the list."""
    cells = F.array(*[F.struct(F.lit(i).alias("place"), col(c).cast("double").alias("value"))
                      for i, c in enumerate(columns)])
    return exact_quantiles(df.select(F.inline(cells)), ["place"], "value", shares)


def mode_of(df: DataFrame, column: str) -> Column:
    """The most frequent value as a scalar subquery; the smallest among ties, null if there is none."""
    counts = df.select(col(column).alias("_v")).dropna().groupBy("_v").agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.min(F.struct(-F.col("_n"), F.col("_v")))["_v"]).scalar()
