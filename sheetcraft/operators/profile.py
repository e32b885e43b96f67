"""Column profiles and chart data.

Each profile is one aggregation pass over the table; per-column results are
then turned into rows with ``inline``, a narrow operation on a single row.
Exact quartiles (linear interpolation at rank p * (n - 1)) take a second
reading that ranks the distinct values; the ``approx`` variants use
``percentile_approx`` in the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetcraft.functions.naming import as_list, col, require_columns
from sheetcraft.functions.numbers import round_half_even
from sheetcraft.operators.ordering import with_position
from sheetcraft.operators.quantiles import column_quantiles

QUARTILES = (0.25, 0.5, 0.75)
APPROX_ACCURACY = 10_000


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and not isinstance(f.dataType, T.BooleanType)]


def statistics_summary(df: DataFrame, columns=None, approx: bool = False) -> DataFrame:
    """count, mean, std, min, q25, q50, q75, max and null_count per numeric column."""
    names = [c for c in as_list(columns)] if columns else numeric_columns(df)
    require_columns(names, df.columns)
    aggs = []
    for i, name in enumerate(names):
        x = col(name).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"),
                 F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"), F.count_if(col(name).isNull()).alias(f"nulls{i}")]
        if approx:
            aggs.append(F.percentile_approx(x, list(QUARTILES), APPROX_ACCURACY).alias(f"quantiles{i}"))
    fields = ["n", "mean", "std", "min", "max", "nulls", *(["quantiles"] if approx else [])]
    rows = df.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("place"), F.lit(name).alias("column_name"), *[F.col(f"{f}{i}").alias(f) for f in fields])
        for i, name in enumerate(names)])))
    if not approx:
        rows = rows.join(column_quantiles(df, names, QUARTILES), "place", "left")
    return rows.select("column_name", F.col("n").alias("count"), "mean", "std", "min",
                       *[F.col("quantiles")[j].alias(label) for j, label in enumerate(("q25", "q50", "q75"))],
                       "max", F.col("nulls").alias("null_count"))


def data_statistics(df: DataFrame, columns=None, include_count: bool = True, include_missing: bool = True,
                    include_mean: bool = True, include_std: bool = True, include_min_max: bool = True,
                    include_quartiles: bool = True) -> DataFrame:
    """Profile every (or each listed) column.

    All columns get count, missing and missing_pct (2 places, half-even);
    numeric ones also mean and std (4 places), min, max and exact quartiles.
    """
    names = as_list(columns) if columns else list(df.columns)
    require_columns(names, df.columns)
    numeric = [name for name in names if name in numeric_columns(df)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(names):
        aggs += [F.count(col(name)).alias(f"n{i}")]
        if name in numeric:
            x = col(name).cast("double")
            aggs += [F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"), F.min(x).alias(f"min{i}"),
                     F.max(x).alias(f"max{i}")]
    one = df.agg(*aggs)
    null_d = F.lit(None).cast("double")

    def entry(i, name):
        num = name in numeric
        missing = F.col("_rows") - F.col(f"n{i}")
        fields = [F.lit(numeric.index(name) if num else None).cast("int").alias("place"),
                  F.lit(name).alias("column_name")]
        if include_count:
            fields.append(F.col(f"n{i}").alias("count"))
        if include_missing:
            fields += [missing.alias("missing"),
                       round_half_even(missing / F.nullif(F.col("_rows"), F.lit(0)) * 100.0, 2).alias("missing_pct")]
        if include_mean:
            fields.append((round_half_even(F.col(f"mean{i}"), 4) if num else null_d).alias("mean"))
        if include_std:
            fields.append((round_half_even(F.col(f"std{i}"), 4) if num else null_d).alias("std"))
        if include_min_max:
            fields += [(F.col(f"min{i}") if num else null_d).alias("min"),
                       (F.col(f"max{i}") if num else null_d).alias("max")]
        return F.struct(*fields)

    rows = one.select(F.inline(F.array(*[entry(i, n) for i, n in enumerate(names)])))
    if include_quartiles:
        quartiles = [null_d] * 3
        if numeric:
            rows = rows.join(column_quantiles(df, numeric, QUARTILES), "place", "left")
            quartiles = [F.col("quantiles")[j] for j in range(3)]
        rows = rows.withColumns(dict(zip(("q25", "q50", "q75"), quartiles)))
    return rows.drop("place", "quantiles")


SKETCH_LG_K = 14


def _sketchable(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, (T.IntegerType, T.LongType)):
        return col(name)
    return F.concat(F.lit("."), col(name).cast("string"))  # sketches pass over empty texts


def approx_distinct_profile(df: DataFrame, columns=None, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct counts per column, and exact null counts.

    One pass builds a HyperLogLog sketch per column (relative error about
    0.8% at ``lg_k`` 14, and next to none for a few thousand values);
    sketches merge map-side.
    """
    names = as_list(columns) if columns else list(df.columns)
    one = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(df, c), lg_k)).alias(f"d{i}")
                   for i, c in enumerate(names)],
                 *[F.count_if(col(c).isNull()).alias(f"z{i}") for i, c in enumerate(names)])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"d{i}"), F.lit(0)).cast("long").alias(
            "distinct_approx"), F.col(f"z{i}").alias("nulls")) for i, c in enumerate(names)])))


def chart_pie(df: DataFrame, x_column: str, y_column: str, sum_name: str | None = None,
              share_name: str = "share_pct") -> DataFrame:
    """Sum of y per category and its percentage of the grand total."""
    require_columns([x_column, y_column], df.columns)
    name = sum_name or f"{y_column}_sum"
    sums = df.groupBy(col(x_column)).agg(F.coalesce(F.sum(col(y_column)), F.lit(0.0)).cast("double").alias(name))
    total = sums.select(F.sum(name)).scalar()
    return sums.withColumn(share_name, F.col(name) / total * 100.0)


def chart_hist(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Counts in equal-width bins from the minimum to the maximum.

    Bin b covers [lo + b*w, lo + (b+1)*w) and the last bin also holds the
    maximum; a constant column is widened by 0.5 each way.  Empty bins are
    present with count 0.
    """
    x = col(column).cast("double")
    values = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    bounds = values.select(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"))).scalar()
    lo0, hi0 = bounds.getField("lo"), bounds.getField("hi")
    lo = F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
    width = (hi - lo) / F.lit(float(bins))
    guess = F.least(F.greatest(F.floor((F.col("x") - lo) / width), F.lit(0)), F.lit(bins - 1)).cast("int")
    lower_of = lambda b: lo + b * width
    fixed = (F.when((F.col("x") < lower_of(guess)) & (guess > 0), guess - 1)
             .when((F.col("x") >= lower_of(guess + 1)) & (guess < bins - 1), guess + 1)
             .otherwise(guess))
    counts = values.groupBy(fixed.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", lower_of(F.col("bin")).alias("lower"), lower_of(F.col("bin") + 1).alias("upper"),
                    F.coalesce("count", F.lit(0).cast("long")).alias("count")))


def chart_series(df: DataFrame, y_column: str, x_column: str | None = None, order=None,
                 position: str = "position") -> DataFrame:
    """Unaggregated (x, y) points; without x the row position stands in."""
    if x_column:
        return df.select(col(x_column), col(y_column))
    from sheetcraft.operators.ordering import normalize_order
    keys = [n for n, _ in normalize_order(order)]
    needed = keys + [y_column] if y_column not in keys else keys
    return with_position(df.select(*[col(c) for c in needed]), order, position).select(position, col(y_column))
