"""Grouped aggregates, distinct values, pivots, cross-tabs and unpivot.

Missing group keys form no group.  Aggregates skip missing values; a sum
over nothing is 0, standard deviation and variance are the sample ones, and
median is exact.  Every aggregate but the median is part of one ``agg``, so
Spark combines partial results map-side before the shuffle; group medians come
from ranked value counts, so a large group does not fill one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetcraft.functions.naming import as_list, col, require_columns
from sheetcraft.operators.ordering import order_fields
from sheetcraft.operators.quantiles import exact_quantiles

AGG_FUNCTIONS = ("sum", "mean", "count", "min", "max", "median", "std", "var", "first", "last")
# Aggregates whose totals can be merged from per-cell partial results.
DECOMPOSABLE = ("sum", "count", "min", "max", "mean")


def aggregate(name: str, c: Column, order=None) -> Column:
    """One aggregate by its spreadsheet name; ``order`` has the fields of
    :func:`sheetcraft.operators.ordering.order_fields`, for first and last."""
    if name == "sum":
        return F.coalesce(F.sum(c), F.lit(0))
    if name == "mean":
        return F.avg(c)
    if name == "count":
        return F.count(c)
    if name == "min":
        return F.min(c)
    if name == "max":
        return F.max(c)
    if name == "median":
        return F.median(c)
    if name == "std":
        return F.stddev_samp(c)
    if name == "var":
        return F.var_samp(c)
    if name in ("first", "last"):
        if order is None:
            raise ValueError(f"{name!r} needs an explicit row order")
        ordering = F.when(c.isNotNull(), F.struct(*order))
        return F.min_by(c, ordering) if name == "first" else F.max_by(c, ordering)
    raise ValueError(f"unknown aggregate {name!r}; expected one of {AGG_FUNCTIONS}")


def _typed_sum(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType.simpleString()
    zero = F.lit(0).cast("long") if dtype in ("bigint", "int", "smallint", "tinyint") else F.lit(0.0)
    return F.coalesce(F.sum(col(column)), zero)


def group_by(df: DataFrame, group_columns, agg_column: str, agg_function: str = "sum",
             new_column: str | None = None, order=None) -> DataFrame:
    """Aggregate one column per group, named ``{column}_{function}`` by default."""
    keys = as_list(group_columns)
    require_columns(keys + [agg_column], df.columns)
    name = new_column or f"{agg_column}_{agg_function}"
    if agg_function == "median":
        return group_stats(df, keys, agg_column, ["median"], names=[name])
    value = _typed_sum(df, agg_column) if agg_function == "sum" else \
        aggregate(agg_function, col(agg_column), order and order_fields(df, order))
    present = None
    for k in keys:
        present = col(k).isNotNull() if present is None else present & col(k).isNotNull()
    base = df.filter(present) if present is not None else df
    return base.groupBy(*[col(k) for k in keys]).agg(value.alias(name))


group_aggregate = group_by


def group_stats(df: DataFrame, group_columns, agg_column: str, functions, order=None,
                names=None) -> DataFrame:
    """Several aggregates of one column per group; all but the median in a single pass."""
    keys = as_list(group_columns)
    require_columns(keys + [agg_column], df.columns)
    funcs = as_list(functions)
    names = names or [f"{agg_column}_{f}" for f in funcs]
    present = None
    for k in keys:
        present = col(k).isNotNull() if present is None else present & col(k).isNotNull()
    base = df.filter(present) if present is not None else df
    exprs = [(_typed_sum(df, agg_column) if f == "sum" else
              aggregate(f, col(agg_column), order and order_fields(df, order))).alias(n)
             for f, n in zip(funcs, names) if f != "median"]
    by = [col(k) for k in keys]
    grouped = base.groupBy(*by).agg(*exprs) if exprs else base.select(*by).distinct()
    medians = [n for f, n in zip(funcs, names) if f == "median"]
    if medians:
        found = exact_quantiles(base, keys, agg_column, [0.5], "_median")
        grouped = grouped.join(found, keys, "left").withColumns({n: F.col("_median")[0] for n in medians})
    return grouped.select(*[col(c) for c in [*keys, *names]])


def unique_values(df: DataFrame, columns, include_count: bool = True, count_name: str = "count") -> DataFrame:
    """Distinct combinations; with counts, combinations with a missing part are dropped."""
    keys = [c for c in as_list(columns) if c in df.columns]
    if not keys:
        raise KeyError("none of the requested columns exist")
    if include_count:
        return remove_null_keys(df, keys).groupBy(*[col(k) for k in keys]).agg(
            F.count(F.lit(1)).alias(count_name))
    return df.select(*[col(k) for k in keys]).distinct()


def remove_null_keys(df: DataFrame, keys) -> DataFrame:
    cond = None
    for k in keys:
        cond = col(k).isNotNull() if cond is None else cond & col(k).isNotNull()
    return df.filter(cond) if cond is not None else df


def discover_labels(values: DataFrame) -> list:
    """Distinct labels of a one-column frame, sorted; at most
    ``spark.sql.pivotMaxValues`` of them ever reach the driver."""
    limit = int(values.sparkSession.conf.get("spark.sql.pivotMaxValues", "10000"))
    found = [r[0] for r in values.distinct().orderBy(values.columns[0]).limit(limit + 1).collect()]
    if len(found) > limit:
        raise ValueError(f"more than {limit} distinct labels; pass the labels to pivot on explicitly")
    return found


def _label(columns) -> Column:
    if len(columns) == 1:
        return col(columns[0]).cast("string")
    return F.concat_ws("_", *[col(c).cast("string") for c in columns])


def pivot_table(df: DataFrame, index_columns, column_columns, value_column: str, agg_function: str = "sum",
                fill_value=0, margins: bool = False, margins_name: str = "合计", labels=None,
                total_column: str | None = None, drop_missing_values: bool = True) -> DataFrame:
    """Pivot a value by row keys and column keys.

    Column labels join several column keys with ``_``; pass ``labels`` to
    fix the output columns (and skip the job that discovers them).  Rows
    with a missing key do not count, nor (by default) rows with a missing
    value; keep those and a group whose values are all missing still gets
    its row, filled like any gap.  With ``margins`` the totals
    are recomputed from the rows, not from the cells: grouping sets give
    the per-cell, per-row, per-column and grand aggregates in one pass.
    """
    index = as_list(index_columns)
    columns = as_list(column_columns)
    require_columns(index + columns + [value_column], df.columns)
    base = remove_null_keys(df, index + columns + ([value_column] if drop_missing_values else []))
    labelled = base.withColumn("_label", _label(columns) if columns else F.lit(value_column))
    if labels is None:
        labels = discover_labels(labelled.select("_label"))
    labels = [str(x) for x in labels]
    labelled = labelled.filter(F.col("_label").isin(labels))
    if agg_function == "median":
        labelled = _cell_medians(labelled, index, value_column, margins)
        if not margins:
            agg = F.first("_v").alias("_v")
    else:
        agg = aggregate(agg_function, col(value_column)).alias("_v") if agg_function != "sum" \
            else _typed_sum(base, value_column).alias("_v")
    fill = None if fill_value is None else F.lit(fill_value)

    def fill_cells(frame):
        if fill is None:
            return frame
        return frame.select(*[col(c) for c in frame.columns if c not in labels],
                            *[F.coalesce(col(x), fill.cast(frame.schema[x].dataType)).alias(x) for x in labels])

    if not margins:
        cells = labelled.groupBy(*[col(k) for k in index]).pivot("_label", labels).agg(agg)
        return fill_cells(cells)
    key_cols = [*[col(k) for k in index], F.col("_label")]
    sets = [[*[col(k) for k in index], F.col("_label")], [*[col(k) for k in index]], [F.col("_label")], []]
    if agg_function == "median":
        keyed = labelled
    elif agg_function in DECOMPOSABLE:
        # Aggregate rows to cells first; totals then merge cell partials, so
        # the grouping-set expansion runs over cells, not over every row.
        v = col(value_column)
        cells = labelled.groupBy(*key_cols).agg(F.sum(v).alias("_s"), F.count(v).alias("_c"),
                                                F.min(v).alias("_mn"), F.max(v).alias("_mx"))
        merged = {"sum": F.coalesce(F.sum("_s"), F.lit(0).cast(cells.schema["_s"].dataType)),
                  "count": F.sum("_c"), "min": F.min("_mn"), "max": F.max("_mx"),
                  "mean": F.sum("_s") / F.sum("_c")}[agg_function]
        keyed = cells.groupingSets(sets, *key_cols).agg(merged.alias("_v"), F.grouping_id().alias("_gid"))
    else:
        keyed = labelled.groupingSets(sets, *key_cols).agg(agg, F.grouping_id().alias("_gid"))
    n = len(index)
    # grouping_id bits: one per grouping column, index keys first, label last.
    row_total = (1 << 0)
    all_index = ((1 << n) - 1) << 1
    first = index[0]
    shaped = keyed.select(
        *[(F.when((F.col("_gid").bitwiseAND(all_index)) == all_index, F.lit(margins_name))
           .otherwise(col(k).cast("string")) if k == first else col(k)).alias(k) for k in index],
        F.when((F.col("_gid").bitwiseAND(row_total)) == row_total, F.lit("__total__"))
        .otherwise(F.col("_label")).alias("_label"),
        F.col("_v"))
    total_name = total_column or margins_name
    out = shaped.groupBy(*[col(k) for k in index]).pivot("_label", labels + ["__total__"]).agg(F.first("_v"))
    out = out.withColumnRenamed("__total__", total_name)
    out = fill_cells(out)
    if fill is not None:
        out = out.withColumn(total_name, F.coalesce(col(total_name), fill.cast(out.schema[total_name].dataType)))
    return out


def _cell_medians(labelled: DataFrame, index: list[str], value_column: str, margins: bool) -> DataFrame:
    """The median ``_v`` of every cell and, with ``margins``, of every total.

    Each value counts for its cell and the totals above it; ranked value counts
    give all medians at once, so no cell's values meet in one buffer.  Totals
    have missing keys and the ``_gid`` that grouping sets would give them.
    """
    all_index = ((1 << len(index)) - 1) << 1

    def cell(gid: int) -> Column:
        keys = [F.when(F.lit(not gid & all_index), col(k)).alias(k) for k in index]
        return F.struct(*keys, F.when(F.lit(not gid & 1), F.col("_label")).alias("_label"), F.lit(gid).alias("_gid"))

    levels = [0, 1, all_index, all_index | 1] if margins else [0]
    values = labelled.select(F.explode(F.array(*map(cell, levels))).alias("_cell"), col(value_column).alias("_value"))
    medians = exact_quantiles(values, ["_cell"], "_value", [0.5], "_median")
    return values.select("_cell").distinct().join(medians, "_cell", "left").select("_cell.*", F.col("_median")[0].alias("_v"))


def cross_tab(df: DataFrame, row_column: str, col_column: str, value_column: str | None = None,
              agg_function: str = "count", normalize: str = "none", labels=None,
              margins_name: str | None = None) -> DataFrame:
    """Counts (or an aggregate of a value) by a row key and a column key.

    ``margins_name`` adds a column and a last row of totals under that name
    to counts; they are summed from the counted cells.

    ``normalize`` divides counts by the grand total (``all``), the row total
    (``index``) or the column total (``columns``); gaps are 0.  Totals are
    window sums over the already aggregated cells.  With ``margins_name`` the
    totals are shares too; a column of totals that would all be 1 is left out
    for ``index``, such a row for ``columns``.
    """
    from pyspark.sql import Window
    require_columns([row_column, col_column], df.columns)
    if margins_name and value_column is not None and agg_function != "count":
        raise ValueError("totals are only defined for counts")
    if margins_name and normalize != "none":
        counts = cross_tab(df, row_column, col_column, labels=labels, margins_name=margins_name)
        return _shares_with_totals(counts, row_column, normalize, margins_name)
    base = remove_null_keys(df, [row_column, col_column])
    if labels is None:
        labels = discover_labels(base.select(col(col_column).cast("string").alias("_label")))
    base = base.filter(col(col_column).cast("string").isin([str(x) for x in labels]))
    if value_column is None or agg_function == "count":
        cells = base.groupBy(col(row_column), col(col_column).cast("string").alias("_c")).agg(
            F.count(F.lit(1)).alias("_v"))
        if normalize == "index":
            cells = cells.withColumn("_v", F.col("_v") / F.sum("_v").over(Window.partitionBy(col(row_column))))
        elif normalize == "columns":
            cells = cells.withColumn("_v", F.col("_v") / F.sum("_v").over(Window.partitionBy("_c")))
        elif normalize == "all":
            total = cells.select(F.sum("_v")).scalar()
            cells = cells.withColumn("_v", F.col("_v") / total)
        out = cells.groupBy(col(row_column)).pivot("_c", [str(x) for x in labels]).agg(F.first("_v"))
        zero = F.lit(0.0) if normalize != "none" else F.lit(0).cast("long")
        out = out.select(col(row_column), *[F.coalesce(col(str(x)), zero).alias(str(x)) for x in labels])
        return _with_totals(out, row_column, [str(x) for x in labels], margins_name) if margins_name else out
    out = base.groupBy(col(row_column)).pivot(col_column, list(labels)).agg(aggregate(agg_function, col(value_column)))
    return out


def _shares_with_totals(counts: DataFrame, row_column: str, normalize: str, name: str) -> DataFrame:
    """Counts with totals as shares of the row total, the column total or the grand total."""
    labels = [c for c in counts.columns if c not in (row_column, name)]
    is_total = col(row_column) == name
    if normalize == "index":
        whole, shown = dict.fromkeys(labels, col(name)), labels
    else:
        shown = [*labels, name]
        totals = counts.agg(F.struct(*[F.max(col(c)).alias(f"_{i}") for i, c in enumerate(shown)])).scalar()
        whole = {c: totals.getField(f"_{i if normalize == 'columns' else len(labels)}") for i, c in enumerate(shown)}
    shares = counts.select(col(row_column), *[F.coalesce(F.try_divide(col(c), whole[c]), F.lit(0.0)).alias(c) for c in shown])
    return shares.where(~is_total | col(row_column).isNull()) if normalize == "columns" else shares


def _with_totals(counts: DataFrame, row_column: str, labels, name: str) -> DataFrame:
    """Add a column with each row's total and a row with each column's total."""
    totals = counts.agg(*[F.coalesce(F.sum(col(x)), F.lit(0)).alias(x) for x in labels])
    rows = counts.withColumn(row_column, col(row_column).cast("string"))
    both = rows.unionByName(totals.select(F.lit(name).alias(row_column), *[col(x) for x in labels]))
    return both.withColumn(name, sum((col(x) for x in labels), F.lit(0)).cast("long"))


def unpivot(df: DataFrame, id_columns, value_columns=None, var_name: str = "变量",
            value_name: str = "值") -> DataFrame:
    """Wide to long over chosen (or all other) columns; missing values are kept.

    Values of different types are widened to a common type first.
    """
    ids = as_list(id_columns)
    values = as_list(value_columns) or [c for c in df.columns if c not in ids]
    require_columns(ids + values, df.columns)
    from sheetcraft.operators.combine import _common_type
    target = df.schema[values[0]].dataType
    for v in values[1:]:
        target = _common_type(target, df.schema[v].dataType)
    widened = df.select(*[col(c) for c in ids], *[col(v).cast(target).alias(v) for v in values])
    return widened.unpivot([col(c) for c in ids], [col(v) for v in values], var_name, value_name)
