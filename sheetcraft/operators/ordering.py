"""Row order: positions, ranks, fills, sorts, previews, samples, duplicates.

Spreadsheet operations lean on row order: "first", "previous row", "every
tenth row".  A DataFrame has no order, so every operation here takes the
order explicitly as a list of keys, each a column name or a
``(name, ascending)`` pair; missing values sort last.

None of these operations sends all rows to one task.  Where positions matter,
Spark deals the rows out in ranges of the order keys and each task sorts its
range and writes it with row numbers; a position is the row's number plus the
sizes of the ranges before (one row per range).  Keep-first and keep-last
work through aggregation with map-side combine rather than windows, so a key
holding a third of all rows is still combined in parallel.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetcraft.functions.naming import as_list, col, require_columns
from sheetcraft.functions.predicates import column_type, parse_literal

def normalize_order(order) -> list[tuple[str, bool]]:
    keys = []
    for item in as_list(order) if isinstance(order, str) else list(order):
        if isinstance(item, (tuple, list)):
            keys.append((item[0], bool(item[1])))
        else:
            keys.append((item, True))
    if not keys:
        raise ValueError("an explicit row order is required")
    return keys


def sort_exprs(order, reverse: bool = False) -> list[Column]:
    """Sort expressions with missing values last (first when reversed)."""
    out = []
    for name, ascending in normalize_order(order):
        asc = ascending != reverse
        c = col(name)
        if reverse:
            out.append(c.asc_nulls_first() if asc else c.desc_nulls_first())
        else:
            out.append(c.asc_nulls_last() if asc else c.desc_nulls_last())
    return out


PART, ROW = "_part", "_row"
#: ``monotonically_increasing_id`` counts rows in the lower bits and tasks above them.
ROW_BITS = 33


def in_ranges(df: DataFrame, order, reverse: bool = False, parts: int | None = None) -> DataFrame:
    """The rows in order, stored once, with the number of their range (``PART``)
    and their place in it (``ROW``), both from 0.

    Every row of a range sorts before those of later ranges.  Storing the rows
    fixes their places, so later passes agree also after a lost executor.
    """
    from sheetcraft.plans.tables import run_dir
    keys = sort_exprs(order, reverse)
    dealt = df.repartitionByRange(parts, *keys) if parts else df.repartitionByRange(*keys)
    numbered = dealt.sortWithinPartitions(*keys).withColumn(ROW, F.monotonically_increasing_id())
    path = f"{run_dir(df.sparkSession, 'ordered')}/rows"
    numbered.write.parquet(path)
    stored = df.sparkSession.read.schema(numbered.schema).parquet(path)
    return (stored.withColumn(PART, F.shiftright(ROW, ROW_BITS))
            .withColumn(ROW, F.col(ROW).bitwiseAND(F.lit((1 << ROW_BITS) - 1))))


def _before_each(rows: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """One row per range with the totals over all earlier ranges."""
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(PART).agg(*[total.alias(name) for name, total in totals.items()])
    zero = {name: F.lit(0).cast(sums.schema[name].dataType) for name in totals}
    return F.broadcast(sums.select(PART, *[F.coalesce(F.sum(name).over(earlier), zero[name]).alias(name) for name in totals]))


def with_position(df: DataFrame, order, name: str = "position", parts: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in the given order."""
    rows = in_ranges(df, order, parts=parts)
    placed = rows.join(_before_each(rows, {"_earlier": F.count(F.lit(1))}), PART)
    return placed.withColumn(name, F.col("_earlier") + F.col(ROW)).drop(PART, ROW, "_earlier")


def running_sum(df: DataFrame, order, weight: str, name: str, position: str | None = None,
                parts: int | None = None) -> DataFrame:
    """Running total of ``weight`` in the given order, the current row
    included, and on request the 0-based position from the same pass."""
    rows = in_ranges(df, order, parts=parts)
    earlier = _before_each(rows, {"_sum": F.sum(col(weight)), "_count": F.count(F.lit(1))})
    upto = Window.partitionBy(PART).orderBy(ROW).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("_own", F.sum(col(weight)).over(upto)).join(earlier, PART).withColumn(
        name, F.col("_sum") + F.col("_own"))
    if position:
        summed = summed.withColumn(position, F.col("_count") + F.col(ROW))
    return summed.drop(PART, ROW, "_sum", "_count", "_own")


def carry_forward(df: DataFrame, columns, order, reverse: bool = False, parts: int | None = None) -> DataFrame:
    """Fill missing cells from the nearest earlier row (later if reversed).

    Each range fills locally; the last non-missing value of every range, one
    row per range, carries into the ranges after it.
    """
    columns = as_list(columns)
    rows = in_ranges(df, order, reverse, parts)
    running = Window.partitionBy(PART).orderBy(ROW).rowsBetween(Window.unboundedPreceding, 0)
    last_of = rows.groupBy(PART).agg(*[F.max_by(col(c), F.when(col(c).isNotNull(), F.col(ROW))).alias(f"_last_{i}")
                                       for i, c in enumerate(columns)])
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = last_of.select(PART, *[F.last(f"_last_{i}", ignorenulls=True).over(before).alias(f"_carry_{i}")
                                     for i in range(len(columns))])
    local = rows.select("*", *[F.last(col(c), ignorenulls=True).over(running).alias(f"_local_{i}")
                               for i, c in enumerate(columns)])
    out = local.join(F.broadcast(carried), PART)
    filled = {c: F.coalesce(F.col(f"_local_{i}"), F.col(f"_carry_{i}")).alias(c) for i, c in enumerate(columns)}
    return out.select(*[filled.get(c, col(c)) for c in df.columns])


# ---------------------------------------------------------------- ranking

RANK_METHODS = ("average", "min", "max", "first", "dense")


def rank_data(df: DataFrame, column: str, new_column: str = "rank", ascending: bool = False,
              method: str = "average", group_by: str | None = None, order=None) -> DataFrame:
    """Rank rows by a column, globally or within one group column.

    Ties follow ``method`` (average, min, max, first, dense).  The rank is a
    double; a row with a missing value or group gets a missing rank.  Ranks
    come from counts per distinct (group, value) with running totals over ranges of
    them, so many tasks rank a large group, and join back to the rows.
    ``first`` breaks ties by row order and needs ``order``.
    """
    return rank_columns(df, column, {new_column: method}, ascending, group_by, order)


def rank_columns(df: DataFrame, column: str, methods: dict, ascending: bool = False,
                 group_by: str | None = None, order=None) -> DataFrame:
    """Several rank columns at once (name to method), sharing one table of
    counts per distinct value and one join back to the rows."""
    require_columns([column] + ([group_by] if group_by else []), df.columns)
    for method in methods.values():
        if method not in RANK_METHODS:
            raise ValueError(f"unknown rank method {method!r}")
    valid = col(column).isNotNull()
    if group_by:
        valid = valid & col(group_by).isNotNull()
    keys = ([group_by] if group_by else []) + [column]
    out = df
    firsts = {name: m for name, m in methods.items() if m == "first"}
    others = {name: m for name, m in methods.items() if m != "first"}
    if others:
        counts = df.filter(valid).groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias("_t"))
        order_keys = ([(group_by, True)] if group_by else []) + [(column, ascending)]
        ranked = running_sum(counts, order_keys, "_t", "_upto", position="_place").select(
            *[col(k) for k in keys], "_t", (F.col("_upto") - F.col("_t")).alias("_before"), "_place")
        if group_by:
            # Totals run over all groups; each group's own begin where it does.
            starts = ranked.groupBy(col(group_by)).agg(F.min("_before").alias("_start"), F.min("_place").alias("_first"))
            ranked = (ranked.join(starts, group_by).withColumn("_before", F.col("_before") - F.col("_start"))
                      .withColumn("_place", F.col("_place") - F.col("_first")))
        low = F.col("_before") + 1
        formulas = {"average": low + (F.col("_t") - 1) / 2.0, "min": low,
                    "max": F.col("_before") + F.col("_t"), "dense": F.col("_place") + 1}
        ranks = ranked.select(*[col(k) for k in keys],
                              *[formulas[m].cast("double").alias(f"_rank_{i}") for i, m in enumerate(others.values())])
        joined = out.join(ranks, on=keys, how="left")
        out = joined.select(*[col(c) for c in out.columns if c not in others],
                            *[F.col(f"_rank_{i}").alias(name) for i, name in enumerate(others)])
    for name in firsts:
        if order is None:
            raise ValueError("rank method 'first' needs an explicit row order")
        out = _rank_first(out, column, name, ascending, group_by, order, valid)
    return out


def _rank_first(df, column, new_column, ascending, group_by, order, valid):
    keys = ([group_by] if group_by else [])
    order_keys = [(k, True) for k in keys] + [(column, ascending)] + normalize_order(order)
    flagged = df.withColumn("_valid", valid)
    positioned = with_position(flagged.filter("_valid"), order_keys, "_pos")
    if group_by:
        starts = positioned.groupBy(col(group_by)).agg(F.min("_pos").alias("_start"))
        positioned = positioned.join(starts, group_by).withColumn("_pos", F.col("_pos") - F.col("_start")).drop("_start")
    ranked = positioned.withColumn(new_column, (F.col("_pos") + 1).cast("double")).drop("_pos", "_valid")
    rest = flagged.filter(~F.col("_valid")).drop("_valid").withColumn(new_column, F.lit(None).cast("double"))
    return ranked.unionByName(rest)


# ---------------------------------------------------------------- fills

def _fill_value_for(dtype, value):
    from pyspark.sql import types as T
    parsed = parse_literal(value) if isinstance(value, str) else value
    if isinstance(dtype, T.IntegralType) and isinstance(parsed, float) and not parsed.is_integer():
        return F.lit(parsed), True  # the column becomes a fractional one
    if isinstance(dtype, T.NumericType) and not isinstance(parsed, str):
        return F.lit(parsed).cast(dtype), True
    if isinstance(dtype, T.StringType):
        return F.lit(str(value)), True
    return F.lit(value), False


def fill_na(df: DataFrame, columns=None, fill_method: str = "value", fill_value="0", order=None) -> DataFrame:
    """Fill missing cells of listed (or all) columns.

    Methods: ``value`` (typed like the column where it can be, otherwise the
    column becomes text), ``ffill`` and ``bfill`` in ``order``, ``mean``,
    ``median`` (exact) and ``mode`` (most frequent, smallest among ties);
    mean and median leave non-numeric columns alone.  Statistics are scalar
    subqueries: one for the means or medians of all columns, one per mode.
    """
    from pyspark.sql import types as T
    from sheetcraft.operators.quantiles import column_quantiles, mode_of
    names = [c for c in as_list(columns) if c in df.columns] if columns else list(df.columns)
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    if fill_method in ("ffill", "bfill"):
        if order is None:
            raise ValueError("ffill and bfill need an explicit row order")
        return carry_forward(df, names, order, reverse=(fill_method == "bfill"))
    if fill_method == "value":
        out = df
        for name in names:
            lit, same_type = _fill_value_for(dtypes[name], fill_value)
            out = out.withColumn(name, F.coalesce(col(name), lit) if same_type
                                 else F.coalesce(col(name).cast("string"), F.lit(str(fill_value))))
        return out
    targets = names if fill_method == "mode" else [n for n in names if isinstance(dtypes[n], T.NumericType)]
    if fill_method not in ("mean", "median", "mode"):
        raise ValueError(f"unknown fill method {fill_method!r}")
    if not targets:
        return df
    if fill_method == "mode":
        values = [mode_of(df, n) for n in targets]
    elif fill_method == "median":
        found = column_quantiles(df, targets, [0.5])
        medians = found.agg(F.map_from_entries(F.collect_list(F.struct("place", F.col("quantiles")[0])))).scalar()
        values = [F.try_element_at(medians, F.lit(i)) for i in range(len(targets))]
    else:
        means = df.select(F.struct(*[F.avg(col(n)).alias(f"s{i}") for i, n in enumerate(targets)])).scalar()
        values = [means.getField(f"s{i}") for i in range(len(targets))]
    out = df
    for name, value in zip(targets, values):
        if fill_method != "mode" and isinstance(dtypes[name], (T.FloatType, T.DoubleType)):
            value = value.cast(dtypes[name])
        out = out.withColumn(name, F.coalesce(col(name), value))
    return out


fill_null = fill_na


# ---------------------------------------------------------------- sorting, previews, samples

def sort_data(df: DataFrame, columns, ascending: bool = True, tie_order=None,
              position: str | None = None) -> DataFrame:
    """Sort by columns in one direction, missing values last.

    ``tie_order`` keeps earlier rows first among ties.  With ``position``
    the result carries its 0-based sorted position, which survives any later
    repartitioning.
    """
    keys = [(c, ascending) for c in as_list(columns)] + (normalize_order(tie_order) if tie_order else [])
    if position:
        return with_position(df, keys, position)
    return df.orderBy(*sort_exprs(keys))


def data_preview(df: DataFrame, order, max_rows: int = 100, position: str = "position") -> DataFrame:
    """First rows in order (a top-k), with the table's row and column counts."""
    total = df.select(F.count(F.lit(1))).scalar()
    head = df.orderBy(*sort_exprs(order)).limit(max_rows)
    w = Window.orderBy(*sort_exprs(order))
    return (head.withColumn(position, (F.row_number().over(w) - 1).cast("long"))
            .withColumn("total_rows", total)
            .withColumn("total_columns", F.lit(len(df.columns))))


def sample_data(df: DataFrame, method: str = "n", value=100, random_state=42, key=None) -> DataFrame:
    """Exact-size random sample without replacement, repeatable for a seed.

    ``n`` takes min(n, N) rows; ``frac`` takes round(f * N) rows, half to
    even, and a fraction above 1 is read as a percentage.  The rows with the
    lowest seeded hashes of ``key`` (all columns by default) are taken.  A count
    of rows per leading bits of the hash tells which are in whole; only those
    on the edge are sorted.
    """
    keys = as_list(key) if key else list(df.columns)
    seed = 0 if random_state in (None, "") else int(random_state)
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[col(k) for k in keys]))
    slot = F.shiftright("_h", 64 - SLOT_BITS)
    sizes = hashed.groupBy(slot.alias("slot")).count().orderBy("slot").collect()  # at most 2^SLOT_BITS rows
    if method == "n":
        n = int(value)
    elif method == "frac":
        share = float(value)
        n = round((share / 100.0 if share > 1 else share) * sum(size for _, size in sizes))
    else:
        raise ValueError(f"unknown sample method {method!r}")
    taken = 0
    for edge, size in sizes:
        if taken + size > n:
            whole = hashed.where(slot < edge).drop("_h")
            if taken == n:
                return whole
            on_edge = with_position(hashed.where(slot == edge), [("_h", True)] + [(k, True) for k in keys], "_p")
            return whole.unionByName(on_edge.where(F.col("_p") < n - taken).drop("_h", "_p"))
        taken += size
    return df


SLOT_BITS = 16


def sample_positional(df: DataFrame, order, method: str = "every_nth", value: int = 10,
                      position: str = "position") -> DataFrame:
    """first N, last N or every n-th row in order, starting with the first."""
    n = int(value)
    if method == "first":
        return with_position(df.orderBy(*sort_exprs(order)).limit(n), order, position)
    if method == "last":
        tail = df.orderBy(*sort_exprs(order, reverse=True)).limit(n)
        return with_position(tail, order, position)
    if method == "every_nth":
        return with_position(df, order, position).filter(F.col(position) % n == 0)
    raise ValueError(f"unknown positional method {method!r}")


# ---------------------------------------------------------------- duplicates

def _descending(c: Column, dtype) -> Column:
    """A value whose ascending order is the column's descending order."""
    from pyspark.sql import types as T
    if isinstance(dtype, T.IntegralType):
        return F.bitwise_not(c)
    if isinstance(dtype, T.NumericType):
        return -c
    digits = F.translate(F.hex(F.encode(c.cast("string"), "utf-8")), "0123456789ABCDEF", "FEDCBA9876543210")
    return F.concat(digits, F.lit("G"))  # after all digits, so that a longer text comes first


def order_fields(df: DataFrame, order) -> list[Column]:
    """The order keys as struct fields: comparing the structs follows the order, missing values last."""
    fields = []
    for i, (name, ascending) in enumerate(normalize_order(order)):
        value = col(name) if ascending else _descending(col(name), df.schema[name].dataType)
        fields += [col(name).isNull().alias(f"_m{i}"), value.alias(f"_o{i}")]
    return fields


def _struct_of(names) -> Column:
    return F.struct(*[col(c).alias(f"_{i}") for i, c in enumerate(names)])


def _grouped_as_stored(dtype) -> bool:
    """Whether equal keys are the same value; 0.0 and -0.0, or texts under some collations, are not."""
    from pyspark.sql import types as T
    return dtype == T.StringType() or isinstance(dtype, (T.IntegralType, T.DateType, T.TimestampType, T.TimestampNTZType))


def remove_duplicates(df: DataFrame, columns=None, keep="first", order=None) -> DataFrame:
    """Keep the first, the last, or none of the rows sharing a key.

    Without columns the key is the whole row, where first and last are the
    same.  With columns, first and last follow ``order``;
    the choice is the minimum (maximum) of the row as a struct led by the
    order keys, an aggregate Spark combines map-side.
    """
    names = list(df.columns)
    keys = as_list(columns) if columns else []
    require_columns(keys, names)
    keep_none = keep in (False, None, "none", "False")
    if not keys:
        if not keep_none:
            return df.dropDuplicates()
        counted = df.groupBy(*[col(c) for c in names]).agg(F.count(F.lit(1)).alias("_n"))
        return counted.filter("_n = 1").drop("_n")
    if keep_none:
        agg = df.groupBy(*[col(k) for k in keys]).agg(
            F.count(F.lit(1)).alias("_n"), F.min(_struct_of(names)).alias("_row"))
        return agg.filter("_n = 1").select(*[F.col(f"_row._{i}").alias(c) for i, c in enumerate(names)])
    if order is None:
        raise ValueError("keep first/last on key columns needs an explicit row order")
    # Each value is carried once: as a key, among the order fields, or in the rest of the row.
    found = {k: col(k) for k in keys if _grouped_as_stored(df.schema[k].dataType)}
    found |= {name: F.col(f"_row._o{i}") for i, (name, ascending) in enumerate(normalize_order(order)) if ascending}
    rest = [c for c in names if c not in found]
    found |= {c: F.col(f"_row._r{i}") for i, c in enumerate(rest)}
    ordered = F.struct(*order_fields(df, order), *[col(c).alias(f"_r{i}") for i, c in enumerate(rest)])
    pick = F.min(ordered) if keep in ("first", True) else F.max(ordered)
    agg = df.groupBy(*[col(k) for k in keys]).agg(pick.alias("_row"))
    return agg.select(*[found[c].alias(c) for c in names])


class DuplicateReport(NamedTuple):
    duplicates: DataFrame
    unique: DataFrame
    all_data: DataFrame


def flag_duplicates(df: DataFrame, columns=None, keep="first", order=None,
                    flag: str = "_is_duplicate") -> DataFrame:
    """Add a duplicate flag per row.

    ``keep=False`` flags every row whose key occurs more than once; ``first``
    flags all but the first in ``order``, ``last`` all but the last.  Equal
    whole rows are interchangeable, so the rows are counted per distinct
    value, the kept one is chosen per key, and copies are expanded again:
    only aggregates and a join of aggregates, no window over a hot key.
    """
    names = list(df.columns)
    keys = as_list(columns) if columns else names
    require_columns(keys, names)
    if keep in (False, None, "none", "False"):
        # Only keys that repeat are joined back: few enough, as a rule, for Spark to send them to the rows.
        repeated = df.groupBy(*[col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
            F.count(F.lit(1)).alias("_n")).where("_n > 1")
        cond = [col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
        joined = df.join(repeated, cond, "left")
        return joined.withColumn(flag, F.col("_n").isNotNull()).select(*[col(c) for c in names], flag)
    counted = df.groupBy(*[col(c) for c in names]).agg(F.count(F.lit(1)).alias("_copies"))
    ordered = F.struct(*(order_fields(df, order) if order else []), _struct_of(names).alias("_r"))
    pick = F.min(ordered) if keep in ("first", True) else F.max(ordered)
    chosen = counted.groupBy(*[col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(pick.alias("_keep"))
    cond = [col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    joined = counted.join(chosen, cond, "left").withColumn("_this", ordered)
    expanded = joined.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    is_dup = ~((F.col("_this") == F.col("_keep")) & (F.col("_i") == 1))
    return expanded.withColumn(flag, is_dup).select(*[col(c) for c in names], flag)


def duplicate_report(df: DataFrame, columns=None, keep="first", order=None) -> DuplicateReport:
    """Duplicates, unique rows, and all rows with the ``_is_duplicate`` flag."""
    flagged = flag_duplicates(df, columns, keep, order)
    return DuplicateReport(
        duplicates=flagged.filter("_is_duplicate").drop("_is_duplicate"),
        unique=flagged.filter(~F.col("_is_duplicate")).drop("_is_duplicate"),
        all_data=flagged,
    )
