"""Joins, first-match lookups and concatenation.

Keys match null to null, as spreadsheet lookups do (``<=>`` still plans as a
hash join).  Lookups first reduce the lookup table to its first row per key,
an aggregate, so the row count of the main table never changes; Spark then
broadcasts the reduced side when its measured size allows (adaptive
execution), and otherwise shuffles both sides on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetcraft.functions.naming import as_list, col, require_columns
from sheetcraft.operators.ordering import order_fields, with_position


def merge_data(left: DataFrame, right: DataFrame, left_on: str, right_on: str | None = None,
               how: str = "inner", suffixes=("_x", "_y"), match_nulls: bool = True) -> DataFrame:
    """One-key equi-join: inner, left, right or outer.

    Keys of the same name collapse into one column; other shared names get
    both suffixes.  Null keys match each other unless ``match_nulls`` is off.
    """
    right_on = right_on or left_on
    require_columns([left_on], left.columns)
    require_columns([right_on], right.columns)
    if isinstance(suffixes, str):
        suffixes = tuple(s.strip() for s in suffixes.split(","))
    how = {"outer": "full_outer", "full": "full_outer"}.get(how, how)
    same_key = left_on == right_on
    shared = (set(left.columns) & set(right.columns)) - ({left_on} if same_key else set())
    lsel = [col(c).alias(c + suffixes[0] if c in shared else c) for c in left.columns]
    rsel = [col(c).alias(("_rk" if (same_key and c == right_on) else (c + suffixes[1] if c in shared else c)))
            for c in right.columns]
    lhs, rhs = left.select(*lsel), right.select(*rsel)
    lk = lhs[left_on + (suffixes[0] if left_on in shared else "")]
    rk = rhs["_rk" if same_key else right_on + (suffixes[1] if right_on in shared else "")]
    cond = lk.eqNullSafe(rk) if match_nulls else lk == rk
    joined = lhs.join(rhs, cond, how)
    if not same_key:
        return joined
    out = []
    for c in left.columns:
        if c == left_on:
            out.append(F.coalesce(lk, rk).alias(c) if how in ("right", "full_outer") else lk.alias(c))
        else:
            out.append(col(c + suffixes[0] if c in shared else c))
    out += [col(c + suffixes[1] if c in shared else c) for c in right.columns if c != right_on]
    return joined.select(*out)


def first_per_key(table: DataFrame, key: str, columns, order) -> DataFrame:
    """The first row per key in ``order``, reduced to the key and ``columns``."""
    packed = F.struct(*order_fields(table, order),
                      F.struct(*[col(c).alias(f"_v{i}") for i, c in enumerate(columns)]).alias("_v"))
    first = table.groupBy(col(key).alias("_lookup_key")).agg(F.min(packed).alias("_first"))
    return first.select("_lookup_key", *[F.col(f"_first._v._v{i}").alias(c) for i, c in enumerate(columns)])


def vlookup(main: DataFrame, lookup_table: DataFrame, main_key: str, lookup_key: str, return_columns,
            no_match_value=None, order=None, fill_always: bool = False, skip_unknown: bool = False,
            suffixes=("_x", "_y")) -> DataFrame:
    """Exact lookup of the first row per key; the main table keeps its row count.

    The lookup table is first reduced to one row per key.  Spark broadcasts it
    if its measured size allows; otherwise both sides are shuffled on the key
    and adaptive execution splits skewed partitions.

    ``order`` fixes which lookup row is first.  A non-empty default fills
    every missing returned value, matched or not; with ``fill_always`` an
    empty default fills too.  A default that does not fit a numeric column
    turns that column into text.
    """
    wanted = as_list(return_columns)
    if skip_unknown:
        wanted = [c for c in wanted if c in lookup_table.columns]
    require_columns(wanted, lookup_table.columns)
    require_columns([main_key], main.columns)
    if order is None:
        raise ValueError("a lookup needs the lookup table's row order to pick the first match")
    reduced = first_per_key(lookup_table, lookup_key, wanted, order)
    renamed = {c: (c + suffixes[1] if c in main.columns else c) for c in wanted}
    reduced = reduced.select("_lookup_key", *[col(c).alias(renamed[c]) for c in wanted])
    joined = main.join(reduced, col(main_key).eqNullSafe(F.col("_lookup_key")), "left")
    base = [col(c).alias(c + suffixes[0]) if c in wanted else col(c) for c in main.columns]
    dtypes = {f.name: f.dataType for f in lookup_table.schema.fields}
    fill = no_match_value is not None and (fill_always or no_match_value != "")
    outs = []
    for c in wanted:
        v = col(renamed[c])
        if fill:
            if isinstance(dtypes[c], T.StringType):
                v = F.coalesce(v, F.lit(str(no_match_value)))
            elif _same_family(dtypes[c], no_match_value):
                v = F.coalesce(v, F.lit(float(no_match_value)).cast(dtypes[c]))
            else:
                v = F.coalesce(v.cast("string"), F.lit(str(no_match_value)))
        outs.append(v.alias(renamed[c]))
    return joined.select(*base, *outs)


def _same_family(dtype, value) -> bool:
    if isinstance(dtype, T.StringType):
        return True
    if isinstance(dtype, T.NumericType):
        try:
            float(value)
            return True
        except (TypeError, ValueError):
            return False
    return False


def lookup(data: DataFrame, lookup_table: DataFrame, lookup_key: str, lookup_table_key: str, return_columns,
           not_found_value="", order=None) -> DataFrame:
    """As :func:`vlookup`, but unknown return columns are skipped and the
    not-found value always replaces missing results (pass ``None`` to keep
    NULLs and column types)."""
    return vlookup(data, lookup_table, lookup_key, lookup_table_key, return_columns,
                   no_match_value=not_found_value, order=order,
                   fill_always=not_found_value is not None, skip_unknown=True)


def _common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NumericType) and isinstance(b, T.NumericType):
        if isinstance(a, T.IntegralType) and isinstance(b, T.IntegralType):
            return T.LongType()
        return T.DoubleType()
    if {type(a), type(b)} <= {T.TimestampType, T.TimestampNTZType, T.DateType}:
        return T.TimestampNTZType()
    return T.StringType()


def concat_data(first: DataFrame | None, second: DataFrame | None) -> DataFrame:
    """UNION ALL by column name, first input first; gaps are NULL.

    Columns whose types differ are widened explicitly: integers with
    fractions become doubles, any other mix becomes text.
    """
    if first is None or second is None:
        only = first if first is not None else second
        if only is None:
            raise ValueError("concat_data needs at least one input")
        return only
    t1 = {f.name: f.dataType for f in first.schema.fields}
    t2 = {f.name: f.dataType for f in second.schema.fields}
    names = list(first.columns) + [c for c in second.columns if c not in t1]
    target = {c: _common_type(t1.get(c, T.NullType()), t2.get(c, T.NullType())) for c in names}

    def shape(df, types):
        return df.select(*[(col(c) if c in types else F.lit(None)).cast(target[c]).alias(c) for c in names])

    return shape(first, t1).unionByName(shape(second, t2))


def concat_columns(left: DataFrame, right: DataFrame, left_order, right_order,
                   position: str = "position", ignore_index: bool = False) -> DataFrame:
    """Place two tables side by side by row position, padding the shorter.

    Each side is numbered in its own order; the sides meet in a full outer
    join on the position, a key without repeats.
    """
    lp = with_position(left, left_order, "_lpos")
    rp = with_position(right, right_order, "_rpos")
    clash = set(left.columns) & set(right.columns)
    rsel = [col(c).alias(c + "_right" if c in clash else c) for c in right.columns]
    joined = lp.join(rp.select("_rpos", *rsel), F.col("_lpos") == F.col("_rpos"), "full_outer")
    out = joined.select(F.coalesce("_lpos", "_rpos").alias(position),
                        *[col(c) for c in left.columns],
                        *[col(c + "_right" if c in clash else c) for c in right.columns])
    if ignore_index:
        out = out.toDF(position, *[str(i) for i in range(len(out.columns) - 1)])
    return out
