"""Table sets: named tables stored together, and how their members are named.

A table set is the distributed form of a workbook: a database in Spark's
catalogue whose tables are the members, stored under one root folder.  Spark's
writer creates, replaces and extends them; reading the set gives lazy scans.
Member names follow workbook rules: at most 31 characters, unique, and on a
clash the first free of ``name``, ``name_1``, ``name_2``, ...
"""

from __future__ import annotations

import hashlib
import re
import sys
import urllib.parse
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetcraft.functions.naming import col, quote
from sheetcraft.operators.ordering import PART, ROW, in_ranges, with_position
from sheetcraft.sources import storage

# Task functions defined here travel to executors by value, so workers need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_NAME = 31


# ---------------------------------------------------------------- naming

def _stem(name_col):
    return F.when(F.col(name_col).contains("."), F.regexp_replace(F.col(name_col), r"\.[^.]*$", "")) \
        .otherwise(F.col(name_col))


def rank_within(df: DataFrame, group: str, order, number: str | None = None) -> DataFrame:
    """0-based rank of each row within its group, in ``order``.

    Rows are stored in ranges of (group, order).  A rank is the row's place in
    its range, counted from where the group starts there, plus the group's rows
    in earlier ranges.  Ranges are matched with their starts one by one, so a
    group that holds most of the rows is still numbered by many tasks.

    ``number`` names a column for the group's own 0-based place among the sorted
    groups.  The starts are then stored with it: the rows are counted once, and
    Spark sees from the stored size whether to send the starts to the rows.
    """
    rows = in_ranges(df, [group] + list(order))
    sizes = rows.groupBy(PART, group).agg(F.min(ROW).alias("_at"), F.count(F.lit(1)).alias("_n"))
    if number:
        from sheetcraft.llm.scratch import Scratch
        scratch = Scratch(df.sparkSession, "group-starts")
        sizes = scratch.keep(sizes, "sizes")
    earlier = Window.partitionBy(group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(PART, group, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_at")).alias("_shift"))
    if number:
        numbers = with_position(sizes.select(group).distinct(), [group], number)
        starts = scratch.keep(starts.join(numbers, group), "starts")
    return rows.join(starts, [PART, group]).withColumn("_rank", F.col(ROW) + F.col("_shift")).drop(PART, ROW, "_shift")


def _numbered(base: str, rank: str):
    return F.when(F.col(rank) == 0, F.col(base)).otherwise(F.concat(F.col(base), F.lit("_"), F.col(rank).cast("string")))


def _check_unique(names: DataFrame, column: str) -> bool:
    return names.groupBy(column).count().filter("count > 1").limit(1).count() == 0


def append_names(files: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """Name each file by its stem in file_id order, numbering clashes.

    The k-th file (from 0) with a stem takes ``stem`` or ``stem_k``.  That
    is the sequential first-free rule whenever the resulting names are all
    distinct (also from the ``target_name`` values of ``taken``, names
    already in the set).  Otherwise the rule is replayed exactly within each
    family of names sharing a root (the name without trailing ``_N``
    numbers), the only names a file can clash with.
    """
    stems = files.select("file_id", _stem("file_name").alias("stem"))
    ranked = rank_within(stems, "stem", ["file_id"])
    named = ranked.select("file_id", _numbered("stem", "_rank").alias("target_name"))
    everything = named if taken is None else named.unionByName(taken.select(F.lit(None).cast("long").alias(
        "file_id"), "target_name"))
    if _check_unique(everything, "target_name"):
        return named
    return _replay_by_family(stems, taken)


def _root(name: str) -> str:
    return re.sub(r"(_\d+)+$", "", name)


def _first_free(candidates, taken, fallback):
    for c in candidates:
        if c not in taken:
            return c
    k = 1
    while f"{fallback}_{k}" in taken:
        k += 1
    return f"{fallback}_{k}"


def _replay_family(pdf: pd.DataFrame) -> pd.DataFrame:
    taken = set(n for n in pdf["taken"].dropna())
    out = []
    files = pdf.dropna(subset=["file_id"]).sort_values("file_id")
    for file_id, stem in files[["file_id", "stem"]].itertuples(index=False):
        name = _first_free([stem], taken, stem)
        taken.add(name)
        out.append((int(file_id), name))
    return pd.DataFrame(out, columns=["file_id", "target_name"])


def _replay_by_family(stems: DataFrame, taken: DataFrame | None) -> DataFrame:
    root = F.regexp_replace("_n", r"(_[0-9]+)+$", "")
    rows = stems.select("file_id", "stem", F.col("stem").alias("_n"), F.lit(None).cast("string").alias("taken"))
    if taken is not None:
        rows = rows.unionByName(taken.select(F.lit(None).cast("long").alias("file_id"),
                                             F.lit(None).cast("string").alias("stem"),
                                             F.col("target_name").alias("_n"), F.col("target_name").alias("taken")))
    return (rows.withColumn("_root", root).groupBy("_root")
            .applyInPandas(_replay_family, "file_id bigint, target_name string"))


def gather_sheet_names(sheets: DataFrame) -> DataFrame:
    """Name every sheet gathered from many workbooks into one set.

    ``sheets`` has file_id, sheet_index, sheet_name and file_name; sheets are
    taken in (file_id, sheet_index) order and the first file is the base.
    Each sheet takes the first free of its name cut to 31 characters, then
    (other files only) ``stem_sheet`` cut to 31, then that cut name with
    ``_1``, ``_2``, ...  The first sheet per cut name keeps it; the others
    number their fallback name in order.  That equals the sequential rule
    whenever the names come out distinct, which is checked.
    """
    base_file = sheets.select(F.min("file_id")).scalar()
    s = (sheets.withColumn("_c1", F.substring("sheet_name", 1, MAX_NAME))
         .withColumn("_stem", _stem("file_name"))
         .withColumn("_c2", F.when(F.col("file_id") == base_file, F.col("_c1"))
                     .otherwise(F.substring(F.concat(F.col("_stem"), F.lit("_"), F.col("sheet_name")), 1, MAX_NAME))))
    first_c1 = s.groupBy("_c1").agg(F.min(F.struct("file_id", "sheet_index")).alias("_first"))
    s = s.join(first_c1, "_c1").withColumn(
        "_keeps", F.struct("file_id", "sheet_index") == F.col("_first"))
    keepers = s.filter("_keeps").select("file_id", "sheet_index", F.col("_c1").alias("target_name"))
    others = s.filter(~F.col("_keeps")).withColumn("_group", F.col("_c2"))
    ranked = rank_within(others.select("file_id", "sheet_index", "_group", "_c1", "_c2",
                                       (F.col("file_id") == base_file).alias("_base")),
                         "_group", ["file_id", "sheet_index"])
    # Non-base sheets try the cut stem_sheet name first, so rank 0 takes it;
    # base sheets already failed their only cut name, so they start at _1.
    rank = F.when(F.col("_base"), F.col("_rank") + 1).otherwise(F.col("_rank"))
    numbered = ranked.select("file_id", "sheet_index",
                             F.when(rank == 0, F.col("_group"))
                             .otherwise(F.concat(F.col("_group"), F.lit("_"), rank.cast("string"))).alias("target_name"))
    named = keepers.unionByName(numbered)
    if not _check_unique(named, "target_name"):
        return member_names(sheets)
    return named


def member_names(sheets: DataFrame, csv_files: DataFrame | None = None, base_file: Column | None = None) -> DataFrame:
    """Names in one set for every sheet and then every CSV file, by the
    sequential rule, whatever names clash.  ``base_file`` is the id of the
    base, by default the lowest among the sheets.

    ``sheets`` is as for :func:`gather_sheet_names`; ``csv_files`` has
    file_id and file_name.  In order of (file_id, sheet_index), CSV files
    last, each member takes the first name no earlier member has: its sheet
    name (CSV: its stem) cut to 31 characters, then for sheets outside the
    base file ``stem_sheet`` cut to 31, then the last one tried with ``_1``,
    ``_2``, ...

    Only names that are equal but for trailing numbers can clash, so each such
    family is settled on its own.  A first choice lost to another family's
    numbered name moves its sheet on to its second choice, which may unsettle
    other families; they are settled again until no sheet moves.  Every
    repetition fixes at least the next sheet in order that was wrong.
    """
    base_file = sheets.select(F.min("file_id")).scalar() if base_file is None else base_file
    stem = F.coalesce(_stem("file_name"), F.lit(""))
    second = F.substring(F.concat(stem, F.lit("_"), F.col("sheet_name")), 1, MAX_NAME)
    members = sheets.select(F.lit(0).alias("kind"), "file_id", "sheet_index",
                            F.substring("sheet_name", 1, MAX_NAME).alias("first"),
                            F.when(F.col("file_id") != base_file, second).alias("second"))
    if csv_files is not None:
        members = members.unionByName(csv_files.select(
            F.lit(1).alias("kind"), "file_id", F.lit(0).alias("sheet_index"),
            F.substring(stem, 1, MAX_NAME).alias("first"), F.lit(None).cast("string").alias("second")))
    place = F.struct("kind", "file_id", "sheet_index")
    earliest = members.groupBy("first").agg(F.min(place).alias("_earliest"))
    members = members.join(earliest, "first").withColumn("leads", place == F.col("_earliest")).drop("_earliest").checkpoint()

    # Whoever asks first for a name may get it; for all others it is taken.
    leading = members.filter("leads").withColumn("name", F.col("first")).withColumn(
        "may_move", F.col("second").isNotNull())
    following = members.filter("NOT leads").withColumn("name", F.coalesce("second", "first")).withColumn(
        "may_move", F.lit(False))
    asking = leading.unionByName(following).select(*MEMBER_KEY, "name", "may_move")
    moved = leading.filter("false").select(*MEMBER_KEY)
    while True:
        second_choice = leading.join(moved, MEMBER_KEY, "left_semi").select(
            *MEMBER_KEY, F.col("second").alias("name"), F.lit(False).alias("may_move"))
        settled = (asking.unionByName(second_choice)
                   .groupBy(F.regexp_replace("name", r"(_[0-9]+)+\z", "").alias("_root"))
                   .applyInPandas(_settle_family, "kind int, file_id bigint, sheet_index int, target_name string")
                   .checkpoint())
        lost = settled.filter("target_name IS NULL").select(*MEMBER_KEY)
        if lost.exceptAll(moved).isEmpty() and moved.exceptAll(lost).isEmpty():
            return settled.filter("target_name IS NOT NULL").select("file_id", "sheet_index", "target_name")
        moved = lost


MEMBER_KEY = ["kind", "file_id", "sheet_index"]


def _settle_family(asked: pd.DataFrame) -> pd.DataFrame:
    """Names given in member order within one family; a member that may move
    on gets none if its name is taken."""
    taken, next_number, given = set(), {}, []
    for row in asked.sort_values(MEMBER_KEY).itertuples(index=False):
        name = row.name
        if name in taken:
            if row.may_move:
                name = None
            else:
                k = next_number.get(row.name, 1)
                while f"{row.name}_{k}" in taken:
                    k += 1
                next_number[row.name] = k + 1
                name = f"{row.name}_{k}"
        if name is not None:
            taken.add(name)
        given.append((row.kind, row.file_id, row.sheet_index, name))
    return pd.DataFrame(given, columns=[*MEMBER_KEY, "target_name"])


# ---------------------------------------------------------------- copying rows in

COPY_MODES = ("whole", "no_blank", "columns")


def parse_column_mapping(mapping) -> list[tuple[str, str]]:
    """``src=tgt; ...`` (or ``src:tgt``) pairs, or a dict; sources are names
    or zero-based positions."""
    if isinstance(mapping, dict):
        return list(mapping.items())
    pairs = []
    for part in re.split(r"[;,\n]", str(mapping or "")):
        sep = "=" if "=" in part else (":" if ":" in part else None)
        if sep:
            src, tgt = part.split(sep, 1)
            pairs.append((src.strip(), tgt.strip()))
    return pairs


def sheet_copy(rows: DataFrame, filter_query: str | None = None, column_mapping=None, copy_mode: str = "whole",
               remove_duplicates: bool = False, strip_whitespace: bool = True) -> DataFrame:
    """Prepare rows for copying into a consolidated sheet, in this order:
    strip text cells and header names, filter (a Spark SQL condition), drop
    repeated rows, then apply the copy mode: ``whole``, ``no_blank`` (drop
    rows with no value at all) or ``columns`` (map sources, by name or
    zero-based position, to target names; unknown sources are skipped)."""
    from sheetcraft.operators.text import trim_whitespace
    out = rows
    if strip_whitespace:
        out = trim_whitespace(out)
        out = out.select(*[col(c).alias(re.sub(r"^\s+|\s+$", "", c)) for c in out.columns])
    if filter_query:
        out = out.filter(filter_query)
    if remove_duplicates:
        out = out.dropDuplicates()
    if copy_mode == "whole":
        return out
    if copy_mode == "no_blank":
        return out.na.drop(how="all")
    if copy_mode == "columns":
        names = out.columns
        picked = []
        for src, tgt in parse_column_mapping(column_mapping):
            if src in names:
                picked.append(col(src).alias(tgt))
            elif src.isdigit() and int(src) < len(names):
                picked.append(col(names[int(src)]).alias(tgt))
        return out.select(*picked)
    raise ValueError(f"unknown copy mode {copy_mode!r}; expected one of {COPY_MODES}")


def copy_into(root: str, member: str, df: DataFrame, write_mode: str = "overwrite") -> str:
    """Write copied rows into a set member: overwrite it, or append by column name."""
    if write_mode == "append":
        return append_member(root, member, df)
    if write_mode == "overwrite":
        return write_member(root, member, df, "replace")
    raise ValueError(f"unknown write mode {write_mode!r}")


# ---------------------------------------------------------------- storage

def _database(root: str) -> str:
    """The set's database in Spark's catalogue.

    On first use in a session it is created, and members that an earlier
    session left under ``root`` become its tables again.
    """
    spark, root = SparkSession.active(), root.rstrip("/")
    name = "set_" + hashlib.sha256(root.encode()).hexdigest()[:24]
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE {name} LOCATION {_literal(root)}")
        for folder in storage.folders(root):
            position, _, member = folder.partition("-")
            if position.isdigit():
                spark.catalog.createTable(f"{name}.m{position}", storage.join(root, folder), "parquet",
                                          description=urllib.parse.unquote(member))
    return name


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _tables(root: str) -> dict[str, str]:
    """Member names in order, with the table that holds each."""
    database = _database(root)
    found = sorted((int(t.name[1:]), t.description, f"{database}.{t.name}")
                   for t in SparkSession.active().catalog.listTables(database) if not t.isTemporary)
    return {member: table for _, member, table in found}


def read_members(root: str) -> list[str]:
    return list(_tables(root))


def free_name(name: str, taken) -> str:
    """The name cut to 31 characters, or the first free numbered variant."""
    cut = name[:MAX_NAME]
    return _first_free([cut], set(taken), cut)


def write_member(root: str, name: str, df: DataFrame, if_exists: str = "replace") -> str:
    """Store ``df`` as member ``name`` of the set at ``root``.

    ``if_exists``: replace the member, add it under a new free name, or
    fail.  Returns the member name used.
    """
    tables = _tables(root)
    target = name[:MAX_NAME]
    if target in tables:
        if if_exists == "error":
            raise FileExistsError(f"member {target!r} already exists in {root}")
        if if_exists == "new":
            target = free_name(name, tables)
        elif if_exists != "replace":
            raise ValueError(f"unknown if_exists {if_exists!r}")
    if target in tables:
        df.write.mode("overwrite").option("path", _folder(root, tables[target], target)).saveAsTable(tables[target])
        table = tables[target]
    else:
        last = max((int(table.rsplit(".m", 1)[1]) for table in tables.values()), default=-1)
        table = f"{_database(root)}.m{last + 1:05d}"
        df.write.option("path", _folder(root, table, target)).saveAsTable(table)
    df.sparkSession.sql(f"COMMENT ON TABLE {table} IS {_literal(target)}")
    return target


def _folder(root: str, table: str, member: str) -> str:
    return storage.join(root, f"{table.rsplit('.m', 1)[1]}-{urllib.parse.quote(member, safe='')}")


def append_member(root: str, name: str, df: DataFrame) -> str:
    """Append rows to a member by column name, creating it if absent; columns
    that either side lacks are missing there."""
    target = name[:MAX_NAME]
    table = _tables(root).get(target)
    if table is None:
        return write_member(root, target, df)
    spark = df.sparkSession
    known = spark.table(table).columns
    added = [f"{quote(f.name)} {f.dataType.simpleString()}" for f in df.schema if f.name not in known]
    if added:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(added)})")
    aligned = [(col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
               for f in spark.table(table).schema]
    df.select(*aligned).write.insertInto(table)
    return target


def save_by_member(rows: DataFrame, path: str, member: str, order) -> DataFrame:
    """Store the rows of many members as one dataset, sorted by member and ``order``; returns it as read back.

    A set gathered from many files has too many members for a folder each.
    Sorted rows keep a member's together, so a filter on the member reads its
    part alone, and a large member is written by several tasks.
    """
    keys = [member, *order]
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_member(spark: SparkSession, root: str, name: str) -> DataFrame:
    tables = _tables(root)
    if name not in tables:
        raise KeyError(f"no member {name!r} in {root}")
    return spark.table(tables[name])


def read_set(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Members in order, as lazy scans."""
    return {name: spark.table(table) for name, table in _tables(root).items()}


def write_set(root: str, members: dict[str, DataFrame | None]) -> list[str]:
    """Write several tables as named members; absent (None) inputs are skipped."""
    _database(root)
    return [write_member(root, name, df) for name, df in members.items() if df is not None]


def copy_member(spark: SparkSession, source: str, name: str, target: str, new_name: str | None = None,
                if_exists: str = "replace") -> str:
    """Copy one member of the set at ``source`` into the set at ``target``, under its own or a given name."""
    return write_member(target, new_name or name, read_member(spark, source, name), if_exists)


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """One row per member: position, name and row count."""
    rows = [(i, name, table.count()) for i, (name, table) in enumerate(read_set(spark, root).items())]
    return spark.createDataFrame(rows, "position int, member string, row_count bigint")


def save_workbook(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the whole set as one workbook file with a sheet for each member.

    A member without rows keeps its sheet and header.  Rows become sheet XML on
    all executors; one task puts the file together.  Returns ``(sheet, row_count)``.
    """
    from sheetcraft.sources.xlsx import SHEET_ROW_LIMIT, RowStreamWriter, row_xml
    members = read_set(spark, root)
    parts = []
    for place, (name, table) in enumerate(members.items()):
        numbered = table.withColumn("_at", F.monotonically_increasing_id())
        placed = with_position(numbered, ["_at"], "_line")
        parts.append(placed.select(F.lit(place).alias("sheet"), "_line", row_xml(placed, table.columns, F.col("_line") + 2)
                                   .alias("xml")))
    headers = [table.columns for table in members.values()]
    names = list(members)

    def write(batches):
        writer, at, counts = None, -1, [0] * len(names)

        def start_sheets(upto):
            nonlocal writer, at
            while at < upto:
                at += 1
                if writer is None:
                    writer = RowStreamWriter(path, names[at])
                else:
                    writer.start_sheet(names[at])
                writer.write_row(headers[at])

        for batch in batches:
            for sheet, xml in zip(batch["sheet"], batch["xml"]):
                start_sheets(sheet)
                if counts[sheet] + 1 >= SHEET_ROW_LIMIT:
                    raise ValueError(f"{names[sheet]!r} has more rows than a sheet can hold")
                writer.write_xml(xml)
                counts[sheet] += 1
        start_sheets(len(names) - 1)
        writer.close()
        yield pd.DataFrame({"sheet": names, "row_count": counts})

    rows = reduce(DataFrame.unionAll, parts).repartition(1).sortWithinPartitions("sheet", "_line")
    return rows.mapInPandas(write, "sheet string, row_count long")
