"""Queries without SQL, checked against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pandas as pd
import pytest

from sheetcraft.plans import dates_numbers, ordered, reports, sheets, summaries, text_columns

WS = r"[\s\x1c-\x1f]"


def table(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def clean(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def collect(df, key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r.asDict() for r in df.collect()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def strip(s):
    return None if s is None else re.sub(f"^{WS}+|{WS}+$", "", s)


def test_title_case(spark, data_dir):
    got = [r.email_title for r in text_columns.text_case_title(spark, data_dir).orderBy("line_id").collect()]
    src = table(data_dir, "order_lines").sort_values("line_id", kind="stable")["customer_email"]
    want = [None if clean(v) is None else v.title() for v in src]
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_trim_whitespace(spark, data_dir):
    got = sorted((r.line_id, str(r.customer_name), str(r.department))
                 for r in text_columns.trim_whitespace(spark, data_dir).collect())
    src = table(data_dir, "order_lines")

    def fix(s):
        s = clean(s)
        return None if s is None else re.sub(f"{WS}+", " ", strip(s))

    want = sorted((int(r.line_id), str(fix(r.customer_name)), str(fix(r.department))) for r in src.itertuples())
    assert got == want


def test_currency_text(spark, data_dir):
    got = {r.entry_id: r.amount_text for r in dates_numbers.amount_currency_text(spark, data_dir).collect()}
    for r in table(data_dir, "ledger_entries").itertuples():
        a = clean(r.amount)
        want = "" if a is None else "$" + format(Decimal(a).quantize(Decimal("0.01"), ROUND_HALF_EVEN), ",")
        assert got[r.entry_id] == want


def _py_round(x, places):
    return None if x is None else round(x, places)


def test_data_statistics(spark, data_dir):
    got = collect(summaries.data_statistics(spark, data_dir), ["column_name"])
    src = table(data_dir, "survey_responses")
    n = len(src)
    for name in src.columns:
        col = src[name]
        row = got[name]
        assert row["count"] == int(col.notna().sum()) and row["missing"] == int(col.isna().sum())
        assert row["missing_pct"] == pytest.approx(round(col.isna().sum() / n * 100, 2))
        if name in ("response_id", "satisfaction", "nps"):
            vals = col.dropna().astype(float).to_numpy()
            assert row["mean"] == pytest.approx(round(vals.mean(), 4))
            assert row["std"] == pytest.approx(round(vals.std(ddof=1), 4))
            q = np.percentile(vals, [25, 50, 75])
            assert [row["q25"], row["q50"], row["q75"]] == pytest.approx(list(q))
            assert (row["min"], row["max"]) == (vals.min(), vals.max())
        else:
            assert row["mean"] is None and row["q50"] is None


def test_customer_order_profile(spark, data_dir):
    got = collect(reports.customer_order_profile(spark, data_dir), ["customer"])
    src = table(data_dir, "order_lines").drop_duplicates()
    agg = defaultdict(lambda: {"orders": set(), "lines": 0, "amount": 0.0, "dates": []})
    for r in src.itertuples():
        name = strip(clean(r.customer_name))
        if name is None:
            continue
        a = agg[name]
        a["orders"].add(r.order_no)
        a["lines"] += 1
        if clean(r.price) is not None and clean(r.quantity) is not None:
            a["amount"] += r.price * r.quantity
        if clean(r.order_date) is not None:
            a["dates"].append(clean(r.order_date))
    assert set(got) == set(agg)
    for name, a in agg.items():
        row = got[name]
        assert (row["orders"], row["lines"]) == (len(a["orders"]), a["lines"])
        assert row["amount"] == pytest.approx(a["amount"])
        assert row["first_order"] == (min(a["dates"]) if a["dates"] else None)


def test_satisfaction_by_city(spark, data_dir):
    got = collect(reports.satisfaction_by_city(spark, data_dir), ["city"])
    groups = defaultdict(list)
    for r in table(data_dir, "survey_responses").itertuples():
        city = strip(clean(r.city))
        if city is not None:
            groups[city].append(clean(r.satisfaction))
    assert set(got) == set(groups)
    for city, scores in groups.items():
        valid = [s for s in scores if s is not None and 1 <= s <= 5]
        assert got[city]["responses"] == len(scores) and got[city]["scored"] == len(valid)
        if valid:
            assert got[city]["mean_satisfaction"] == pytest.approx(sum(valid) / len(valid))
        else:
            assert got[city]["mean_satisfaction"] is None


DUE_PATTERNS = [(r"(\d{4})-(\d{1,2})-(\d{1,2})", "ymd"), (r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})", "ymdHMS"),
                (r"(\d{4})/(\d{1,2})/(\d{1,2})", "ymd"), (r"(\d{4})年(\d{1,2})月(\d{1,2})日", "ymd"),
                (r"(\d{1,2})/(\d{1,2})/(\d{4})", "mdy")]


def parse_due(text):
    if text is None:
        return None
    t = strip(text)
    for pattern, order in DUE_PATTERNS:
        m = re.fullmatch(pattern, t)
        if m:
            parts = dict(zip(order, map(int, m.groups())))
            try:
                return dt.datetime(parts["y"], parts["m"], parts["d"], parts.get("H", 0), parts.get("M", 0),
                                   parts.get("S", 0))
            except ValueError:
                continue
    return None


def test_parse_due_dates(spark, data_dir):
    got = {r.entry_id: r.due_at for r in dates_numbers.parse_due_dates(spark, data_dir).collect()}
    for r in table(data_dir, "ledger_entries").itertuples():
        assert got[r.entry_id] == parse_due(clean(r.due_text)), r.due_text


def test_overdue_receivables(spark, data_dir):
    got = collect(reports.overdue_receivables(spark, data_dir), ["counterparty"])
    as_of = dt.datetime(2026, 1, 1)
    agg = defaultdict(lambda: [0, 0.0, None])
    for r in table(data_dir, "ledger_entries").itertuples():
        status, who, due = strip(clean(r.status)), strip(clean(r.counterparty)), parse_due(clean(r.due_text))
        if status in ("未支付", "部分支付", "逾期") and due is not None and due < as_of and who is not None:
            a = agg[who]
            a[0] += 1
            a[1] += clean(r.amount) or 0.0
            days = (as_of - due).days
            a[2] = days if a[2] is None else max(a[2], days)
    assert set(got) == set(agg)
    for who, (n, amount, days) in agg.items():
        assert (got[who]["entries"], got[who]["max_days_overdue"]) == (n, days)
        assert got[who]["amount_sum"] == pytest.approx(amount)


def test_fee_type_ignore(spark, data_dir):
    out = dates_numbers.fee_type_ignore(spark, data_dir)
    fees = table(data_dir, "ledger_entries")["fee_text"].dropna()
    readable = all(re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", f) for f in fees)
    assert dict(out.dtypes)["fee"] == ("double" if readable else "string")


def _rank_ok(values, chosen, target, tol):
    below = sum(v < chosen for v in values)
    at_or_below = sum(v <= chosen for v in values)
    return chosen in values and below - tol <= target <= at_or_below + tol


def test_approx_summary_and_median(spark, data_dir):
    src = table(data_dir, "order_lines")
    got = collect(summaries.approx_statistics_summary(spark, data_dir), ["column_name"])
    for name in ("price", "quantity"):
        vals = sorted(src[name].dropna().astype(float))
        n = len(vals)
        row = got[name]
        assert row["count"] == n and row["null_count"] == int(src[name].isna().sum())
        for p, q in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            assert _rank_ok(vals, q, p * n, 0.01 * n + 1)
    medians = collect(summaries.approx_median_by_region(spark, data_dir), ["region"])
    for region, part in src.dropna(subset=["region"]).groupby("region"):
        vals = sorted(part["price"].dropna())
        assert medians[region]["price_count"] == len(vals)
        if vals:
            assert _rank_ok(vals, medians[region]["median_approx"], len(vals) / 2, 0.01 * len(vals) + 1)


def test_approx_distinct_profile(spark, data_dir):
    got = collect(summaries.approx_distinct_profile(spark, data_dir), ["column_name"])
    src = table(data_dir, "order_lines")
    for name in src.columns:
        exact = src[name].dropna().nunique()
        row = got[name]
        assert row["nulls"] == int(src[name].isna().sum())
        if exact < 100:
            assert row["distinct_approx"] == exact, name
        else:
            assert abs(row["distinct_approx"] - exact) <= 0.05 * exact, name


def test_samples(spark, data_dir):
    survey = table(data_dir, "survey_responses")
    s = ordered.sample_data(spark, data_dir).collect()
    ids = [r.response_id for r in s]
    assert len(ids) == min(1000, len(survey)) and len(set(ids)) == len(ids)
    assert set(ids) <= set(survey["response_id"])
    assert sorted(ids) == sorted(r.response_id for r in ordered.sample_data(spark, data_dir).collect())
    ledger = table(data_dir, "ledger_entries")
    f = [r.entry_id for r in ordered.sample_fraction(spark, data_dir).collect()]
    assert len(f) == round(0.1 * len(ledger)) and len(set(f)) == len(f)


NUMBER = r"[+-]?\d[\d,]*(\.0+)?"


def typed_rows(rows: pd.DataFrame):
    """The detail-sheet reading rules, one row at a time."""
    def cell_text(c):
        c = clean(c)
        if c is None:
            return None
        c = strip(c)
        return c if c != "" else None

    def date(t):
        if t is None:
            return None
        for pattern, order in [(r"(\d{4})-(\d{2})-(\d{2})", "ymd"), (r"(\d{4})/(\d{1,2})/(\d{1,2})", "ymd"),
                               (r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", "ymdHMS"),
                               (r"(\d{4})年(\d{1,2})月(\d{1,2})日", "ymd"), (r"(\d{2})/(\d{2})/(\d{4})", "dmy")]:
            m = re.fullmatch(pattern, t)
            if m:
                p = dict(zip(order, map(int, m.groups())))
                try:
                    return dt.datetime(p["y"], p["m"], p["d"], p.get("H", 0), p.get("M", 0), p.get("S", 0))
                except ValueError:
                    return None
        if re.fullmatch(r"\d+", t) and 20000 <= int(t) <= 80000:
            return dt.datetime(1899, 12, 30) + dt.timedelta(days=int(t))
        return None

    def quantity(t):
        if t is None or not re.fullmatch(NUMBER, t):
            return None
        return int(re.sub(r"\.0+$", "", t.replace(",", "")))

    def price(t):
        if t is None:
            return None
        t = re.sub("^¥", "", t).replace(",", "")
        return float(t) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", t) else None

    out = {}
    first = rows[rows.sheet_index == 0]
    for (file_id, sheet), sheet_rows in first.groupby(["file_id", "sheet_index"]):
        sheet_rows = sheet_rows.sort_values("row_index")
        cells = {int(r.row_index): [cell_text(c) for c in r.cells] for r in sheet_rows.itertuples()}
        header_at = next((i for i, c in sorted(cells.items()) if "单号" in c and "产品编码" in c), None)
        if header_at is None:
            continue
        labels = cells[header_at]

        def pos(*names):
            for name in names:
                if name in labels:
                    return labels.index(name)
            return None

        where = {k: pos(*v) for k, v in {"d": ["日期"], "o": ["单号"], "c": ["客户"], "p": ["产品编码"],
                                         "q": ["数量"], "u": ["单价", "价格"], "r": ["备注"]}.items()}
        for i, c in cells.items():
            if i <= header_at or all(x is None for x in c) or (c and c[0] == "合计"):
                continue

            def get(k):
                j = where[k]
                return c[j] if j is not None and j < len(c) else None

            out[(int(file_id), int(sheet), i)] = (date(get("d")), get("o"), get("c"), get("p"), quantity(get("q")),
                                                  price(get("u")), get("r"))
    return out


def test_typed_detail_ingest(spark, data_dir):
    got = {(r.file_id, r.sheet_index, r.row_index): (r.order_date, r.order_no, r.customer, r.product_code,
                                                      r.quantity, r.unit_price, r.remark)
           for r in sheets.typed_detail_ingest(spark, data_dir).collect()}
    want = typed_rows(table(data_dir, "sheet_rows"))
    assert set(got) == set(want)
    for key, row in want.items():
        assert got[key] == row, key


def test_workbook_names(spark, data_dir):
    files = table(data_dir, "source_files").sort_values("file_id")
    csv = files[files.file_name.str.endswith(".csv")]
    got = {r.file_id: r.target_name for r in sheets.workbook_append_names(spark, data_dir).collect()}
    taken = set()
    for r in csv.itertuples():
        stem = r.file_name.rsplit(".", 1)[0]
        name, k = stem, 0
        while name in taken:
            k += 1
            name = f"{stem}_{k}"
        taken.add(name)
        assert got[r.file_id] == name
    rows = table(data_dir, "sheet_rows")
    named = rows[rows.sheet_name.notna()].groupby(["file_id", "sheet_index"]).sheet_name.max().reset_index()
    named = named.merge(files[["file_id", "file_name"]], on="file_id").sort_values(["file_id", "sheet_index"])
    got = {(r.file_id, r.sheet_index): r.target_name for r in sheets.workbook_sheet_names(spark, data_dir).collect()}
    taken, base = set(), named.file_id.min()
    for r in named.itertuples():
        stem = r.file_name.rsplit(".", 1)[0]
        candidates = [r.sheet_name[:31]] + ([] if r.file_id == base else [f"{stem}_{r.sheet_name}"[:31]])
        name = next((c for c in candidates if c not in taken), None)
        if name is None:
            k = 1
            while f"{candidates[-1]}_{k}" in taken:
                k += 1
            name = f"{candidates[-1]}_{k}"
        taken.add(name)
        assert got[(r.file_id, r.sheet_index)] == name


def test_read_all_sheets_covers_every_sheet(spark, data_dir):
    out = sheets.read_all_sheets(spark, data_dir)
    rows = table(data_dir, "sheet_rows")
    book = rows[rows.sheet_name.notna()]
    header = {(r.file_id, r.sheet_index): len(r.cells) for r in book[book.row_index == 0].itertuples()}
    data = book[book.row_index > 0]
    expected = sum(header.get((r.file_id, r.sheet_index), 0) for r in data.itertuples())
    assert out.count() == expected
    assert Counter(tuple(sorted(set(r))) for r in [out.columns]) == Counter([tuple(sorted(out.columns))])
