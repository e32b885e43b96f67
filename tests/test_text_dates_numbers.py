"""Text, number and date expressions on small tables with awkward values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sheetcraft.functions import dates, numbers, text
from sheetcraft.operators import convert, quality
from sheetcraft.operators import dates as date_ops
from sheetcraft.operators import text as text_ops


def values(df, column):
    return [r[column] for r in df.orderBy("id").collect()]


@pytest.fixture(scope="module")
def messy_text(spark):
    # Made-up text and email addresses for the test.
    rows = [(1, None), (2, ""), (3, "\t 甲 乙　"), (4, "o'neil mc-d"), (5, "a,b,,"), (6, "a.b"), (7, "007"),
            (8, "xu.zheng12ab@mail.example"), (9, "not an email@"), (10, "a  b\t\tc")]
    return spark.createDataFrame(rows, "id bigint, s string")


def test_unicode_strip_and_collapse(messy_text):
    out = text_ops.trim_whitespace(messy_text, ["s"], remove_extra_spaces=True)
    got = values(out, "s")
    assert got[0] is None and got[1] == "" and got[2] == "甲 乙" and got[9] == "a b c"


def test_title_case_after_any_non_letter(messy_text):
    got = values(text_ops.text_case(messy_text, "s", "title"), "s")
    assert got[3] == "O'Neil Mc-D"
    assert got[7] == "Xu.Zheng12Ab@Mail.Example"
    assert got[0] is None


def test_split_keeps_empty_pieces(messy_text):
    out = text_ops.split_column(messy_text.filter("id = 5"), "s", ",")
    assert out.columns == ["id", "s_1", "s_2", "s_3", "s_4"]
    assert tuple(out.first())[1:] == ("a", "b", "", "")


def test_split_piece_negative_and_out_of_range(messy_text):
    out = messy_text.select("id", text.split_piece(F.col("s"), ".", -1).alias("last"),
                            text.split_piece(F.col("s"), ".", 3).alias("far"))
    assert values(out, "last")[5] == "b" and values(out, "far")[5] is None


def test_extract_modes(messy_text):
    regex = text_ops.extract_text(messy_text, "s", "x", "regex", r"[0-9]+")
    assert values(regex, "x")[6] == "007" and values(regex, "x")[1] is None
    mid = text_ops.extract_text(messy_text, "s", "x", "mid", length=2, start=1)
    assert values(mid, "x")[3] == "'n"
    right = text_ops.extract_text(messy_text, "s", "x", "right", length=0)
    assert values(right, "x")[3] == ""


def test_combine_counts_missing_as_empty(spark):
    df = spark.createDataFrame([(1, "销售一部", None), (2, None, None)], "id bigint, d string, r string")
    assert values(text_ops.combine_columns(df, ["d", "r"], "label", "-"), "label") == ["销售一部-", "-"]


def test_email_rule(messy_text):
    result = quality.validate_rule(messy_text, "s", "is_email")
    assert [r.id for r in result.valid.collect()] == [8]
    report = {r.metric: r.value for r in result.report.collect()}
    assert report == {"Total Rows": "10", "Valid Rows": "1", "Invalid Rows": "9", "Valid %": "10.0%"}


def test_report_of_empty_table(spark):
    empty = spark.createDataFrame([], "s string")
    report = {r.metric: r.value for r in quality.validate_rule(empty, "s", "not_empty").report.collect()}
    assert report["Valid %"] == "N/A" and report["Total Rows"] == "0"


@pytest.fixture(scope="module")
def messy_numbers(spark):
    rows = [(1, "1.0", 0.125), (2, "1.5", 1.015), (3, "1d", -1234.5), (4, "1,000", float("nan")),
            (5, "abc", None), (6, "False", 2.5), (7, "-3.7", 1e7), (8, "", 0.0), (9, None, -0.005)]
    return spark.createDataFrame(rows, "id bigint, s string, x double")


def test_number_text(messy_numbers):
    got = values(messy_numbers.select("id", numbers.parse_number(F.col("s")).alias("n")), "n")
    assert got == [1.0, 1.5, None, None, None, None, -3.7, None, None]
    amounts = messy_numbers.select("id", numbers.parse_amount(F.col("s")).alias("n"))
    assert values(amounts, "n")[3] == 1000.0


def test_truncating_int_conversion(messy_numbers):
    got = values(convert.type_convert(messy_numbers, "s", "int", "i"), "i")
    assert got == [1, 1, 0, 0, 0, 0, -3, 0, 0]


def test_truthiness(messy_numbers):
    assert values(convert.type_convert(messy_numbers, "s", "bool", "b"), "b") == [
        True, True, True, True, True, True, True, False, None]


def test_ignore_leaves_column_unchanged(messy_numbers):
    out = convert.change_data_type(messy_numbers, "s", "float", "ignore")
    assert dict(out.dtypes)["s"] == "string"
    clean = convert.change_data_type(messy_numbers.filter("id in (1, 2)"), "s", "float", "ignore")
    assert dict(clean.dtypes)["s"] == "double"


def test_half_even_rounding_and_currency(messy_numbers):
    rounded = values(messy_numbers.select("id", numbers.round_half_even(F.col("x"), 2).alias("r")), "r")
    assert rounded[0] == 0.12 and rounded[1] == 1.01 and rounded[5] == 2.5
    money = values(messy_numbers.select("id", numbers.currency_text(F.col("x")).alias("m")), "m")
    assert money[2] == "$-1,234.50" and money[4] == "" and money[6] == "$10,000,000.00"
    assert money[0] == "$0.12"


def test_number_formats(messy_numbers):
    out = convert.number_format(messy_numbers, "x", "percentage", 1, new_column="p")
    assert values(out, "p")[0] == "12.5%" and values(out, "p")[4] == ""
    sci = convert.number_format(messy_numbers, "x", "scientific", 2, new_column="e")
    assert values(sci, "e")[6] == "1.00e+07"


@pytest.fixture(scope="module")
def date_text(spark):
    rows = [(1, "2024-03-05 23:00:00", "2024-03-06 01:00:00"), (2, "2024-03-06 01:00:00", "2024-03-05 23:00:00"),
            (3, "2021-01-01", "2021-01-01"), (4, "2024-1-5", "2024/1/5"), (5, "2024-02-29", "2024年2月29日"),
            (6, "2023-02-29", "45356"), (7, "05/03/2024", "16/12/2024"), (8, "待定", None)]
    return spark.createDataFrame(rows, "id bigint, start string, end string")


def test_date_spellings(date_text):
    parsed = date_text.select("id", dates.parse_datetime(F.col("start")).alias("s"),
                              dates.parse_datetime(F.col("end"), serial_days=(20000, 80000)).alias("e"))
    s, e = values(parsed, "s"), values(parsed, "e")
    assert s[3] == dt.datetime(2024, 1, 5) and e[3] == dt.datetime(2024, 1, 5)
    assert s[4] == dt.datetime(2024, 2, 29) and e[4] == dt.datetime(2024, 2, 29)
    assert s[5] is None and e[5] == dt.datetime(2024, 3, 5)
    assert s[6] == dt.datetime(2024, 5, 3) and e[6] is None
    assert s[7] is None and e[7] is None


def test_elapsed_days_round_down(date_text):
    out = date_ops.date_difference(date_text, "start", "end", "d", "days")
    got = values(out, "d")
    assert got[0] == 0 and got[1] == -1
    hours = values(date_ops.date_difference(date_text, "start", "end", "h", "hours"), "h")
    assert hours[0] == 2.0 and hours[1] == -2.0


def test_iso_week_and_weekday(date_text):
    out = date_ops.extract_date_parts(date_text, "start", True, True, True, True, True, True)
    row = out.filter("id = 3").first()
    assert (row.start_week, row.start_weekday, row.start_quarter) == (53, 4, 1)


def test_strftime_translation():
    assert dates.spark_pattern("%Y年%m月%d日") == "yyyy'年'MM'月'dd'日'"
    assert dates.spark_pattern("%B %d, %Y") == "MMMM' 'dd', 'yyyy"


def test_elapsed_time_ignores_session_time_zone(spark):
    # Wall-clock times across the 2024 spring-forward night in Los Angeles.
    df = spark.createDataFrame([(1, "2024-03-10 01:30:00", "2024-03-10 03:30:00"),
                                (2, "2024-11-03 00:30:00", "2024-11-04 00:15:00")], "id bigint, a string, b string")
    df = df.select("id", F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        out = date_ops.date_difference(df, "a", "b", "h", "hours")
        out = date_ops.date_difference(out, "a", "b", "d", "days")
        got = {r.id: (r.h, r.d) for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == {1: (2.0, 0), 2: (23.75, 0)}
