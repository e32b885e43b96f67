"""Late stream lines, calculated cells, and texts that only look like numbers."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from sheetcraft.functions import numbers
from sheetcraft.operators import columns, profile, quality
from sheetcraft.streaming import jobs

LINES = ("line_id long, order_date timestamp_ntz, entered_at timestamp_ntz, department string, price double, "
         "quantity long")


def test_lines_that_arrive_days_late_count_once(spark, tmp_path):
    day = datetime.datetime(2024, 3, 10)
    early = day - datetime.timedelta(days=5)
    landed = str(tmp_path / "landed")
    first = [(1, day, day, "a", 2.0, 3), (1, day, day, "a", 2.0, 3)]
    later = [(2, early, early, "a", 1.0, 1), (1, day, day, "a", 2.0, 3)]
    for rows in (first, later):
        spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(landed)

        def stream():
            return spark.readStream.schema(spark.read.parquet(landed).schema).parquet(landed)

        jobs.department_totals(stream(), str(tmp_path / "totals"), str(tmp_path / "c1"))
        jobs.quarantine_order_lines(stream(), str(tmp_path / "checked"), str(tmp_path / "c2"))
        jobs.late_daily_totals(stream(), str(tmp_path / "days"), str(tmp_path / "c3"))
    assert [tuple(r) for r in jobs.current_totals(spark, str(tmp_path / "totals")).collect()] == [("a", 2, 4)]
    assert sorted(r.line_id for r in jobs.quarantine_outcomes(spark, str(tmp_path / "checked")).collect()) == [1, 2]
    days = {r.day: r for r in jobs.daily_totals(spark, str(tmp_path / "days")).collect()}
    assert days[day.date()].on_time_lines == days[early.date()].on_time_lines == 1


def test_calculated_columns_follow_precedence(spark):
    df = spark.createDataFrame([(2.0, 3.0)], "a double, `unit price` double")
    for text, value in (("[a]*[unit price]**2", 18), ("[unit price] ** 2", 9), ("7 // [a] + 1", 4), ("-[a]**2", -4),
                        ("[a] * [unit price]", 6)):
        assert columns.calculate_column(df, "x", text).first().x == value, text


def test_numbers_and_emails_are_whole_texts(spark):
    texts = ["12", "12\n", "9" * 25, "1,280"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(numbers.parse_number(F.col("t"))).collect()][:2] == [12.0, None]
    assert [r[0] for r in df.select(numbers.parse_whole(F.col("t"))).collect()] == [12, None, None, 1280]
    email = quality.rule_predicate(F.lit("ann@example.com\n"), "is_email")
    assert not df.select(email).first()[0]


def test_profile_of_an_empty_table(spark):
    row = profile.data_statistics(spark.createDataFrame([], "n int")).first()
    assert (row["count"], row.missing, row.missing_pct) == (0, 0, None)
