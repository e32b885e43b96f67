"""Detail sheets are typed by many tasks, also when few files hold many rows."""

from sheetcraft.sources.ingest import typed_detail


def test_rows_are_not_sent_whole_to_every_task(spark):
    # Made-up sheets: a title, the header, and data rows.
    rows = spark.range(0, 4000, 1, 4).selectExpr(
        "id % 4 AS file_id", "0 AS sheet_index", "id div 4 AS row_index",
        "CASE id div 4 WHEN 0 THEN array('日报') WHEN 1 THEN array('日期', ' 单号', '产品编码', '数量') "
        "ELSE array(' 2024/3/5 ', concat('SO', id), 'P-1', '1,000') END AS cells")
    typed = typed_detail(rows)
    found = typed.collect()
    assert "Broadcast" not in typed._jdf.queryExecution().executedPlan().toString()
    assert len(found) == 4 * 998 and len({(r.file_id, r.row_index) for r in found}) == len(found)
    assert {(str(r.order_date), r.quantity) for r in found} == {("2024-03-05 00:00:00", 1000)}
