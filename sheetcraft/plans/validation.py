"""Single-rule validation of survey responses: valid rows, invalid rows, report.

Each query writes the valid and the invalid responses and returns the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetcraft.operators import quality
from sheetcraft.plans.tables import read_table, run_dir


def _outputs_written(spark: SparkSession, checked: quality.Validation) -> DataFrame:
    """Store both outputs of a validation and hand on its report."""
    out = run_dir(spark, "survey_validation")
    checked.valid.write.parquet(f"{out}/valid")
    checked.invalid.write.parquet(f"{out}/invalid")
    return checked.report


def validate_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey emails checked against the email pattern."""
    survey = read_table(spark, data_dir, "survey_responses")
    return _outputs_written(spark, quality.validate_rule(survey, "email", "is_email"))


def validate_satisfaction_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Satisfaction scores checked to lie between 1 and 5 inclusive."""
    survey = read_table(spark, data_dir, "survey_responses")
    return _outputs_written(spark, quality.validate_rule(survey, "satisfaction", "in_range", (1, 5)))


def validate_gender_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey gender checked against the allowed list 男, 女."""
    survey = read_table(spark, data_dir, "survey_responses")
    return _outputs_written(spark, quality.validate_rule(survey, "gender", "in_list", ["男", "女"]))


def _report_sql(condition: str) -> str:
    return f"""
WITH c AS (SELECT count(*) AS total, count(*) FILTER (WHERE coalesce({condition}, false)) AS valid FROM survey_responses)
SELECT 'Total Rows' AS metric, CAST(total AS VARCHAR) AS value FROM c
UNION ALL SELECT 'Valid Rows', CAST(valid AS VARCHAR) FROM c
UNION ALL SELECT 'Invalid Rows', CAST(total - valid AS VARCHAR) FROM c
UNION ALL SELECT 'Valid %', CASE WHEN total = 0 THEN 'N/A' ELSE printf('%.1f', valid * 100.0 / total) || '%' END FROM c
"""


VALIDATE_EMAIL_SQL = _report_sql(
    r"regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')")
VALIDATE_SATISFACTION_RANGE_SQL = _report_sql("satisfaction BETWEEN 1 AND 5")
VALIDATE_GENDER_LIST_SQL = _report_sql("gender IN ('男', '女')")
