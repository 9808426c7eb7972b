"""Jobs over the staff and menu master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import masterdata
from tillbook.plans.analytics import open_tables

EMPLOYEE_ROSTER_SQL = """
SELECT employee_id, name,
       CASE WHEN json_valid(work_history) THEN json_extract_string(work_history, '$.role') END AS role,
       CASE WHEN json_valid(work_history)
                 AND lower(json_extract_string(work_history, '$.active')) = 'false' THEN FALSE
            ELSE TRUE END AS active
FROM staff ORDER BY name, employee_id
"""


def employee_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return masterdata.employee_roster(open_tables(spark, data_dir).staff)
