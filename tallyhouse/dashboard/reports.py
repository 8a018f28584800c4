"""A SQL report over the fact view and its dimensions. Filters are bound as parameters, never interpolated."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.dashboard.star import HOLIDAYS_ONLY, NON_HOLIDAYS_ONLY, Filters, Star
from tallyhouse.functions.money import format_currency, format_number

SALES_BY_STORE_TYPE = """
SELECT /*+ BROADCAST(dates) */
       year(dates.date) AS sales_year,
       stores.store_type,
       count(DISTINCT facts.store_id) AS store_count,
       CAST(coalesce(sum(store_weekly_sales), 0) AS decimal(28, 2)) AS total_sales,
       try_divide(double(sum(store_weekly_sales)), count(store_weekly_sales)) AS avg_weekly_sales
FROM {facts} facts
JOIN {date_dim} dates ON facts.date_id = dates.date_id
LEFT JOIN {store_dim} stores ON facts.store_id = stores.store_id AND facts.dept_id = stores.dept_id
WHERE dates.date BETWEEN date(:date_start) AND date(:date_end)
  AND (:isholiday IS NULL OR dates.isholiday = :isholiday)
  AND (:store_ids = '[]' OR facts.store_id IN (SELECT explode(from_json(:store_ids, 'array<bigint>'))))
  AND (:dept_ids = '[]' OR facts.dept_id IN (SELECT explode(from_json(:dept_ids, 'array<bigint>'))))
GROUP BY ALL
"""


def sales_by_store_type(star: Star, filters: Filters = Filters()) -> DataFrame:
    """Return the store count, total and average weekly sales per year and store type, with formatted amounts."""
    report = star.sql(
        SALES_BY_STORE_TYPE,
        Filters(filters.date_start, filters.date_end, as_of=filters.as_of),
        date_start=filters.date_start.isoformat(),
        date_end=filters.date_end.isoformat(),
        isholiday={HOLIDAYS_ONLY: True, NON_HOLIDAYS_ONLY: False}.get(filters.holiday),
        store_ids=json.dumps(list(filters.store_ids)),
        dept_ids=json.dumps(list(filters.dept_ids)),
    )
    return report.withColumns(
        {
            "total_sales_text": format_currency(F.col("total_sales")),
            "avg_sales_text": format_number(F.col("avg_weekly_sales")),
        }
    )
