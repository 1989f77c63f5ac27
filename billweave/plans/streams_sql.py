"""DuckDB reference queries for :mod:`billweave.plans.streams`."""

from billweave.plans.shared_sql import (
    COST,
    EXPORT_CTES,
    TWO_PERIOD_LINES,
    unnest_items,
    line_values,
    month,
    parsed_pages,
    reconciliation,
)
from billweave.plans.usage_reports_sql import CUSTOMER_DAYS

STREAM_ROW_COUNTS = f"""
    WITH {EXPORT_CTES}
    SELECT export_id, createddatetime AS observed_at, row_count,
           'The row_count at ' || strftime(createddatetime AT TIME ZONE 'UTC', '%H:%M')
               || ' is ' || row_count AS message
    FROM landed_exports
"""

STREAM_REFRESH_USAGE = f"""
    WITH {EXPORT_CTES}
    SELECT billing_month, currency, customerid, export_id, count(*) AS row_count, {COST} AS cost
    FROM newest_usage GROUP BY ALL
"""

STREAM_EXPORT_READINESS = f"""
    WITH {EXPORT_CTES}
    SELECT export_id, count(DISTINCT listed.blob_name) AS listed_files,
           count(DISTINCT landed.blob_name) AS landed_files, count(line_id) AS line_count,
           CASE listed_files WHEN 0 THEN 'empty' WHEN landed_files THEN 'ready'
                ELSE 'waiting' END AS status
    FROM exports LEFT JOIN listed USING (export_id)
    LEFT JOIN export_lines landed
      ON landed.rootdirectory = listed.rootdirectory AND landed.blob_name = listed.blob_name
    GROUP BY export_id
"""

_OUTPUT_FIELDS = (
    "customerName",
    "subscriptionId",
    "skuName",
    "unitPrice",
    "quantity",
    "totalForCustomer",
    "chargeStartDate",
)

STREAM_LINE_PAGES = f"""
    WITH counting AS (
        FROM {parsed_pages("line_pages")} WHERE items IS NOT NULL
        QUALIFY page_id = max(page_id) OVER (PARTITION BY fetch_id, page_no)
    )
    SELECT fetch_id, page_no, item_pos, invoiceid, {line_values(_OUTPUT_FIELDS)}
    FROM {unnest_items("counting")}
"""

STREAM_RECONCILIATION = (
    f"SELECT * FROM {reconciliation(TWO_PERIOD_LINES, '2024-07', '2024-08')}"
)

STREAM_DAILY_SPEND = f"""
    SELECT customerid, usagedate, metercategory, count(*) AS row_count, {COST} AS cost
    FROM (SELECT DISTINCT * FROM daily_usage) WHERE usagedate IS NOT NULL GROUP BY ALL
"""

STREAM_OVERSPEND_ALERTS = f"""
    WITH days AS (
        SELECT *, {month("usagedate")} AS usage_month,
               sum(cost) OVER (PARTITION BY customerid, usage_month ORDER BY usagedate) AS running
        FROM {CUSTOMER_DAYS}
    ),
    budgets AS (
        SELECT customerid, (usage_month + INTERVAL 1 MONTH)::DATE AS usage_month,
               sum(cost) AS budget
        FROM days GROUP BY ALL
    )
    SELECT customerid, usage_month, budget, min(usagedate) AS crossed_on,
           arg_min(running, usagedate) AS spent
    FROM days JOIN budgets USING (customerid, usage_month)
    WHERE budget > 0 AND running > budget GROUP BY ALL
"""
