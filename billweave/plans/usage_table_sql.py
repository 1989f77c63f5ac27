"""DuckDB SQL equivalents of the queries in :mod:`billweave.plans.usage_table`."""

from billweave.plans.shared_sql import COST, EXPORT_CTES, month

REFRESH_USAGE = f"""
    WITH {EXPORT_CTES},
    batch AS (SELECT * EXCLUDE (currency, export_id) FROM newest_usage WHERE currency = 'INR')
    SELECT * FROM daily_usage WHERE billing_month NOT IN (SELECT billing_month FROM batch)
    UNION ALL
    SELECT * FROM batch
"""

APPEND_USAGE = f"""
    WITH {EXPORT_CTES},
    batch AS (SELECT * EXCLUDE (currency, export_id) FROM newest_usage WHERE currency = 'USD')
    SELECT billing_month, billingcurrency, customerid, count(*) AS row_count, {COST} AS cost
    FROM (FROM daily_usage UNION ALL FROM batch) GROUP BY ALL
"""

DELETE_USAGE_MONTH = f"""
    SELECT billing_month, customerid, count(*) AS row_count, {COST} AS cost
    FROM daily_usage WHERE billing_month <> '2024-06-01' GROUP BY ALL
"""

REPAIR_BILLING_MONTHS = f"""
    WITH repaired AS (
        SELECT *, coalesce({month("chargestartdate AT TIME ZONE 'UTC'")}, billing_month) AS charged
        FROM daily_usage
    )
    SELECT charged AS billing_month, customerid, count(*) AS row_count,
           count(*) FILTER (charged <> repaired.billing_month) AS moved_in, {COST} AS cost
    FROM repaired GROUP BY charged, customerid
"""

DEDUPLICATE_USAGE = "SELECT *, count(*) AS copies FROM daily_usage GROUP BY ALL"
