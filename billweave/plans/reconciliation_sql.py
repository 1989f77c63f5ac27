"""DuckDB SQL equivalents of the queries in :mod:`billweave.plans.reconciliation`."""

from billweave.plans.shared_sql import (
    COST,
    LATEST_INVOICE_RECORDS,
    DATED_INVOICES,
    FIRST_CHARGE_DAY,
    IS_RECURRING,
    TWO_PERIOD_LINES,
    cents,
    day,
    unnest_items,
    latest_pages,
    month,
    number,
    reconciliation,
)

RECONCILE_PERIODS = f"""
    SELECT * EXCLUDE (line_count) FROM {reconciliation(TWO_PERIOD_LINES, "2024-07", "2024-08")}
    ORDER BY diff DESC NULLS LAST
"""

RECONCILIATION_HEADER = f"""
    SELECT sum(prev_total) AS jt, sum(curr_total) AS aug_total, sum(diff) AS dt
    FROM ({RECONCILE_PERIODS})
"""

CUSTOMER_DRILLDOWN = f"""
    SELECT customername, subscriptionid, skuname, unitprice, quantity, totalforcustomer
    FROM {TWO_PERIOD_LINES} WHERE starts_with(customername, 'Velmorix')
    ORDER BY skuname NULLS LAST, subscriptionid NULLS LAST
"""

PREVIEW_PERIOD_UNION = (
    f"SELECT * FROM {TWO_PERIOD_LINES} ORDER BY period, line_id LIMIT 10"
)

_MONTH_PAIRS_CTES = f"""
    billed AS (FROM {DATED_INVOICES} WHERE id LIKE 'G%'),
    lines AS (FROM invoice_lines JOIN billed ON invoiceid = id),
    pairs AS (
        SELECT DISTINCT a.billing_month AS earlier, b.billing_month AS later
        FROM billed a JOIN billed b ON b.billing_month = a.billing_month + INTERVAL 1 MONTH
    )"""

RECONCILE_ALL_PERIODS = f"""
    WITH {_MONTH_PAIRS_CTES},
    totals AS (
        SELECT billing_month, customername, sum(totalforcustomer) AS total FROM lines GROUP BY ALL
    )
    SELECT later AS billing_month, customername AS cx_name, {cents("a.total")} AS prev_total,
           {cents("b.total")} AS curr_total, {cents("a.total - b.total")} AS diff
    FROM (FROM pairs JOIN totals ON billing_month = earlier) a
    FULL JOIN (FROM pairs JOIN totals ON billing_month = later) b USING (later, customername)
"""

REVENUE_BRIDGE = f"""
    WITH {_MONTH_PAIRS_CTES},
    customers AS (
        SELECT later, customerid,
               sum(coalesce(totalforcustomer, 0)) FILTER (billing_month = earlier) AS a,
               sum(coalesce(totalforcustomer, 0)) FILTER (billing_month = later) AS b
        FROM pairs LEFT JOIN lines ON billing_month IN (earlier, later) GROUP BY ALL
    )
    SELECT later AS billing_month, coalesce(sum(a), 0) AS opening,
           coalesce(sum(b) FILTER (a IS NULL), 0) AS gained,
           coalesce(-sum(a) FILTER (b IS NULL), 0) AS lost,
           coalesce(sum(b - a) FILTER (b > a), 0) AS growth,
           coalesce(sum(b - a) FILTER (b < a), 0) AS shrinkage, coalesce(sum(b), 0) AS closing
    FROM customers GROUP BY ALL
"""

CUSTOMER_COHORT_RETENTION = f"""
    WITH lines AS (
        SELECT *, min(billing_month) OVER (PARTITION BY customerid) AS cohort_month
        FROM invoice_lines JOIN {DATED_INVOICES} ON invoiceid = id WHERE customerid IS NOT NULL
    ),
    sizes AS (SELECT cohort_month, count(DISTINCT customerid) AS cohort_size FROM lines GROUP BY 1)
    SELECT cohort_month, date_diff('month', cohort_month, billing_month)::INTEGER AS months_since,
           cohort_size, count(DISTINCT customerid) AS active_customers,
           sum(coalesce(totalforcustomer, 0)) AS total
    FROM lines JOIN sizes USING (cohort_month) GROUP BY ALL
"""

# DuckDB divides decimals as doubles, so the volume effect is computed with integer arithmetic.
PRICE_VOLUME_VARIANCE = f"""
    WITH lines AS (
        SELECT *, {IS_RECURRING} AS recurring, if(period = '2024-07', 1, -1) AS side
        FROM {TWO_PERIOD_LINES}
    ),
    sums AS (
        SELECT subscriptionid, skuname,
               coalesce(sum(quantity) FILTER (recurring AND side = 1), 0) AS q,
               coalesce(sum(totalforcustomer) FILTER (recurring AND side = 1), 0) AS a,
               coalesce(sum(side * quantity) FILTER (recurring), 0) AS dq,
               coalesce(sum(side * totalforcustomer) FILTER (recurring), 0) AS da,
               coalesce(sum(side * totalforcustomer) FILTER (NOT recurring), 0) AS db
        FROM lines GROUP BY ALL
    ),
    fractions AS (
        SELECT *, (a * 10000000000)::HUGEINT * (dq * 10000000000)::HUGEINT AS above,
               (nullif(q, 0) * 10000000000)::HUGEINT * 100000000 AS below,
               sign(above) * sign(below) * ((2 * abs(above) + abs(below)) // (2 * abs(below))) AS n
        FROM sums
    )
    SELECT subscriptionid, skuname, {cents("da + db")} AS diff,
           if(q = 0, {cents("da")}, {cents("n::DECIMAL(28, 0) * 0.01")}) AS volume_effect,
           diff - volume_effect - {cents("db")} AS price_effect, {cents("db")} AS other_effect
    FROM fractions
"""

RECONCILE_USAGE_TO_INVOICES = f"""
    WITH used AS (
        SELECT billing_month, subscriptionid, {COST} AS cost FROM daily_usage GROUP BY ALL
    ),
    charged AS (
        SELECT {month(FIRST_CHARGE_DAY)} AS billing_month, subscriptionid,
               sum(coalesce(subtotal, 0)) AS amount
        FROM invoice_lines WHERE chargetype = 'usage' GROUP BY ALL
    )
    SELECT billing_month, subscriptionid, {cents("cost")} AS usage_cost,
           {cents("amount")} AS invoiced,
           {cents("coalesce(amount, 0) - coalesce(cost, 0)::DECIMAL(38, 10)")} AS diff,
           CASE WHEN amount IS NULL THEN 'not_invoiced' WHEN cost IS NULL THEN 'no_usage'
                ELSE 'both' END AS status
    FROM used FULL JOIN charged USING (billing_month, subscriptionid)
    WHERE billing_month IS NOT NULL AND subscriptionid IS NOT NULL
"""

CUSTOMER_USAGE_MARGIN = f"""
    SELECT billing_month, customerid, usage_cost, invoiced,
           if(invoiced IS NOT NULL OR is_closed, diff, NULL) AS margin,
           margin::DOUBLE / nullif(invoiced, 0)::DOUBLE AS margin_rate,
           sum(margin) OVER (PARTITION BY customerid ORDER BY billing_month) AS running_margin
    FROM (
        SELECT *, bool_or(status = 'both') OVER (ORDER BY billing_month DESC) AS is_closed
        FROM ({RECONCILE_USAGE_TO_INVOICES.replace("subscriptionid", "customerid")})
    )
"""

RECONCILE_BILLED_USAGE = f"""
    WITH records AS (
        SELECT item ->> 'subscriptionId' AS subscriptionid, item ->> 'meterId' AS meterid,
               {day("(item ->> 'usageDate')")} AS usagedate,
               {number("(item ->> 'billingPreTaxTotal')", "DOUBLE")} AS billingpretaxtotal
        FROM {unnest_items(latest_pages("usage_pages"))} WHERE subscriptionid IS NOT NULL
    ),
    billed AS (
        SELECT subscriptionid, meterid, usagedate, count(*) AS n, {COST} AS cost
        FROM records GROUP BY ALL
    ),
    loaded AS (
        SELECT subscriptionid, meterid, usagedate, count(*) AS n, {COST} AS cost FROM daily_usage
        WHERE billing_month = '2024-06-01' AND subscriptionid IN (SELECT subscriptionid FROM billed)
        GROUP BY ALL
    )
    SELECT coalesce(b.subscriptionid, l.subscriptionid) AS subscriptionid,
           coalesce(b.meterid, l.meterid) AS meterid,
           coalesce(b.usagedate, l.usagedate) AS usagedate,
           coalesce(b.n, 0) AS billed_rows, coalesce(l.n, 0) AS loaded_rows,
           coalesce(b.cost, 0) AS billed_cost, coalesce(l.cost, 0) AS loaded_cost,
           billed_cost - loaded_cost AS diff
    FROM billed b FULL JOIN loaded l ON b.subscriptionid = l.subscriptionid
     AND b.meterid IS NOT DISTINCT FROM l.meterid AND b.usagedate IS NOT DISTINCT FROM l.usagedate
"""

# Equivalent of the default SQL statements: SKU totals by document type.
RUN_USER_SQL = f"""
    SELECT documenttype, skuname, count(DISTINCT invoiceid) AS invoice_count,
           count(*) AS line_count, sum(totalforcustomer) AS total
    FROM invoice_lines LEFT JOIN {LATEST_INVOICE_RECORDS} ON invoiceid = id GROUP BY ALL
"""

RECONCILE_INVOICE_PAIRS = f"""
    WITH pairs AS (
        SELECT amendsof AS prev_invoiceid, id AS curr_invoiceid
        FROM {LATEST_INVOICE_RECORDS} WHERE amendsof IS NOT NULL
        UNION VALUES ('G718015779', 'G719021770'), ('G719021770', 'G719173208')
    ),
    totals AS (
        SELECT invoiceid, customername AS cx_name, sum(totalforcustomer) AS total
        FROM invoice_lines GROUP BY ALL
    )
    SELECT prev_invoiceid, curr_invoiceid, cx_name, {cents("a.total")} AS prev_total,
           {cents("b.total")} AS curr_total, {cents("a.total - b.total")} AS diff
    FROM (FROM pairs JOIN totals ON invoiceid = prev_invoiceid) a
    FULL JOIN (FROM pairs JOIN totals ON invoiceid = curr_invoiceid) b
        USING (prev_invoiceid, curr_invoiceid, cx_name)
"""

PUBLISH_CUSTOMER_STATEMENTS = f"""
    WITH resources AS (
        SELECT subscriptionid, skuname, billing_month, lower(resourceuri) AS resource,
               ({COST} * 1000000)::HUGEINT AS cost
        FROM daily_usage WHERE resourceuri <> '' GROUP BY ALL HAVING cost > 0
    ),
    charges AS (
        SELECT *, if(chargetype = 'usage', {month(FIRST_CHARGE_DAY)}, NULL) AS billing_month,
               (coalesce(subtotal, 0) * 10000000000)::HUGEINT AS units
        FROM {TWO_PERIOD_LINES} WHERE period = '2024-08'
    ),
    shares AS (
        SELECT *, coalesce(sum(cost) OVER (PARTITION BY line_id ORDER BY resource), 1) AS running,
               coalesce(sum(cost) OVER (PARTITION BY line_id), 1) AS whole
        FROM charges LEFT JOIN resources USING (subscriptionid, skuname, billing_month)
    ),
    rounded AS (
        SELECT *, sign(units) * ((abs(units) * running // (whole * 50000000) + 1) // 2) AS so_far
        FROM shares
    )
    SELECT customerid, invoiceid, line_id, subscriptionid, skuname, chargetype, resource,
           ((so_far - lag(so_far, 1, 0) OVER (PARTITION BY line_id ORDER BY resource))
               ::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2) AS amount
    FROM rounded
"""
