"""DuckDB SQL equivalents of the plans in :mod:`billweave.plans.invoice_reports`."""

from billweave.plans.shared_sql import (
    LATEST_INVOICE_RECORDS,
    DATED_INVOICES,
    FIRST_CHARGE_DAY,
    HAS_BAD_CHARGE_DATE,
    IS_RECURRING,
    LAST_CHARGE_DAY,
    PERIOD_DATE,
    day,
    month,
)

AUDIT_INVOICE_SELECTION = f"""
    WITH listed AS (
        SELECT DISTINCT period, id, arg_min(id, src_pos) OVER (PARTITION BY period) AS chosen_id
        FROM (SELECT *, strftime({PERIOD_DATE}, '%Y-%m') AS period FROM invoices)
        WHERE id LIKE 'G%' AND period IS NOT NULL
    )
    SELECT period, count(DISTINCT id) AS invoice_count, chosen_id,
           count(line_id) FILTER (id = chosen_id) AS chosen_lines,
           coalesce(sum(totalforcustomer) FILTER (id = chosen_id), 0) AS chosen_total,
           count(line_id) FILTER (id <> chosen_id) AS skipped_lines,
           coalesce(sum(totalforcustomer) FILTER (id <> chosen_id), 0) AS skipped_total,
           period = max(period) OVER () AS is_latest
    FROM listed LEFT JOIN invoice_lines ON invoiceid = id GROUP BY period, chosen_id
"""

LATE_CHARGE_MATRIX = f"""
    SELECT billing_month, charge_month,
           date_diff('month', charge_month, billing_month)::INTEGER AS lag_months,
           count(*) AS line_count, sum(totalforcustomer) AS total
    FROM (SELECT *, {month(FIRST_CHARGE_DAY)} AS charge_month FROM invoice_lines)
    JOIN {DATED_INVOICES} ON invoiceid = id GROUP BY ALL
"""

NET_AMENDED_INVOICES = f"""
    WITH RECURSIVE listed AS (FROM {LATEST_INVOICE_RECORDS}),
    family AS (
        SELECT id, id AS root_id, 0 AS depth FROM listed
        WHERE amendsof IS NULL OR amendsof NOT IN (SELECT id FROM listed)
        UNION ALL
        SELECT listed.id, root_id, depth + 1 FROM family JOIN listed ON amendsof = family.id
    ),
    totals AS (
        SELECT id, coalesce(sum(totalforcustomer), 0) AS own_total
        FROM listed LEFT JOIN invoice_lines ON invoiceid = id GROUP BY id
    )
    SELECT id, root_id, depth, own_total,
           if(root_id IS NULL, NULL, sum(own_total) OVER (PARTITION BY root_id)) AS net_total
    FROM totals LEFT JOIN family USING (id)
"""

VALIDATE_INVOICE_LINES = f"""
    SELECT * FROM (
        SELECT line_id, unnest([
            if(invoiceid NOT IN (SELECT id FROM invoices), 'unknown_invoice', NULL),
            if(coalesce(replace(customername, ' ', ''), '') = '', 'no_customer_name', NULL),
            if(totalforcustomer IS NULL, 'no_total', NULL),
            if(abs(subtotal + taxtotal - totalforcustomer) > 0.01, 'total_mismatch', NULL),
            if(coalesce(chargestartdate, '') = '', 'undated', NULL),
            if({HAS_BAD_CHARGE_DATE}, 'bad_charge_date', NULL),
            if({LAST_CHARGE_DAY} < {FIRST_CHARGE_DAY}, 'ends_before_start', NULL)
        ]) AS problem, invoiceid
        FROM invoice_lines
    ) WHERE problem IS NOT NULL
"""

FIND_DUPLICATE_CHARGES = """
    SELECT line_id, invoiceid, subscriptionid, totalforcustomer,
           first(line_id) OVER charge AS first_line_id,
           first(invoiceid) OVER charge AS first_invoiceid
    FROM invoice_lines WHERE subscriptionid <> '' AND chargestartdate <> ''
    WINDOW charge AS (
        PARTITION BY subscriptionid, skuname, chargetype, chargestartdate, chargeenddate, quantity,
                     totalforcustomer
        ORDER BY line_id)
    QUALIFY line_id <> first_line_id
"""

_SPANS_CTE = f"""
    spans AS (
        SELECT *, {FIRST_CHARGE_DAY} AS first_day, {LAST_CHARGE_DAY} AS last_day
        FROM invoice_lines WHERE first_day <= last_day
    )"""

FIND_OVERLAPPING_CHARGES = f"""
    WITH {_SPANS_CTE}, recurring AS (FROM spans WHERE {IS_RECURRING})
    SELECT a.line_id, b.line_id AS other_line_id, subscriptionid, skuname,
           greatest(a.first_day, b.first_day) AS overlap_start,
           (least(a.last_day, b.last_day) - overlap_start + 1)::INTEGER AS overlap_days
    FROM recurring a JOIN recurring b USING (subscriptionid, skuname)
    WHERE a.line_id < b.line_id AND overlap_days > 0
"""

FIND_UNBILLED_PERIODS = f"""
    WITH {_SPANS_CTE},
    billed_days AS (
        SELECT DISTINCT subscriptionid, skuname,
               unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
        FROM spans WHERE {IS_RECURRING} AND subscriptionid IS NOT NULL AND skuname IS NOT NULL
    )
    SELECT subscriptionid, skuname, day + 1 AS gap_start,
           lead(day) OVER (PARTITION BY subscriptionid, skuname ORDER BY day) - 1 AS gap_end,
           (gap_end - day)::INTEGER AS gap_days
    FROM billed_days QUALIFY gap_days > 0
"""

AMORTIZE_CHARGES = f"""
    WITH {_SPANS_CTE},
    days AS (
        SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS day
        FROM spans WHERE subtotal IS NOT NULL
    ),
    months AS (
        SELECT line_id, {month("day")} AS service_month, customerid,
               count(*)::INTEGER AS days_covered, (subtotal * 10000000000)::HUGEINT AS units,
               (last_day - first_day + 1) * 100000000 AS divisor
        FROM days GROUP BY ALL
    ),
    earned AS (
        SELECT *, sum(days_covered) OVER (PARTITION BY line_id ORDER BY service_month) AS so_far,
               sign(units) * ((2 * abs(units) * so_far + divisor) // (2 * divisor)) AS cents
        FROM months
    )
    SELECT line_id, service_month, customerid, days_covered,
           ((cents - lag(cents, 1, 0) OVER (PARTITION BY line_id ORDER BY service_month))
               ::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2) AS amount
    FROM earned
"""

UPCOMING_RENEWALS = f"""
    WITH dated AS (
        SELECT *, {FIRST_CHARGE_DAY} AS charge_day FROM invoice_lines
        WHERE subscriptionid IS NOT NULL AND charge_day IS NOT NULL
    ),
    latest AS (
        SELECT *, {day("subscriptionenddate")} AS term_end FROM dated WHERE {IS_RECURRING}
        QUALIFY row_number() OVER (
            PARTITION BY subscriptionid ORDER BY charge_day DESC, line_id DESC) = 1
    )
    SELECT subscriptionid, customerid, customername, skuname, quantity, totalforcustomer, term_end,
           (term_end - DATE '2024-10-05')::INTEGER AS days_left
    FROM latest
    WHERE term_end BETWEEN '2024-10-05' AND '2024-12-31' AND NOT EXISTS (
        FROM dated WHERE dated.subscriptionid = latest.subscriptionid
         AND dated.chargetype = 'cancelImmediate' AND dated.charge_day >= latest.charge_day)
"""

LINK_CUSTOMER_ACCOUNTS = """
    WITH RECURSIVE holdings AS (
        SELECT DISTINCT customerid, subscriptionid FROM invoice_lines WHERE customerid IS NOT NULL
    ),
    links AS (
        SELECT DISTINCT a.customerid AS source, b.customerid AS target
        FROM holdings a JOIN holdings b USING (subscriptionid) WHERE subscriptionid <> ''
    ),
    reach AS (
        SELECT customerid, customerid AS member FROM holdings
        UNION
        SELECT customerid, target FROM reach JOIN links ON source = member
    )
    SELECT customerid, min(member) AS account_id, count(*) AS account_size FROM reach GROUP BY 1
"""

BILLED_SEAT_HISTORY = f"""
    WITH spans AS (
        SELECT subscriptionid, skuname, {FIRST_CHARGE_DAY} AS first_day,
               {LAST_CHARGE_DAY} AS last_day, sum(quantity) AS quantity
        FROM invoice_lines
        WHERE ({IS_RECURRING} OR chargetype IN ('addQuantity', 'removeQuantity', 'cancelImmediate'))
          AND subscriptionid IS NOT NULL AND skuname IS NOT NULL AND quantity IS NOT NULL
        GROUP BY ALL
    ),
    days AS (
        SELECT subscriptionid, skuname, first_day + ahead::INTEGER AS day, sum(quantity) AS seats
        FROM (SELECT *, unnest(range(last_day - first_day + 1)) AS ahead FROM spans) GROUP BY ALL
    ),
    runs AS (
        SELECT subscriptionid, skuname, min(day) AS first_day, max(day) AS last_day, seats
        FROM (
            SELECT *, day - row_number() OVER (
                PARTITION BY subscriptionid, skuname, seats ORDER BY day)::INTEGER AS run
            FROM days
        ) GROUP BY subscriptionid, skuname, seats, run
    )
    SELECT *, seats - lag(seats) OVER (PARTITION BY subscriptionid, skuname ORDER BY first_day)
           AS seat_change
    FROM runs
"""

MATCH_CREDITS_TO_CHARGES = f"""
    WITH dated AS (
        SELECT *, {FIRST_CHARGE_DAY} AS first_day, {LAST_CHARGE_DAY} AS last_day,
               subtotal > 0 AND ({IS_RECURRING} OR chargetype = 'usage') AS is_charge
        FROM invoice_lines
    ),
    traced AS (
        SELECT credit.line_id, credit.invoiceid, credit.customerid, credit.subtotal,
               charge.line_id AS charge_line_id, charge.invoiceid AS charge_invoiceid,
               charge.subtotal AS charged
        FROM dated credit LEFT JOIN dated charge
          ON charge.is_charge AND charge.subscriptionid = credit.subscriptionid
         AND charge.skuname = credit.skuname
         AND credit.first_day BETWEEN charge.first_day AND charge.last_day
        WHERE credit.subtotal < 0
        QUALIFY row_number() OVER (
            PARTITION BY credit.line_id ORDER BY charge.first_day DESC, charge.line_id) = 1
    )
    SELECT * EXCLUDE (charged),
           charged + sum(subtotal) OVER (PARTITION BY charge_line_id ORDER BY line_id) AS remaining,
           CASE WHEN remaining < 0 THEN 'exceeded' WHEN remaining >= 0 THEN 'covered'
                ELSE 'unmatched' END AS status
    FROM traced
"""
