"""DuckDB SQL equivalents of the plans in :mod:`billweave.plans.extracts`."""

from billweave.plans.shared_sql import (
    DATED_INVOICES,
    FIRST_CHARGE_DAY,
    HAS_BAD_CHARGE_DATE,
    PERIOD_DATE,
    month,
)

# Match a CSV round trip: empty strings become null and nested values become JSON.
ACCOUNTING_COLUMNS = """
    line_id, nullif(invoiceid, '') AS invoiceid, nullif(customerid, '') AS customerid,
    nullif(customername, '') AS customername, nullif(subscriptionid, '') AS subscriptionid,
    nullif(skuname, '') AS skuname, nullif(chargetype, '') AS chargetype,
    unitprice, quantity, subtotal, taxtotal, totalforcustomer,
    nullif(chargestartdate, '') AS chargestartdate, nullif(chargeenddate, '') AS chargeenddate,
    nullif(subscriptionstartdate, '') AS subscriptionstartdate,
    nullif(subscriptionenddate, '') AS subscriptionenddate"""
FLAT_COLUMNS = f"""{ACCOUNTING_COLUMNS},
    nullif(priceadjustmentdescription, '') AS priceadjustmentdescription"""
ALL_COLUMNS = f"""{FLAT_COLUMNS},
    to_json(attributes)::VARCHAR AS attributes,
    to_json(productqualifiers)::VARCHAR AS productqualifiers"""

_BILLED_IDS = "(SELECT id FROM invoices WHERE id LIKE 'G%')"


def _first_invoice(period: str) -> str:
    return f"""(
        SELECT arg_min(id, src_pos) FROM invoices
        WHERE id LIKE 'G%' AND billingperiodstartdate LIKE '{period}%'
    )"""


EXTRACT_PREVIOUS_MONTH = f"""
    SELECT {ACCOUNTING_COLUMNS} FROM invoice_lines WHERE invoiceid = {_first_invoice("2024-09")}
"""

EXTRACT_LATEST_INVOICE = f"""
    WITH dated AS (SELECT *, {month(PERIOD_DATE)} AS month FROM invoices WHERE id LIKE 'G%')
    SELECT * EXCLUDE (attributes), DATE '2024-09-01' AS billing_month FROM invoice_lines
    WHERE (SELECT max(month) FROM dated) = '2024-09-01'
      AND invoiceid = (SELECT arg_min(id, src_pos) FROM dated WHERE month = '2024-09-01')
"""

EXTRACT_GIVEN_MONTH = f"""
    SELECT {ALL_COLUMNS}, DATE '2024-07-01' AS billing_month
    FROM invoice_lines WHERE invoiceid = {_first_invoice("2024-07")}
"""

BACKFILL_BY_PERIOD = f"""
    SELECT {ACCOUNTING_COLUMNS}, strftime(billing_month, '%Y-%m') AS period
    FROM invoice_lines JOIN {DATED_INVOICES} ON invoiceid = id WHERE id LIKE 'G%'
"""

BACKFILL_CONSOLIDATED = f"""
    SELECT {ACCOUNTING_COLUMNS} FROM invoice_lines WHERE invoiceid IN {_BILLED_IDS}
"""

EXPORT_CSV_BY_INVOICE = f"""
    SELECT {ALL_COLUMNS},
           'invoice_' || regexp_replace(invoiceid, '[^A-Za-z0-9-]', '_', 'g') AS export_name
    FROM invoice_lines WHERE invoiceid IN {_BILLED_IDS}
"""

SPLIT_BY_CHARGE_MONTH = f"""
    SELECT {FLAT_COLUMNS}, {month(FIRST_CHARGE_DAY)} AS billing_month,
           strftime(billing_month, '%B_%Y') AS month_label
    FROM invoice_lines
    WHERE chargestartdate <> ''
      AND invoiceid IN (
          SELECT id FROM invoices
          WHERE id LIKE 'G%' AND left(billingperiodstartdate, 7) IN ('2023-07', '2023-08'))
      AND invoiceid NOT IN (SELECT invoiceid FROM invoice_lines WHERE {HAS_BAD_CHARGE_DATE})
"""

ARCHIVE_INVOICES_SINCE = f"""
    SELECT invoice_lines.*, period_date AS billing_month
    FROM invoice_lines JOIN {DATED_INVOICES} ON invoiceid = id
    WHERE id LIKE 'G%' AND period_date >= '2023-04-01'
"""
