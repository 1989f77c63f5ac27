"""DuckDB reference queries for :mod:`billweave.plans.steps`."""

from billweave.plans.pages_sql import LINE_VALUES
from billweave.plans.reconciliation_sql import RECONCILE_PERIODS
from billweave.plans.shared_sql import (
    BILLED_USAGE_VALUES,
    LATEST_INVOICE_RECORDS,
    FIRST_CHARGE_DAY,
    HAS_BAD_CHARGE_DATE,
    PERIOD_DATE,
    TWO_PERIOD_LINES,
    cents,
    unnest_items,
    latest_pages,
    month,
    reconciliation,
)


def _with_period_and_line_count(records: str) -> str:
    return f"""
        SELECT src_pos, id, {PERIOD_DATE} AS period_date,
               (SELECT count(*) FROM invoice_lines WHERE invoiceid = id) AS line_count
        FROM {records}
    """


_CURRENT_SYSTEM_INVOICES = "invoices WHERE id LIKE 'G%'"
_LATEST_PERIOD = f"(SELECT max({PERIOD_DATE}) FROM {_CURRENT_SYSTEM_INVOICES})"
_DRILLDOWN_COLUMNS = (
    "customername, subscriptionid, skuname, unitprice, quantity, totalforcustomer"
)

INVOICE_PERIOD_LOOKUP = _with_period_and_line_count(LATEST_INVOICE_RECORDS)
PARSE_PERIOD_DATE = _with_period_and_line_count("invoices")
FILTER_INVOICE_PREFIX = _with_period_and_line_count(_CURRENT_SYSTEM_INVOICES)
FILTER_INVOICE_MONTHS = _with_period_and_line_count(
    f"{_CURRENT_SYSTEM_INVOICES} AND left(billingperiodstartdate, 7) IN ('2023-07', '2023-08')"
)
FILTER_PREVIOUS_MONTH = _with_period_and_line_count(
    f"{_CURRENT_SYSTEM_INVOICES} AND billingperiodstartdate LIKE '2024-09%'"
)
FIRST_MATCHING_INVOICE = f"{FILTER_PREVIOUS_MONTH} ORDER BY src_pos LIMIT 1"
FILTER_LATEST_IF_PREVIOUS = _with_period_and_line_count(
    f"{_CURRENT_SYSTEM_INVOICES} AND period_date >= '2024-09-01' AND {_LATEST_PERIOD} < '2024-10-01'"
)
FILTER_INVOICES_SINCE = _with_period_and_line_count(
    f"{_CURRENT_SYSTEM_INVOICES} AND period_date >= '2023-04-01'"
)

LATEST_INVOICE_PERIOD = f"""
    SELECT {_LATEST_PERIOD} AS latest_period, count(*) AS line_count FROM invoice_lines
    WHERE invoiceid IN (SELECT id FROM {_CURRENT_SYSTEM_INVOICES} AND {PERIOD_DATE} = {_LATEST_PERIOD})
"""

JOIN_INVOICE_LINES = f"""
    SELECT invoice_lines.*, {PERIOD_DATE} AS period_date
    FROM invoice_lines JOIN {LATEST_INVOICE_RECORDS} ON invoiceid = id WHERE id LIKE 'G%'
"""

SELECT_LINE_COLUMNS = f"SELECT {_DRILLDOWN_COLUMNS} FROM invoice_lines"

DROP_LINE_FIELDS = """
    SELECT * EXCLUDE (priceadjustmentdescription, attributes, productqualifiers) FROM invoice_lines
"""

STAMP_BILLING_MONTH = "SELECT *, DATE '2024-09-01' AS billing_month FROM invoice_lines"

DEFAULT_SUBSCRIPTION_DATES = """
    SELECT line_id, coalesce(subscriptionstartdate, '') AS subscriptionstartdate,
           coalesce(subscriptionenddate, '') AS subscriptionenddate
    FROM invoice_lines
"""

STRINGIFY_NESTED = """
    SELECT line_id, to_json(attributes)::VARCHAR AS attributes,
           to_json(productqualifiers)::VARCHAR AS productqualifiers
    FROM invoice_lines
"""

FILTER_DATED_CHARGES = "SELECT * FROM invoice_lines WHERE chargestartdate <> ''"

DERIVE_CHARGE_MONTH = f"""
    SELECT line_id, {month(FIRST_CHARGE_DAY)} AS billing_month, {HAS_BAD_CHARGE_DATE} AS is_refused
    FROM ({FILTER_DATED_CHARGES})
"""

UNION_INVOICES_BY_NAME = f"""
    SELECT * FROM invoice_lines
    UNION ALL BY NAME
    SELECT page_id, invoiceid, {LINE_VALUES} FROM {unnest_items(latest_pages("line_pages"))}
"""

CONFORM_USAGE_SCHEMA = f"""
    SELECT {BILLED_USAGE_VALUES}, DATE '2024-06-01' AS billing_month
    FROM {unnest_items(latest_pages("usage_pages"))}
"""

REQUIRE_NON_EMPTY = (
    "SELECT billing_month, count(*) AS row_count FROM daily_usage GROUP BY ALL"
)

UNION_PERIODS = f"""
    SELECT * FROM {TWO_PERIOD_LINES} WHERE period = '2024-07'
    UNION ALL
    SELECT * FROM {TWO_PERIOD_LINES} WHERE period = '2024-08'
"""

CUSTOMER_TOTALS = """
    SELECT invoiceid, customername, sum(totalforcustomer) AS totalforcustomer
    FROM invoice_lines GROUP BY ALL
"""

JOIN_PERIOD_TOTALS = f"""
    WITH totals AS (
        SELECT period, customername, sum(totalforcustomer) AS total
        FROM {TWO_PERIOD_LINES} GROUP BY ALL
    )
    SELECT customername AS cx_name, a.total AS prev_total, b.total AS curr_total
    FROM (FROM totals WHERE period = '2024-07') a
    FULL JOIN (FROM totals WHERE period = '2024-08') b USING (customername)
"""

COALESCE_CUSTOMER = f"""
    SELECT cx_name, line_count FROM {reconciliation(TWO_PERIOD_LINES, "2024-07", "2024-08")}
"""

ROUND_DIFFERENCE = f"""
    WITH totals AS (
        SELECT period, subscriptionid, customername, sum(totalforcustomer) AS total
        FROM {TWO_PERIOD_LINES} GROUP BY ALL
    )
    SELECT coalesce(a.subscriptionid, b.subscriptionid) AS subscriptionid,
           coalesce(a.customername, b.customername) AS cx_name, {cents("a.total")} AS prev_total,
           {cents("b.total")} AS curr_total, {cents("a.total - b.total")} AS diff
    FROM (FROM totals WHERE period = '2024-07') a
    FULL JOIN (FROM totals WHERE period = '2024-08') b
      ON a.customername = b.customername AND a.subscriptionid IS NOT DISTINCT FROM b.subscriptionid
"""

SORT_BY_DIFFERENCE = RECONCILE_PERIODS

FILTER_CUSTOMER_PREFIX = (
    "SELECT * FROM invoice_lines WHERE customername LIKE 'Velmorix%'"
)

SORT_BY_SKU = (
    f"{SELECT_LINE_COLUMNS} ORDER BY skuname NULLS LAST, subscriptionid NULLS LAST"
)

PREVIEW_ROWS = "SELECT * FROM invoice_lines ORDER BY line_id LIMIT 5"

MONTH_BOUNDARIES = f"""
    SELECT DISTINCT usagedate, {month("usagedate")} AS month_start,
           {month("month_start - 1")} AS previous_month_start
    FROM daily_usage
"""

FORMAT_PERIOD_LABELS = """
    SELECT fetched_at, strftime(utc, '%Y-%m') AS period, strftime(utc, '%B') AS month_name,
           strftime(utc, '%B_%Y') AS month_label, strftime(utc, '%H:%M') AS clock
    FROM (SELECT DISTINCT fetched_at, fetched_at AT TIME ZONE 'UTC' AS utc FROM line_pages)
"""

SANITIZE_INVOICE_IDS = """
    SELECT DISTINCT invoiceid, regexp_replace(invoiceid, '[^A-Za-z0-9-]', '_', 'g') AS safe_id
    FROM invoice_lines
"""

SPLIT_STORAGE_URLS = """
    WITH urls AS (
        SELECT rootdirectory, CASE WHEN regexp_matches(rootdirectory, '^https?://')
               THEN string_split(regexp_replace(rootdirectory, '[?#].*', ''), '/') END AS parts
        FROM (SELECT rootdirectory FROM export_manifests
              UNION SELECT rootdirectory FROM export_lines)
    )
    SELECT rootdirectory, 'https://' || parts[3] AS account_url,
           trim(array_to_string(parts[4:], '/'), '/') AS container_path
    FROM urls
"""
