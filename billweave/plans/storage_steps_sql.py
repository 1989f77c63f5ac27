"""DuckDB reference queries for :mod:`billweave.plans.storage_steps`."""

from billweave.plans.extracts_sql import ACCOUNTING_COLUMNS, ALL_COLUMNS
from billweave.plans.pages_sql import LINE_VALUES, STAGE_USAGE_PAGES
from billweave.plans.shared_sql import (
    BILLED_USAGE_VALUES,
    COST,
    DATED_INVOICES,
    EXPORT_CTES,
    FIRST_CHARGE_DAY,
    HAS_BAD_CHARGE_DATE,
    PAGED_LISTING,
    cents,
    followed_pages,
    unnest_items,
    month,
)
from billweave.plans.steps_sql import CONFORM_USAGE_SCHEMA, JOIN_PERIOD_TOTALS
from billweave.plans.streams_sql import STREAM_ROW_COUNTS


def _monthly_totals_sql(usage: str) -> str:
    return f"SELECT billing_month, count(*) AS row_count, {COST} AS cost FROM {usage} GROUP BY ALL"


_OTHER_MONTHS = "FROM daily_usage WHERE billing_month <> '2024-06-01'"

SCAN_INVOICES = f"SELECT * FROM {PAGED_LISTING}"

SCAN_LINE_ITEMS = f"""
    SELECT page_id, item_pos, invoiceid, complete, {LINE_VALUES}
    FROM {unnest_items(followed_pages("line_pages"))}
"""

SCAN_USAGE_PAGES = f"""
    SELECT page_id, item_pos, complete, {BILLED_USAGE_VALUES}
    FROM {unnest_items(followed_pages("usage_pages"))}
"""

SCAN_USAGE_EXPORT = f"WITH {EXPORT_CTES} SELECT * EXCLUDE (export_id) FROM newest_usage"

FILTER_USAGE_SCOPE = """
    SELECT rootdirectory, blob_name, count(*) AS line_count FROM export_lines
    WHERE list_has_all(string_split(rootdirectory, '/'), ['Currency=INR', 'BillingMonth=202410'])
    GROUP BY ALL
"""

EXPORT_ROW_COUNT = f"WITH {EXPORT_CTES} SELECT export_id, row_count FROM landed_exports"

SQL_OVER_FRAMES = f"""
    SELECT cx_name AS customername, {cents("prev_total - curr_total")} AS diff
    FROM ({JOIN_PERIOD_TOTALS}) WHERE prev_total <> curr_total
"""

CREATE_USAGE_TABLE = _monthly_totals_sql("daily_usage")
REPLACE_MONTH = _monthly_totals_sql(
    f"({_OTHER_MONTHS} UNION ALL {CONFORM_USAGE_SCHEMA})"
)
DELETE_MONTH = _monthly_totals_sql(f"({_OTHER_MONTHS})")

STAGE_USAGE_BATCHES = f"""
    SELECT billing_month, invoiceid, complete, count(*) AS row_count, {COST} AS cost
    FROM ({STAGE_USAGE_PAGES}) GROUP BY ALL
"""

EXPORT_CSV = f"SELECT {ALL_COLUMNS} FROM invoice_lines"

EXPORT_IF_ABSENT = f"SELECT {ACCOUNTING_COLUMNS} FROM invoice_lines"

EXPORT_CSV_BY_PERIOD = f"""
    SELECT {ALL_COLUMNS}, strftime(billing_month, '%Y-%m') AS period
    FROM invoice_lines JOIN {DATED_INVOICES} ON invoiceid = id
"""

EXPORT_CSV_BY_CHARGE_MONTH = f"""
    SELECT {ALL_COLUMNS}, {month(FIRST_CHARGE_DAY)} AS billing_month,
           strftime(billing_month, '%B_%Y') AS month_label
    FROM invoice_lines WHERE chargestartdate <> '' AND NOT {HAS_BAD_CHARGE_DATE}
"""

EXPORT_PARQUET_BY_INVOICE = "SELECT * FROM invoice_lines"

SNAPSHOT_JSONL = f"""
    WITH {EXPORT_CTES}
    SELECT export_id, line_text FROM listed JOIN export_lines USING (rootdirectory, blob_name)
    WHERE export_id = (
        SELECT export_id FROM exports ORDER BY createddatetime DESC, export_id DESC LIMIT 1)
"""

LOG_ROW_COUNT = STREAM_ROW_COUNTS
