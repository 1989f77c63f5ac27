"""DuckDB SQL equivalents of the plans in :mod:`billweave.plans.pages`."""

from billweave.plans.shared_sql import (
    LATEST_INVOICE_RECORDS,
    PAGED_LISTING,
    PERIOD_DATE,
    day,
    followed_pages,
    unnest_items,
    latest_pages,
    line_values,
    number,
    reconciliation,
)
from billweave.schemas import AMOUNT, LINE_FIELDS, TEXT

LINE_VALUES = f"""
    {line_values(field for field, dtype in LINE_FIELDS.items() if dtype in (TEXT, AMOUNT))},
    CASE WHEN json_type(item -> 'attributes') = 'OBJECT'
         THEN {{'kind': item ->> '$.attributes.kind'}} END AS attributes,
    CASE WHEN json_type(item -> 'productQualifiers') = 'ARRAY'
         THEN item ->> '$.productQualifiers[*]' END AS productqualifiers"""

PREVIEW_INVOICES = f"SELECT * FROM {PAGED_LISTING} ORDER BY src_pos LIMIT 5"

SCAN_INVOICE_PAGES = f"""
    SELECT *, {PERIOD_DATE} AS period_date,
           id IS NOT NULL AND src_pos = max(src_pos) OVER (PARTITION BY id) AS is_current
    FROM {PAGED_LISTING}
"""

SCAN_LINE_PAGES = f"""
    SELECT page_id, item_pos, invoiceid, {LINE_VALUES} FROM {unnest_items(latest_pages("line_pages"))}
"""

STAGE_USAGE_PAGES = f"""
    SELECT fetch_id, page_no, item_pos, invoiceid, item ->> 'customerId' AS customerid,
           item ->> 'customerName' AS customername, item ->> 'subscriptionId' AS subscriptionid,
           {day("(item ->> 'usageDate')")} AS usagedate, item ->> 'meterId' AS meterid,
           item ->> 'resourceURI' AS resourceuri,
           {number("(item ->> 'quantity')", "DOUBLE")} AS quantity,
           {number("(item ->> 'billingPreTaxTotal')", "DOUBLE")} AS billingpretaxtotal,
           DATE '2024-06-01' AS billing_month, complete
    FROM {unnest_items(followed_pages("usage_pages"))}
"""

INFER_LINE_SCHEMA = f"""
    WITH items AS (FROM {unnest_items(latest_pages("line_pages"))} WHERE json_type(item) = 'OBJECT'),
    fields AS (SELECT DISTINCT unnest(json_keys(item)) AS field_name FROM items),
    cells AS (
        SELECT invoiceid, field_name, json_type(item, '$."' || field_name || '"') AS kind,
               CASE WHEN kind IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(kind)
                    WHEN kind = 'VARCHAR' THEN 'string'
                    WHEN kind <> 'NULL' THEN 'number' END AS name
        FROM items, fields
    )
    SELECT invoiceid, field_name, count(*) AS item_count, count(kind) AS present_count,
           count(*) FILTER (kind = 'NULL') AS null_count,
           string_agg(DISTINCT name, ',' ORDER BY name) AS json_types
    FROM cells GROUP BY ALL
"""


def _page_chains(feed: str) -> str:
    return f"""(
        WITH pages AS (FROM {latest_pages(feed)}),
        walks AS (
            SELECT fetch_id, bool_or(complete) AS complete, max(page_no) + 1 AS next_page
            FROM {followed_pages(feed)} GROUP BY ALL
        ),
        landings AS (
            SELECT fetch_id, arg_max(invoiceid, page_id) AS invoice, count(*) AS landed
            FROM {feed} GROUP BY ALL
        )
        SELECT '{feed}' AS feed, fetch_id, invoice AS invoiceid, count(*) AS page_count,
               landed - count(*) AS retry_count, coalesce(sum(len(items)), 0)::BIGINT AS item_count,
               CASE WHEN complete THEN 'complete'
                    WHEN bool_or(page_no = coalesce(next_page, 1)) THEN 'unreadable'
                    ELSE 'missing' END AS status,
               CASE WHEN complete IS NOT true THEN coalesce(next_page, 1) END AS resume_page
        FROM pages JOIN landings USING (fetch_id) LEFT JOIN walks USING (fetch_id)
        GROUP BY fetch_id, invoice, landed, complete, next_page
    )"""


CHECK_PAGE_CHAINS = f"""
    SELECT * FROM {_page_chains("line_pages")} UNION ALL SELECT * FROM {_page_chains("usage_pages")}
"""

UPSERT_INVOICES = f"""
    WITH stored AS (SELECT * EXCLUDE (src_pos) FROM {LATEST_INVOICE_RECORDS}),
    incoming AS (
        SELECT * EXCLUDE (src_pos) FROM {PAGED_LISTING} WHERE id IS NOT NULL
        QUALIFY src_pos = max(src_pos) OVER (PARTITION BY id)
    ),
    changed AS (FROM incoming EXCEPT FROM stored)
    SELECT *, if(id IN (SELECT id FROM stored), 'updated', 'inserted') AS outcome FROM changed
    UNION ALL
    SELECT *, 'unchanged' FROM stored WHERE id NOT IN (SELECT id FROM changed)
"""

_MERGED_LINES_CTES = f"""
    followed AS (FROM {followed_pages("line_pages")}),
    fetched AS (
        SELECT invoiceid,
               bool_and(fetch_id IN (SELECT fetch_id FROM followed WHERE complete)) AS arrived
        FROM line_pages GROUP BY ALL
    ),
    merged AS (
        SELECT invoiceid, customername, totalforcustomer FROM invoice_lines
        WHERE invoiceid NOT IN (SELECT invoiceid FROM fetched WHERE arrived)
        UNION ALL
        SELECT invoiceid, {line_values(["customerName", "totalForCustomer"])}
        FROM {unnest_items("followed")}
        WHERE invoiceid IN (SELECT invoiceid FROM fetched WHERE arrived)
    )"""

DIFF_REFETCHED_LINES = f"""
    WITH {_MERGED_LINES_CTES},
    sides AS (
        SELECT * EXCLUDE (line_id), true AS is_stored FROM invoice_lines
        UNION ALL
        SELECT invoiceid, {LINE_VALUES}, false FROM {unnest_items("followed")}
    )
    SELECT * EXCLUDE (is_stored), count(*) FILTER (is_stored) AS stored_copies,
           count(*) FILTER (NOT is_stored) AS refetched_copies
    FROM sides WHERE invoiceid IN (SELECT invoiceid FROM fetched WHERE arrived)
    GROUP BY ALL HAVING stored_copies <> refetched_copies
"""

MERGE_REFETCHED_INVOICES = f"""
    WITH {_MERGED_LINES_CTES},
    totals AS (
        SELECT invoiceid, count(*) AS n, sum(totalforcustomer) AS total FROM merged GROUP BY ALL
    )
    SELECT invoiceid,
           CASE WHEN arrived IS NULL THEN 'untouched' WHEN NOT arrived THEN 'held'
                WHEN invoiceid IN (SELECT invoiceid FROM invoice_lines) THEN 'replaced'
                ELSE 'inserted' END AS outcome,
           coalesce(n, 0) AS line_count, total
    FROM totals FULL JOIN fetched USING (invoiceid)
"""

CLOSE_BILLING_MONTH = f"""
    WITH {_MERGED_LINES_CTES},
    lines AS (
        SELECT merged.*, left(billingperiodstartdate, 7) AS period
        FROM merged JOIN ({UPSERT_INVOICES}) ON invoiceid = id WHERE id LIKE 'G%'
    )
    SELECT * EXCLUDE (line_count) FROM {reconciliation("lines", "2024-09", "2024-10")}
"""
