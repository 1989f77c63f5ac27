"""DuckDB expressions and subqueries shared by the plans' SQL statements.

The statements favour simplicity over speed, so that they serve as an independent check on the
Spark jobs.
"""

from collections.abc import Iterable

from billweave.operators.pages import BILLED_USAGE_FIELDS
from billweave.schemas import AMOUNT, DATE, DOUBLE, LINE_FIELDS, TIMESTAMP, USAGE_FIELDS


def day(text: str) -> str:
    """Build SQL that parses the leading date of a string, or yields null if it is invalid."""
    return (
        rf"CASE WHEN regexp_matches({text}, '^\d{{4}}-\d\d-\d\d') AND {text} NOT LIKE '0000%' "
        f"THEN try_cast(left({text}, 10) AS DATE) END"
    )


def month(date: str) -> str:
    """Build SQL that truncates a date to the first day of its month."""
    return f"date_trunc('month', {date})::DATE"


def cents(amount: str) -> str:
    """Build SQL that rounds an amount to two decimal places."""
    return f"round({amount}, 2)::DECIMAL(38, 2)"


def json_object(text: str) -> str:
    """Build SQL that yields the string if it is a valid JSON object, otherwise null."""
    return f"CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\\s*\\{{') THEN {text} END"


def number(text: str, sql_type: str) -> str:
    """Build SQL that casts a numeric string to ``sql_type``, or yields null if it is invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {sql_type}) END"


def utc_timestamp(text: str) -> str:
    """Build SQL that parses an ISO-8601 string as a UTC timestamp."""
    pattern = (
        r"\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"
    )
    return f"""CASE WHEN NOT regexp_full_match({text}, '{pattern}') THEN NULL
        WHEN regexp_matches({text}, 'T.*[+-]') THEN try_cast({text} AS TIMESTAMPTZ)
        ELSE try_cast(rtrim({text}, 'Z') AS TIMESTAMP) AT TIME ZONE 'UTC' END"""


def cast_text(text: str, data_type: object) -> str:
    """Build SQL that casts a string to one of the usage table's data types."""
    return {
        DOUBLE: number(text, "DOUBLE"),
        TIMESTAMP: utc_timestamp(text),
        DATE: f"CASE WHEN {utc_timestamp(text)} IS NOT NULL THEN {day(text)} END",
    }.get(data_type, text)


def usage_value(key: str) -> str:
    """Build SQL that extracts and casts a usage field from the JSON column ``record``."""
    return cast_text(f"(record ->> '{key}')", USAGE_FIELDS[key])


def line_values(keys: Iterable[str]) -> str:
    """Build a select list that extracts flat line fields from the JSON column ``item``."""

    def extract_field(key: str) -> str:
        text = f"(item ->> '{key}')"
        return number(text, "DECIMAL(24, 10)") if LINE_FIELDS[key] == AMOUNT else text

    return ", ".join(f"{extract_field(key)} AS {key.lower()}" for key in keys)


def parsed_pages(pages: str) -> str:
    """Build a subquery that parses pages into ``items`` (null if malformed) and ``is_last``."""
    return f"""(
        SELECT * EXCLUDE (body, document), (document ->> 'continuationToken') IS NULL AS is_last,
               CASE WHEN json_type(document -> 'items') = 'ARRAY'
                    THEN json_extract(document, '$.items[*]') END AS items
        FROM (SELECT *, {json_object("body")} AS document FROM {pages})
    )"""


def latest_pages(table: str) -> str:
    """Build a subquery that parses the latest landed version of each page."""
    return parsed_pages(
        f"(FROM {table} QUALIFY page_id = max(page_id) OVER (PARTITION BY fetch_id, page_no))"
    )


def unnest_items(pages: str) -> str:
    """Build a subquery that unnests parsed pages into one row per ``item``, with ``item_pos``."""
    return f"""(
        SELECT * EXCLUDE (items), unnest(items) AS item,
               generate_subscripts(items, 1)::INTEGER AS item_pos
        FROM {pages}
    )"""


def followed_pages(table: str) -> str:
    """Build a subquery that follows pagination from page 1 and flags ``complete`` fetches."""
    return f"""(
        WITH RECURSIVE readable AS (FROM {latest_pages(table)} WHERE items IS NOT NULL),
        walk AS (
            FROM readable WHERE page_no = 1
            UNION ALL
            SELECT readable.* FROM walk JOIN readable
              ON readable.fetch_id = walk.fetch_id AND readable.page_no = walk.page_no + 1
            WHERE NOT walk.is_last
        )
        SELECT *, bool_or(is_last) OVER (PARTITION BY fetch_id) AS complete FROM walk
    )"""


def reconciliation(lines: str, earlier: str, later: str) -> str:
    """Build the reconciliation detail subquery, with ``line_count``; lines need a ``period``."""
    return f"""(
        WITH totals AS (
            SELECT period, customername, sum(totalforcustomer) AS total, count(*) AS lines
            FROM {lines} GROUP BY ALL
        )
        SELECT coalesce(a.customername, b.customername) AS cx_name,
               {cents("a.total")} AS prev_total, {cents("b.total")} AS curr_total,
               {cents("a.total - b.total")} AS diff,
               coalesce(a.lines, 0) + coalesce(b.lines, 0) AS line_count
        FROM (FROM totals WHERE period = '{earlier}') a
        FULL JOIN (FROM totals WHERE period = '{later}') b ON a.customername = b.customername
    )"""


COST = (
    "sum(coalesce(try_cast(billingpretaxtotal AS DECIMAL(38, 6)), 0))::DECIMAL(38, 6)"
)
PERIOD_DATE = day("billingperiodstartdate")
FIRST_CHARGE_DAY = day("chargestartdate")
LAST_CHARGE_DAY = day("chargeenddate")
IS_RECURRING = "coalesce(chargetype IN ('new', 'cycleCharge', 'renew'), false)"
HAS_BAD_CHARGE_DATE = rf"""(chargestartdate <> '' AND NOT ({FIRST_CHARGE_DAY} IS NOT NULL AND
    regexp_full_match(chargestartdate, '.{{10}}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?')))"""

LATEST_INVOICE_RECORDS = (
    "(FROM invoices QUALIFY src_pos = max(src_pos) OVER (PARTITION BY id))"
)

DATED_INVOICES = f"""(
    SELECT id, {PERIOD_DATE} AS period_date, {month(PERIOD_DATE)} AS billing_month
    FROM {LATEST_INVOICE_RECORDS} WHERE period_date IS NOT NULL
)"""

TWO_PERIOD_LINES = f"""(
    SELECT invoice_lines.*, left(billingperiodstartdate, 7) AS period
    FROM invoice_lines JOIN {LATEST_INVOICE_RECORDS} ON invoiceid = id
    WHERE id LIKE 'G%' AND period IN ('2024-07', '2024-08')
)"""

PAGED_LISTING = f"""(
    SELECT row_number() OVER (ORDER BY page_no, item_pos) AS src_pos, item ->> 'id' AS id,
           item ->> 'billingPeriodStartDate' AS billingperiodstartdate,
           item ->> 'billingPeriodEndDate' AS billingperiodenddate,
           item ->> 'documentType' AS documenttype, item ->> 'amendsOf' AS amendsof
    FROM {unnest_items(parsed_pages("invoice_pages"))}
)"""

USAGE_VALUES = ", ".join(f"{usage_value(key)} AS {key.lower()}" for key in USAGE_FIELDS)

BILLED_USAGE_VALUES = ", ".join(
    cast_text(f"(item ->> '{key}')", data_type) + f" AS {key.lower()}"
    for key, data_type in BILLED_USAGE_FIELDS.items()
)


def _first_invalid_field(*data_types: object) -> str:
    cases = " ".join(
        f"WHEN (record ->> '{key}') IS NOT NULL AND {usage_value(key)} IS NULL THEN '{key.lower()}'"
        for key, data_type in USAGE_FIELDS.items()
        if data_type in data_types
    )
    return f"CASE {cases} END"


EXPORT_CTES = rf"""
    checked_lines AS MATERIALIZED (
        SELECT *, {_first_invalid_field(DOUBLE)} AS bad_number,
               {_first_invalid_field(TIMESTAMP, DATE)} AS bad_time,
               record IS NULL OR bad_number IS NOT NULL OR bad_time IS NOT NULL AS is_bad,
               row_number() OVER (PARTITION BY rootdirectory, blob_name ORDER BY line_id) AS line_no
        FROM (SELECT *, {json_object("line_text")} AS record FROM export_lines)
    ),
    exports AS (
        SELECT DISTINCT id AS export_id, createddatetime, rootdirectory, blobs,
               nullif(regexp_extract(rootdirectory, '/BillingMonth=([^/?#]*)', 1), '')
                   AS month_text,
               nullif(regexp_extract(rootdirectory, '/Currency=([^/?#]*)', 1), '') AS currency,
               CASE WHEN regexp_full_match(month_text, '\d{{6}}')
                    THEN try_strptime(month_text || '01', '%Y%m%d')::DATE END AS billing_month
        FROM export_manifests
    ),
    listed AS (
        SELECT DISTINCT export_id, rootdirectory, blob.name AS blob_name
        FROM (SELECT *, unnest(blobs) AS blob FROM exports)
    ),
    landed_exports AS (
        FROM exports JOIN (
            SELECT export_id, count(*) AS row_count
            FROM listed LEFT JOIN export_lines USING (rootdirectory, blob_name)
            GROUP BY ALL HAVING count(*) = count(line_id)
        ) USING (export_id)
    ),
    listed_lines AS (FROM listed JOIN checked_lines USING (rootdirectory, blob_name)),
    sound_exports AS (
        FROM landed_exports WHERE export_id NOT IN (SELECT export_id FROM listed_lines WHERE is_bad)
    ),
    newest_sound AS (
        FROM sound_exports WHERE billing_month IS NOT NULL AND currency IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY billing_month, currency ORDER BY createddatetime DESC, export_id DESC) = 1
    ),
    newest_usage AS (
        SELECT {USAGE_VALUES}, billing_month, currency, export_id
        FROM newest_sound JOIN listed_lines USING (export_id)
    )"""
