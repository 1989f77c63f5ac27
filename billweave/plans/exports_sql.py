"""DuckDB reference queries for :mod:`billweave.plans.exports`."""

from billweave.plans.shared_sql import COST, EXPORT_CTES, USAGE_VALUES, usage_value

EXPAND_MANIFESTS = r"""
    WITH manifests AS (
        SELECT DISTINCT id AS export_id, blobs,
               CASE WHEN regexp_matches(rootdirectory, '^https?://')
                    THEN string_split(regexp_replace(rootdirectory, '[?#].*', ''), '/') END AS parts
        FROM export_manifests
    ),
    files AS (
        SELECT *, unnest(if(len(blobs) > 0, range(1, len(blobs) + 1), [0]))::INTEGER AS blob_pos
        FROM manifests
    )
    SELECT export_id, blob_pos, blobs[blob_pos].name AS blob_name,
           'https://' || parts[3] AS account_url,
           trim(array_to_string(parts[4:], '/'), '/') AS container_path,
           account_url || '/' || container_path || '/' || blob_name AS file_url,
           nullif(regexp_extract('/' || container_path, '/PartnerTenantId=([^/]*)', 1), '')
               AS tenant_id,
           try_strptime(regexp_extract('/' || container_path || '/', '/BillingMonth=(\d{6})/', 1)
                        || '01', '%Y%m%d')::DATE AS billing_month,
           nullif(regexp_extract('/' || container_path, '/Currency=([^/]*)', 1), '') AS currency
    FROM files
"""

CONFORM_USAGE_RECORDS = f"""
    WITH {EXPORT_CTES}
    SELECT rootdirectory, blob_name, line_no, {USAGE_VALUES}, DATE '2024-10-01' AS billing_month
    FROM checked_lines
    WHERE record IS NOT NULL
      AND list_has_all(string_split(rootdirectory, '/'), ['Currency=INR', 'BillingMonth=202410'])
"""

QUARANTINE_EXPORT_LINES = rf"""
    WITH {EXPORT_CTES}
    SELECT rootdirectory, blob_name, line_no, line_text,
           CASE WHEN regexp_full_match(line_text, '[\s\v]*') THEN 'blank'
                WHEN record IS NULL THEN 'not_object'
                WHEN bad_number IS NOT NULL THEN 'bad_number' ELSE 'bad_time' END AS reason,
           coalesce(bad_number, bad_time) AS field_name
    FROM checked_lines WHERE is_bad
"""

SNAPSHOT_LATEST_EXPORT = f"""
    WITH {EXPORT_CTES}
    SELECT export_id, line_text FROM listed JOIN export_lines USING (rootdirectory, blob_name)
    WHERE export_id = (
        SELECT export_id FROM landed_exports WHERE currency = 'INR'
        ORDER BY createddatetime DESC, export_id DESC LIMIT 1)
"""

AUDIT_EXPORT_FILES = """
    WITH listed AS (
        SELECT rootdirectory, blob.name AS blob_name, count(DISTINCT id) AS manifests,
               bool_or(blobcount <> len(blobs)) AS wrong_count
        FROM (SELECT *, unnest(blobs) AS blob FROM export_manifests) GROUP BY ALL
    ),
    landed AS (SELECT rootdirectory, blob_name, count(*) AS lines FROM export_lines GROUP BY ALL)
    SELECT rootdirectory, blob_name, coalesce(manifests, 0) AS manifest_count,
           coalesce(lines, 0) AS line_count,
           CASE WHEN lines IS NULL THEN 'missing' WHEN manifests IS NULL THEN 'unlisted'
                ELSE 'ok' END AS status,
           coalesce(wrong_count, false) AS miscounted
    FROM listed FULL JOIN landed USING (rootdirectory, blob_name)
"""

EXPORT_ROW_COUNT_TREND = f"""
    WITH {EXPORT_CTES}
    SELECT export_id, billing_month, currency, createddatetime, row_count,
           row_count - lag(row_count) OVER (
               PARTITION BY billing_month, currency ORDER BY createddatetime, export_id) AS growth,
           CASE sign(growth) WHEN 1 THEN 'grew' WHEN 0 THEN 'stalled' WHEN -1 THEN 'shrank'
                ELSE 'first' END AS trend
    FROM landed_exports WHERE billing_month IS NOT NULL AND currency IS NOT NULL
"""

_SERIES_CTE = """
    series AS (
        SELECT export_id, createddatetime, lag(export_id) OVER in_order AS prev_export_id,
               last(export_id) OVER (in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
                   AS final_export_id
        FROM sound_exports WHERE month_text IS NOT NULL AND currency IS NOT NULL
        WINDOW in_order AS (PARTITION BY month_text, currency ORDER BY createddatetime, export_id)
    )"""

DIFF_EXPORT_SNAPSHOTS = f"""
    WITH {EXPORT_CTES}, {_SERIES_CTE},
    groups AS (
        SELECT export_id AS of_export, struct_pack(subscriptionid, resourceuri, meterid, usagedate)
                   AS key,
               count(*) AS n, {COST} AS cost
        FROM (SELECT export_id, {USAGE_VALUES} FROM listed_lines) GROUP BY ALL
    ),
    pairs AS (SELECT export_id, prev_export_id FROM series WHERE prev_export_id IS NOT NULL)
    SELECT export_id, unnest(key), prev_export_id,
           CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed'
                ELSE 'restated' END AS change_type,
           coalesce(a.n, 0) AS prev_rows, coalesce(b.n, 0) AS curr_rows,
           coalesce(a.cost, 0) AS prev_cost, coalesce(b.cost, 0) AS curr_cost
    FROM (FROM pairs JOIN groups ON of_export = prev_export_id) a
    FULL JOIN (FROM pairs JOIN groups ON of_export = export_id) b
        USING (export_id, prev_export_id, key)
    WHERE prev_rows <> curr_rows OR prev_cost <> curr_cost
"""

USAGE_ARRIVAL_CURVE = f"""
    WITH {EXPORT_CTES}, {_SERIES_CTE},
    days AS (
        SELECT export_id, {usage_value("UsageDate")} AS usagedate, count(*) AS n
        FROM listed_lines WHERE usagedate IS NOT NULL GROUP BY ALL
    )
    SELECT own.export_id, own.usagedate,
           ((createddatetime AT TIME ZONE 'UTC')::DATE - own.usagedate)::INTEGER AS age_days,
           own.n AS row_count, coalesce(newest.n, 0) AS final_rows, own.n / newest.n AS completeness
    FROM series JOIN days own USING (export_id)
    LEFT JOIN days newest ON newest.export_id = final_export_id AND newest.usagedate = own.usagedate
"""
