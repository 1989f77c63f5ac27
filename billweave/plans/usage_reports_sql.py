"""DuckDB SQL equivalents of the queries in :mod:`billweave.plans.usage_reports`."""

from billweave.plans.shared_sql import COST, json_object, month

USAGE_COST_ROLLUP = f"""
    SELECT (4 - bit_count(grouping(billing_month, customerid, subscriptionid, metercategory)))
               ::INTEGER AS depth,
           billing_month, customerid, subscriptionid, metercategory, count(*) AS row_count,
           coalesce({COST}, 0) AS cost
    FROM daily_usage GROUP BY ROLLUP (billing_month, customerid, subscriptionid, metercategory)
"""

CUSTOMER_NAME_HISTORY = """
    WITH monthly AS (
        SELECT customerid, billing_month, customername FROM daily_usage
        WHERE customerid IS NOT NULL AND customername IS NOT NULL GROUP BY 1, 2, 3
        QUALIFY row_number() OVER (
            PARTITION BY customerid, billing_month ORDER BY count(*) DESC, customername) = 1
    ),
    changes AS (
        FROM monthly QUALIFY customername IS DISTINCT FROM
            lag(customername) OVER (PARTITION BY customerid ORDER BY billing_month)
    )
    SELECT customerid, (row_number() OVER in_order)::INTEGER AS version, customername,
           billing_month AS valid_from, lead(billing_month) OVER in_order AS valid_to
    FROM changes WINDOW in_order AS (PARTITION BY customerid ORDER BY billing_month)
"""

CUSTOMER_DAYS = f"""(
    SELECT customerid, usagedate, {COST} AS cost FROM daily_usage
    WHERE customerid IS NOT NULL AND usagedate IS NOT NULL GROUP BY ALL
)"""

MONTH_TO_DATE_SPEND = f"""
    WITH days AS (FROM {CUSTOMER_DAYS}),
    calendar AS (
        SELECT customerid, month,
               unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS usagedate
        FROM (SELECT DISTINCT customerid, {month("usagedate")} AS month FROM days)
    )
    SELECT customerid, usagedate, coalesce(cost, 0) AS day_cost,
           sum(day_cost) OVER (PARTITION BY customerid, month ORDER BY usagedate) AS running_cost,
           running_cost::DOUBLE * day(last_day(usagedate)) / day(usagedate) AS projected_cost
    FROM calendar LEFT JOIN days USING (customerid, usagedate)
    WHERE usagedate <= (SELECT max(usagedate) FROM days)
"""

DETECT_SPEND_SPIKES = f"""
    WITH days AS (
        SELECT subscriptionid, usagedate, {COST} AS day_cost FROM daily_usage GROUP BY ALL
    ),
    history AS (
        SELECT subscriptionid, today.usagedate, today.day_cost, past.day_cost AS past_cost,
               quantile_disc(past.day_cost, 0.5)
                   OVER (PARTITION BY subscriptionid, today.usagedate) AS baseline
        FROM days today JOIN days past USING (subscriptionid)
        WHERE today.usagedate - past.usagedate BETWEEN 1 AND 28
    )
    SELECT subscriptionid, usagedate, day_cost, baseline,
           quantile_disc(abs(past_cost - baseline), 0.5) AS spread
    FROM history GROUP BY ALL
    HAVING count(*) >= 14 AND day_cost > 2 * baseline AND day_cost > baseline + 5 * spread
"""

_TAGS = f"""
    members AS (
        SELECT tags, document, unnest(json_keys(document)) AS name
        FROM (SELECT DISTINCT tags, {json_object("tags")} AS document FROM daily_usage)
    ),
    texts AS (
        SELECT tags, name, document ->> ('$."' || name || '"') AS text FROM members
        WHERE json_type(document, '$."' || name || '"') = 'VARCHAR'
    )"""

COST_BY_TAG = f"""
    WITH {_TAGS},
    pairs AS (SELECT DISTINCT tags, lower(trim(name, ' ')) AS tag_key, text AS tag_value FROM texts)
    SELECT billing_month, customerid, tag_key, tag_value, count(*) AS row_count, {COST} AS cost
    FROM daily_usage LEFT JOIN pairs USING (tags) GROUP BY ALL
"""

ALLOCATE_UNTAGGED_COST = f"""
    WITH {_TAGS},
    centres AS (
        SELECT billing_month, customerid, text AS costcenter, {COST} AS cost
        FROM daily_usage
        LEFT JOIN (FROM texts WHERE name = 'costcenter' AND text <> '') USING (tags) GROUP BY ALL
    ),
    pooled AS (
        SELECT *, coalesce(sum(cost) FILTER (costcenter IS NULL) OVER customer, 0) AS untagged,
               sum(cost) FILTER (costcenter IS NOT NULL AND cost > 0) OVER customer AS basis
        FROM centres WINDOW customer AS (PARTITION BY billing_month, customerid)
    )
    SELECT billing_month, customerid, costcenter, cost AS direct_cost,
           if(cost > 0, untagged::DOUBLE * cost::DOUBLE / basis::DOUBLE, 0) AS allocated_cost
    FROM pooled WHERE costcenter IS NOT NULL
    UNION ALL
    SELECT billing_month, customerid, NULL, 0, untagged::DOUBLE
    FROM pooled WHERE costcenter IS NULL AND basis IS NULL
"""

_RESOURCE_ROWS = (
    "(SELECT *, lower(resourceuri) AS resource FROM daily_usage WHERE resource <> '')"
)

TOP_RESOURCES_BY_CUSTOMER = f"""
    WITH costs AS (
        SELECT billing_month, customerid, resource, {COST} AS cost
        FROM {_RESOURCE_ROWS} WHERE customerid IS NOT NULL GROUP BY ALL
    )
    SELECT billing_month, customerid,
           (row_number() OVER (customer ORDER BY cost DESC, resource))::INTEGER AS cost_rank,
           resource, cost, cost::DOUBLE / nullif(sum(cost) OVER customer, 0)::DOUBLE AS share
    FROM costs WINDOW customer AS (PARTITION BY billing_month, customerid) QUALIFY cost_rank <= 5
"""

RESOURCE_INVENTORY = f"""
    WITH resources AS (
        SELECT resource, string_split(resource, '/') AS parts,
               first(customerid ORDER BY usagedate DESC NULLS LAST, customerid)
                   FILTER (customerid IS NOT NULL) AS customerid,
               min(usagedate) AS first_day, max(usagedate) AS last_day,
               count(DISTINCT usagedate) AS active_days, {COST} AS cost
        FROM {_RESOURCE_ROWS} GROUP BY resource
    )
    SELECT resource, parts[list_position(parts, 'resourcegroups') + 1] AS resource_group,
           parts[list_position(parts, 'providers') + 1] AS service,
           parts[list_position(parts, 'providers') + 2] AS resource_type,
           customerid, first_day, last_day, active_days, cost
    FROM resources
"""

FIND_USAGE_GAPS = f"""
    SELECT resource, usagedate + 1 AS gap_start,
           lead(usagedate) OVER (PARTITION BY resource ORDER BY usagedate) - 1 AS gap_end,
           (gap_end - usagedate)::INTEGER AS gap_days
    FROM (SELECT DISTINCT resource, usagedate FROM {_RESOURCE_ROWS} WHERE usagedate IS NOT NULL)
    QUALIFY gap_days > 0
"""

AUDIT_USAGE_RATING = """
    WITH tests AS (
        SELECT billing_month, subscriptionid,
               CASE WHEN isfinite(quantity) AND isfinite(effectiveunitprice)
                     AND isfinite(pricingpretaxtotal)
                    THEN abs(quantity * effectiveunitprice - pricingpretaxtotal) > 0.01
                    END AS rating,
               CASE WHEN isfinite(pricingpretaxtotal) AND isfinite(pctobcexchangerate)
                     AND isfinite(billingpretaxtotal)
                    THEN abs(pricingpretaxtotal * pctobcexchangerate - billingpretaxtotal) > 0.01
                    END AS conversion
        FROM daily_usage
    )
    SELECT billing_month, subscriptionid, count(*) AS row_count,
           count(*) FILTER (rating) AS misrated, count(*) FILTER (conversion) AS misconverted,
           count(*) FILTER (rating IS NULL OR conversion IS NULL) AS unchecked
    FROM tests GROUP BY ALL
"""

CREDIT_AND_BENEFIT_SAVINGS = """
    SELECT billing_month, customerid, credittype, benefittype, count(*) AS row_count,
           count(*) FILTER (priced) AS priced_rows,
           coalesce(sum(quantity * unitprice * pctobcexchangerate) FILTER (priced), 0) AS list_cost,
           coalesce(sum(quantity * (unitprice - effectiveunitprice) * pctobcexchangerate)
                    FILTER (priced), 0) AS savings
    FROM (
        SELECT *, isfinite(quantity) AND isfinite(unitprice) AND isfinite(effectiveunitprice)
                  AND isfinite(pctobcexchangerate) AS priced
        FROM daily_usage
    ) GROUP BY ALL
"""

REVALUE_USAGE_AT_DAILY_RATE = """
    WITH rates AS (
        SELECT pricingcurrency, billingcurrency,
               (pctobcexchangeratedate AT TIME ZONE 'UTC')::DATE AS day,
               max(pctobcexchangerate) AS rate
        FROM daily_usage WHERE isfinite(pctobcexchangerate) AND pctobcexchangerate > 0 GROUP BY ALL
    ),
    rated AS (
        SELECT *, (
            SELECT arg_max(rate, day) FROM rates
            WHERE rates.pricingcurrency = u.pricingcurrency
              AND rates.billingcurrency = u.billingcurrency AND day <= u.usagedate) AS rate
        FROM daily_usage u
    )
    SELECT billing_month, customerid, billingcurrency, count(*) FILTER (valued) AS valued_rows,
           count(*) FILTER (valued IS NOT true) AS unvalued_rows,
           coalesce(sum(billingpretaxtotal) FILTER (valued), 0) AS billed_cost,
           coalesce(sum(pricingpretaxtotal * rate) FILTER (valued), 0) AS revalued_cost
    FROM (
        SELECT *, rate IS NOT NULL AND isfinite(pricingpretaxtotal)
                  AND isfinite(billingpretaxtotal) AS valued
        FROM rated
    ) GROUP BY ALL
"""

METER_PRICE_HISTORY = """
    WITH days AS (
        SELECT meterid, usagedate, max(unitprice) AS unitprice FROM daily_usage
        WHERE meterid IS NOT NULL AND usagedate IS NOT NULL AND isfinite(unitprice) GROUP BY ALL
    ),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY meterid ORDER BY usagedate)
                  - row_number() OVER (PARTITION BY meterid, unitprice ORDER BY usagedate) AS island
        FROM days
    )
    SELECT meterid, min(usagedate) AS first_day, max(usagedate) AS last_day, unitprice,
           lag(unitprice) OVER (PARTITION BY meterid ORDER BY min(usagedate)) AS previous_price
    FROM islands GROUP BY meterid, unitprice, island
"""

SIZE_USAGE_COMMITMENTS = f"""
    WITH demands AS (
        SELECT customerid, metercategory, greatest({COST}, 0)::DECIMAL(26, 6) AS demand
        FROM daily_usage
        WHERE usagedate BETWEEN '2024-06-01' AND '2024-08-31'
          AND coalesce(benefittype, '') NOT IN ('SavingsPlan', 'Reservation')
        GROUP BY customerid, metercategory, usagedate
    ),
    sizes AS (SELECT DISTINCT customerid, metercategory, unnest([demand, 0]) AS size FROM demands),
    tried AS (
        SELECT customerid, metercategory, size, sum(demand) AS on_demand_cost,
               0.7 * 92 * size + sum(greatest(demand - size, 0))::DECIMAL(30, 6) AS paid
        FROM sizes JOIN demands USING (customerid, metercategory)
        GROUP BY customerid, metercategory, size
    )
    SELECT customerid, metercategory, on_demand_cost, size::DECIMAL(38, 6) AS commitment,
           round(on_demand_cost::DECIMAL(30, 6) - paid, 2)::DECIMAL(38, 2) AS savings
    FROM tried
    QUALIFY row_number() OVER (PARTITION BY customerid, metercategory ORDER BY paid, size) = 1
"""
