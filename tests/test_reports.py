"""Tests for reports with no reference SQL, using brute-force results or error bounds."""

import itertools
import random
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from billweave.analytics import customers, estimates, spend_change
from billweave.analytics.exports import approx_heavy_subscriptions
from billweave.analytics.spend import usage_cost_rollup
from billweave.plans import exports, usage_reports
from billweave.plans.shared_sql import COST, json_object
from billweave.schemas import USAGE
from tests.builders import (
    export_directory,
    export_file,
    line,
    collect_sorted_rows,
    table,
    usage,
)
from tests.comparison import run_sql


def is_near(estimate: int, truth: int) -> bool:
    return (
        estimate == 0 if truth == 0 else abs(estimate - truth) <= max(1, 0.05 * truth)
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_similar_names_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(4)
    alphabet = ["a", "b", "A", " ", "é", "e\u0301", "\U0001f600"]
    names = ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(200)]
    names += ["x" * 150 + middle + "y" * 150 for middle in ["", "1", "2", "12"]]
    ids_by_name = defaultdict(set)
    rows = [
        line(name=name, customerid=rng.choice([*"pqrstu", None]))
        for name in [*names, None]
    ]
    for row in rows:
        ids_by_name[row["customername"]] |= {row["customerid"]} - {None}

    normalized = {
        name: unicodedata.normalize("NFC", name).lower().strip(" ") for name in names
    }
    expected = [
        (a, b, distance, bool(ids_by_name[a] & ids_by_name[b]))
        for a, b in itertools.combinations(
            sorted(name for name in normalized if normalized[name]), 2
        )
        if (distance := edit_distance(normalized[a], normalized[b])) <= 1
    ]
    result_df = customers.similar_customer_names(table(spark, "invoice_lines", rows))
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize("tables", ["sf0.1", "awkward"])
def test_active_resource_estimates_are_within_five_percent(
    spark, data_root, table_folders, tables
):
    data_dir = table_folders.get(tables, f"{data_root}/{tables}")
    exact_sql = """
        SELECT ['month_category', 'month', 'category', 'all']
                   [grouping(billing_month, metercategory) + 1],
               billing_month, metercategory, count(*),
               count(DISTINCT nullif(lower(resourceuri), '')),
               count(DISTINCT nullif(subscriptionid, ''))
        FROM daily_usage GROUP BY CUBE (billing_month, metercategory)
    """
    exact_rows = [
        tuple(row.values()) for row in run_sql(exact_sql, data_dir).to_pylist()
    ]
    approx_rows = usage_reports.approx_active_resources(spark, data_dir).collect()
    approx_counts = {row[:4]: row[4:] for row in approx_rows}
    assert len(approx_rows) == len(exact_rows)
    assert all(
        all(map(is_near, approx_counts[exact[:4]], exact[4:])) for exact in exact_rows
    )


def test_estimates_are_zero_without_active_resources(spark):
    usage_df = table(
        spark,
        "daily_usage",
        [usage(None, resourceuri="", subscriptionid=""), usage(None)],
    )
    sketches_df = estimates.activity_sketches(usage_df)
    columns = ("grain", "row_count", "resources", "subscriptions")
    grains = ["all", "category", "month", "month_category"]
    result_df = estimates.estimate_active_resources(sketches_df)
    assert collect_sorted_rows(result_df, *columns) == [
        (grain, 2, 0, 0) for grain in grains
    ]
    no_usage_df = estimates.estimate_active_resources(sketches_df.limit(0))
    assert collect_sorted_rows(no_usage_df, *columns) == [("all", 0, 0, 0)]


def test_rollup_of_empty_input_returns_grand_total_row(spark):
    rollup_df = usage_cost_rollup(table(spark, "daily_usage", []))
    assert collect_sorted_rows(rollup_df) == [(0, None, None, None, None, 0, 0)]


def test_approx_quantiles_are_within_rank_error_bound(spark):
    rng = random.Random(6)
    costs = sorted(
        [0.0] * 3_000 + [rng.lognormvariate(0, 3) - 1 for _ in range(17_000)]
    )
    rows = [usage(None, cost) for cost in [*costs, None, float("nan"), float("-inf")]]
    rng.shuffle(rows)
    (stats,) = estimates.approx_cost_quantiles(
        table(spark, "daily_usage", rows)
    ).collect()
    assert (stats.row_count, stats.min_cost, stats.max_cost) == (
        len(costs),
        costs[0],
        costs[-1],
    )
    for quantile, value in [(0.5, stats.p50), (0.9, stats.p90), (0.99, stats.p99)]:
        assert value in costs
        assert bisect_right(costs, value) >= (quantile - 0.005) * len(costs)
        assert bisect_left(costs, value) <= (quantile + 0.005) * len(costs)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_column_profiles_match_exact_counts_within_tolerance(
    spark, table_folders, tables
):
    data_dir = table_folders[tables]
    exact_sql = " UNION ALL ".join(
        f"""SELECT billing_month, '{name}', count(*), count(*) - count({name}),
                   count(*) FILTER ({name}::VARCHAR = ''), count(DISTINCT {name})
            FROM daily_usage GROUP BY ALL""" for name in USAGE.names[:-1]
    )
    exact_rows = [
        tuple(row.values()) for row in run_sql(exact_sql, data_dir).to_pylist()
    ]
    profile_rows = usage_reports.profile_usage_columns(spark, data_dir).collect()
    approx_counts = {row[:-1]: row[-1] for row in profile_rows}
    assert len(profile_rows) == len(exact_rows)
    assert all(is_near(approx_counts[exact[:-1]], exact[-1]) for exact in exact_rows)


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter(
        {"a": 6_000, "b": 200, "c": 99, **{str(n): 1 for n in range(13_701)}}
    )
    records = [{"SubscriptionId": name} for name in counts.elements()]
    random.Random(7).shuffle(records)
    invalid_records = [
        {"SubscriptionId": 5},
        {"SubscriptionId": None},
        {},
        '{"SubscriptionId": "a"',
        "",
    ]
    lines = export_file("big", records + invalid_records) + export_file(
        "small", [{"SubscriptionId": "c"}]
    )
    actual = collect_sorted_rows(
        approx_heavy_subscriptions(table(spark, "export_lines", lines))
    )
    big_dir = export_directory("big")
    small_dir = export_directory("small")
    assert [row[:3] for row in actual] == [
        (big_dir, "a", 20_000),
        (big_dir, "b", 20_000),
        (small_dir, "c", 1),
    ]
    assert [row[3] for row in actual] == pytest.approx([6_000, 200, 1], abs=100)


def test_heavy_hitters_in_sample_exports_are_within_error_bounds(spark, table_folders):
    data_dir = table_folders["sample"]
    shares_sql = f"""
        SELECT rootdirectory, id,
               count(*) / sum(count(*)) OVER (PARTITION BY rootdirectory) AS share
        FROM (SELECT *, {json_object("line_text")} ->> 'SubscriptionId' AS id FROM export_lines)
        WHERE id IS NOT NULL GROUP BY 1, 2
    """
    shares = (
        run_sql(shares_sql, data_dir)
        .to_pandas()
        .set_index(["rootdirectory", "id"])
        .share
    )
    actual = {
        row[:2] for row in exports.approx_heavy_subscriptions(spark, data_dir).collect()
    }
    assert (
        set(shares.index[shares >= 0.01])
        <= actual
        <= set(shares.index[shares >= 0.005])
    )


def test_injected_spend_changes_are_ranked_first(spark):
    rows = []
    for customer, region, team in itertools.product("abcd", ["North", "South"], "xyz"):
        dims = {
            "customerid": customer,
            "resourcelocation": region,
            "tags": f'{{"Team":"{team}"}}',
        }
        increase = 90 if (region, team) == ("South", "x") else 0
        decrease = 8 if (customer, region) == ("b", "North") else 0
        rows += [
            usage("2024-07-09", 10, **dims),
            usage("2024-08-09", 10 + increase - decrease, **dims),
        ]
    rows += [usage("2024-08-09", 0.5, customerid=None), usage("2024-06-09", 999)]
    steps_df = spend_change.explain_spend_change(
        table(spark, "daily_usage", rows), "2024-08"
    )
    assert collect_sorted_rows(
        steps_df, "step", "customerid", "region", "tag", "change"
    ) == [
        (1, None, "south", "team=x", 360),
        (2, "b", "north", None, -24),
        (3, None, None, None, 0.5),
    ]


def test_spend_change_steps_sum_to_totals_and_match_exhaustive_search(
    spark, data_root, monkeypatch
):
    data_dir = f"{data_root}/sf0.01"
    monthly_totals = run_sql(
        f"SELECT billing_month, {COST} FROM daily_usage GROUP BY 1", data_dir
    )
    cost_by_month = dict(tuple(row.values()) for row in monthly_totals.to_pylist())
    steps = usage_reports.explain_spend_change(spark, data_dir).collect()
    assert len(steps) == 6
    assert sum(step.prev_cost for step in steps) == cost_by_month[date(2024, 7, 1)]
    assert sum(step.curr_cost for step in steps) == cost_by_month[date(2024, 8, 1)]

    monkeypatch.setattr(spend_change, "_SHORTLIST", 1)
    assert usage_reports.explain_spend_change(spark, data_dir).collect() == steps
