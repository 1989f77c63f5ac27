"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from billweave.operators import pages, usage
from billweave.plans import invoice_reports, reconciliation, steps, usage_reports
from billweave.runtime import session_settings
from billweave.sources.tables import read_table


@pytest.fixture
def explain(spark, data_root, capsys):
    """Return a helper that captures a plan function's physical plan with auto-broadcast off."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "9999",
    }

    def get_physical_plan(plan_fn) -> str:
        with session_settings(spark, settings):
            plan_fn(spark, f"{data_root}/sf0.001").explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_reconciliation_uses_one_pruned_scan_and_one_shuffle_of_partial_sums(explain):
    plan = explain(steps.join_period_totals)
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan and "partial_sum" in plan
    assert re.search(r"PushedFilters: \[[^\]]*In\(invoiceid", plan)
    assert (
        "struct<invoiceid:string,customername:string,totalforcustomer:decimal(24,10)>"
        in plan
    )


def test_page_deduplication_does_not_sort_or_shuffle_bodies(explain):
    plan = explain(
        lambda spark, data_dir: pages.latest_landings(
            read_table(spark, data_dir, "line_pages")
        )
    )
    assert "body" in plan and not re.search(r"Sort|Exchange hashpartitioning", plan)


def test_invoice_filter_is_pushed_down_to_line_scan(explain):
    plan = explain(steps.first_matching_invoice)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(invoiceid", plan)


def test_overlapping_charge_joins_split_skewed_product_keys(explain):
    plan = explain(invoice_reports.find_overlapping_charges)
    join_keys = re.findall(r"SortMergeJoin \[([^\]]*)", plan)
    assert any("_salt" in keys for keys in join_keys) and any(
        "slice" in keys for keys in join_keys
    )


def test_top_resources_applies_group_limit_before_shuffle(explain):
    assert re.search(
        r"WindowGroupLimit .* Partial", explain(usage_reports.top_resources_by_customer)
    )


def test_preview_avoids_global_sort(explain):
    assert "TakeOrderedAndProject" in explain(reconciliation.preview_period_union)


def test_filtering_parsed_lines_does_not_reparse_json(explain):
    def parse(spark, data_dir):
        return usage.parse_lines(read_table(spark, data_dir, "export_lines"))

    def parse_and_filter(spark, data_dir):
        return parse(spark, data_dir).filter("reason IS NULL AND quantity > 0")

    assert (
        explain(parse_and_filter).count("from_json")
        == explain(parse).count("from_json")
        > 0
    )


@pytest.mark.parametrize(
    "plan",
    [
        invoice_reports.find_duplicate_charges,
        invoice_reports.find_overlapping_charges,
        invoice_reports.upcoming_renewals,
        invoice_reports.amortize_charges,
        invoice_reports.audit_invoice_selection,
        reconciliation.reconcile_all_periods,
        usage_reports.allocate_untagged_cost,
        usage_reports.resource_inventory,
        usage_reports.revalue_usage_at_daily_rate,
    ],
)
def test_plan_avoids_windows_cartesian_joins_nested_loops_and_python_udfs(
    explain, plan
):
    assert not re.search(r"Window |Cartesian|NestedLoop|Python", explain(plan))
