"""Test reports on small synthetic datasets against hand-calculated values."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql.functions import col

from billweave.analytics import charges, revenue, spend, subscriptions
from billweave.analytics.billed_usage import customer_usage_margin
from billweave.analytics.commitments import size_usage_commitments
from billweave.analytics.exports import diff_export_snapshots
from billweave.analytics.pages import diff_refetched_lines
from billweave.jobs.reconciliation import publish_invoice_pairs
from billweave.jobs.statements import publish_customer_statements
from billweave.operators.reconcile import period_lines
from billweave.operators.sequences import with_running_total
from billweave.runtime import session_settings
from tests.builders import (
    body,
    list_data_files,
    export_file,
    invoice,
    line,
    manifest,
    page,
    collect_sorted_rows,
    table,
    usage,
)

TWO_INVOICES = [invoice("G1", "2024-07"), invoice("G2", "2024-08")]


def day(month_day: str) -> date:
    return date.fromisoformat(f"2024-{month_day}")


def charge(start: str, end: str, charge_type: str = "cycleCharge", **columns) -> dict:
    period = {
        "chargestartdate": f"2024-{start}T00:00:00Z",
        "chargeenddate": f"2024-{end}T00:00:00Z",
    }
    return line(
        **{
            "subscriptionid": "s",
            "skuname": "Mail",
            "chargetype": charge_type,
            **period,
            **columns,
        }
    )


def lines(spark, *rows: dict):
    return table(spark, "invoice_lines", rows)


def test_unbilled_usage_in_closed_month_has_negative_margin(spark):
    usage_rows = [
        usage("2024-01-05", 100),
        usage("2024-02-05", 70),
        usage("2024-03-05", 10),
    ]
    line_rows = [
        charge("01-01", "01-31", "usage", customerid="c", subtotal=120),
        charge("03-01", "03-31", "usage", customerid="c", subtotal=15),
    ]
    margins_df = customer_usage_margin(
        table(spark, "daily_usage", [*usage_rows, usage("2024-04-05", 999)]),
        lines(spark, *line_rows),
    )
    assert collect_sorted_rows(
        margins_df, "billing_month", "margin", "running_margin"
    ) == [
        (day("01-01"), 20, 20),
        (day("02-01"), -70, -50),
        (day("03-01"), 5, -45),
        (day("04-01"), None, -45),
    ]


def test_detects_billing_gaps_and_overlaps(spark):
    lines_df = lines(
        spark,
        charge("01-01", "02-10"),
        charge("01-30", "02-02"),
        charge("02-11", "02-27"),
        charge("02-28", "03-01", "addQuantity"),
        charge("03-02", "03-31"),
    )
    gaps = collect_sorted_rows(charges.find_unbilled_periods(lines_df))
    assert gaps == [("s", "Mail", day("02-28"), day("03-01"), 3)]
    overlaps = collect_sorted_rows(charges.find_overlapping_charges(lines_df))
    assert overlaps == [(1, 2, "s", "Mail", day("01-30"), 4)]


def test_amortized_amounts_sum_to_subtotal(spark):
    amortized_df = charges.amortize_charges(
        lines(spark, charge("01-31", "03-01", subtotal=100))
    )
    assert collect_sorted_rows(
        amortized_df, "service_month", "days_covered", "amount"
    ) == [
        (day("01-01"), 1, Decimal("3.23")),
        (day("02-01"), 29, Decimal("93.54")),
        (day("03-01"), 1, Decimal("3.23")),
    ]


def test_variance_splits_into_volume_price_and_other_effects(spark):
    lines_df = lines(
        spark,
        charge("07-01", "07-31", quantity=10, total=100),
        charge("08-01", "08-31", invoice_id="G2", quantity=8, total=96),
        charge(
            "08-05", "08-31", "customerCredit", invoice_id="G2", quantity=1, total=-5
        ),
    )
    period_lines_df = period_lines(
        table(spark, "invoices", TWO_INVOICES), lines_df, "2024-07", "2024-08"
    )
    assert collect_sorted_rows(revenue.price_volume_variance(period_lines_df)) == [
        ("s", "Mail", 9, 20, -16, 5)
    ]


def test_revenue_bridge_splits_new_churn_expansion_and_contraction(spark):
    totals = {
        "G1": {"left": 1, "grew": 10, "shrank": 100},
        "G2": {"grew": 30, "shrank": 60, "new": 7},
    }
    line_rows = [
        line(key, total=n, customerid=c)
        for key in totals
        for c, n in totals[key].items()
    ]
    bridge_df = revenue.revenue_bridge(
        table(spark, "invoices", TWO_INVOICES), lines(spark, *line_rows)
    )
    assert collect_sorted_rows(bridge_df) == [(day("08-01"), 111, 7, -1, 20, -40, 97)]


def test_spend_spike_must_exceed_both_thresholds(spark):
    # After 15 days, a median of 10 and median absolute deviation of 3 give thresholds of 20 and 25.
    rows = [
        usage(
            str(day("01-01") + timedelta(days=offset)),
            cost,
            subscriptionid=subscription_id,
        )
        for subscription_id, last_cost in [("calm", 25), ("spike", 26)]
        for offset, cost in enumerate([7, 10, 13] * 5 + [last_cost])
    ]
    spikes_df = spend.detect_spend_spikes(table(spark, "daily_usage", rows))
    assert collect_sorted_rows(spikes_df) == [("spike", day("01-16"), 26, 10, 3)]


def test_export_diff_reports_added_removed_and_restated_rows(spark):
    costs = {
        "1": {"kept": 1, "gone": 2, "restated": 3},
        "2": {"kept": 1, "restated": 4, "late": 5},
    }
    files = [
        export_file(
            key,
            [{"MeterId": m, "BillingPreTaxTotal": n} for m, n in costs[key].items()],
        )
        for key in costs
    ]
    manifests_df = table(
        spark, "export_manifests", [manifest("1", 1), manifest("2", 2)]
    )
    diff_df = diff_export_snapshots(
        manifests_df, table(spark, "export_lines", sum(files, []))
    )
    assert collect_sorted_rows(
        diff_df, "meterid", "change_type", "prev_cost", "curr_cost"
    ) == [
        ("gone", "removed", 2, 0),
        ("late", "added", 0, 5),
        ("restated", "restated", 3, 4),
    ]


def test_refetch_diff_reports_changed_line_counts(spark):
    stored_df = lines(
        spark, line(total=1), line(total=2), line(total=2), line("G2", total=9)
    )
    items = [
        {"customerName": "Alder", "totalForCustomer": total} for total in (1, 2, 3)
    ]
    pages = [page(1, 1, body(*items)), page(2, 1, body(more=True), "G2")]
    diff_df = diff_refetched_lines(stored_df, table(spark, "line_pages", pages))
    counts = collect_sorted_rows(
        diff_df, "totalforcustomer", "stored_copies", "refetched_copies"
    )
    assert counts == [(2, 2, 1), (3, 0, 1)]


def test_seat_history_handles_renewal_addition_cancellation_and_gap(spark):
    lines_df = lines(
        spark,
        charge("01-01", "01-31", quantity=5),
        charge("02-01", "02-29", quantity=5),
        charge("02-10", "02-29", "addQuantity", quantity=2),
        charge("02-20", "02-29", "cancelImmediate", quantity=-7),
        charge("04-01", "04-30", "new", quantity=1),
        charge("01-01", "12-31", "usage", quantity=99),
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(subscriptions.billed_seat_history(lines_df))
    ] == [
        (day("01-01"), day("02-09"), 5, None),
        (day("02-10"), day("02-19"), 7, 2),
        (day("02-20"), day("02-29"), 0, -7),
        (day("04-01"), day("04-30"), 1, 1),
    ]


def test_credits_apply_to_latest_covering_charge(spark):
    credits = [("02-10", -6), ("02-29", -5), ("03-01", -1), ("02-30", -1)]
    lines_df = lines(
        spark,
        charge("01-01", "12-31", subtotal=100),
        *[charge("02-01", "02-29", subtotal=10)] * 2,
        *[
            charge(start, "12-31", "customerCredit", subtotal=amount)
            for start, amount in credits
        ],
    )
    matches_df = subscriptions.match_credits_to_charges(lines_df)
    assert collect_sorted_rows(
        matches_df, "line_id", "charge_line_id", "remaining", "status"
    ) == [
        (4, 2, 4, "covered"),
        (5, 2, -1, "exceeded"),
        (6, 1, 99, "covered"),
        (7, None, None, "unmatched"),
    ]


def test_selects_smallest_commitment_when_costs_tie(spark):
    rows = [usage("2024-01-01", 10), usage("2024-01-02", 6), usage("2024-01-03", 2)]
    rows += [
        usage("2024-01-04", -5),
        usage("2024-01-04", 50, benefittype="Reservation"),
    ]
    # At a 50% discount, any commitment from 2 to 6 reduces the cost from 18 to 16.
    usage_df = table(
        spark, "daily_usage", [{**row, "metercategory": "m"} for row in rows]
    )
    commitments_df = size_usage_commitments(usage_df, day("01-01"), day("01-04"), 0.5)
    assert collect_sorted_rows(commitments_df) == [("c", "m", 18, 2, 2)]


def test_statement_allocates_charge_without_rounding_loss(spark, output, caplog):
    product = {"subscriptionid": "s", "skuname": "Mail"}
    costs = [("/a", 1), ("/B", 0.5), ("/b", 0.5), ("/c", 1), ("/refunded", -1), ("", 9)]
    usage_rows = [
        usage("2024-06-05", cost, resourceuri=uri, **product) for uri, cost in costs
    ]
    lines_df = lines(
        spark,
        charge("06-01", "06-30", "usage", customerid="c", subtotal=100),
        charge("07-01", "07-31", subtotal="0.005"),
    )
    inputs = (
        table(spark, "invoices", TWO_INVOICES),
        lines_df,
        table(spark, "daily_usage", usage_rows),
    )
    statement_df = publish_customer_statements(*inputs, "2024-07", output)
    allocations = [
        (resource, str(amount))
        for resource, amount in collect_sorted_rows(statement_df, "resource", "amount")
    ]
    assert allocations == [
        ("/a", "33.33"),
        ("/b", "33.34"),
        ("/c", "33.33"),
        (None, "0.01"),
    ]
    (totals_file,) = list_data_files(f"{output}/2024-07/customer_totals")
    assert totals_file.read_text() == "customerid,total\n,0.01\nc,100.00\n"
    assert "1 statement lines without a customer" in caplog.text


def test_reconciles_invoice_and_reissue_in_both_directions(spark, output):
    line_rows = [line("G1", "Alder", 1), line("G1", "Birch", 9), line("G1", None, 2)]
    line_rows += [
        line("D/2", "Alder", 3),
        line("D/2", "Birch", 4),
        line("D/2", None, 2),
    ]
    pairs_df = spark.createDataFrame(
        [("G1", "D/2"), ("G1", "D/2"), ("D/2", "G1"), ("x", "y")]
    )
    report = publish_invoice_pairs(pairs_df, lines(spark, *line_rows), output)
    assert collect_sorted_rows(report.header) == [
        ("D/2", "G1", 9, 12, -3),
        ("G1", "D/2", 12, 9, 3),
    ]
    (detail_file,) = list_data_files(f"{output}/pair_line_items/prev=G1/curr=D~2F2")
    diffs = [row.rpartition(",")[2] for row in detail_file.read_text().splitlines()]
    assert diffs == ["diff", "5.00", "-2.00", "", ""]


def test_running_total_accumulates_across_partitions(spark):
    rows = spark.range(1_000).withColumn("key", (col("id") >= 900).cast("int"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = with_running_total(rows, ["key"], ["id"], "id")
    expected = [(n, 0, sum(range(n + 1)), sum(range(900))) for n in range(900)]
    expected += [
        (n, 1, sum(range(900, n + 1)), sum(range(900, 1_000)))
        for n in range(900, 1_000)
    ]
    assert collect_sorted_rows(totals_df) == expected
