"""Publish customer-level reconciliations between two billing periods or pairs of invoices."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from billweave.operators import reconcile
from billweave.runtime import materialize
from billweave.sinks.datasets import write_csv
from billweave.sinks.partitioned import invoice_folder

DETAIL_DATASET = "recon_line_items"
HEADER_DATASET = "recon_header"
PAIR_DETAIL_DATASET = "pair_line_items"
PAIR_HEADER_DATASET = "pair_header"


class Reconciliation(NamedTuple):
    """Sorted per-customer detail rows and a header with their control totals."""

    detail: DataFrame
    header: DataFrame


def publish_reconciliation(
    listing: DataFrame,
    lines: DataFrame,
    prev_period: str,
    curr_period: str,
    output_dir: str,
) -> Reconciliation:
    """Compare two ``yyyy-MM`` periods and write the detail and header as two CSV datasets.

    Both datasets come from a single scan of ``lines`` and are overwritten on rerun.
    """
    period_lines = reconcile.period_lines(listing, lines, prev_period, curr_period)
    comparison = materialize(reconcile.compare_customers(period_lines))
    detail = reconcile.sort_by_largest_decrease(comparison)
    write_csv(detail, f"{output_dir}/{DETAIL_DATASET}")
    return Reconciliation(detail, publish_header(comparison, output_dir))


def publish_header(detail: DataFrame, output_dir: str) -> DataFrame:
    """Write a reconciliation's control totals as CSV, overwriting the previous output."""
    return write_csv(reconcile.control_totals(detail), f"{output_dir}/{HEADER_DATASET}")


def publish_invoice_pairs(
    pairs: DataFrame, lines: DataFrame, output_dir: str
) -> Reconciliation:
    """Reconcile ``pairs`` of previous and current invoice IDs, regardless of billing period.

    Each pair is written to a ``prev=<id>/curr=<id>`` partition in both CSV datasets. A rerun
    overwrites that partition.
    """
    comparison = materialize(reconcile.compare_invoice_pairs(pairs, lines))
    header = reconcile.control_totals(comparison, *reconcile.INVOICE_PAIR_KEYS)
    partition_cols = dict(
        zip(
            ["prev", "curr"],
            map(invoice_folder, reconcile.INVOICE_PAIR_KEYS),
            strict=True,
        )
    )
    detail = reconcile.sort_by_largest_decrease(
        comparison.withColumns(partition_cols), *partition_cols
    )
    write_csv(detail, f"{output_dir}/{PAIR_DETAIL_DATASET}", list(partition_cols))
    write_csv(
        header.withColumns(partition_cols),
        f"{output_dir}/{PAIR_HEADER_DATASET}",
        list(partition_cols),
    )
    return Reconciliation(detail.drop(*partition_cols), header)
