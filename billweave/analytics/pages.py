"""Audits of raw response pages."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    from_json,
    lit,
    max_by,
    posexplode_outer,
    struct,
    when,
)

from billweave.functions.records import json_type
from billweave.functions.usage import non_empty
from billweave.operators import pages as page_ops
from billweave.operators.frames import union_by_name
from billweave.operators.joins import join_lookup
from billweave.runtime import collect_bounded, materialize
from billweave.schemas import LINE_FIELDS, MAX_FIELDS


def infer_line_schema(landings: DataFrame) -> DataFrame:
    """Report presence counts, null counts and JSON types per invoice and field.

    Each invoice gets a row for every field seen in any invoice, so missing fields are reported.
    """
    items = page_ops.explode_page_items(page_ops.latest_landings(landings)).dropna(
        subset=["item"]
    )
    fields = items.select(
        "invoiceid", posexplode_outer("item").alias("position", "field_name", "value")
    )
    # Count each item at its first field to avoid a second pass over the pages.
    counts = materialize(
        fields.groupBy(
            "invoiceid", "field_name", json_type(col("value")).alias("type")
        ).agg(
            count("*").alias("members"),
            count_if(coalesce("position", lit(0)) == 0).alias("items"),
        )
    )
    names = collect_bounded(
        counts.select("field_name").dropna().distinct(), MAX_FIELDS, "fields"
    )
    all_fields = from_json(
        lit(json.dumps([name for (name,) in names])), "array<string>"
    )
    invoice_fields = (
        counts.groupBy("invoiceid")
        .agg(F.sum("items").alias("item_count"))
        .withColumn("field_name", explode(all_fields))
    )
    field_stats = counts.groupBy("invoiceid", "field_name").agg(
        F.sum("members").alias("present_count"),
        F.sum(when(col("type").isNull(), col("members"))).alias("null_count"),
        non_empty(array_join(array_sort(collect_set("type")), ",")).alias("json_types"),
    )
    profile = invoice_fields.join(field_stats, ["invoiceid", "field_name"], "left")
    return profile.fillna(0, ["present_count", "null_count"])


def diff_refetched_lines(lines: DataFrame, landings: DataFrame) -> DataFrame:
    """Preview the changes that merging the refetched invoices would make.

    For fully refetched invoices, returns one row per distinct line whose ``stored_copies`` and
    ``refetched_copies`` differ. An updated line appears twice, with its old and new values.
    """
    headers = page_ops.latest_headers(landings)
    pages = page_ops.with_chain_status(headers, page_ops.find_chain_ends(headers))
    complete_ids = materialize(
        page_ops.invoice_fetch_status(pages).filter("complete").select("invoiceid")
    )

    reachable_pages = page_ops.reachable_pages_for_invoices(
        landings, pages, complete_ids
    )
    refetched = page_ops.typed_items(reachable_pages, LINE_FIELDS, "invoiceid")
    stored = join_lookup(lines, complete_ids, "invoiceid", spread_by="line_id")
    is_stored = col("line_id").isNotNull()
    return (
        union_by_name([refetched, stored])
        .groupBy(*refetched.columns)
        .agg(
            count_if(is_stored).alias("stored_copies"),
            count_if(~is_stored).alias("refetched_copies"),
        )
        .filter(col("stored_copies") != col("refetched_copies"))
    )


def check_page_chains(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Report pagination progress per feed and fetch, with the page to resume from if incomplete."""
    return union_by_name(
        _check_feed(landings).select(lit(feed).alias("feed"), "*")
        for feed, landings in feeds.items()
    )


def _check_feed(landings: DataFrame) -> DataFrame:
    # Parse headers before deduplicating, even for superseded pages, to avoid shuffling page bodies.
    header = struct("page_id", "invoiceid", "item_count", "is_last")
    pages = materialize(
        page_ops.with_page_header(landings)
        .groupBy("fetch_id", "page_no")
        .agg(max_by(header, "page_id").alias("latest"), count("*").alias("landings"))
        .select("fetch_id", "page_no", "landings", "latest.*")
    )
    fetches = pages.groupBy("fetch_id").agg(
        max_by("invoiceid", "page_id").alias("invoiceid"),
        count("*").alias("page_count"),
        F.sum(col("landings") - 1).alias("retry_count"),
        coalesce(F.sum("item_count"), lit(0)).alias("item_count"),
    )
    resume_page = when(col("status") != "complete", col("end_page")).alias(
        "resume_page"
    )
    fetch_status = fetches.join(page_ops.find_chain_ends(pages), "fetch_id")
    return fetch_status.select(*fetches.columns, "status", resume_page)
