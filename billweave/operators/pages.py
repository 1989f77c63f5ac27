"""Parse raw paginated responses into typed records.

A *fetch* is one paginated request. Its pages are numbered from 1, and all but the last have a
continuation token. A page may be ingested more than once; each copy is a *landing*, and later
landings have a higher ``page_id``. A page is *readable* when its body is a single valid JSON
object with an ``items`` array.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    format_string,
    get,
    inline,
    length,
    lit,
    lower,
    ltrim,
    map_filter,
    min_by,
    posexplode,
    raise_error,
    split,
    struct,
    transform,
    transform_values,
    try_add,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DecimalType

from billweave.functions.dates import leading_date
from billweave.functions.records import (
    NESTED_TYPES,
    RECORD,
    TEXT_RECORD,
    bind,
    json_type,
    parse_object,
    normalize_key_case,
    typed_fields,
    value_text,
)
from billweave.operators.frames import unique_column_names
from billweave.operators.joins import join_lookup
from billweave.operators.sequences import latest_by
from billweave.runtime import collect_bounded, materialize
from billweave.schemas import LINE_FIELDS, MAX_FIELDS, STORED_LINES, TEXT, USAGE_FIELDS

PAGE = ("fetch_id", "page_no")

BILLED_USAGE_FIELDS = {
    (key[0].lower() + key[1:]).replace("pCTo", "pcTo"): dtype
    for key, dtype in USAGE_FIELDS.items()
}
"""The usage fields, keyed by the camelCase names used in paginated responses."""

# A full page is several megabytes. By default Parquet buffers 100 rows before checking their
# size, producing row groups that decompress to gigabytes on read.
_BODY_STORAGE = {
    "parquet.block.size": str(4 * 1024**2),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
    "parquet.enable.dictionary": "false",
}

_DECIMAL_DIGITS = 38
_FIRST_LINE_ID = 2**62
_LINE_IDS_PER_PAGE = 2**20

# Page statuses in ascending precedence, so any landed page overrides "missing".
_STEPS = ["missing", "unreadable", "complete", "continues"]
_MISSING, _UNREADABLE, _COMPLETE, _CONTINUES = range(len(_STEPS))


def latest_landings(landings: DataFrame) -> DataFrame:
    """Deduplicate pages, keeping the latest landing per fetch and page number.

    Retries are rare and are detected from ids alone, so page bodies are not sorted or shuffled.
    """
    retried = (
        landings.groupBy(*PAGE)
        .agg(F.max("page_id").alias("_last"), count("*").alias("_landings"))
        .filter(col("_landings") > 1)
    )
    joined = join_lookup(landings, retried, *PAGE, spread_by="page_id", how="left")
    is_latest = col("_last").isNull() | (col("page_id") == col("_last"))
    return joined.filter(is_latest).select(*landings.columns)


def filter_by_page_ids(landings: DataFrame, page_ids: DataFrame) -> DataFrame:
    """Filter landings to ``page_ids`` without reading pages outside their id range.

    The requested ids are mostly contiguous, so the scan uses a range filter. Only the excluded ids
    within that range need a join, and there are few enough of them to avoid a shuffle.
    """
    min_id, max_id = page_ids.agg(F.min("page_id"), F.max("page_id")).first()
    in_range = landings.filter(col("page_id").between(lit(min_id), lit(max_id)))
    excluded_ids = in_range.select("page_id").join(page_ids, "page_id", "left_anti")
    exclusions = excluded_ids.withColumn("_unwanted", lit(True))
    joined = join_lookup(
        in_range, exclusions, "page_id", spread_by="page_id", how="left"
    )
    return joined.filter(col("_unwanted").isNull()).select(*landings.columns)


def with_page_header(pages: DataFrame) -> DataFrame:
    """Add ``item_count``, which is null for an unreadable page, and ``is_last``."""

    def extract_header(envelope: Column) -> Column:
        return struct(
            array_size(envelope["items"]).alias("item_count"),
            envelope["continuationToken"].isNull().alias("is_last"),
        )

    envelope = parse_object(
        col("body"), "struct<items:array<string>,continuationToken:string>"
    )
    # The generator blocks predicate pushdown, which would otherwise parse the body twice.
    return pages.select("*", inline(array(bind(envelope, extract_header))))


def latest_headers(landings: DataFrame) -> DataFrame:
    """Materialize the ids and header of each page's latest landing, without the body."""
    return materialize(
        latest_by(with_page_header(landings).drop("body"), PAGE, "page_id")
    )


def materialize_with_headers(pages: DataFrame) -> DataFrame:
    """Materialize a micro-batch of pages with their headers so later reads can prune columns."""
    return materialize(with_page_header(pages), _BODY_STORAGE)


def is_readable() -> Column:
    """Return whether a page is readable. Requires the columns from :func:`with_page_header`."""
    return col("item_count").isNotNull()


def explode_page_items(pages: DataFrame, item_schema: str = RECORD) -> DataFrame:
    """Explode readable pages into one row per item, with a 1-based ``item_pos``.

    ``item`` holds the item as a map, or null if it is not a JSON object.
    """

    def parse_items(schema: str) -> Column:
        return parse_object(col("body"), f"struct<items:array<{schema}>>")["items"]

    # The fallback schemas only apply to pages with a non-object item or a duplicate nested key.
    items = coalesce(
        parse_items(item_schema),
        transform(parse_items("variant"), lambda item: item.try_cast(item_schema)),
        transform(
            parse_items("string"),
            lambda item: parse_object(item, TEXT_RECORD).cast(item_schema),
        ),
    )
    exploded = pages.select("*", posexplode(items).alias("item_pos", "item"))
    return exploded.withColumn("item_pos", col("item_pos") + 1).drop("body")


def typed_items(
    pages: DataFrame, fields: Mapping[str, DataType], *kept: str | Column
) -> DataFrame:
    """Parse readable pages into one row per item: the ``kept`` columns, then the typed ``fields``.

    ``kept`` may reference columns of ``pages`` and those added by :func:`explode_page_items`. Date
    fields are parsed from the start of their string value.
    """
    needs_variants = any(
        isinstance(dtype, (DecimalType, *NESTED_TYPES)) for dtype in fields.values()
    )
    items = explode_page_items(pages, RECORD if needs_variants else TEXT_RECORD)
    record = normalize_key_case(col("item"), fields)
    values = bind(record, lambda item: typed_fields(item, fields, to_date=leading_date))
    return items.select(*kept, inline(array(values)))


def line_id() -> Column:
    """Build the ``line_id`` surrogate key from an item's page id and position.

    The id is deterministic, increases in ingestion order and is greater than the ids of earlier
    loads. An out-of-range page id or position raises, since the id would be null or a duplicate.
    """
    page = col("page_id")
    position = col("item_pos")
    in_range = (F.abs(page) < _FIRST_LINE_ID // _LINE_IDS_PER_PAGE) & (
        position < _LINE_IDS_PER_PAGE
    )
    error = raise_error(
        format_string("no line_id for item %d of page %d", position, page)
    )
    surrogate_key = page * _LINE_IDS_PER_PAGE + position + _FIRST_LINE_ID
    return when(in_range, surrogate_key).otherwise(error).alias("line_id")


def parse_invoice_lines(pages: DataFrame) -> DataFrame:
    """Parse page items into invoice lines, collecting undeclared keys in ``other_fields``."""

    def serialize_value(_: Column, value: Column) -> Column:
        is_nested = json_type(value).isin("array", "object")
        text = value_text(value)
        return struct(
            when(~is_nested, text).alias("text_value"),
            when(is_nested, text).alias("json_value"),
        )

    declared = [key.lower() for key in LINE_FIELDS]
    undeclared = map_filter("item", lambda key, _: ~lower(key).isin(declared))
    other_fields = transform_values(undeclared, serialize_value).alias("other_fields")
    lines = typed_items(pages, LINE_FIELDS, line_id(), "invoiceid", other_fields)
    return lines.select(*STORED_LINES.names)


class InferredField(NamedTuple):
    """The JSON types of a key's non-null values, and a column type that stores them losslessly."""

    json_types: set[str]
    column_type: DataType


def discover_fields(items: DataFrame) -> dict[str, InferredField]:
    """Infer the schema of the items, sorted by key.

    Each key becomes a column, so more than ``MAX_FIELDS`` distinct keys raises an error.
    """
    value = col("value")
    digits = when(json_type(value) == "number", split(value_text(value), r"\."))
    entries = items.select(explode("item").alias("key", "value"))
    key_stats = (
        entries.select("key", json_type(value).alias("type"), digits.alias("digits"))
        .groupBy("key")
        .agg(
            collect_set("type"),
            F.max(length(ltrim(get("digits", 0), lit("-")))),
            F.max(length(get("digits", 1))),
        )
    )
    return {
        key: InferredField(
            set(types), _infer_lossless_type(types, int_digits, scale or 0)
        )
        for key, types, int_digits, scale in sorted(
            collect_bounded(key_stats, MAX_FIELDS, "fields")
        )
    }


def _infer_lossless_type(
    json_types: list[str], int_digits: int | None, scale: int
) -> DataType:
    if json_types == ["number"] and int_digits + scale <= _DECIMAL_DIGITS:
        return DecimalType(int_digits + scale, scale)
    return BooleanType() if json_types == ["boolean"] else TEXT


def infer_record_table(items: DataFrame, *kept: str) -> DataFrame:
    """Flatten semi-structured items into the ``kept`` columns plus one column per distinct key.

    A key is typed as boolean if all its values are booleans, as decimal if they all fit one decimal
    type, and as string otherwise. Names that collide (case-insensitively) get a numeric suffix.
    """
    fields = discover_fields(items)
    columns = [
        bind(col("item")[key], value_text).cast(fields[key].column_type).alias(name)
        for key, name in unique_column_names(fields, kept).items()
    ]
    return items.select(*kept, *columns)


def find_chain_ends(pages: DataFrame) -> DataFrame:
    """Find where each fetch's pagination chain stops (``end_page``) and why (``status``).

    ``pages`` must have one landing per page, with headers. Each page emits "missing" placeholders
    for page 1 and the next page, and the chain ends at the lowest page number whose status is not
    "continues". Using two aggregations instead of a window avoids sorting a very long fetch in a
    single task.
    """

    def build_entry(page_no: Column, status: Column) -> Column:
        return struct(page_no.cast("long").alias("page_no"), status.alias("found"))

    terminal_status = when(~is_readable(), _UNREADABLE).when(col("is_last"), _COMPLETE)
    status_entries = array(
        build_entry(col("page_no"), terminal_status.otherwise(_CONTINUES)),
        build_entry(try_add("page_no", lit(1)), lit(_MISSING)),
        build_entry(lit(1), lit(_MISSING)),
    )
    terminal_pages = (
        pages.select("fetch_id", inline(status_entries))
        .filter(col("page_no") >= 1)
        .groupBy("fetch_id", "page_no")
        .agg(F.max("found").alias("found"))
        .filter(col("found") != _CONTINUES)
    )
    return terminal_pages.groupBy("fetch_id").agg(
        F.min("page_no").alias("end_page"),
        get(lit(_STEPS), min_by("found", "page_no")).alias("status"),
    )


def with_chain_status(pages: DataFrame, chain_ends: DataFrame) -> DataFrame:
    """Add ``complete`` (the fetch finished) and ``followed`` (readable, reachable from page 1)."""
    is_complete = col("status") == "complete"
    last_reachable = when(is_complete, col("end_page")).otherwise(col("end_page") - 1)
    joined = join_lookup(pages, chain_ends, "fetch_id", spread_by="page_id")
    return joined.select(
        *pages.columns,
        is_complete.alias("complete"),
        col("page_no").between(1, last_reachable).alias("followed"),
    )


def invoice_fetch_status(pages_with_status: DataFrame) -> DataFrame:
    """Return, per invoice, whether all fetches are complete and the reachable item count."""
    reachable_items = when(col("followed"), col("item_count")).otherwise(0)
    return pages_with_status.groupBy("invoiceid").agg(
        bool_and("complete").alias("complete"),
        F.sum(reachable_items).alias("item_count"),
    )


def reachable_pages_for_invoices(
    landings: DataFrame, pages_with_status: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Filter landings to the reachable pages of the given invoices."""
    reachable = pages_with_status.filter("followed")
    matched = join_lookup(
        reachable, invoices.select("invoiceid"), "invoiceid", spread_by="page_id"
    )
    return filter_by_page_ids(landings, matched)
