"""Consolidated backfill that reads raw pages directly and preserves undeclared fields."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, lit, posexplode, try_parse_json, when
from pyspark.sql.types import IntegerType

from billweave.functions.records import to_number
from billweave.jobs.backfills import CONSOLIDATED_DATASET
from billweave.jobs.ingestion import check_fetch_pages
from billweave.operators.invoices import filter_current_system
from billweave.operators.lines import DESCRIPTIVE_FIELDS
from billweave.operators.pages import discover_fields, explode_page_items
from billweave.runtime import session_settings
from billweave.schemas import AMOUNT, COUNT, TEXT, table_schema
from billweave.sinks.datasets import read_csv, write_csv

_POSITION_FIELDS = {"page_id": COUNT, "item_pos": IntegerType()}
_INVOICE_FIELD = "invoiceId"


class RaggedExport(NamedTuple):
    """An export's path, its columns after ``page_id`` and ``item_pos``, and its JSON columns."""

    path: str
    fields: list[str]
    nested_fields: list[str]


def consolidate_ragged_pages(raw_pages: DataFrame, output: str) -> RaggedExport:
    """Export the items of all current-system invoices, overwriting ``<output>/full_load``.

    The header is the union of all item keys, so the pages are read twice: once to discover the
    keys and once to extract the values. ``invoiceId`` always comes from the page, not the item.
    """
    items = explode_page_items(
        filter_current_system(check_fetch_pages(raw_pages), "invoiceid")
    )
    fields = discover_fields(items)
    keys = [
        key
        for key in fields
        if key not in (*DESCRIPTIVE_FIELDS, *_POSITION_FIELDS, _INVOICE_FIELD)
    ]
    export = RaggedExport(
        f"{output}/{CONSOLIDATED_DATASET}",
        [_INVOICE_FIELD, *keys],
        [key for key in keys if fields[key].json_types & {"array", "object"}],
    )
    value_columns = [col("item")[key].cast("string") for key in keys]
    # Treat keys that differ only in case as separate columns.
    with session_settings(raw_pages.sparkSession, {"spark.sql.caseSensitive": "true"}):
        wide_df = items.select(*_POSITION_FIELDS, "invoiceid", *value_columns).toDF(
            *_POSITION_FIELDS, *export.fields
        )
        write_csv(wide_df, export.path)
    return export


def read_cells(spark: SparkSession, export: RaggedExport) -> DataFrame:
    """Read an export and unpivot it to a fixed schema with one row per non-empty cell.

    Exactly one of ``text_value``, ``number_value`` and ``json_value`` is non-null.
    """
    indexed_fields = {f"field_{index}": TEXT for index in range(len(export.fields))}
    wide_df = read_csv(
        spark, export.path, table_schema({**_POSITION_FIELDS, **indexed_fields})
    )
    cell = col("cell")
    field_name = col("field_name")
    cells = (
        wide_df.select(
            *_POSITION_FIELDS, posexplode(array(*indexed_fields)).alias("slot", "cell")
        )
        .filter(cell.isNotNull())
        .withColumn("field_name", get(lit(export.fields), col("slot")))
    )
    json_candidate = when(
        field_name.isin(export.nested_fields) & cell.rlike(r"^[\[{]"), cell
    )
    typed_values = {
        "number_value": to_number(cell, AMOUNT),
        "json_value": when(try_parse_json(json_candidate).isNotNull(), cell),
    }
    is_text = col("number_value").isNull() & col("json_value").isNull()
    text_value = when(is_text, cell).alias("text_value")
    return cells.withColumns(typed_values).select(
        *_POSITION_FIELDS, field_name, text_value, *typed_values
    )
