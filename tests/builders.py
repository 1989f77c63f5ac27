"""Builders for small billing test tables. All names, IDs and URLs are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from billweave.schemas import AMOUNT, TABLES

NOON = datetime(2024, 10, 1, 12, tzinfo=UTC)

_ID_COLUMNS = {
    "invoices": "src_pos",
    "invoice_pages": "page_no",
    "invoice_lines": "line_id",
    "line_pages": "page_id",
    "usage_pages": "page_id",
    "export_lines": "line_id",
}


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow billing table. IDs default to 1-based row numbers, other columns to null."""
    schema = TABLES[name]
    amount_columns = {field.name for field in schema if field.dataType == AMOUNT}
    records = []
    for row_number, row in enumerate(rows, start=1):
        assert row.keys() <= set(schema.names)
        record = (
            {_ID_COLUMNS[name]: row_number, **row} if name in _ID_COLUMNS else dict(row)
        )
        record.update(
            {
                key: Decimal(str(row[key]))
                for key in amount_columns
                if row.get(key) is not None
            }
        )
        records.append(record)
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), TABLES[name])


def add_file(data_dir: Path | str, name: str, rows: Iterable[dict]) -> None:
    """Append one Parquet file to a billing table under ``data_dir``."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file, which Spark ignores, so a running stream never reads a partial file.
    pq.write_table(arrow_table(name, rows), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def list_data_files(directory: Path | str) -> set[Path]:
    """List the data files under a directory recursively. File names change on every rewrite."""
    return set(Path(directory).rglob("part-*"))


def invoice(invoice_id: str, period: str | None, **columns) -> dict:
    start = f"{period}-01T00:00:00Z" if period and len(period) == 7 else period
    return {"id": invoice_id, "billingperiodstartdate": start, **columns}


def line(
    invoice_id: str = "G1", name: str | None = "Alder", total: object = 1, **columns
) -> dict:
    return {
        "invoiceid": invoice_id,
        "customername": name,
        "totalforcustomer": total,
        **columns,
    }


def usage(day: str | None, cost: float | None = 1.0, **columns) -> dict:
    usage_date = date.fromisoformat(day) if day else None
    month = (usage_date or date(2024, 1, 1)).replace(day=1)
    defaults = {"customerid": "c", "usagedate": usage_date, "billing_month": month}
    return {**defaults, "billingpretaxtotal": cost, **columns}


def body(*items: object, more: bool = False) -> str:
    return json.dumps(
        {"items": items, **({"continuationToken": "next"} if more else {})}
    )


def page(
    fetch_id: int, page_no: int, text: str | None, invoice_id: str = "G1", **columns
) -> dict:
    page_key = {"fetch_id": fetch_id, "page_no": page_no, "invoiceid": invoice_id}
    return {**page_key, "fetched_at": NOON, "body": text, **columns}


def export_directory(
    export_id: str, month: str = "202409", currency: str = "INR"
) -> str:
    return f"https://store.example/usage/{export_id}/BillingMonth={month}/Currency={currency}"


def manifest(
    export_id: str, hour: int, files: Iterable[str | None] = ("a",), **partition: str
) -> dict:
    return {
        "id": export_id,
        "createddatetime": NOON.replace(hour=hour),
        "rootdirectory": export_directory(export_id, **partition),
        "blobs": [{"name": name} for name in files],
    }


def export_file(
    export_id: str, records: Iterable[dict | str], name: str = "a", **partition: str
) -> list:
    """Build one row per export file line. Dicts are serialised to JSON; strings are used as is."""
    lines = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    file_key = {
        "rootdirectory": export_directory(export_id, **partition),
        "blob_name": name,
    }
    return [{**file_key, "line_text": text} for text in lines]
