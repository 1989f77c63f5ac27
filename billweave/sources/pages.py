"""Read and write landing folders of API response pages, one JSON document per file.

Page identifiers are stored in the path, because they cannot be parsed from a malformed body::

    invoice listing   <folder>/page=<page_no>.json
    lines or usage    <folder>/invoice=<URL-encoded id>/page=<fetch_id>_<page_no>_<page_id>.json

Spark's writer does not support custom file names, so a page may also be a folder of the same
name, without ``.json``, that contains a single file.

The readers return each document as text. :mod:`billweave.operators.pages` applies the declared
schema, whether the responses come from a folder or a table.
"""

import os
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    regexp_extract,
    url_decode,
    when,
)

from billweave import filesystem
from billweave.functions.locations import from_folder_name, to_folder_name
from billweave.runtime import spread
from billweave.schemas import TEXT, table_schema
from billweave.sources.files import (
    build_file_stream_reader,
    read_text,
    with_file_columns,
)
from billweave.sources.mounted import read_whole_files

PAGE_BYTES_PER_TASK = 16 * 1024**2
PAGES_PER_TASK = 512
"""Spark estimates megabytes of open cost per file, so by default a task reads only a few pages."""

_DOCUMENT_SCHEMA = table_schema({"value": TEXT})
_WHOLE_TEXT_OPTIONS = {"wholetext": "true", "recursiveFileLookup": "true"}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PAGE_IDS = ("fetch_id", "page_no", "page_id")
_LISTING_PATH_PATTERN = r"/page=(-?\d+)(?:\.json|/[^/]+)$"
_FETCH_PATH_PATTERN = r"/invoice=([^/]*)/page=(-?\d+)_(-?\d+)_(-?\d+)(?:\.json|/[^/]+)$"


def land_listing_pages(pages: DataFrame, folder: str) -> None:
    """Append invoice listing responses to a landing folder."""
    documents = spread(pages).select("body", col("page_no").alias("page"))
    documents.write.mode("append").partitionBy("page").text(folder)


def read_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed listing pages as ``page_no`` and ``body`` columns."""
    return read_text(spark, folder, _DOCUMENT_SCHEMA, **_WHOLE_TEXT_OPTIONS).select(
        _extract_path_part(_LISTING_PATH_PATTERN, 1).cast("long").alias("page_no"),
        col("value").alias("body"),
    )


def land_fetch_pages(pages: DataFrame, folder: str) -> None:
    """Append line or usage responses to a landing folder.

    On a mounted file system, tasks write the files directly and skip any that already exist.
    Other stores get one folder per page, which is moved into place when the job commits.
    """
    documents = spread(pages).select(
        "body",
        to_folder_name(col("invoiceid")).alias("invoice"),
        concat_ws("_", *_PAGE_IDS).alias("page"),
    )
    spark = pages.sparkSession
    if local_path := filesystem.mounted_path(
        spark, filesystem.make_folder(spark, folder)
    ):
        contents = documents.withColumn("body", col("body").cast("binary"))
        contents = contents.fillna({"invoice": _NULL_PARTITION})
        page_counts = contents.mapInArrow(
            partial(_write_pages, local_path), "pages long"
        )
        page_counts.write.mode("append").format("noop").save()
    else:
        documents.write.mode("append").partitionBy("invoice", "page").text(folder)


def read_fetch_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read all landed line or usage pages, including retries, with their ids and ``body``.

    Selecting only the ids opens no files, and filtering on them skips non-matching files.
    On a mounted file system, listing is distributed so no single process holds the full file list.
    """
    if not filesystem.glob(spark, folder, "*=*"):
        return _parse_page_ids(read_text(spark, folder, _DOCUMENT_SCHEMA))
    if local_path := filesystem.mounted_path(spark, folder):
        files = read_whole_files(spark, local_path, PAGE_BYTES_PER_TASK)
    else:
        scan = with_file_columns(
            spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
        )
        file_count, total_bytes = filesystem.get_folder_stats(spark, folder)
        cores = spark.sparkContext.defaultParallelism
        files = scan.coalesce(
            max(cores, file_count // PAGES_PER_TASK, total_bytes // PAGE_BYTES_PER_TASK)
        )
    return _parse_page_ids(files.withColumn("value", col("content").cast("string")))


def stream_fetch_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed line or usage pages as a stream. See :func:`read_fetch_pages`."""
    reader = (
        build_file_stream_reader(spark, _DOCUMENT_SCHEMA)
        .format("text")
        .options(**_WHOLE_TEXT_OPTIONS)
    )
    return _parse_page_ids(with_file_columns(reader.load(folder)))


def _write_pages(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Write to a hidden file, which readers ignore, then rename it so they never see a partial page.
    temp_name = f".{uuid.uuid4().hex}"
    for batch in batches:
        for invoice in batch["invoice"].unique().to_pylist():
            os.makedirs(f"{folder}/invoice={invoice}", exist_ok=True)
        for page in batch.to_pylist():
            invoice_dir = f"{folder}/invoice={page['invoice']}"
            if not os.path.exists(path := f"{invoice_dir}/page={page['page']}.json"):
                with open(f"{invoice_dir}/{temp_name}", "wb") as file:
                    file.write((page["body"] or b"") + b"\n")
                os.rename(file.name, path)
        yield pa.record_batch({"pages": [len(batch)]})


def _parse_page_ids(documents: DataFrame) -> DataFrame:
    # Spark reports file paths as URIs, which adds a second layer of URL encoding.
    invoice_id = from_folder_name(
        url_decode(_extract_path_part(_FETCH_PATH_PATTERN, 1))
    ).alias("invoiceid")
    id_columns = [
        _extract_path_part(_FETCH_PATH_PATTERN, group).cast("long").alias(name)
        for group, name in enumerate(_PAGE_IDS, start=2)
    ]
    return documents.select(*id_columns, invoice_id, col("value").alias("body"))


def _extract_path_part(pattern: str, group: int) -> Column:
    """Extract a regex group from a page's path. A non-matching file fails the read."""
    path = col("file_path")
    path_error = raise_error(concat(lit("not the path of a landed page: "), path))
    return when(path.rlike(pattern), regexp_extract(path, pattern, group)).otherwise(
        path_error
    )
