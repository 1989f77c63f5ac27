"""Tests for listing and reading pages on a mounted file system from Spark tasks.

All pages and files are synthetic, including the malformed ones.
"""

from urllib.parse import unquote

from billweave.plans import storage_steps
from billweave.sources.mounted import read_whole_files
from billweave.sources.pages import land_fetch_pages, read_fetch_pages
from tests.builders import add_file, body, page, collect_sorted_rows, table


def test_line_item_plan_does_not_list_individual_page_files(spark, tmp_path):
    pages = [page(1, n, body({"quantity": n}, more=n < 50)) for n in range(1, 51)]
    add_file(tmp_path, "line_pages", pages)
    lines_df = storage_steps.scan_line_items(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df, "quantity", "complete") == [
        (n, True) for n in range(1, 51)
    ]
    assert not [file for file in lines_df.inputFiles() if "/page=" in file]


def test_read_whole_files_matches_spark_binary_file_source(spark, tmp_path):
    visible = ["top", "a=1/x.json", "a=1/deep/er/part-0", "_b=é +%20/y"]
    hidden = ["_SUCCESS", "a=1/.half", "a=1/_temporary/0/part-0", "a=1/z._COPYING_"]
    for name in visible + hidden:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"\xff\r\n" + name.encode())
    (tmp_path / "a=1" / "empty").touch()

    def collect_contents(df) -> list[tuple]:
        return sorted(
            (unquote(path).removeprefix("file:"), data) for path, data in df.collect()
        )

    binary_df = spark.read.load(str(tmp_path), "binaryFile", recursiveFileLookup=True)
    actual = collect_contents(read_whole_files(spark, str(tmp_path), 2**20))
    assert actual == collect_contents(
        binary_df.select("_metadata.file_path", "content")
    )
    assert len(actual) == len(visible)


def test_partition_count_scales_with_input_size(spark, tmp_path):
    num_files = 3 * spark.sparkContext.defaultParallelism
    for i in range(num_files):
        (tmp_path / str(i)).write_bytes(bytes(100_000))
    assert (
        read_whole_files(spark, str(tmp_path), 100_000).rdd.getNumPartitions()
        >= num_files
    )


def test_page_file_is_opened_only_when_body_is_selected(spark, tmp_path):
    land_fetch_pages(
        table(spark, "line_pages", [page(1, 1, "a"), page(1, 2, "b")]), str(tmp_path)
    )
    pages_df = read_fetch_pages(spark, str(tmp_path))
    (tmp_path / "invoice=G1" / "page=1_1_1.json").unlink()
    assert collect_sorted_rows(pages_df, "page_id") == [(1,), (2,)]
    assert collect_sorted_rows(pages_df.filter("page_id = 2"), "body") == [("b\n",)]
