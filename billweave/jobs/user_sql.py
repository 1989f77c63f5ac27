"""Run user-supplied Spark SQL against the billing tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from billweave.sinks.datasets import write_csv


def run_statements(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statements: Mapping[str, str],
    parameters: Mapping[str, object] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run named statements in order and return the last result.

    The ``tables`` and every result are registered as temporary views, so a statement can reference
    earlier ones by name and the optimizer still sees the full plan. ``parameters`` bind ``:name``
    markers. If ``output_dir`` is set, the last result is also written as CSV to
    ``<output_dir>/<statement name>``. A failing statement raises Spark's error, with a note that
    names the statement.
    """
    if not statements:
        raise ValueError("there is no statement to run")
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    for name, statement in statements.items():
        try:
            result = spark.sql(statement, args=dict(parameters or {}))
        except Exception as error:
            error.add_note(f"in statement {name!r}")
            raise
        result.createOrReplaceTempView(name)
    if output_dir:
        write_csv(result, f"{output_dir}/{name}")
    return result
