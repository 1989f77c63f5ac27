"""Customer entity resolution across renames, misspellings and subscription transfers."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    pandas_udf,
    sequence,
    struct,
    substr,
    trim,
    xxhash64,
)

from billweave.operators.graphs import connected_components
from billweave.operators.joins import join_lookup, with_group_totals
from billweave.operators.sequences import value_runs
from billweave.runtime import materialize


def customer_name_history(usage: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer names; ``valid_to`` is exclusive.

    Each month uses its most frequent name, so an occasional typo is not treated as a rename.
    """
    named_usage = usage.dropna(subset=["customerid", "customername"])
    name_counts = named_usage.groupBy(
        "customerid", "billing_month", "customername"
    ).count()
    top_name = min_by("customername", struct(-col("count"), "customername"))
    monthly = name_counts.groupBy("customerid", "billing_month").agg(
        top_name.alias("customername")
    )
    return value_runs(monthly, "customerid", "billing_month", "customername").select(
        "customerid",
        col("run_no").alias("version"),
        "customername",
        col("first_seen").alias("valid_from"),
        col("next_start").alias("valid_to"),
    )


def similar_customer_names(lines: DataFrame) -> DataFrame:
    """Find pairs of customer names with a Levenshtein distance of at most 1.

    Names are Unicode-normalized, trimmed and lowercased before comparison.
    """
    name = col("customername")
    customers = materialize(
        lines.where(name.isNotNull()).select(name, "customerid").distinct()
    )
    names = materialize(
        customers.select(name).distinct().withColumn("plain", _normalize_name(name))
    )
    names = names.where(col("plain") != "")
    names = names.withColumn("form_id", xxhash64("plain"))

    def names_with_suffix(suffix: str) -> DataFrame:
        return names.toDF(*[f"{column}_{suffix}" for column in names.columns])

    normalized_names = names.select("form_id", "plain").distinct()
    exact_matches = normalized_names.select(
        col("form_id").alias("form_id_x"), col("form_id").alias("form_id_y")
    )
    name_x = col("customername_x")
    name_y = col("customername_y")
    pairs = (
        _find_single_edit_pairs(normalized_names)
        .union(exact_matches)
        .distinct()
        .join(names_with_suffix("x"), "form_id_x")
        .join(names_with_suffix("y"), "form_id_y")
        .where((col("form_id_x") != col("form_id_y")) | (name_x < name_y))
        .select(
            least(name_x, name_y).alias("name_a"),
            greatest(name_x, name_y).alias("name_b"),
            levenshtein("plain_x", "plain_y", 1).alias("distance"),
        )
        # Drop rare false positives from hash collisions, for which levenshtein returns -1.
        .where(col("distance") >= 0)
    )
    return _with_same_customer(materialize(pairs), customers.dropna())


def _normalize_name(name: Column) -> Column:
    # Spark has no built-in Unicode normalization. The UDF runs once per distinct name.
    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return lower(trim(normalize_nfc(name)))


def _find_single_edit_pairs(names: DataFrame) -> DataFrame:
    """Find ``form_id`` pairs whose names differ by one inserted, deleted or replaced code point.

    Each name is expanded into patterns with one wildcard substituted or inserted at each position.
    Distinct names share a pattern if and only if their edit distance is 1, so the self-join on
    patterns produces only true matches, even when many names share a prefix or suffix.
    """
    text, pos = col("plain"), col("cut")
    positions = names.withColumn("cut", explode(sequence(lit(0), length(text))))
    hashes = [
        xxhash64(pos, F.left(text, pos), substr(text, pos + offset))
        for offset in (1, 2)
    ]
    patterns = positions.select("form_id", explode(array(*hashes)).alias("pattern"))
    # Force a sort-merge join: the planner uses the pre-explode size and could choose a broadcast.
    left = patterns.withColumnRenamed("form_id", "form_id_x").hint("merge")
    matched = left.join(patterns.withColumnRenamed("form_id", "form_id_y"), "pattern")
    return matched.where(col("form_id_x") < col("form_id_y")).select(
        "form_id_x", "form_id_y"
    )


def _with_same_customer(pairs: DataFrame, customers: DataFrame) -> DataFrame:
    name_cols = ["name_a", "name_b"]
    names_a, names_b = (
        customers.withColumnRenamed("customername", name) for name in name_cols
    )
    same_customer_pairs = (
        join_lookup(names_a, pairs, "name_a", spread_by="customerid")
        .join(names_b, ["name_b", "customerid"])
        .select(*name_cols, lit(True).alias("same_customer"))
        .distinct()
    )
    return pairs.join(same_customer_pairs, name_cols, "left").fillna(
        {"same_customer": False}
    )


def link_customer_accounts(lines: DataFrame) -> DataFrame:
    """Group customers connected by shared subscriptions into accounts.

    The account ID is the minimum customer ID in the connected component. Each customer gets an
    edge only to the subscription's minimum customer ID, which avoids generating all pairs.
    """
    customer = col("customerid")
    subscribers = (
        lines.where(customer.isNotNull()).select(customer, "subscriptionid").distinct()
    )
    subscribers = materialize(subscribers)
    edges = with_group_totals(
        subscribers.where(col("subscriptionid") != ""),
        ["subscriptionid"],
        F.min(customer).alias("least_holder"),
        count("*").alias("holders"),
        spread_by="customerid",
        having=col("holders") > 1,
    )
    components = connected_components(edges.select(customer, "least_holder"))
    accounts = (
        subscribers.select(customer, customer.alias("account_id"))
        .union(components)
        .groupBy(customer)
        .agg(F.min("account_id").alias("account_id"))
    )
    account_size = count("*").alias("account_size")
    return with_group_totals(
        accounts, ["account_id"], account_size, spread_by="customerid"
    )
