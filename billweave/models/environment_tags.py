"""Suggest an ``env`` tag from resource names.

The model is a decision list (Yarowsky, 1994). Each feature (the ``clue`` column), such as a word
in the resource group name, predicts the most common environment among tagged resources with that
feature, and each resource uses its most reliable feature. Training only counts labels, so a
resource's own tag can be subtracted exactly: every suggestion is a leave-one-out prediction.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from billweave.functions.usage import resource_name, segment_after, tag_value
from billweave.operators.joins import join_lookup
from billweave.runtime import materialize

_Z_SQUARED = 1.96**2


def suggest_environment_tags(usage: DataFrame, tag: str = "env") -> DataFrame:
    """Return each resource's ``known_env`` (if any), ``suggested_env`` and ``confidence``."""
    # Deduplicate before parsing, since each resource has few distinct tag strings.
    raw_tags = (
        usage.filter(col("resourceuri") != "").select("resourceuri", "tags").distinct()
    )
    known_env = F.min(lower(tag_value(col("tags"), tag))).alias("known_env")
    by_resource = materialize(raw_tags).groupBy(resource_name().alias("resource"))
    resources = materialize(by_resource.agg(known_env))
    features = resources.withColumn("clue", explode(_path_features(col("resource"))))
    label_counts = materialize(_tally_votes(features.dropna(subset=["known_env"])))
    joined = join_lookup(
        features, label_counts, "clue", spread_by="resource", how="left"
    )

    label = col("known_env")

    def leave_one_out(candidate: Column) -> Column:
        votes = candidate["votes"] - label.eqNullSafe(candidate["env"]).cast("long")
        return struct((-votes).alias("minus_votes"), candidate["env"].alias("env"))

    predictions = joined.withColumn(
        "winner", array_min(transform("leaders", leave_one_out))
    )
    votes = -col("winner.minus_votes")
    total = col("voters") - label.isNotNull().cast("long")
    suggestion = struct(
        _wilson_lower_bound(votes, total),
        ((votes + 1) / (total + 2)).alias("confidence"),
        col("winner.env").alias("suggested_env"),
    )
    return (
        predictions.groupBy("resource", "known_env")
        .agg(F.max(when(total > 0, suggestion)).alias("best"))
        .select("resource", "known_env", "best.suggested_env", "best.confidence")
    )


def suggestion_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return one row with the ``accuracy`` on tagged resources and the majority-class baseline."""
    is_correct = col("suggested_env") == col("known_env")
    by_env = (
        suggestions.dropna(subset=["known_env"])
        .groupBy("known_env")
        .agg(count("*").alias("resources"), count_if(is_correct).alias("right"))
    )
    return by_env.agg(
        F.sum("resources").alias("tagged_resources"),
        (F.sum("right") / F.sum("resources")).alias("accuracy"),
        (F.max("resources") / F.sum("resources")).alias("commonest_share"),
    )


def _path_features(resource: Column) -> Column:
    """Extract hashed features from a resource path, always including the ``any`` fallback."""
    subscription = segment_after(resource, "subscriptions")
    group = segment_after(resource, "resourcegroups")

    def hash_words(namespace: str, text: Column) -> Column:
        words = regexp_extract_all(coalesce(text, lit("")), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: xxhash64(lit(namespace), word))

    scopes = array(
        xxhash64(lit("any")),
        xxhash64(lit("subscription"), subscription),
        xxhash64(lit("group"), subscription, group),
    )
    name = substring_index(resource, "/", -1)
    return array_distinct(
        concat(scopes, hash_words("group word", group), hash_words("name word", name))
    )


def _tally_votes(labeled_features: DataFrame) -> DataFrame:
    """Return each feature's tagged resource count (``voters``) and top two labels (``leaders``).

    Two are enough because leave-one-out subtracts only one vote.
    """
    votes = labeled_features.groupBy("clue", col("known_env").alias("env")).agg(
        count("*").alias("votes")
    )
    rank = row_number().over(Window.partitionBy("clue").orderBy(desc("votes"), "env"))
    top_labels = (
        votes.withColumn("place", rank)
        .filter(col("place") <= 2)
        .groupBy("clue")
        .agg(collect_list(struct("env", "votes")).alias("leaders"))
    )
    return (
        votes.groupBy("clue")
        .agg(F.sum("votes").alias("voters"))
        .join(top_labels, "clue")
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the 95% Wilson score interval, which ranks 90/100 above 2/2."""
    margin = sqrt(_Z_SQUARED * (successes * (1 - successes / trials) + _Z_SQUARED / 4))
    return (successes + _Z_SQUARED / 2 - margin) / (trials + _Z_SQUARED)
