"""Suggest a product's subcategory from its name and price using naive Bayes.

The model consists only of counts, so each product's own contribution can be subtracted. This gives
leave-one-out predictions for all products from a single fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    lit,
    log,
    log1p,
    lower,
    map_from_entries,
    regexp_extract_all,
    size,
    struct,
    translate,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from salesmart.operators.joins import has_parent, left_join_parent
from salesmart.sources.scratch import materialize

# Every product has this token, so its counts are the sizes of the subcategories.
_BIAS_TOKEN = "*"

# Witten-Bell smoothing: the more subcategories a token occurs in, the more it is discounted. This
# down-weights brand names, which occur everywhere.
_SMOOTHING_PER_SUBCATEGORY = 2


def suggest_subcategories(products: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Return each product's ``known_subcategory_id``, if any, and ``suggested_subcategory_id``."""
    known_label = col("known_subcategory_id")
    label = when(has_parent("subcategory_id"), col("subcategory_id"))
    catalogue = materialize(
        left_join_parent(products, subcategories, "subcategory_id").select(
            "product_id",
            label.alias("known_subcategory_id"),
            _tokenize_product().alias("tokens"),
        )
    )
    tokens = catalogue.select(
        "product_id", known_label, explode("tokens").alias("token")
    )
    model = materialize(
        tokens.where(known_label.isNotNull())
        .groupBy("token", known_label)
        .count()
        .groupBy("token")
        .agg(
            map_from_entries(collect_list(struct(known_label, "count"))).alias("counts")
        )
    )
    return catalogue.drop("tokens").join(
        _predict_subcategory(tokens, model), "product_id", "left"
    )


def _tokenize_product() -> Column:
    """Return the name's case-folded words, a log-scale price bucket and the bias token."""
    normalized_name = translate(upper(lower("product_name")), "'ʼ’", "")
    words = regexp_extract_all(normalized_name, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    price_bucket = concat(lit("price "), floor(log("unit_price")))
    extra_tokens = array_compact(array(price_bucket, lit(_BIAS_TOKEN)))
    return array_union(coalesce(words, extra_tokens), extra_tokens)


def _predict_subcategory(tokens: DataFrame, model: DataFrame) -> DataFrame:
    known_label = col("known_subcategory_id")
    counts = col("counts")
    bias_counts = model.where(col("token") == _BIAS_TOKEN)
    class_sizes = materialize(
        bias_counts.select(explode(counts).alias("candidate", "size"))
    )
    (n_labelled,) = class_sizes.agg(zeroifnull(F.sum("size"))).first()

    # Leave-one-out: subtract the product's own contribution from each count.
    own_count = col("candidate").eqNullSafe(known_label).cast("int")
    token_count = col("sightings") - own_count
    class_size = col("size") - own_count
    prior = class_size / (n_labelled - known_label.isNotNull().cast("int"))
    n_classes = size(counts) - try_element_at(counts, known_label).eqNullSafe(1).cast(
        "int"
    )
    token_score = log1p(
        token_count / (_SMOOTHING_PER_SUBCATEGORY * col("spread") * prior)
    )

    return (
        tokens.join(model, "token")
        .select("product_id", known_label, n_classes.alias("spread"), counts)
        .repartition("product_id")
        .select("*", explode(counts).alias("candidate", "sightings"))
        .where(token_count > 0)
        .join(class_sizes, "candidate")
        .groupBy("product_id", "candidate")
        .agg(
            (
                F.max(_to_fixed_point(log(prior))) + F.sum(_to_fixed_point(token_score))
            ).alias("score")
        )
        .groupBy("product_id")
        .agg(
            F.max(struct("score", "candidate"))["candidate"].alias(
                "suggested_subcategory_id"
            )
        )
    )


def _to_fixed_point(log_odds: Column) -> Column:
    """Scale to integers so that summation order, and thus partitioning, cannot affect near ties."""
    return (log_odds * 1e6).cast("long")
