"""Predict a product's category from the words in its name using naive Bayes.

The vocabulary grows with the catalogue, so the model is joined as a table rather than serialised
to every task. Log weights are fixed-point integers, so their sums do not depend on row order and
identical names get identical predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    regexp_extract_all,
    rint,
    struct,
    trim,
    when,
)

from cartlake.operators.cleaning import UNKNOWN_TEXT
from cartlake.operators.dedup import dedup_by_key
from cartlake.operators.joins import skew_join
from cartlake.reports.grains import filter_known_ids
from cartlake.sources.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_SMOOTHING = 10.0


def impute_categories(products: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Return every product with its ``role`` and ``predicted_category``.

    Products without a category are ``unlabelled``. Labelled products whose id is divisible by
    ``holdout_modulus`` form the ``test`` set for evaluation, and the rest form the ``train`` set.
    """
    category = trim("category")
    role = (
        when(category.isin(UNKNOWN_TEXT.lower(), ""), "unlabelled")
        .when(col("product_id") % holdout_modulus == 0, "test")
        .otherwise("train")
    )
    catalogue = filter_known_ids(products, "product_id").withColumns(
        {"category": category, "role": role}
    )
    train = catalogue.filter(col("role") == "train")
    class_sizes = train.groupBy("category").agg(count("*").alias("products"))
    top_class, total = class_sizes.agg(
        F.max(struct("products", "category"))["category"], F.sum("products")
    ).first()
    priors = class_sizes.select(
        "category", (col("products") / (total or 1)).alias("prior")
    )

    # Word counts are smoothed towards the prior, so a word unseen in a category has zero weight.
    counts = skew_join(
        _words(train).groupBy("word", "category").count(), priors, "category"
    )
    weight = _fixed_point_log(1 + col("count") / (_SMOOTHING * col("prior")))
    model = materialize(
        counts.select(
            "word", col("category").alias("guess"), "prior", weight.alias("weight")
        )
    )
    class_scores = (
        skew_join(_words(catalogue).drop("category"), model, "word")
        .groupBy("product_id", "guess")
        .agg((-F.sum("weight") - _fixed_point_log(F.max("prior"))).alias("surprise"))
    )
    predictions = dedup_by_key(
        class_scores.select("product_id", "surprise", "guess"), "product_id"
    )
    predicted_category = coalesce("guess", lit(top_class)).alias("predicted_category")
    return catalogue.join(predictions, "product_id", "left").select(
        "product_id", "category", "role", predicted_category
    )


def _words(products: DataFrame) -> DataFrame:
    words = array_distinct(regexp_extract_all("product_name", lit(_WORD_PATTERN), 0))
    return products.select("product_id", "category", explode(words).alias("word"))


def _fixed_point_log(value: Column) -> Column:
    return rint(log(value) * 1_000_000).cast("long")
