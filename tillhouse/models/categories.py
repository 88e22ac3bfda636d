"""Naive Bayes classification of products into categories by title and description.

The model is a table of word counts that is joined to the products, so neither the vocabulary nor
the set of categories has to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    xxhash64,
)

from tillhouse.operators.ordered import with_running_totals
from tillhouse.operators.skew import as_lookup
from tillhouse.sources.scratch import materialize

# Additive smoothing: the pseudocount added to every word in every category.
SMOOTHING = 0.5
TEST_SPLIT_MODULUS = 5


def predict_product_category(products: DataFrame) -> DataFrame:
    """Return each product's normalized ``label``, ``data_split`` and ``predicted_category``."""
    labels = products.selectExpr(
        "id AS product_id", "nullif(lower(trim(category)), '') AS label"
    )
    text = "lower(concat_ws(' ', title, description))"
    words = products.selectExpr(
        "id AS product_id",
        rf"array_distinct(regexp_extract_all({text}, r'(?U)\w+', 0)) AS words",
    )
    examples = materialize(
        _split_train_test(labels).join(words, "product_id"), "examples"
    )
    training = examples.filter("data_split = 'train'")
    majority_class = (
        training.groupBy("label").count().orderBy(desc("count"), "label").first()
    )
    fallback = lit(majority_class and majority_class.label).cast("string")
    return (
        examples.join(_classify(examples, training), "product_id", "left")
        .withColumn("predicted_category", coalesce("best", fallback))
        .drop("words", "best")
    )


def _split_train_test(products: DataFrame) -> DataFrame:
    """Hold out every fifth labelled product in hash order, for an exact, deterministic split."""
    sort_keys = [xxhash64("product_id"), "product_id"]
    flagged = products.withColumn("has_label", isnotnull("label"))
    split = f"""CASE WHEN NOT has_label THEN 'unlabelled'
                     WHEN running_products % {TEST_SPLIT_MODULUS} = 0 THEN 'test' ELSE 'train' END"""
    numbered = with_running_totals(flagged, ["has_label"], sort_keys, products="1")
    return numbered.selectExpr("product_id", "label", f"{split} AS data_split")


def _classify(examples: DataFrame, training: DataFrame) -> DataFrame:
    """Return each product's most likely category (``best``) among those sharing a word with it."""
    word_counts = training.select("label", explode("words").alias("word")).groupBy(
        "label", "word"
    )
    word_counts = materialize(word_counts.count(), "word-counts")
    vocabulary = as_lookup(word_counts.select("word").distinct())
    category_stats = training.groupBy("label").agg(
        expr("ln(count(*)) AS prior"),
        expr(
            f"ln(sum(size(words)) / {SMOOTHING}D + {vocabulary.count()}) AS cost_per_word"
        ),
    )
    product_words = examples.select("product_id", explode("words").alias("word"))
    doc_lengths = (
        product_words.join(vocabulary, "word", "left_semi")
        .groupBy("product_id")
        .count()
    )
    return (
        product_words.join(word_counts, "word")
        .groupBy("product_id", "label")
        .agg(expr(f"sum(log1p(count / {SMOOTHING}D)) AS evidence"))
        .join(doc_lengths, "product_id")
        .join(as_lookup(category_stats), "label")
        # Round so that floating-point summation order does not break ties between categories.
        .selectExpr(
            "*", "round(1e6 * (count * cost_per_word - prior - evidence)) AS cost"
        )
        .groupBy("product_id")
        .agg(expr("min(struct(cost, label)).label AS best"))
    )
