"""Predefined corpus jobs, ``(spark, data_dir) -> DataFrame``, and their configuration."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from tillhouse.llm import (
    bpe,
    chat,
    hash_forest,
    html_extraction,
    licenses,
    mixing,
    near_duplicates,
    repeats,
    toxicity,
    vector_duplicates,
)
from tillhouse.llm.corpus import document_key, read_table
from tillhouse.sources.scratch import new_scratch_path, short_lived

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.3
VOCABULARY_FILE = "byte_bpe_50k.json"


def vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the BPE vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_file(os.path.join(vocab_dir, VOCABULARY_FILE))


def is_held_out() -> Column:
    """Return a predicate for the 25% of ids held out from all model training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    return toxicity.train(
        toxicity.sample_training_data(docs, labels.filter(~is_held_out()))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document metrics on duplicate 400-byte substrings and a hash of the remainder.

    Byte matching can miss passages that have short words or different line wrapping. The
    ``_by_words`` columns report the same metrics, also in bytes, for duplicate 50-word sequences.
    Both methods run independently on the original input.
    """
    docs = read_table(spark, data_dir, "documents")
    join_key = document_key().alias("doc")
    n_bytes = zeroifnull(octet_length("text")).cast("long")

    def build_metrics(suffix: str = "") -> list[Column]:
        return [
            (n_bytes - length("kept_bytes")).alias(f"n_removed{suffix}"),
            size("removed").cast("long").alias(f"n_spans{suffix}"),
            sha2("kept_bytes", 256).alias(f"kept_sha256{suffix}"),
        ]

    scratch_path = new_scratch_path(spark, "by_words")
    # Release the word-level pass's scratch tables before the byte-level pass writes its own.
    with short_lived(spark):
        word_metrics = repeats.remove_repeated_words(docs).select(
            join_key, *build_metrics("_by_words")
        )
        word_metrics.distinct().write.parquet(scratch_path)
    return (
        repeats.remove_repeats(docs)
        .select(join_key, "doc_id", n_bytes.alias("n_bytes"), *build_metrics())
        .join(
            spark.read.schema(word_metrics.schema).parquet(scratch_path), "doc", "left"
        )
        .drop("doc")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized weighted mix."""
    docs = read_table(spark, data_dir, "documents")
    copy_counts = mixing.count_copies(docs, mixing.plan_mix(docs, SOURCE_WEIGHTS))
    return copy_counts.withColumn("size", mixing.word_count()).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    tokenized = bpe.round_trip(read_table(spark, data_dir, "documents"), vocabulary())
    return tokenized.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    return near_duplicates.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the roles in each conversation and render it as ChatML."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence detected in each document, if any, and the match locations."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "license", "dice", "matches")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return hash_forest.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges (cosine similarity >= 0.9), connected component and keep flag."""
    return vector_duplicates.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = html_extraction.extract_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
