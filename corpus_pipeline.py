"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Its
output is written to Parquet and read back as the next stage's ``docs`` to avoid recomputation.
All stages except the last preserve the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from tillhouse.llm import bpe, jobs, mixing, near_duplicates, repeats, toxicity
from tillhouse.llm.corpus import configure_text_session, read_table
from tillhouse.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept. Nothing is dropped if either class is missing from the labels.
    """
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = jobs.train_toxicity_model(*training_tables)
    return toxicity.drop_toxic(docs, model, jobs.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Null and empty texts form one cluster."""
    configure_text_session(spark)
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages of 50 or more words and drop documents left blank as a result.

    Documents without such a passage, including null and empty ones, are unchanged.
    """
    configure_text_session(spark)
    packed_df = docs.select("doc_id", "text", struct("*").alias("row"))
    cleaned_df = repeats.remove_repeated_words(packed_df)
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    is_unchanged = size("removed") == 0
    return (
        cleaned_df.filter(is_unchanged | col("kept_text").rlike(r"\S"))
        .select(when(is_unchanged, col("row")).otherwise(updated_row).alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Null counts as its own source."""
    configure_text_session(spark)
    return mixing.mix(docs, mixing.plan_mix(docs, jobs.SOURCE_WEIGHTS))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode to its text. Null text has no tokens."""
    configure_text_session(spark)
    return bpe.round_trip(docs, jobs.vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (col("decoded") == coalesce("text", lit(""))).alias("decodes_to_text"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
