"""Shared helpers for reading corpus tables, building keys and handling intermediate tables."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    substring,
    to_json,
    unhex,
)

from tillhouse.session import configure_session
from tillhouse.sources.tables import table_path

# These only affect performance and resource use, so values already set on the session are kept.
TEXT_SPARK_CONF = {
    # The default batch size of 10,000 rows is too large when each row is a document.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Delete shuffle files as soon as a step finishes, not at the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

MAX_BROADCAST_BYTES = 16 << 20
_BYTES_PER_BROADCAST_ROW = 64


def configure_text_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings, and those for long texts, to a running session."""
    configure_session(spark)
    for key, value in TEXT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table from ``data_dir``."""
    return configure_text_session(spark).read.parquet(table_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash of a text, for use as a join or grouping key."""
    return substring(unhex(sha2(value, 256)), 1, 16)


def document_key() -> Column:
    """Return a non-null key that rows share only if both id and text are equal."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return fingerprint(concat(doc_id, lit(":"), coalesce("text", lit(""))))


def temp_column_name(prefix: str) -> str:
    """Generate a unique column name that does not collide with the caller's columns."""
    return f"{prefix}_{uuid4().hex[:12]}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_col = temp_column_name("fields")
    df = df.withColumn(temp_col, struct)
    names = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in names}).drop(temp_col)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a materialised table and add a broadcast hint if it is small, to avoid a shuffle."""
    row_bytes = octet_length(to_json(F.struct("*"))) + _BYTES_PER_BROADCAST_ROW
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df
