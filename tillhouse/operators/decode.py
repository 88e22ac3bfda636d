"""Extract JSON from response bodies that proxies have wrapped in text or a JSON envelope."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    element_at,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    split,
    when,
)

from tillhouse.functions import json_sql
from tillhouse.session import configure_session

# The last line of a text-rendering proxy's preamble, and the field where a JSON proxy stores
# the original body.
PREAMBLE_END = "Markdown Content:\n"
ENVELOPE_FIELD = "$.data.content"

_UNICODE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def parse_plain(df: DataFrame) -> DataFrame:
    """Add ``plain``: the parsed ``body`` if it is exactly one JSON value, otherwise null."""
    configure_session(df.sparkSession)
    return df.withColumn("plain", expr(json_sql.parse_strict("body")))


def salvage(df: DataFrame) -> DataFrame:
    """Extract trailing JSON from bodies that failed strict parsing.

    Replaces ``plain`` with ``route`` (how it was parsed), the JSON ``value`` and its ``text``.
    """
    after_preamble = element_at(split("body", PREAMBLE_END, 2), -1)
    json_candidate = regexp_extract(after_preamble, r"(?s)[\[{].*", 0)
    text = when(isnull("plain"), json_candidate).otherwise(col("body"))
    route = """CASE WHEN plain IS NOT NULL THEN 'plain'
                    WHEN value IS NOT NULL THEN 'salvaged' ELSE 'failed' END"""
    return (
        df.withColumn("text", btrim(text, lit(_UNICODE_SPACE)))
        .withColumn("value", expr(f"coalesce(plain, {json_sql.parse_strict('text')})"))
        .withColumn("route", expr(route))
        .drop("plain")
    )


def unwrap(df: DataFrame) -> DataFrame:
    """Replace ``value`` and ``text`` of an envelope with its content, and add ``unwrapped``."""
    content = f"""IF(
        schema_of_variant(variant_get(value, '{ENVELOPE_FIELD}')) = 'STRING',
        variant_get(value, '{ENVELOPE_FIELD}', 'STRING'), NULL)"""
    return (
        df.withColumn("content", expr(json_sql.trim_whitespace(content)))
        .withColumn("packed", expr(json_sql.parse_strict("content")))
        .withColumns(
            {
                "unwrapped": isnotnull("packed"),
                "value": coalesce("packed", "value"),
                "text": expr("IF(packed IS NULL, text, content)"),
            }
        )
        .drop("content", "packed")
    )


def check_shape(df: DataFrame) -> DataFrame:
    """Replace ``value`` and ``text`` with ``shape``, ``element_count`` and ``payload``.

    Only arrays and objects are valid payloads. Their source text is preserved verbatim.
    """
    shape = """CASE WHEN value IS NULL THEN NULL WHEN startswith(text, '[') THEN 'array'
                    WHEN startswith(text, '{') THEN 'object' ELSE 'scalar' END"""
    return df.withColumn("shape", expr(shape)).selectExpr(
        "* EXCEPT (value, text)",
        "array_size(try_cast(value AS ARRAY<VARIANT>)) AS element_count",
        "IF(shape <> 'scalar', text, NULL) AS payload",
    )


def decode_bodies(df: DataFrame) -> DataFrame:
    """Decode ``body`` into ``route``, ``unwrapped``, ``shape``, ``element_count`` and ``payload``.

    To filter on these columns before they are materialized, use ``filter_parsed``.
    """
    return check_shape(unwrap(salvage(parse_plain(df))))


def filter_parsed(df: DataFrame, condition: str) -> DataFrame:
    """Filter on parsed columns without predicate pushdown, which would repeat the parsing."""
    return df.selectExpr("*", f"explode(IF({condition}, array(1), NULL)) AS kept").drop(
        "kept"
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``shape``, plus ``payload`` and ``element_count`` for accepted responses.

    The outcome is 'timeout', 'http_error', 'bad_body' or 'accepted'. Bodies of timeouts and
    HTTP errors are not parsed.
    """
    failure = """CASE WHEN status_code IS NULL THEN 'timeout'
                      WHEN status_code BETWEEN 400 AND 599 THEN 'http_error' END"""
    to_decode = responses.selectExpr(
        "struct(*) AS answer",
        f"{failure} AS refusal",
        f"IF({failure} IS NULL, body, NULL) AS body",
    )
    return decode_bodies(to_decode).selectExpr(
        "answer.*",
        "coalesce(refusal, IF(payload IS NULL, 'bad_body', 'accepted')) AS outcome",
        "shape",
        "element_count",
        "payload",
    )
