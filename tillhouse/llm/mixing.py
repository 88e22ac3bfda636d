"""Mix data sources to target weights using only Spark SQL, without sorting documents.

Each document has a deterministic pseudo-random hash. A source is repeated for a number of full
epochs, plus a partial epoch of the documents whose hash is below a threshold. The threshold comes
from a histogram of word counts by hash prefix; only the bucket where the budget runs out is
refined. A larger budget gives a larger threshold, so the mixes from one plan are nested.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.corpus import broadcast_if_small, temp_column_name
from tillhouse.operators.ordered import with_running_totals
from tillhouse.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_HASH_BITS = 60
_BITS_PER_PASS = 10


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace. Null text counts as 0."""
    num_words = regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(num_words, lit(0)).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan for each ``source`` and budget.

    ``weights`` is either a mapping from source to weight (0 for omitted sources) or a sequence
    assigned to the sources round-robin, in code point order with null last. A budget is a fraction
    of the total word count. Each source's target is capped at ``max_epochs`` times its size; the
    excess is redistributed by weight, and is left unused once every source is capped.

    Returns ``source``, ``budget``, ``source_size``, ``target``, ``epochs``, ``threshold`` and
    ``seed``. Documents are sampled whole, so a source misses its target by at most half of its
    longest document. Rows with the same id and text share a hash and count as one long document.
    """
    doc_sizes = docs.select(
        struct("source").alias("key"),
        _sampling_hash(lit(seed)).alias("hash"),
        word_count().alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    sources = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        _with_weights(materialize(sources, "sources"), weights), "weights"
    )
    targets = reduce(
        DataFrame.union,
        (_allocate_budget(sources, b, max_epochs) for b in set(budgets)),
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    thresholds = targets.withColumn("epochs", epochs).withColumns(
        {
            "missing": expr("target - epochs * source_size"),
            "threshold": lit(0).cast("long"),
        }
    )
    for shift in range(_HASH_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        if thresholds.filter("missing > 0").isEmpty():
            break
        thresholds = materialize(
            _refine_thresholds(thresholds, doc_sizes, shift), "thresholds"
        )
    return thresholds.withColumn("seed", lit(seed)).select(
        "key.source", "budget", "source_size", "target", "epochs", "threshold", "seed"
    )


def count_copies(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, along with ``source_size`` and ``target``.

    Existing columns with these names are overwritten. Null is treated as a regular source. Sources
    missing from the plan get zero copies.
    """
    plan_col = temp_column_name("rule")
    budget_plan = plan.filter(col("budget") == budget).select(
        struct("*").alias(plan_col)
    )
    fields = col(plan_col)
    extra_copy = (_sampling_hash(fields["seed"]) < fields["threshold"]).cast("long")
    return (
        docs.join(
            broadcast_if_small(budget_plan),
            col("source").eqNullSafe(fields["source"]),
            "left",
        )
        .withColumns(
            {
                "source_size": fields["source_size"],
                "target": fields["target"],
                "copies": coalesce(fields["epochs"] + extra_copy, lit(0)),
            }
        )
        .drop(plan_col)
    )


def mix(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Return the mixed corpus, with each row repeated unchanged as often as the plan specifies."""
    rows = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    repeated = array_repeat(lit(0), col("copies").cast("int"))
    return (
        count_copies(rows, plan, budget)
        .select("row", explode(repeated))
        .select("row.*")
    )


def _sampling_hash(seed: Column) -> Column:
    return shiftrightunsigned(xxhash64(seed, "doc_id", "text"), 64 - _HASH_BITS)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = col("key.source")
    if isinstance(weights, Mapping):
        cases = (when(source.eqNullSafe(name), float(w)) for name, w in weights.items())
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_running_totals(sources, [], [source.asc_nulls_last()], place="1")
    weight_index = (col("running_place") - 1) % len(weights)
    weight = lit([float(w) for w in weights])[weight_index.cast("int")]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate words by weighted water-filling until the budget is spent or all sources are capped."""
    capacity = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = col("weight") * level > capacity
        remaining = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        )
        if (next_level := next_level.first()[0]) is None or next_level <= level:
            break
        level = next_level
    target = least(col("weight") * level, capacity)
    return sources.select(
        "key", "source_size", lit(float(budget)).alias("budget"), target.alias("target")
    )


def _refine_thresholds(
    thresholds: DataFrame, doc_sizes: DataFrame, shift: int
) -> DataFrame:
    """Resolve the next bits of each threshold whose ``missing`` word count is still positive.

    An unresolved threshold is the lower bound of the bucket where the target is reached. That
    bucket is split. If the new boundary bucket holds a single hash, the search ends, and the hash
    is included if that gets closer to the target.
    """
    parent_shift = shift + _BITS_PER_PASS
    unresolved = thresholds.filter("missing > 0").select(
        "key",
        "budget",
        "missing",
        shiftright("threshold", parent_shift).alias("boundary"),
    )
    histogram = (
        doc_sizes.filter("size > 0")
        .withColumn("boundary", shiftright("hash", parent_shift))
        .join(broadcast_if_small(unresolved), ["key", "boundary"])
        .groupBy("key", "budget", "missing", shiftright("hash", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("hash").alias("low"),
            F.max("hash").alias("high"),
        )
    )
    running_total = F.sum("words").over(
        Window.partitionBy("key", "budget").orderBy("bucket")
    )
    boundaries = (
        histogram.withColumn("inside", col("missing") - (running_total - col("words")))
        .filter("inside > 0 AND inside <= words")
        .selectExpr(
            "key",
            "budget",
            f"IF(low = high, low + IF(2 * inside >= words, 1, 0), bucket << {shift}) AS start",
            "IF(low = high, 0, inside) AS inside",
        )
    )
    return (
        thresholds.join(boundaries, ["key", "budget"], "left")
        .withColumns(
            {
                "threshold": coalesce("start", "threshold"),
                "missing": zeroifnull("inside"),
            }
        )
        .select(thresholds.columns)
    )
