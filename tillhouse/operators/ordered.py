"""Ranking, running totals and lag over groups that may be too large for one task.

A regular window processes each group in one task. Here rows are range-partitioned by sort order,
windows run within partitions, and one or two rows per partition carry results across boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    expr,
    inline,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from tillhouse.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Range partitioning is unnecessary because Spark applies the limit per task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {limit}")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    tasks: int | None = None,
    **measures: str,
) -> DataFrame:
    """Add running and group totals for each SQL expression in ``measures``.

    For ``revenue="price * quantity"`` this adds ``running_revenue``, the sum up to and including
    the row, and ``total_revenue``, the sum over its group. Measures must not be null, and
    ``order_by`` must have no ties.
    ``tasks`` sets the number of range partitions and tasks that sum them; by default Spark chooses.
    """
    group_key = struct(lit(True).alias("any"), *group_cols)
    partitioned = _assign_range_partitions(
        df.withColumn("_group", group_key), [*group_cols, *order_by], tasks
    )
    partition_totals = partitioned.groupBy("_group", "_slice").agg(
        *(expr(f"sum({measure})").alias(name) for name, measure in measures.items())
    )
    offsets = partition_totals.selectExpr(
        "_group",
        "_slice",
        *(
            f"sum({name}) OVER (PARTITION BY _group ORDER BY _slice) - {name} AS running_{name}"
            for name in measures
        ),
        *(
            f"sum({name}) OVER (PARTITION BY _group) AS total_{name}"
            for name in measures
        ),
    )
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}")
        + F.sum(expr(measure)).over(running_window)
        for name, measure in measures.items()
    }
    if tasks:
        partitioned = partitioned.repartition(tasks, "_group", "_slice")
    return (
        partitioned.join(offsets, ["_group", "_slice"])
        .withColumns(running_totals)
        .drop("_group", "_slice")
    )


def with_lag(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], **lag_cols: str
) -> DataFrame:
    """Add values from the previous row in each group, sorted ascending by ``order_by``.

    ``old_price="price"`` adds the previous row's ``price`` as ``old_price``.
    ``order_by`` must have no ties.
    """
    partitioned = _assign_range_partitions(df, [*group_cols, *order_by])
    value_cols = [name for name in df.columns if name not in (*group_cols, *order_by)]
    row = struct(*group_cols, *order_by, *value_cols)
    boundary_rows = (
        partitioned.groupBy("_slice")
        .agg(array_distinct(array(F.min(row), F.max(row))).alias("ends"))
        .select("_slice", inline("ends"))
    )
    next_partition = lead("_slice").over(
        Window.partitionBy(*group_cols).orderBy(*order_by)
    )
    carryover_rows = (
        boundary_rows.withColumn("_following", next_partition)
        .filter("_following > _slice")
        .selectExpr(*df.columns, "_following AS _slice", "true AS _carried")
    )
    window = Window.partitionBy("_slice", *group_cols).orderBy(*order_by)
    return (
        partitioned.unionByName(carryover_rows, allowMissingColumns=True)
        .withColumns(
            {name: lag(source).over(window) for name, source in lag_cols.items()}
        )
        .filter("_carried IS NULL")
        .drop("_slice", "_carried")
    )


def _assign_range_partitions(
    df: DataFrame, order_by: SortOrder, num_partitions: int | None = None
) -> DataFrame:
    """Add the range partition id as ``_slice``, materialized to keep the sampled bounds stable."""
    partitioned = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    return materialize(partitioned.withColumn("_slice", spark_partition_id()), "slices")
