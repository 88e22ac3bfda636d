"""Merging changes into a table.

A change set has the columns of its table and ``change_order``, a list of numbers that compares
element by element. Of the changes to one key the greatest counts, and it always beats the
stored rows. ``no_rows`` marks a change that names a key only to leave it without rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, max_by, struct, unix_micros

from tillhouse.operators.skew import as_lookup

CHANGE_METADATA_SCHEMA = "change_order ARRAY<BIGINT>, no_rows BOOLEAN"


def get_latest_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *more: Column
) -> DataFrame:
    """The row with the greatest ``order`` for each key, beside ``more`` aggregates of the key.

    As an aggregate it reduces each task's rows before the shuffle, so a key with very many
    rows costs no more than any other. It works on streams too.
    """
    values = [name for name in rows.columns if name not in keys]
    winner = max_by(struct(*values), struct(*order)).alias("winner")
    return rows.groupBy(*keys).agg(winner, *more).select("*", "winner.*").drop("winner")


def as_changes(rows: DataFrame, *order_in_run: str) -> DataFrame:
    """Stamp load rows with their run and order them by run, then by the given columns."""
    return rows.withColumns(
        {
            "updated_at": col("run_at"),
            "change_order": array(unix_micros("run_at"), *order_in_run),
        }
    )


def upsert(target: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Insert or replace one whole row per key, nulls included. Other rows stay.

    If the table has ``inserted_at``, a stored row keeps it and a new row gets the stamp of its
    first change. Changes that carry an ``inserted_at`` of their own override both.
    """
    changes = changes.select(
        "change_order", *(c for c in target.columns if c in changes.columns)
    )
    # The target only ever meets the changed keys, so it is not shuffled while those are few.
    # As a lookup they are measured, and then hashed, which spares the target a sort.
    keys = as_lookup(changes.select(key).distinct())
    if "inserted_at" in target.columns:
        stated = F.min("inserted_at") if "inserted_at" in changes.columns else lit(None)
        stamps = stated.alias("stated"), F.min("updated_at").alias("first_change")
        stored = target.join(keys, key, "left_semi").selectExpr(
            key, "inserted_at AS stored"
        )
        latest = get_latest_by_key(changes, [key], ["change_order"], *stamps).join(
            stored, key, "left"
        )
        latest = latest.withColumn(
            "inserted_at", coalesce("stated", "stored", "first_change")
        )
    else:
        latest = get_latest_by_key(changes, [key], ["change_order"])
    return target.join(keys, key, "left_anti").unionByName(
        latest.select(*target.columns)
    )


def build_group_changes(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """The change set that gives each of ``keys`` exactly its ``rows``, which may be none."""
    return rows.unionByName(
        keys.withColumn("no_rows", lit(True)), allowMissingColumns=True
    )


def replace_groups(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Replace all rows of each changed key with the rows of its latest change."""
    latest = changes.groupBy(key).agg(F.max("change_order").alias("change_order"))
    rows = changes.filter("no_rows IS NOT TRUE").join(
        latest, [key, "change_order"], "left_semi"
    )
    return replace_rows(target, latest.select(key), rows)


def replace_rows(target: DataFrame, keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Take out the target's rows that match ``keys`` and put ``rows`` in."""
    kept = target.join(as_lookup(keys), keys.columns, "left_anti")
    return kept.select(*target.columns).unionByName(rows.select(*target.columns))
