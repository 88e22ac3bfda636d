"""Scratch warehouse setup for the predefined jobs."""

from pyspark.sql import SparkSession

from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import table_path
from tillhouse.sources.warehouse import Warehouse, init_shop_tables


def working_warehouse(
    spark: SparkSession, data_dir: str, *tables: str, **source_overrides: str
) -> Warehouse:
    """Create a warehouse in the shared scratch directory, seeding ``tables`` from ``data_dir``.

    ``carts="carts_legacy"`` seeds a table from a differently named source. The rest start empty.
    """
    sources = {name: name for name in tables} | source_overrides
    paths = {name: table_path(data_dir, source) for name, source in sources.items()}
    return Warehouse.create(
        spark, new_scratch_path(spark, "warehouse"), init_shop_tables(spark, **paths)
    )
