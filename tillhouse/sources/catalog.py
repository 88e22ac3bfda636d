"""Publish a warehouse's latest commit to the Spark catalog for SQL-only sessions.

Data folders are immutable, so each is registered as an external table that any session may cache.
Three views combine those folders into the current snapshot, and only they change on commit. Carts
and their lines share a view, so readers always see both as of the same commit.
"""

from collections.abc import Callable, Mapping
from functools import partial
from hashlib import sha256
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.operators.merge import CHANGE_METADATA_SCHEMA

if TYPE_CHECKING:
    from tillhouse.sources.warehouse import StoredTable

SALES_LINES = "committed_sales_lines"
CUSTOMERS = "committed_customers"
CUSTOMER_LINES_VIEW = "committed_customer_lines"
_FOLDER_PREFIX = "committed_folder_"
# Maximum number of words in the bitmap of carts with lines, regardless of data volume.
_BITMAP_WORDS = 2**18 - 5


def publish_views(
    spark: SparkSession, namespace: str, tables: Mapping[str, "StoredTable"]
) -> None:
    """Create or replace the namespace's views over the shop tables' current folders."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
    table_rows = spark.sql(
        f"SHOW TABLES IN {namespace} LIKE '{_FOLDER_PREFIX}*'"
    ).collect()
    existing_tables = {f"{namespace}.{row.tableName}" for row in table_rows}
    used_tables = set()

    def register_and_union(folders: list[str], schema: str) -> str:
        selects = []
        for folder in folders:
            name = f"{namespace}.{_FOLDER_PREFIX}{sha256(folder.encode()).hexdigest()[:24]}"
            if name not in existing_tables | used_tables:
                spark.catalog.createTable(
                    name, folder, "parquet", StructType.fromDDL(schema)
                )
            used_tables.add(name)
            selects.append(f"SELECT * FROM {name}")
        empty_query = f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>))"
        return f"({' UNION ALL '.join(selects) or empty_query})"

    def build_snapshot_sql(
        name: str, columns: str, prefilter: Callable[[str], str] = str
    ) -> str:
        table = tables[name]
        base = f"SELECT {columns} FROM {prefilter(register_and_union(table.folders, table.schema))}"
        if not table.changes:
            return f"({base})"
        key = table.key
        changes = prefilter(
            register_and_union(
                table.changes, f"{table.schema}, {CHANGE_METADATA_SCHEMA}"
            )
        )
        if table.unique_key:
            # The shuffle is the same for any projection, so views in one query can reuse it.
            latest_row = f"max_by(IF(no_rows, NULL, struct({columns})), change_order)"
            upserts = f"""SELECT newest.* FROM (SELECT {latest_row} newest FROM {changes} GROUP BY {key})
                WHERE newest IS NOT NULL"""
        else:
            max_order = f"(SELECT {key}, max(change_order) change_order FROM {changes} GROUP BY 1)"
            upserts = f"""SELECT {columns}
                FROM {changes} SEMI JOIN {max_order} USING ({key}, change_order)
                WHERE no_rows IS NOT TRUE"""
        return f"""(
            {base} ANTI JOIN (SELECT DISTINCT {key} FROM {changes}) USING ({key})
            UNION ALL {upserts})"""

    lines = build_snapshot_sql("cart_items", "cart_id, product_id, quantity")
    customer_column = schemas.get_customer_column(
        StructType.fromDDL(tables["carts"].schema).names
    )
    cart_columns = f"id AS cart_id, cart_date, {customer_column} AS customer_id"
    carts = build_snapshot_sql(
        "carts", cart_columns, partial(_prefilter_carts_sql, lines)
    )
    products = build_snapshot_sql(
        "products", "id AS product_id, title AS product_name, category, price"
    )
    customers = build_snapshot_sql("customers", "id AS customer_id, username, city")

    def build_sales_lines_sql(carts_sql: str) -> str:
        return f"""SELECT *, price * quantity AS line_revenue
            FROM {lines} JOIN {products} USING (product_id) JOIN {carts_sql} USING (cart_id)"""

    views = {
        CUSTOMERS: customers,
        SALES_LINES: build_sales_lines_sql(carts),
        # Join customers to carts first, since there are fewer carts than lines.
        CUSTOMER_LINES_VIEW: build_sales_lines_sql(
            f"({carts} LEFT JOIN {customers} USING (customer_id))"
        ),
    }
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {query}")
    for name in existing_tables - used_tables:
        spark.sql(f"DROP TABLE {name}")


def _prefilter_carts_sql(lines: str, carts: str) -> str:
    """Build a SQL bitmap filter for carts with lines. Bit collisions may cause false positives.

    Carts accumulate while each load overwrites the lines, so most carts have none. The filter
    drops them at scan time, before any shuffle.
    """

    def word_index(key: str) -> str:
        return f"pmod(shiftright({key}, 6), {_BITMAP_WORDS})"

    def bit_mask(key: str) -> str:
        return f"shiftleft(1L, INT({key} & 63))"

    bitmap = f"SELECT {word_index('cart_id')} word, bit_or({bit_mask('cart_id')}) bits FROM {lines} GROUP BY 1"
    return f"""(
        SELECT /*+ BROADCAST(bitmap) */ * FROM {carts}
        SEMI JOIN ({bitmap}) bitmap ON word = {word_index("id")} AND (bits & {bit_mask("id")}) <> 0)"""
