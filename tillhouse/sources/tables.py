"""Access the shop's tables by name, independent of where they are stored."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.session import configure_session


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, either a Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.BY_TABLE[name]).parquet(table_path(data_dir, name))


class Shop:
    """Input tables for reports and loads. Each table is opened lazily on first access.

    ``read`` maps a table name to a DataFrame, for example ``Warehouse.read`` or ``spark.table``.
    """

    def __init__(self, read: Callable[[str], DataFrame]):
        self.read = read

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Shop":
        """Create a ``Shop`` from the tables in ``data_dir``."""
        return cls(partial(read_table, configure_session(spark), data_dir))

    @classmethod
    def of(cls, **tables: DataFrame) -> "Shop":
        """Create a ``Shop`` from DataFrames, using the keywords as table names."""
        return cls(tables.__getitem__)

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def customers(self) -> DataFrame:
        return self.read("customers")

    @cached_property
    def carts(self) -> DataFrame:
        """The carts table, with its customer column name normalized to ``customer_id``."""
        carts = self.read("carts")
        return carts.withColumnRenamed(
            schemas.get_customer_column(carts.columns), "customer_id"
        )

    @cached_property
    def cart_items(self) -> DataFrame:
        return self.read("cart_items")

    @cached_property
    def counts(self) -> dict[str, int]:
        """Row counts for ``carts`` and ``lines``, computed on first access."""
        cart_count = self.carts.selectExpr("'carts'", "count(*)")
        return dict(
            cart_count.union(
                self.cart_items.selectExpr("'lines'", "count(*)")
            ).collect()
        )

    @cached_property
    def size(self) -> int:
        """The combined row count of carts and lines."""
        return sum(self.counts.values())

    @cached_property
    def product_feed(self) -> DataFrame:
        return self.read("product_feed")

    @cached_property
    def user_feed(self) -> DataFrame:
        return self.read("user_feed")

    @cached_property
    def cart_feed(self) -> DataFrame:
        return self.read("cart_feed")

    @cached_property
    def api_requests(self) -> DataFrame:
        return self.read("api_requests")

    @cached_property
    def api_responses(self) -> DataFrame:
        return self.read("api_responses")
