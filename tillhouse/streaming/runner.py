"""Write a stream to a warehouse with exactly-once semantics."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse import schemas
from tillhouse.operators import merge
from tillhouse.session import configure_session
from tillhouse.sources import scratch
from tillhouse.sources.tables import table_path
from tillhouse.sources.warehouse import Edits, StoredTable, Warehouse

_DEFAULT_BATCH_LIMIT = {"maxBytesPerTrigger": str(64 * 2**30)}
_MAX_RANGES = 32


def read_stream(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read a table from ``data_dir`` as a file stream with its declared schema.

    ``options`` are passed to Spark's file source and replace the default batch size limit.
    """
    # The file source accepts a single file only if its path is a glob pattern.
    pattern = table_path(data_dir, "{" + name + "}")
    reader = configure_session(spark).readStream.schema(schemas.BY_TABLE[name])
    return reader.options(**(options or _DEFAULT_BATCH_LIMIT)).parquet(pattern)


@dataclass(frozen=True)
class MicroBatch:
    """A materialized micro-batch whose ``rows`` can be read repeatedly."""

    number: int
    rows: DataFrame

    def covering(
        self, column: str, end_column: str | None = None, margin: int = 0
    ) -> Column:
        """Build a range filter covering this batch's values in an integer or timestamp column.

        Using a few ranges enables Parquet data skipping on tables roughly sorted by that column.
        Stored rows may span ``column`` to ``end_column``. ``margin`` pads both ends of each range.
        """
        is_timestamp = dict(self.rows.dtypes)[column] == "timestamp"
        to_long, from_long = (
            ("unix_micros", "timestamp_micros")
            if is_timestamp
            else ("BIGINT", "BIGINT")
        )
        values = self.rows.selectExpr(f"{to_long}({column}) AS n").dropna()
        min_value, max_value = values.agg(F.min("n"), F.max("n")).first()
        if min_value is None:
            return lit(False)
        buckets = values.groupBy(
            expr(f"n DIV {(max_value - min_value) // _MAX_RANGES + 1}")
        )
        predicates = (
            f"""({end_column or column} >= {from_long}({bucket_min - margin}L)
                 AND {column} <= {from_long}({bucket_max + margin}L))"""
            for _, bucket_min, bucket_max in buckets.agg(
                F.min("n"), F.max("n")
            ).collect()
        )
        return expr(" OR ".join(predicates))

    def replacing(self, keys: DataFrame, rows: DataFrame) -> DataFrame:
        """Build this batch's change set, replacing all stored rows for ``keys`` with ``rows``."""
        change_order = array(lit(self.number).cast("bigint"))
        return merge.build_group_changes(keys, rows).withColumn(
            "change_order", change_order
        )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that converts each micro-batch of ``rows`` into edits to its ``tables``.

    The batch ID is committed atomically with the edits, so batches replayed after a restart are
    detected, and an interrupted batch leaves no partial output visible.
    """

    name: str
    rows: DataFrame
    warehouse: Warehouse
    tables: Mapping[str, StoredTable]
    to_edits: Callable[[MicroBatch], Edits]

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the stream with a trigger such as ``processingTime="1 minute"``."""
        for name, table in self.tables.items():
            self.warehouse.declare(name, table)
        return (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.warehouse.root}/streams/{self.name}")
            .trigger(**trigger)
            .foreachBatch(self._commit)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.warehouse.spark
        bookmark_key = f"stream.{self.name}"
        if batch_id <= self.warehouse.progress.get(bookmark_key, -1):
            # Spark rebuilds the streaming state only if the replayed batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch.short_lived(spark):
            # Use the warehouse session: a stateful stream's own session has no AQE to handle skew.
            edits = self.to_edits(
                MicroBatch(batch_id, scratch.materialize(batch_df, "batch", spark))
            )
            edits.progress[bookmark_key] = batch_id
            self.warehouse.commit(edits)
        self.warehouse.compact_when_due(self.tables)
