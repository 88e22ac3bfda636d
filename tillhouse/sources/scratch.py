"""Scratch tables on the cluster's shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local
from tillhouse.sources.files import TemporaryFolder

_folders_by_application: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "short_lived", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up when the application or ``short_lived`` block exits."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _folders_by_application:
        _folders_by_application[app_id] = TemporaryFolder(spark, get_shared_root(spark))
    parent = _scoped_folder.get() or _folders_by_application[app_id]
    return f"{parent.path}/{label}-{uuid4().hex}"


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Scope this thread's scratch tables to the block, so long-running jobs do not leak storage."""
    folder = TemporaryFolder(spark, get_shared_root(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back to truncate lineage.

    The table is read with ``spark``, which defaults to the DataFrame's own session.
    """
    spark = spark or rows.sparkSession
    folder = new_scratch_path(spark, label)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
