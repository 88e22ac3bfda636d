"""Tests for scratch table location and cleanup."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from tillhouse import session
from tillhouse.sources import scratch


def make_fake_session(conf: dict):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def get_first_input_file(df) -> Path:
    return Path(urlsplit(df.inputFiles()[0]).path)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        scratch.get_shared_root(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///x"})
        )
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(make_fake_session({}))


def test_short_lived_deletes_only_tables_created_in_its_scope(spark):
    retained_file = get_first_input_file(scratch.materialize(spark.range(3), "lasting"))
    with scratch.short_lived(spark):
        scoped_file = get_first_input_file(
            scratch.materialize(spark.range(3), "passing")
        )
        assert scoped_file.exists()
    assert retained_file.is_relative_to(urlsplit(scratch.get_shared_root(spark)).path)
    assert retained_file.exists() and not scoped_file.exists()


def test_configure_session_preserves_user_config(spark):
    user_session = spark.newSession()
    user_session.conf.set("spark.sql.files.openCostInBytes", "1m")
    assert (
        session.configure_session(user_session).conf.get(
            "spark.sql.files.openCostInBytes"
        )
        == "1m"
    )
