"""End-to-end tests for the CLI commands, starting from an empty directory."""

import re
from pathlib import Path

import pytest

from tests.support import to_tuples
from tillhouse import cli
from tillhouse.plans.catalog import get_jobs
from tillhouse.sources.warehouse import Warehouse


def test_failed_stage_returns_nonzero_exit_code(spark, awkward_dir, tmp_path, caplog):
    warehouse_dir = str(tmp_path / "warehouse")
    landing_dir = str(tmp_path / "landing")
    cli.main(["init", warehouse_dir])
    assert cli.main(["land", landing_dir, "--recorded", awkward_dir]) == 0
    assert cli.main(["load", warehouse_dir, "--landed", landing_dir]) == 1
    assert cli.main(["load", warehouse_dir, "--recorded", awkward_dir]) == 0
    assert "customers failed (1 x request_failed)" in caplog.text
    assert to_tuples(Warehouse(spark, warehouse_dir).read("products"))


def test_jobs_md_matches_job_catalog():
    markdown = (Path(__file__).parents[1] / "JOBS.md").read_text()
    documented_jobs = dict(
        re.findall(r"^\| `(\w+)` \| (.*) \|$", markdown, re.MULTILINE)
    )
    assert documented_jobs == {
        name: job.__doc__.splitlines()[0] for name, job in get_jobs().items()
    }
