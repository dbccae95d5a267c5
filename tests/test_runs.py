"""Tests for the feature run, the scoring run and the CLI."""

from __future__ import annotations

import pytest

from basketcast import cli
from basketcast.jobs import discover_jobs
from tests.compare import to_pandas


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        row.split(maxsplit=1) for row in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_jobs())
    assert (
        descriptions["department_profile"]
        == "Sold products and purchase lines per department."
    )


def test_run_executes_job_and_saves_result(
    spark, odd_dir, warehouse, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    warehouse_args = [
        "--storage",
        warehouse.settings.storage,
        "--database",
        warehouse.settings.database,
    ]
    cli.main(
        [
            "run",
            "window_coverage",
            "--data",
            odd_dir,
            "--save-as",
            "coverage",
            *warehouse_args,
        ]
    )
    assert "1yr" in capsys.readouterr().out
    assert warehouse.read("coverage").count() == 4


def test_run_can_save_to_table_with_same_name_as_job(
    spark, odd, warehouse, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    warehouse_args = [
        "--storage",
        warehouse.settings.storage,
        "--database",
        warehouse.settings.database,
    ]
    job_name = "transactions_adj"
    cli.main(
        ["run", job_name, "--data", odd.folder, "--save-as", job_name, *warehouse_args]
    )
    assert warehouse.read(job_name).count() == odd.transactions.count()
