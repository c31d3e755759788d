"""Tests for the daily batch, run through the CLI on files containing synthetic data."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from larderlake import cli
from larderlake.catalog import discover_jobs
from larderlake.datasets import DELIVERY_LOGS, ORDER_ITEMS, ORDERS
from larderlake.plans import gold
from larderlake.sources.tables import Table
from tests.builders import header, write_landing_file

EMAIL = "ann@example.org"


def land_first_day(lake):
    orders = [
        f"{order_id},C1,2024-01-01 10:00:00,Avonby,cash,delivered"
        for order_id in ("O1", "O2")
    ]
    delivery = "D1,O1,R1,2024-01-01 10:05,2024-01-01 10:25,Docks,2,success"
    write_landing_file(lake, "orders/1.csv", header(ORDERS), *orders)
    write_landing_file(
        lake,
        "order_items/1.csv",
        header(ORDER_ITEMS),
        "L1,O1,P,n,c,2,5,0",
        "L2,O2,P,n,c,1,5,0",
    )
    write_landing_file(lake, "delivery/1.csv", header(DELIVERY_LOGS), delivery)
    write_landing_file(
        lake, "customers/1.json", f'[{{"customer_id": "C1", "email": "{EMAIL}"}}]'
    )


def run_daily(lake, load_date, *flags):
    root_args = [
        f"--{layer}={getattr(lake, f'{layer}_root')}"
        for layer in ("bronze", "silver", "gold")
    ]
    cli.main(
        [
            "daily",
            f"--landing={lake.landing_root}",
            *root_args,
            "--load-date",
            load_date,
            *flags,
        ]
    )


def test_raises_when_landing_folder_is_missing(lake):
    with pytest.raises(FileNotFoundError, match="no landing folder"):
        run_daily(lake, "2024-01-02")


def test_every_job_has_cli_command_with_help(capsys):
    parser = cli.build_parser()
    for name, job in discover_jobs().items():
        assert parser.parse_args([name, "--data-dir", "anywhere"]).command is job
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--data-dir" in capsys.readouterr().out
    args = parser.parse_args(
        ["customer_rfm", "--data-dir", "anywhere", "--today", "2024-05-01"]
    )
    assert args.today == date(2024, 5, 1)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert not [name for name in discover_jobs() if f"`{name}`" not in readme]
