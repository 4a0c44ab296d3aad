"""Test the command-line interface."""

import json
from datetime import date
from decimal import Decimal

import pytest

from millrace import cli
from millrace.plans.carpet.parameters import CarpetParameters, CoverPolicy, RunSize
from tests.builders import sku


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_parses_nested_parameters_from_json():
    run_size = {"name": "all", "lbs": 5, "min_weekly_lbs": 0, "max_weekly_lbs": None}
    raw_params = {
        "today": "2026-03-01",
        "cover": {"minimum": Decimal("2.5")},
        "run_sizes": [run_size],
    }
    cover_policy = CoverPolicy(minimum=Decimal("2.5"))
    expected = CarpetParameters(
        date(2026, 3, 1), cover=cover_policy, run_sizes=(RunSize(**run_size),)
    )
    assert cli.parse_json_value(raw_params, CarpetParameters) == expected
