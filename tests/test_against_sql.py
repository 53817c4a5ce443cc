"""Every query with a reference statement matches DuckDB on the shared tables."""

from __future__ import annotations

import os

import pytest

from railsight import jobs
from railsight.plans import (
    cleaning,
    demand,
    disruption,
    fares,
    network,
    pricing,
    profile,
    punctuality,
    quality,
    relational,
    restated,
    scan,
    storage,
    trains,
    updates,
    uploads,
)
from railsight.streaming import alerts, jobs as stream_jobs
from tests.compare import assert_same

MODULES = [cleaning, demand, disruption, fares, network, pricing, profile, punctuality, quality, relational, restated, scan, storage, trains, updates,
           uploads, stream_jobs, alerts]
ORDERED = {"price_by_time_of_day", "punctuality_by_day_type", "delay_by_weekday", "monthly_revenue_change"}


def reference_statements() -> dict[str, str]:
    found = {}
    for module in MODULES:
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                found[attr[:-4].lower()] = value
    return found


STATEMENTS = reference_statements()


def _dirs(root: str) -> list[str]:
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference_sql(spark, data_root, name):
    for dataset_dir in _dirs(data_root):
        df = getattr(jobs, name)(spark, dataset_dir)
        assert_same(df, dataset_dir, STATEMENTS[name], ordered=name in ORDERED)


def test_every_statement_has_a_query():
    assert all(hasattr(jobs, name) for name in STATEMENTS)
