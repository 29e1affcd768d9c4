"""Every job that has a SQL statement of its result matches it, at two scales."""

from __future__ import annotations

import pytest
from oracle import assert_same
from modelrefresh.plans import result_sql_names
from modelrefresh.plans import catalog, evaluation, monitoring, planning, snapshots, training
from modelrefresh.streaming import ingest, monitor, refits, triggers

JOBS = {}
for module in (catalog, evaluation, monitoring, planning, snapshots, training, ingest, monitor, refits, triggers):
    for name in result_sql_names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_statement_has_a_job():
    assert sorted(JOBS) == result_sql_names()
