"""Run status timelines, with runs cut into many chunks."""

from __future__ import annotations

import pytest

from conftest import data_dir
from oracle import assert_same
from modelrefresh.operators import status as S
from modelrefresh.plans import result_sql
from modelrefresh.sources.tables import read_table


@pytest.mark.parametrize("busy_events", [1, 3, 7, 1000])
def test_intervals_do_not_depend_on_chunking(spark, busy_events):
    root = data_dir("0.01")
    got = S.status_intervals(read_table(spark, root, "status_events"), busy_events)
    assert_same(got, result_sql("run_status_history"), root)
