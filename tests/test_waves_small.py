"""Wave judging against a plain poll-by-poll loop, on small made-up event histories."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from modelrefresh.operators import waves as W

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
WAVE_SCHEMA = "wave_id string, run_name string, started_at timestamp"
EVENT_SCHEMA = ("event_id long, run_name string, status string, ts timestamp, seq long, "
                "received_at timestamp, detail string")


def loop(members, events, timeout_s, delay_s, failed=("Failed",)):
    """The wait loop itself: poll every run at every poll until settled or out of time."""
    out = {}
    for wave, runs in members.items():
        start = runs["start"]
        done = set()
        result = ("TimedOut", None, None)
        for k in range(timeout_s // delay_s + 1):
            t = start + timedelta(seconds=k * delay_s)
            status = {}
            for r in runs["runs"]:
                seen = [e for e in events if e[1] == r and e[3] <= t]
                status[r] = max(seen, key=lambda e: (e[3], e[4], e[0]))[2] if seen else "NotStarted"
                if status[r] == "Completed":
                    done.add(r)
            remaining = [r for r in runs["runs"] if r not in done]
            if all(status[r] in failed for r in remaining):
                result = ("Succeeded" if not remaining else "Failed", k, len(remaining))
                break
        out[wave] = result
    return out


def judge(spark, members, events, timeout_s, delay_s, failed=("Failed",)):
    wr = spark.createDataFrame([(w, r, m["start"]) for w, m in members.items() for r in m["runs"]],
                               WAVE_SCHEMA)
    ev = spark.createDataFrame(events, EVENT_SCHEMA)
    rows = W.wave_outcomes(wr, ev, timeout_s, delay_s, failed).collect()
    return {r.wave_id: (r.outcome, r.settled_tick, r.n_failed) for r in rows}


def ev(i, run, status, secs):
    t = T0 + timedelta(seconds=secs)
    return (i, run, status, t, i, t, None)


def test_reference_cases(spark):
    members = {
        "succeeds": {"start": T0, "runs": ["job1", "job2"]},
        "fails": {"start": T0, "runs": ["job3"]},
        "recovers": {"start": T0, "runs": ["job4"]},
        "cancelled": {"start": T0, "runs": ["job5"]},
        "silent": {"start": T0, "runs": ["job6"]},
        "at_deadline": {"start": T0, "runs": ["job7"]},
        "after_deadline": {"start": T0, "runs": ["job8"]},
    }
    events = [ev(1, "job1", "Running", 0), ev(2, "job1", "Completed", 25), ev(3, "job2", "Completed", 5),
              ev(4, "job3", "Failed", 1),
              ev(5, "job4", "Failed", 1), ev(6, "job4", "Running", 15), ev(7, "job4", "Completed", 95),
              ev(8, "job5", "Canceled", 3),
              ev(9, "job7", "Completed", 120), ev(10, "job8", "Completed", 121)]
    got = judge(spark, members, events, 120, 10)
    assert got == {k: v for k, v in loop(members, events, 120, 10).items()}
    assert got["succeeds"] == ("Succeeded", 3, 0)         # two polls after the first
    assert got["fails"] == ("Failed", 1, 1)
    assert got["recovers"][0] == "Failed"                 # failed at poll 1: settles there
    assert got["cancelled"] == ("TimedOut", None, None)   # cancelled never ends the wait
    assert got["silent"] == ("TimedOut", None, None)      # no events at all
    assert got["at_deadline"] == ("Succeeded", 12, 0)     # settling exactly at the deadline
    assert got["after_deadline"] == ("TimedOut", None, None)
    widened = judge(spark, members, events, 120, 10, ("Failed", "Canceled"))
    assert widened["cancelled"] == ("Failed", 1, 1)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_histories_match_the_loop(spark, seed):
    rnd = random.Random(seed)
    statuses = ["Queued", "Running", "Running", "Completed", "Failed", "Canceled", "Finalizing"]
    members, events, i = {}, [], 0
    for w in range(25):
        start = T0 + timedelta(seconds=rnd.randint(0, 500))
        runs = [f"r{w}_{j}" for j in range(rnd.randint(1, 4))]
        members[f"w{w}"] = {"start": start, "runs": runs}
        for r in runs:
            for _ in range(rnd.randint(0, 6)):
                i += 1
                t = start + timedelta(seconds=rnd.randint(-30, 200), microseconds=rnd.randint(0, 999))
                events.append((i, r, rnd.choice(statuses), t, i, t, None))
                if rnd.random() < 0.2:                     # a redelivered copy
                    events.append(events[-1])
    for failed in [("Failed",), ("Failed", "Canceled")]:
        assert judge(spark, members, events, 150, 10, failed) == loop(members, events, 150, 10, failed)
