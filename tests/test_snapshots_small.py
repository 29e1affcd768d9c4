"""Change-log snapshots on small made-up logs, against direct replays of the log."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from modelrefresh.operators import snapshot as SN

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
LOG = ("entity_id long, source_id long, model_group string, op string, commit_ts timestamp, "
       "commit_seq long, event_time timestamp, f_temp double, f_load double, f_speed double, "
       "f_vib double, label double")


def change(eid, op, hours, seq, group="g", label=1.0, load=0.5):
    t = T0 + timedelta(hours=hours)
    vals = (None, None, None, None, None) if op == "delete" else (1.0, load, 2.0, 3.0, label)
    return (eid, 1, None if op == "delete" else group, op, t, seq, t, *vals)


def replay(rows, as_of):
    """The table at ``as_of`` by applying changes one by one in commit order."""
    table = {}
    for r in sorted({r for r in rows}, key=lambda r: (r[4], r[5])):
        if r[4] > as_of:
            break
        if r[3] == "delete":
            table.pop(r[0], None)
        else:
            table[r[0]] = r
    return table


def test_snapshot_rules(spark):
    rows = [change(1, "insert", 0, 1), change(1, "update", 1, 2, label=2.0),
            change(2, "insert", 0, 3), change(2, "delete", 2, 4),
            change(3, "insert", 3, 5),                              # after the snapshot time
            change(4, "insert", 1, 6), change(4, "insert", 1, 7, label=9.0),  # same time: seq decides
            change(5, "delete", 0, 8), change(5, "insert", 1, 9),  # deleted then re-inserted
            change(1, "update", 1, 2, label=2.0)]                   # an exact repeat
    log = spark.createDataFrame(rows, LOG)
    as_of = T0 + timedelta(hours=2)
    got = {r.entity_id: r for r in SN.snapshot(log, as_of).collect()}
    assert set(got) == {1, 4, 5}
    assert got[1].label == 2.0 and got[4].label == 9.0
    later = spark.createDataFrame(rows + [change(1, "delete", 5, 10)], LOG)
    assert sorted(r.entity_id for r in SN.snapshot(later, as_of).collect()) == [1, 4, 5]


def random_log(seed, n=400):
    rnd = random.Random(seed)
    rows, seq = [], 0
    for _ in range(n):
        seq += 1
        eid = rnd.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 8])            # entity 1 is hot
        op = rnd.choice(["insert", "update", "update", "delete"])
        label = None if rnd.random() < 0.2 else rnd.random()
        rows.append(change(eid, op, rnd.randint(0, 200) + rnd.random(), seq,
                           group=rnd.choice(["a", "b", None]), label=label))
    return rows


def test_counts_at_every_pin_match_replays(spark):
    rows = random_log(7)
    pins = [T0 + timedelta(hours=h) for h in (-5, 0, 13.5, 50, 50.25, 99, 150, 201, 400)]
    log = spark.createDataFrame(rows, LOG).withColumn("path", F.lit("p"))
    pin_df = spark.createDataFrame([("p", t) for t in pins] + [("empty", pins[0])],
                                   "path string, as_of timestamp")
    got = {(r.path, r.as_of): (r.n_rows, r.n_groups, r.n_labelled)
           for r in SN.live_counts_per_pin(log, pin_df).collect()}
    for t in pins:
        table = replay(rows, t)
        want = (len(table), len({r[2] for r in table.values() if r[2] is not None}),
                sum(1 for r in table.values() if r[11] is not None))
        assert got[("p", t.replace(tzinfo=None))] == want, t
    assert got[("empty", pins[0].replace(tzinfo=None))] == (0, 0, 0)


def test_changes_between_match_two_snapshots(spark):
    rows = random_log(11)
    log = spark.createDataFrame(rows, LOG)
    old_t, new_t = T0 + timedelta(hours=60), T0 + timedelta(hours=160)
    got = {r.entity_id: r.change for r in SN.changes_between(log, old_t, new_t).collect()}
    old, new = replay(rows, old_t), replay(rows, new_t)
    want = {}
    for e in set(old) | set(new):
        if e not in old:
            want[e] = "added"
        elif e not in new:
            want[e] = "removed"
        elif (old[e][2], old[e][7:]) != (new[e][2], new[e][7:]):
            want[e] = "changed"
    assert got == want


def test_pins_read_the_same_from_a_compacted_log(spark):
    rows = random_log(11)
    times = sorted(r[4] for r in rows)
    kept_pins = [times[i] for i in (40, 41, 200, 300)]
    pins = spark.createDataFrame([("p", at) for at in kept_pins], "path string, as_of timestamp")
    log = spark.createDataFrame([("p", *r) for r in rows + rows[:50]], f"path string, {LOG}")
    compacted = [tuple(r) for r in SN.needed_changes(log, pins).collect()]
    compacted = [tuple(v.replace(tzinfo=timezone.utc) if isinstance(v, datetime) else v for v in r) for r in compacted]
    assert len(compacted) < len(rows)
    for at in [*kept_pins, times[350], times[-1]]:
        assert replay(compacted, at) == replay(rows, at)
    again = spark.createDataFrame([("p", *r) for r in compacted], f"path string, {LOG}")
    assert SN.needed_changes(again, pins).count() == len(compacted)
    unpinned = SN.needed_changes(log.withColumn("path", F.lit(None).cast("string")), pins)
    assert unpinned.count() == len(rows)                            # repeated rows count once

    numbers = {r["as_of"].replace(tzinfo=timezone.utc): r["pin"] for r in SN.pin_numbers(pins).collect()}
    states = SN.row_versions(log, pins).collect()
    for at, pin in numbers.items():
        shown = {r.entity_id: r.commit_seq for r in states if r.first_pin <= pin <= r.last_pin}
        assert shown == {k: r[5] for k, r in replay(rows, at).items()}
