"""Streams split into many micro-batches give the batch results."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from modelrefresh.plans import monitoring
from modelrefresh.sources.schemas import STATUS_EVENTS
from modelrefresh.sources.tables import read_table
from modelrefresh.streaming import ingest as I
from modelrefresh.streaming import monitor as M


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """The tables with the events in four files that follow their arrival."""
    folder, root = str(tmp_path_factory.mktemp("landing")), data_dir("0.01")
    events = read_table(spark, root, "status_events")
    ranked = events.withColumn("piece", F.ntile(4).over(Window.orderBy("received_at", "event_id")))
    for i in range(1, 5):
        (ranked.where(F.col("piece") == i).drop("piece").coalesce(1)
         .write.mode("append").parquet(f"{folder}/status_events.parquet"))
    for name in ("wave_runs", "retrain_configs"):
        read_table(spark, root, name).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("live, batch, stop_first", [
    (M.monitor_waves_stream, monitoring.wave_outcomes, False),
    (M.wave_outcomes_stream_by_config, monitoring.wave_outcomes_by_config, True)])
def test_monitor_by_the_file_equals_batch(spark, landing, live, batch, stop_first):
    got = live(spark, landing, files_per_batch=1, stop_first=stop_first)
    want = batch(spark, data_dir("0.01")).select(got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


@pytest.mark.parametrize("live, batch", [
    (M.monitor_waves_stream, monitoring.wave_outcomes),
    (M.monitor_waves_stream_restart, monitoring.wave_outcomes),
    (M.wave_outcomes_stream_by_config, monitoring.wave_outcomes_by_config)])
def test_monitor_judges_waves_that_are_added_later(spark, tmp_path, live, batch):
    root, folder = data_dir("0.001"), str(tmp_path)
    read_table(spark, root, "retrain_configs").write.parquet(f"{folder}/retrain_configs.parquet")
    events = read_table(spark, root, "status_events").withColumn("piece", F.ntile(2).over(
        Window.orderBy("received_at", "event_id")))
    # Waves come and go in no order of time, so some have events that were read before they were known.
    waves = read_table(spark, root, "wave_runs").withColumn("piece", F.pmod(F.xxhash64("wave_id"), F.lit(2)) + 1)
    seen: dict = {}
    for piece in (1, 2):
        for name, rows in (("status_events", events), ("wave_runs", waves)):
            rows.where(F.col("piece") == piece).drop("piece").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        want = {r.wave_id: str(r) for r in batch(spark, folder).collect()}
        rows = live(spark, folder).select(batch(spark, folder).columns).collect()
        got = {r.wave_id: str(r) for r in rows}
        assert len(rows) == len(got) and set(got) == set(want)
        assert {w: got[w] for w in want if w not in seen} == {w: want[w] for w in want if w not in seen}
        assert {w: got[w] for w in seen} == seen
        seen = got
    again = live(spark, folder).select(batch(spark, folder).columns).collect()
    assert sorted(map(str, again)) == sorted(seen.values())


def test_settling_poll():
    def event(status):
        return [0, 0, 0, status]

    polls = {3: {"a": event("Failed")}, 5: {"b": event("Completed")}, 9: {"a": event("Completed")}}
    assert M.settling_poll(["a", "b"], polls, {"Failed"}) == (5, 1)      # a is failed when b is done
    assert M.settling_poll(["a", "b"], polls, set()) == (9, 0)           # waits for a to recover
    assert M.settling_poll(["a", "b", "c"], polls, {"Failed"}) is None   # c never starts


def test_ingest_and_current_status_over_many_micro_batches(spark, landing, tmp_path):
    root = data_dir("0.01")
    stream = (spark.readStream.schema(STATUS_EVENTS).option("maxFilesPerTrigger", 1).parquet(f"{landing}/status_events.parquet"))
    table, ck = str(tmp_path / "events"), str(tmp_path / "ck")
    I.start_ingest(stream, table, ck).awaitTermination()
    got = spark.read.schema(STATUS_EVENTS).parquet(table)
    want = read_table(spark, root, "status_events").dropDuplicates(["event_id"])
    assert got.count() == want.count() == got.select("event_id").distinct().count()
    assert got.exceptAll(want).isEmpty()
    current, ck2 = str(tmp_path / "current"), str(tmp_path / "ck2")
    (I.current_status(stream).writeStream.outputMode("update").option("checkpointLocation", ck2)
     .foreachBatch(I._batch_writer(spark, current)).trigger(availableNow=True).start()
     .awaitTermination())
    rows = {r.run_name: (r.status, r.ts, r.n_events) for r in I.read_current_status(spark, current).collect()}
    last = F.max_by(F.struct("status", "ts"), F.struct("ts", "seq", "event_id"))
    for r in want.groupBy("run_name").agg(last.alias("l"), F.count("*").alias("n")).collect():
        assert rows[r.run_name] == (r.l.status, r.l.ts, r.n)
