"""Streaming jobs equal their batch counterparts across staged landing and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainkeep.operators.health import ingest_progress, lag_alerts
from chainkeep.plans import ingest
from chainkeep.plans.ingest import table_difference
from chainkeep.plans.run_log import RunLog
from chainkeep.sources.feeds import node_view
from chainkeep.sources.landed import read_table
from chainkeep.streaming import ingest_stream, lag_stream, node_view_stream
from chainkeep.streaming.sources import read_landed_stream

from .chain_builder import NOW, chain_headers, empty_store, headers_df, logs_df, transfer_logs
from .conftest import data_folder


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_stream_node_view_across_restart(spark, tmp_root):
    headers = read_table(spark, data_folder("sf0.01"), "header_feed")
    landing = f"{tmp_root}/landing"
    # late rows: the second stage carries low observed_seq values, and repeats of the first stage
    stages = [headers.filter(F.col("observed_seq") % 3 == 0),
              headers.filter(F.col("observed_seq") % 3 == 1).unionByName(headers.limit(50)),
              headers.filter(F.col("observed_seq") % 3 == 2)]
    state, ckpt = f"{tmp_root}/state", f"{tmp_root}/ckpt"
    for i, stage in enumerate(stages):
        land(stage, landing)
        stream = read_landed_stream(spark, landing, "header_feed", glob="*.parquet", max_files_per_trigger=1)
        node_view_stream.start_node_view_stream(spark, stream, state, ckpt, bucket_size=100).awaitTermination()
        if i == 0:
            partial = node_view_stream.view_from_state(node_view_stream.read_state(spark, state))
            assert partial.count() > 0
    got = node_view_stream.view_from_state(node_view_stream.read_state(spark, state))
    assert table_difference(got, node_view(headers)) == 0


def test_stream_lag_alerts_across_restart(spark, tmp_root):
    ticks = read_table(spark, data_folder("sf0.01"), "finality_ticks")
    cuts = [r[0] for r in ticks.selectExpr("percentile_disc(array(0.3, 0.7)) WITHIN GROUP (ORDER BY seq)").collect()][0]
    landing, alerts, state, ckpt = (f"{tmp_root}/{x}" for x in ("landing", "alerts", "state", "ckpt"))
    bounds = [(None, cuts[0]), (cuts[0], cuts[1]), (cuts[1], None)]
    for lo, hi in bounds:
        part = ticks
        if lo is not None:
            part = part.filter(F.col("seq") > lo)
        if hi is not None:
            part = part.filter(F.col("seq") <= hi)
        land(part, landing)
        stream = read_landed_stream(spark, landing, "finality_ticks", glob="*.parquet", max_files_per_trigger=1)
        lag_stream.start_lag_alert_stream(spark, stream, alerts, state, ckpt).awaitTermination()
    got = lag_stream.read_alerts(spark, alerts)
    assert got.count() == got.select("seq").distinct().count()          # each alert once
    assert spark.read.parquet(state).count() <= 2 * ticks.select("run_id").distinct().count()
    assert table_difference(got, lag_alerts(ticks)) == 0


def test_stream_ingest_equals_batch_on_a_stable_chain(spark, tmp_root):
    h = chain_headers("A", 100, 160, tip=172)
    lg = transfer_logs(h)
    stages = [(h[:25], lg[:50]), (h[25:], lg[50:])]
    store = empty_store(spark, f"{tmp_root}/stream-store")
    log = RunLog(spark, f"{tmp_root}/events")
    ingestor = ingest_stream.StreamIngestor(store, f"{tmp_root}/landing", 100, NOW, run_log=log, compact_every=2)
    for i, (hs, ls) in enumerate(stages):
        staged = [r[:5] + (hs[-1][0] + 12,) for r in hs]       # the tip seen while landing this stage
        land(headers_df(spark, staged), f"{tmp_root}/in/headers")
        land(logs_df(spark, ls), f"{tmp_root}/in/logs")
        hstream = read_landed_stream(spark, f"{tmp_root}/in/headers", "header_feed", glob="*.parquet")
        lstream = read_landed_stream(spark, f"{tmp_root}/in/logs", "log_feed", glob="*.parquet")
        ingest_stream.start_ingest_stream(hstream, lstream, ingestor, f"{tmp_root}/ckpt").awaitTermination()
    batch = empty_store(spark, f"{tmp_root}/batch-store")
    outcome = ingest.ingest_range(batch, ingest.Feeds(headers_df(spark, h), logs_df(spark, lg)), 100, None, NOW)
    ingest.advance_finality(batch, outcome.tip)
    assert table_difference(store.blocks(), batch.blocks()) == 0
    assert table_difference(store.transfers(), batch.transfers()) == 0
    progress = ingest_progress(log.read("block_events")).first()
    assert tuple(progress) == (61, 160, 172)
    assert log.read("finality_ticks").agg(F.max("checkpoint")).first()[0] == 160 and RunLog(spark, log.root).seq == log.seq
    landed = ingest_stream.StreamIngestor(store, f"{tmp_root}/landing", 100, NOW).landed()
    assert landed.headers.count() == 61 and len(landed.headers.inputFiles()) == 7      # one file a bucket


def test_logs_that_land_after_their_block_are_kept(spark, tmp_root):
    h = chain_headers("A", 100, 130, tip=142)
    lg = transfer_logs(h)
    store = empty_store(spark, f"{tmp_root}/stream-store")
    for i, (hs, ls) in enumerate([(h, lg[:7]), (h[-1:], lg[7:])]):  # a new writer each time, as after a restart
        ingestor = ingest_stream.StreamIngestor(store, f"{tmp_root}/landing", 100, NOW)
        land(headers_df(spark, hs), f"{tmp_root}/in/headers")
        land(logs_df(spark, ls), f"{tmp_root}/in/logs")
        ingest_stream.start_ingest_stream(
            read_landed_stream(spark, f"{tmp_root}/in/headers", "header_feed", glob="*.parquet"),
            read_landed_stream(spark, f"{tmp_root}/in/logs", "log_feed", glob="*.parquet"), ingestor, f"{tmp_root}/ckpt").awaitTermination()
    batch = empty_store(spark, f"{tmp_root}/batch-store")
    outcome = ingest.ingest_range(batch, ingest.Feeds(headers_df(spark, h), logs_df(spark, lg)), 100, None, NOW)
    ingest.advance_finality(batch, outcome.tip)
    assert table_difference(store.transfers(), batch.transfers()) == 0
    assert table_difference(store.blocks(), batch.blocks()) == 0
