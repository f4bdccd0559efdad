"""Edges of parsing, table rules and landed streams, on small made-up rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from chainkeep.functions.amounts import hex_quantity_to_long
from chainkeep.operators.checks import block_violations
from chainkeep.plans import feed_jobs, health_jobs, stream_jobs
from chainkeep.schemas import TABLE_SCHEMAS
from chainkeep.sources.feeds import scan_logs_range
from chainkeep.sources.rpc import parse_log_lines
from chainkeep.streaming.node_view_stream import read_state

from .conftest import data_folder


def test_quantities_up_to_the_largest_bigint(spark):
    values = {"0x7fffffffffffffff": 2**63 - 1, "0x8000000000000000": None, "0x0": 0, "0x000000000000000000ff": 255,
              "0x1fffffffffffff00": 0x1fffffffffffff00, "0x": None, "12": None, "0x1\n": None}
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", hex_quantity_to_long(F.col("v")).alias("n")).collect()
    assert {r.v: r.n for r in rows} == values


def test_a_single_log_object_is_set_aside(spark):
    log = {"blockNumber": "0x1", "logIndex": "0x0", "topics": []}
    lines = [(1, "eth_getLogs", json.dumps({"result": log})), (2, "eth_getLogs", json.dumps({"result": [log]})), (3, "eth_getLogs", '{"result": []}')]
    df = spark.createDataFrame(lines, "line_id bigint, method string, body string").withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    good, bad = parse_log_lines(df)
    assert [r.line_id for r in good.collect()] == [2]
    assert [(r.line_id, r.reason) for r in bad.collect()] == [(1, "unparsable")]


@pytest.mark.parametrize("hash_,parent", [("0xAB", None), (None, "0x1"), ("0x" + "a" * 64 + "\n", "0x" + "b" * 64)])
def test_each_malformed_hash_is_reported(spark, hash_, parent):
    row = {f.name: None for f in TABLE_SCHEMAS["blocks"].fields} | {"id": 1, "number": 1, "hash": hash_, "parent_hash": parent}
    blocks = spark.createDataFrame([tuple(row.values())], TABLE_SCHEMAS["blocks"])
    assert "hash_format" in {r.rule for r in block_violations(blocks).collect()}


def test_streams_read_folders_of_part_files(spark, tmp_path):
    for name in ("header_feed", "finality_ticks"):
        spark.read.parquet(f"{data_folder('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for stream, batch in ((stream_jobs.stream_node_view, feed_jobs.node_view), (stream_jobs.stream_lag_alerts, health_jobs.lag_alerts)):
        want = batch(spark, str(tmp_path))
        assert sorted(map(tuple, stream(spark, str(tmp_path)).select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_unreadable_state_is_an_error(spark, tmp_path):
    assert read_state(spark, str(tmp_path / "none")).count() == 0
    (tmp_path / "state").mkdir()
    (tmp_path / "state" / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception):
        read_state(spark, str(tmp_path / "state")).count()


def test_log_range_ends(spark):
    logs = spark.read.parquet(f"{data_folder('sf0.001')}/log_feed.parquet")
    low, high = logs.agg(F.min("block_number"), F.max("block_number")).first()
    assert scan_logs_range(logs, low, low).select("block_number").distinct().count() == 1
    assert scan_logs_range(logs, high, low).count() == 0
