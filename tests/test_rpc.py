"""Raw JSON-RPC line parsing on hand-made lines (all values made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

from chainkeep.schemas import RPC_LINES
from chainkeep.sources import rpc

from .chain_builder import hx

T0 = dt.datetime(2024, 1, 1)


def lines(spark, rows):
    return spark.createDataFrame([(i, T0, m, "[]", b) for i, (m, b) in enumerate(rows)], RPC_LINES)


def block_body(n, label, parent, extra=True):
    result = {"number": hex(n), "hash": hx(label).upper().replace("0X", "0x"), "parentHash": hx(parent),
              "timestamp": hex(1_700_000_000 + n)}
    if extra:
        result["miner"] = "0x" + "00" * 20
    return json.dumps({"jsonrpc": "2.0", "id": 1, "result": result}, indent=1)


def test_block_lines_good_and_bad(spark):
    df = lines(spark, [
        ("eth_getBlockByNumber", block_body(10, "a", "p")),
        ("eth_getBlockByNumber", block_body(10, "a", "p", extra=False)),
        ("eth_getBlockByNumber", '{"jsonrpc":"2.0","id":2,"result":null}'),
        ("eth_getBlockByNumber", '{"jsonrpc":"2.0","id":3,"error":{"code":-32000,"message":"header not found"}}'),
        ("eth_getBlockByNumber", '{"jsonrpc":"2.0","id":4,"result":{"number":"0x1'),
        ("eth_getBlockByNumber", ""),
        ("eth_getLogs", '{"result":[]}'),
    ])
    good, bad = rpc.parse_block_lines(df)
    g = good.collect()
    assert [(r.line_id, r.number, r.hash, r.epoch_s) for r in g] == [
        (0, 10, hx("a"), 1_700_000_010), (1, 10, hx("a"), 1_700_000_010)]
    assert sorted((r.line_id, r.reason) for r in bad.collect()) == [
        (2, "null_result"), (3, "error"), (4, "unparsable"), (5, "empty")]


def test_log_lines(spark):
    log = {"address": "0xAB" + "cd" * 19, "topics": [hx("t0").upper().replace("0X", "0x"), hx("t1")],
           "data": "0xFF", "blockNumber": "0x10", "transactionHash": hx("tx"), "transactionIndex": "0x1",
           "blockHash": hx("b"), "logIndex": "0x3"}
    df = lines(spark, [
        ("eth_getLogs", json.dumps({"jsonrpc": "2.0", "result": [log, dict(log, logIndex="0x4", removed=True)]})),
        ("eth_getLogs", json.dumps({"jsonrpc": "2.0", "result": []})),
        ("eth_getLogs", '{"jsonrpc": "2.0", "error": {"code": 429, "message": "rate limit"}}'),
        ("eth_getLogs", "   "),
        ("eth_getLogs", '{"result": [{"address"'),
    ])
    good, bad = rpc.parse_log_lines(df)
    g = sorted(good.collect(), key=lambda r: r.log_index)
    assert [(r.line_id, r.block_number, r.log_index, r.removed) for r in g] == [(0, 16, 3, False), (0, 16, 4, True)]
    assert g[0].address == ("0xab" + "cd" * 19) and g[0].topics == [hx("t0"), hx("t1")] and g[0].data == "0xff"
    assert sorted((r.line_id, r.reason) for r in bad.collect()) == [(2, "error"), (3, "empty"), (4, "unparsable")]


def test_tip_from_block_number_lines_else_headers(spark):
    df = lines(spark, [("eth_blockNumber", '{"result":"0x20"}'), ("eth_blockNumber", '{"result":"0x1f"}'),
                       ("eth_blockNumber", '{"result":"0x'), ("eth_getBlockByNumber", block_body(40, "a", "p"))])
    headers, _ = rpc.parse_block_lines(df)
    assert rpc.rpc_chain_tip(df, headers).first().tip == 0x1f
    only_blocks = lines(spark, [("eth_getBlockByNumber", block_body(40, "a", "p"))])
    headers, _ = rpc.parse_block_lines(only_blocks)
    assert rpc.rpc_chain_tip(only_blocks, headers).first().tip == 40


def feeds_as_rpc_lines(headers, logs):
    """The landed feeds rendered as JSON-RPC response lines, observation order kept."""
    from pyspark.sql import functions as F

    def qty(c):
        return F.concat(F.lit("0x"), F.lower(F.hex(c)))

    blocks = headers.select(
        (F.col("observed_seq") * 3).alias("line_id"), F.lit("eth_getBlockByNumber").alias("method"),
        F.to_json(F.struct(F.lit("2.0").alias("jsonrpc"), F.struct(
            qty(F.col("number")).alias("number"), F.col("hash"), F.col("parent_hash").alias("parentHash"),
            qty(F.col("epoch_s")).alias("timestamp")).alias("result"))).alias("body"))
    tips = headers.filter(F.col("tip").isNotNull()).select(
        (F.col("observed_seq") * 3 + 2).alias("line_id"), F.lit("eth_blockNumber").alias("method"),
        F.to_json(F.struct(qty(F.col("tip")).alias("result"))).alias("body"))
    entries = logs.select("observed_seq", F.struct(
        qty(F.col("block_number")).alias("blockNumber"), F.col("block_hash").alias("blockHash"),
        F.col("tx_hash").alias("transactionHash"), qty(F.col("log_index")).alias("logIndex"), "address", "topics",
        "data", "removed").alias("log"))
    log_lines = (entries.groupBy("observed_seq").agg(F.collect_list("log").alias("result"))
                 .select((F.col("observed_seq") * 3 + 1).alias("line_id"), F.lit("eth_getLogs").alias("method"),
                         F.to_json(F.struct("result")).alias("body")))
    return (blocks.unionByName(tips).unionByName(log_lines)
            .select("line_id", F.lit(T0).cast("timestamp_ntz").alias("landed_at"), "method",
                    F.lit("[]").alias("params"), "body"))


def test_ingest_from_rpc_lines_equals_ingest_from_feeds(spark):
    from chainkeep.plans import ingest
    from chainkeep.plans.ingest import table_difference
    from chainkeep.plans.ingest_jobs import landed_feeds
    from chainkeep.plans.table_jobs import working_store
    from .conftest import data_folder
    d = data_folder("sf0.01")
    feeds = landed_feeds(spark, d)
    lines = spark.createDataFrame(feeds_as_rpc_lines(feeds.headers, feeds.logs).rdd, RPC_LINES)
    headers, bad_headers = rpc.parse_block_lines(lines)
    logs, bad_logs = rpc.parse_log_lines(lines)
    assert bad_headers.count() == 0 and bad_logs.count() == 0
    from_rpc = ingest.Feeds(rpc.as_header_feed(headers), rpc.as_log_feed(logs), rpc.rpc_chain_tip(lines, headers))
    a, b = working_store(spark, d, "from-feeds"), working_store(spark, d, "from-rpc")
    ingest.restart_ingest(a, feeds, 0, T0)
    ingest.restart_ingest(b, from_rpc, 0, T0)
    assert table_difference(a.blocks(), b.blocks()) == 0
    assert table_difference(a.transfers(), b.transfers()) == 0
