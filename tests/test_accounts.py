"""Balances, statements and outages against plain Python over the given tables."""

from __future__ import annotations

import sys
from collections import defaultdict

import pytest

from chainkeep.operators import accounts, health
from chainkeep.operators.health import classify_errors
from chainkeep.plans import table_jobs
from chainkeep.schemas import BLOCKS, TRANSFERS
from chainkeep.sources.landed import read_table

from .chain_builder import NOW, addr, hx
from .conftest import DATA_ROOT, data_folder

FOLDERS = [f for f in ("sf0.001", "sf0.01", "odd") if (DATA_ROOT / f).is_dir()]
sys.set_int_max_str_digits(0)


def canonical(spark, folder):
    d = data_folder(folder)
    final = {b.number for b in read_table(spark, d, "blocks").collect() if b.is_canonical and b.status == "FINALIZED"}
    rows = {(t.tx_hash, t.log_index): t for t in read_table(spark, d, "erc20_transfers").collect() if t.is_canonical}
    return rows, final


@pytest.mark.parametrize("folder", FOLDERS)
def test_finalized_balances_equal_python_sums(spark, folder):
    rows, final = canonical(spark, folder)
    want = defaultdict(lambda: [0, 0])
    for t in rows.values():
        if t.block_number in final:
            want[t.token_address.lower(), t.to_address.lower()][0] += int(t.value)
            want[t.token_address.lower(), t.from_address.lower()][1] += int(t.value)
    got = {(r.token_address, r.address): (r.received, r.sent, r.balance)
           for r in table_jobs.finalized_balances(spark, data_folder(folder)).collect()}
    assert got == {k: (str(i), str(o), str(i - o)) for k, (i, o) in want.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_account_statement_equals_python_running_sums(spark, folder):
    rows, final = canonical(spark, folder)
    balance, want = defaultdict(int), {}
    for t in sorted(rows.values(), key=lambda t: (t.block_number, t.log_index, t.tx_hash)):
        for direction, address, sign in (("out", t.from_address, -1), ("in", t.to_address, 1)):
            key = (address.lower(), t.token_address.lower())
            balance[key] += sign * int(t.value)
            want[t.tx_hash, t.log_index, direction] = (*key, str(sign * int(t.value)), str(balance[key]),
                                                       t.block_number in final)
    out = accounts.account_statement(read_table(spark, data_folder(folder), "erc20_transfers"),
                                     read_table(spark, data_folder(folder), "blocks"), heights=7).collect()
    assert len(out) == len(want)
    assert {(r.tx_hash, r.log_index, r.direction): (r.address, r.token_address, r.amount, r.balance, r.final)
            for r in out} == want


def test_accounts_of_empty_and_huge_amounts(spark):
    # Transfers made up for the test: one to oneself, one beyond 2^256, one of zero.
    me, you, token, huge = addr("me"), addr("you"), addr("token"), str(10 ** 200 + 7)
    rows = [(hx("a"), 0, 5, me, me, "3", True, None, token), (hx("b"), 1, 5, me, you, huge, True, None, token),
            (hx("c"), 1, 6, you, me, "0", True, None, token)]
    transfers, none = spark.createDataFrame(rows, TRANSFERS), spark.createDataFrame([], TRANSFERS)
    blocks = spark.createDataFrame([(n, hx(str(n)), n, hx("p"), NOW, NOW, NOW, True, None, "FINALIZED") for n in (5, 6)], BLOCKS)
    got = {r.address: (r.received, r.sent, r.balance) for r in accounts.finalized_balances(transfers, blocks).collect()}
    assert got == {me: ("3", str(10 ** 200 + 10), "-" + huge), you: (huge, "0", huge)}
    lines = accounts.account_statement(transfers, blocks).collect()
    assert sorted(r.balance for r in lines if r.address == me) == sorted(["-3", "0", "-" + huge, "-" + huge])
    assert accounts.finalized_balances(none, blocks).count() == accounts.account_statement(none, blocks).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_rpc_outages_equal_a_walk_in_order(spark, folder):
    d = data_folder(folder)
    errors, blocks = read_table(spark, d, "error_events"), read_table(spark, d, "block_events")
    fatal = [r.seq for r in classify_errors(errors).filter("origin = 'rpc' AND label = 'fatal'").collect()]
    steps = sorted([(b.seq, 0, b.number) for b in blocks.collect()] + [(s, 1, None) for s in fatal])
    want, height, fresh = [], None, True
    for seq, is_error, number in steps:
        if not is_error:
            height, fresh = number, True
        elif fresh:
            want.append([seq, seq, 1, height])
            fresh = False
        else:
            want[-1][1:3] = seq, want[-1][2] + 1
    got = sorted(tuple(r) for r in health.rpc_outages(errors, blocks, seq_chunk=50).collect())
    assert got == [tuple(w) for w in want]


def test_statement_of_very_long_amounts(spark):
    """Any contract can log an amount of thousands of digits; other tokens are not affected."""
    long = 10 ** 23_999 + 7
    moves = [("t", "a", "b", long), ("t", "b", "a", 5), ("t", "a", "b", 1), ("u", "a", "b", 3)]
    rows = [(hx(f"tx{i}"), 0, 100 + 700 * i, addr(f), addr(t), str(v), True, None, addr(token)) for i, (token, f, t, v) in enumerate(moves)]
    found = accounts.account_statement(spark.createDataFrame(rows, TRANSFERS), spark.createDataFrame([], BLOCKS)).collect()
    got = {(r.token_address, r.address, r.block_number): r.balance for r in found}
    assert got == {(addr("t"), addr("a"), 100): str(-long), (addr("t"), addr("b"), 100): str(long),
                   (addr("t"), addr("b"), 800): str(long - 5), (addr("t"), addr("a"), 800): str(5 - long),
                   (addr("t"), addr("a"), 1500): str(4 - long), (addr("t"), addr("b"), 1500): str(long - 4),
                   (addr("u"), addr("a"), 2200): "-3", (addr("u"), addr("b"), 2200): "3"}


def test_statement_does_not_shuffle_a_busy_token_into_one_task(spark):
    transfers = spark.createDataFrame([(hx("t"), 0, 1, addr("a"), addr("b"), "7", True, None, addr("t"))], TRANSFERS)
    statement = accounts.account_statement(transfers, spark.createDataFrame([], BLOCKS))
    plan = statement._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin [token_address" in plan and "SortMergeJoin [token_address" not in plan
