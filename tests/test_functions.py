"""Column functions: exact amounts, Keccak / EIP-55 and error rules."""

from __future__ import annotations

import random
import sys

import pandas as pd
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from chainkeep.functions.amounts import hex_to_decimal, is_decimal_string, sum_decimal_strings
from chainkeep.functions.checksum import keccak256_hex, to_checksum_addresses
from chainkeep.functions.errors import error_label
from chainkeep.schemas import APPROVAL_TOPIC, TRANSFER_TOPIC

sys.set_int_max_str_digits(0)

AMOUNTS = [
    ("0x", "0"),
    ("0x" + "00" * 32, "0"),
    ("0x" + format(2 ** 64, "064x"), str(2 ** 64)),
    ("0x" + format(2 ** 120 - 1, "064x"), str(2 ** 120 - 1)),
    ("0x" + format(2 ** 120, "064x"), str(2 ** 120)),
    ("0x" + format(10 ** 38, "064x"), str(10 ** 38)),
    ("0x" + "ff" * 32, str(2 ** 256 - 1)),
    ("0x" + "ab" * 64, str(int("ab" * 64, 16))),
    ("0xFFff", "65535"),
    ("0x" + "12" * 6000, str(int("12" * 6000, 16))),
]


def test_event_signatures_are_keccak_of_their_text():
    assert keccak256_hex("") == "c5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"
    assert "0x" + keccak256_hex("Transfer(address,address,uint256)") == TRANSFER_TOPIC
    assert "0x" + keccak256_hex("Approval(address,address,uint256)") == APPROVAL_TOPIC


def test_hex_amounts_are_exact(spark):
    df = spark.createDataFrame(AMOUNTS + [(None, None), ("0xzz", None)], "data string, expected string")
    got = df.select(hex_to_decimal(F.col("data")).alias("v"), "expected").collect()
    assert [r.v for r in got] == [r.expected for r in got]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2 ** 520), min_size=1, max_size=40))
def test_exact_sums_match_python_integers(spark, values):
    rows = [("k%d" % (i % 3), str(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, v string")
    got = {r.k: r.total_value for r in sum_decimal_strings(df, ["k"], "v").collect()}
    want = {}
    for k, v in rows:
        want[k] = want.get(k, 0) + int(v)
    assert got == {k: str(v) for k, v in want.items()}


def test_exact_sum_beyond_two_to_256(spark):
    big = str(2 ** 256 - 1)
    df = spark.createDataFrame([("t", big)] * 1000 + [("t", "0")], "k string, v string")
    assert sum_decimal_strings(df, ["k"], "v").first().total_value == str(1000 * (2 ** 256 - 1))


def test_decimal_string_format(spark):
    df = spark.createDataFrame([("0",), ("10",), ("007",), ("",), ("1e5",), (None,)], "v string")
    assert [r[0] for r in df.select(is_decimal_string(F.col("v"))).collect()] == [
        True, True, False, False, False, False]


def test_eip55_vectors_and_round_trip():
    vectors = ["0x5aAeb6053F3E94C9b9A09f33669435E7Ef1BeAed", "0xfB6916095ca1df60bB79Ce92cE3Ea74c37c5d359",
               "0xdbF03B407c01E7cD3CBea99509d93f8DDDC8C6FB"]
    out = to_checksum_addresses(pd.Series([v.lower() for v in vectors] + ["", None, "0x12"]))
    assert out.tolist()[:3] == vectors
    assert out.tolist()[3:] == ["", None, "0x12"]
    rng = random.Random(7)
    many = ["0x" + "".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(500)]
    assert [a.lower() for a in to_checksum_addresses(pd.Series(many))] == many


# The error texts below are made up for the test.
@pytest.mark.parametrize("origin,message,sqlstate,label", [
    ("rpc", "i/o timeout", None, "retryable"),
    ("rpc", "Timeout", None, "fatal"),
    ("rpc", "I/O TIMEOUT", None, "fatal"),
    ("rpc", "503", None, "fatal"),
    ("rpc", "connection refused", None, "fatal"),
    ("rpc", "block 14290 missing", None, "retryable"),
    ("rpc", "context deadline exceeded", None, "retryable"),
    ("rpc", "read: connection reset by peer ", None, "retryable"),
    ("db", "duplicate key", "23505", "fatal"),
    ("db", "server closed", "08006", "retryable"),
    ("db", "unknown", None, "retryable"),
])
def test_error_rules(spark, origin, message, sqlstate, label):
    df = spark.createDataFrame([(origin, message, sqlstate)], "origin string, message string, sqlstate string")
    assert df.select(error_label(F.col("origin"), F.col("message"), F.col("sqlstate"))).first()[0] == label
