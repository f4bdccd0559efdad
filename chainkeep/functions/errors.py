"""Retryable-or-fatal rules for recorded node and database errors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that make a node (RPC) error retryable; matched case-sensitively
# anywhere in the message.
RETRYABLE_RPC_MARKERS = [
    "timeout",
    "context deadline",
    "429",
    "504",
    "header not found",
    "no response",
    "connection reset by peer",
]
# SQLSTATE class of integrity-constraint violations: permanent database errors.
CONSTRAINT_VIOLATION_CLASS = "23"


def error_label(origin: Column, message: Column, sqlstate: Column) -> Column:
    """'retryable' or 'fatal' for one error row."""
    rpc_retryable = reduce(lambda acc, m: acc | message.contains(m),
                           RETRYABLE_RPC_MARKERS[1:], message.contains(RETRYABLE_RPC_MARKERS[0]))
    db_fatal = F.coalesce(sqlstate.startswith(CONSTRAINT_VIOLATION_CLASS), F.lit(False))
    return (F.when(origin == "rpc", F.when(F.coalesce(rpc_retryable, F.lit(False)), "retryable")
                   .otherwise("fatal"))
            .when(origin == "db", F.when(db_fatal, "fatal").otherwise("retryable")))
