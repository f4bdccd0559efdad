"""chainkeep: reorg-aware ingestion and querying of EVM chain data on Apache Spark.

The package turns landed node responses (block headers, event logs, raw JSON-RPC
lines) into two stored tables, ``blocks`` and ``erc20_transfers``, and keeps them
correct under duplicate delivery, restarts and chain reorganisations.  Every
operator is a DataFrame transformation; batch jobs and the Structured Streaming
job share them.
"""

__all__ = ["schemas", "session"]
