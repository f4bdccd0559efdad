"""Rule checks that guard a load: stored-table constraints and landed-feed formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainkeep.functions.amounts import is_decimal_string

LOWER_HASH = r"^0x[0-9a-f]{64}\z"
LOWER_ADDRESS = r"^0x[0-9a-f]{40}\z"
ANY_CASE_HASH = r"^0x[0-9a-fA-F]{64}\z"
HEX_DATA = r"^0x([0-9a-fA-F]{2})*\z"

BLOCK_NOT_NULL = ["id", "hash", "number", "parent_hash", "timestamp", "created_at", "is_canonical",
                  "status"]
TRANSFER_NOT_NULL = ["tx_hash", "log_index", "block_number", "from_address", "to_address", "value",
                     "is_canonical", "token_address"]


class ConstraintViolation(RuntimeError):
    """Raised when rows about to be loaded break a table rule."""


def _matches(col: Column, pattern: str) -> Column:
    return F.coalesce(col.rlike(pattern), F.lit(False))


def _any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _text(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def _row_rules(df: DataFrame, table: str, key_text: Column, rules: list[tuple[str, Column]]) -> DataFrame:
    flags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return (df.select(key_text.alias("key_text"), F.explode(flags).alias("rule"))
            .groupBy("rule", "key_text").agg(F.count("*").alias("rows"))
            .select(F.lit(table).alias("table_name"), "rule", "key_text", "rows"))


def block_row_rules() -> list[tuple[str, Column]]:
    """Rules a single block row can break on its own."""
    return [
        ("not_null", _any_null(BLOCK_NOT_NULL)),
        ("hash_format", (F.col("hash").isNotNull() & ~_matches(F.col("hash"), LOWER_HASH))
         | (F.col("parent_hash").isNotNull() & ~_matches(F.col("parent_hash"), LOWER_HASH))),
        ("status_domain", F.col("status").isNotNull() & ~F.col("status").isin("PENDING", "FINALIZED")),
    ]


def transfer_row_rules() -> list[tuple[str, Column]]:
    """Rules a single transfer row can break on its own."""
    token = F.col("token_address")
    return [
        ("not_null", _any_null(TRANSFER_NOT_NULL)),
        ("hash_format", F.col("tx_hash").isNotNull() & ~_matches(F.col("tx_hash"), LOWER_HASH)),
        ("address_format",
         (F.col("from_address").isNotNull() & ~_matches(F.col("from_address"), LOWER_ADDRESS))
         | (F.col("to_address").isNotNull() & ~_matches(F.col("to_address"), LOWER_ADDRESS))
         | (token.isNotNull() & (token != "") & ~_matches(token, LOWER_ADDRESS))),
        ("value_format", F.col("value").isNotNull() & ~is_decimal_string(F.col("value"))),
    ]


def row_rule_breakers(df: DataFrame, table: str, rules: list[tuple[str, Column]], key: Column) -> DataFrame:
    """Rows breaking any per-row rule: ``table_name, rule, key_text`` (map-only)."""
    flags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return (df.select(F.lit(table).alias("table_name"), flags.alias("_rules"), key.alias("key_text"))
            .filter(F.size("_rules") > 0)
            .select("table_name", F.col("_rules")[0].alias("rule"), "key_text"))


def block_key_text() -> Column:
    return F.concat(_text("hash"), F.lit(":"), _text("number"))


def transfer_key_text() -> Column:
    return F.concat(_text("tx_hash"), F.lit(":"), _text("log_index"))


def block_violations(blocks: DataFrame) -> DataFrame:
    key = block_key_text()
    per_row = _row_rules(blocks, "blocks", key, block_row_rules())
    key_unique = (blocks.groupBy("hash", "number").agg(F.count("*").alias("rows"))
                  .filter(F.col("rows") > 1)
                  .select(F.lit("blocks").alias("table_name"), F.lit("key_unique").alias("rule"),
                          key.alias("key_text"), "rows"))
    one_canonical = (blocks.filter(F.col("is_canonical")).dropDuplicates()
                     .groupBy("number").agg(F.count("*").alias("rows")).filter(F.col("rows") > 1)
                     .select(F.lit("blocks").alias("table_name"), F.lit("one_canonical").alias("rule"),
                             _text("number").alias("key_text"), "rows"))
    return per_row.unionByName(key_unique).unionByName(one_canonical)


def transfer_violations(transfers: DataFrame) -> DataFrame:
    key = transfer_key_text()
    per_row = _row_rules(transfers, "erc20_transfers", key, transfer_row_rules())
    key_unique = (transfers.groupBy("tx_hash", "log_index").agg(F.count("*").alias("rows"))
                  .filter(F.col("rows") > 1)
                  .select(F.lit("erc20_transfers").alias("table_name"), F.lit("key_unique").alias("rule"),
                          key.alias("key_text"), "rows"))
    return per_row.unionByName(key_unique)


def constraint_violations(blocks: DataFrame, transfers: DataFrame) -> DataFrame:
    """One row per table, rule and offending key: ``table_name, rule, key_text, rows``."""
    return block_violations(blocks).unionByName(transfer_violations(transfers))


def raise_on_violations(violations: DataFrame, limit: int = 20) -> None:
    """Stop a load when any rule is broken (reports the first few keys).

    The order makes it one pass over all partitions at once; a plain limit
    would search sound tables in several passes, a few partitions at a time.
    """
    sample = violations.orderBy("table_name", "rule", "key_text").limit(limit).collect()
    if sample:
        shown = ", ".join(f"{r.table_name}.{r.rule}[{r.key_text}]" for r in sample)
        raise ConstraintViolation(f"load stopped by broken table rules: {shown}")


def _counts(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    agg = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules])
    return (agg.unpivot([], [name for name, _ in rules], "rule", "rows")
            .select(F.lit(table).alias("table_name"), "rule", F.col("rows").cast("bigint")))


def header_format_broken() -> Column:
    return ~(_matches(F.col("hash"), ANY_CASE_HASH) & _matches(F.col("parent_hash"), ANY_CASE_HASH))


def log_format_rules() -> dict[str, Column]:
    topics_bad = (F.size("topics") > 4) | F.exists("topics", lambda t: ~F.coalesce(
        t.rlike(ANY_CASE_HASH), F.lit(False)))
    return {
        "hash_format": ~_matches(F.col("tx_hash"), ANY_CASE_HASH)
                       | (F.col("block_hash").isNotNull() & ~_matches(F.col("block_hash"), ANY_CASE_HASH)),
        "topics_format": F.coalesce(topics_bad, F.lit(True)),
        "data_format": ~_matches(F.col("data"), HEX_DATA),
    }


def validate_landed_feeds(headers: DataFrame, logs: DataFrame,
                          header_key: tuple[str, ...] = ("observed_seq",),
                          log_key: tuple[str, ...] = ("tx_hash", "log_index", "observed_seq"),
                          ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Rule counts and a split of the feeds -> (counts, clean_headers, clean_logs, quarantine).

    Counts have one row per table and rule, zeros included.  ``repeat`` counts
    every copy after the first; landed rows equal in their key columns
    (``header_key``, ``log_key``) are copies of one another, so a distinct
    count of the key, taken in the same single pass as the other rules, gives
    it without shuffling whole rows.  Logs are counted per block before they meet
    the headers, so neither a busy block nor long log data is shuffled.  Rows breaking a format rule go to the
    quarantine (``table_name, row`` as JSON); the other rows pass on unchanged.
    """
    header_rules = [("hash_format", header_format_broken()), ("tip_null", F.col("tip").isNull())]
    h = headers.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in header_rules],
                    (F.count("*") - F.count_distinct(*header_key)).alias("repeat"))
    header_counts = (h.unpivot([], [n for n, _ in header_rules] + ["repeat"], "rule", "rows")
                     .select(F.lit("header_feed").alias("table_name"), "rule", F.col("rows").cast("bigint")))

    fmt = log_format_rules()
    known = headers.select(F.col("number").alias("_n"), F.lower("hash").alias("_h")).distinct()
    log_blocks = (logs.filter(F.col("block_hash").isNotNull())
                  .groupBy(F.col("block_number").alias("_n"), F.lower("block_hash").alias("_h"))
                  .agg(F.count("*").alias("_logs")))
    unmatched = (log_blocks.join(known, ["_n", "_h"], "left_anti")
                 .agg(F.coalesce(F.sum("_logs"), F.lit(0)).alias("rows")))
    log_rules = [
        ("hash_format", fmt["hash_format"]),
        ("block_hash_null", F.col("block_hash").isNull()),
        ("address_case", F.col("address") != F.lower("address")),
        ("topics_format", fmt["topics_format"]),
        ("data_format", fmt["data_format"]),
    ]
    lg = logs.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in log_rules],
                  (F.count("*") - F.count_distinct(*log_key)).alias("repeat"))
    log_counts = (lg.unpivot([], [n for n, _ in log_rules] + ["repeat"], "rule", "rows")
                  .unionByName(unmatched.select(F.lit("unmatched").alias("rule"), "rows"))
                  .select(F.lit("log_feed").alias("table_name"), "rule", F.col("rows").cast("bigint")))

    header_bad = F.coalesce(header_format_broken(), F.lit(True))
    log_bad = F.coalesce(fmt["hash_format"] | fmt["topics_format"] | fmt["data_format"], F.lit(True))
    quarantine = (headers.filter(header_bad).select(F.lit("header_feed").alias("table_name"),
                                                    F.to_json(F.struct("*")).alias("row"))
                  .unionByName(logs.filter(log_bad).select(F.lit("log_feed").alias("table_name"),
                                                           F.to_json(F.struct("*")).alias("row"))))
    return (header_counts.unionByName(log_counts), headers.filter(~header_bad),
            logs.filter(~log_bad), quarantine)
