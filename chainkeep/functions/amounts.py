"""Exact unsigned integers of any size, kept as base-10 strings.

ERC-20 amounts are uint256 and log data can be longer still, while Spark's
``DecimalType`` stops at 38 digits.  Values therefore travel as decimal
strings:

* ``hex_to_decimal`` converts hex log data of any length with the big integers of
  the JVM that Spark runs in, so no row passes through Python.
* ``sum_decimal_strings`` adds such strings exactly per group: each value is
  cut into 18-digit limbs, limbs are summed per (group, position) with map-side
  partial aggregation, and carries are propagated over the handful of limb
  positions of each group with a higher-order ``aggregate``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUM_LIMB_DIGITS = 18
_SUM_LIMB_BASE = 10 ** SUM_LIMB_DIGITS
_LIMB = T.DecimalType(38, 0)

DECIMAL_STRING_PATTERN = r"^(0|[1-9][0-9]*)\z"


def hex_digits(col: Column) -> Column:
    """Hex digits after an optional 0x prefix, lowercased, leading zeros removed."""
    body = F.lower(F.regexp_replace(col, r"^0[xX]", ""))
    return F.regexp_replace(body, r"^0+", "")


def hex_to_decimal(col: Column) -> Column:
    """Unsigned big-endian value of a hex string as exact base-10 text.

    ``'0x'`` gives ``'0'``; NULL or non-hex input gives NULL.
    """
    digits = F.regexp_replace(col, r"^0[xX]", "")
    valid = digits.rlike(r"^[0-9a-fA-F]*\z")
    number = F.when(valid & (digits != ""), digits).otherwise("0")
    return F.when(valid, F.reflect(F.lit("scala.math.BigInt"), F.lit("apply"), number, F.lit(16)))


def hex_quantity_to_long(col: Column) -> Column:
    """A JSON-RPC ``0x`` quantity as BIGINT (NULL when absent, malformed or above 2^63 - 1)."""
    digits = F.ltrim(hex_digits(col), F.lit("0"))
    fits = (F.length(digits) <= 15) | ((F.length(digits) == 16) & (F.left(digits, F.lit(1)) < "8"))
    ok = col.rlike(r"^0[xX][0-9a-fA-F]+\z") & fits
    return F.when(ok, F.coalesce(F.conv(digits, 16, 10), F.lit("0")).cast("bigint"))


def is_decimal_string(col: Column) -> Column:
    """True for base-10 digits without a leading zero (``'0'`` itself allowed)."""
    return F.coalesce(col.rlike(DECIMAL_STRING_PATTERN), F.lit(False))


def decimal_limbs(value: Column) -> Column:
    """Base-10 digits cut into 18-digit limbs (DECIMAL), least significant first."""
    n = F.greatest(F.ceil(F.length(value) / F.lit(SUM_LIMB_DIGITS)), F.lit(1)).cast("int")
    padded = F.lpad(value, n * SUM_LIMB_DIGITS, "0")
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.substring(padded, (n - 1 - i) * SUM_LIMB_DIGITS + 1, SUM_LIMB_DIGITS).cast(_LIMB))


def limb_sums_to_decimal(sums: Column) -> Column:
    """Exact base-10 text of summed limbs, least significant first; sums may be negative."""
    base = F.lit(_SUM_LIMB_BASE).cast(_LIMB)
    start = F.struct(F.lit(0).cast(_LIMB).alias("carry"), F.lit("").alias("digits"))

    def step(acc: Column, x: Column) -> Column:
        t = (x + acc["carry"]).cast(_LIMB)
        digit = F.pmod(t, base).cast(_LIMB)
        return F.struct(((t - digit).cast(_LIMB) / base).cast(_LIMB).alias("carry"),
                        F.concat(F.lpad(digit.cast("string"), SUM_LIMB_DIGITS, "0"), acc["digits"]).alias("digits"))

    def text(acc: Column) -> Column:
        # A negative total leaves a negative last carry.
        digits = F.regexp_replace(F.concat(acc["carry"].cast("string"), acc["digits"]), "^0+", "")
        return F.when(acc["carry"] >= 0, F.when(digits == "", F.lit("0")).otherwise(digits))

    negated = F.transform(sums, lambda x: (-x).cast(_LIMB))
    return F.coalesce(F.aggregate(sums, start, step, text),
                      F.concat(F.lit("-"), F.aggregate(negated, start, step, text)))


def sum_decimal_strings(df: DataFrame, group_cols: list[str], value_col: str,
                        out_col: str = "total_value", count_col: str | None = None) -> DataFrame:
    """Exact per-group sum of a base-10 string column, as a base-10 string.

    Returns one row per group holding a non-NULL value, with ``out_col`` and,
    when ``count_col`` is given, the number of values summed.
    """
    rows = df.filter(F.col(value_col).isNotNull())
    if count_col:
        rows = rows.withColumn(count_col, F.lit("1"))
        sums = sum_decimal_columns(rows, group_cols, {out_col: F.col(value_col), count_col: F.col(count_col)})
        return sums.select(*group_cols, limb_sums_to_decimal(F.col(out_col)).alias(out_col),
                           F.col(count_col)[0].cast("bigint").alias(count_col))
    sums = sum_decimal_columns(rows, group_cols, {out_col: F.col(value_col)})
    return sums.select(*group_cols, limb_sums_to_decimal(F.col(out_col)).alias(out_col))


def sum_decimal_columns(df: DataFrame, group_cols: list[str], values: dict[str, Column]) -> DataFrame:
    """Per group, the limb sums of several base-10 string columns, as arrays of equal length.

    NULL counts as zero.  Work per row is a few limbs; the shuffle carries
    pre-aggregated (group, position) partial sums only.
    """
    limbs = F.arrays_zip(*[decimal_limbs(F.coalesce(v, F.lit("0"))).alias(n) for n, v in values.items()])
    per_position = (df.select(*group_cols, F.posexplode(limbs).alias("limb_pos", "limb"))
                    .groupBy(*group_cols, "limb_pos")
                    .agg(*[F.coalesce(F.sum(F.col("limb")[n]), F.lit(0)).cast(_LIMB).alias(n) for n in values]))
    ordered = F.array_sort(F.collect_list(F.struct("limb_pos", *values)))
    return (per_position.groupBy(*group_cols).agg(ordered.alias("_limbs"))
            .select(*group_cols, *[F.col("_limbs")[n].alias(n) for n in values]))
