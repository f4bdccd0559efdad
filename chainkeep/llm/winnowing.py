"""Document fingerprints by winnowing, in DataFrame functions alone.

Every run of ``GRAM`` words has a rolling hash (cyclic polynomial).  Of each
window of ``WINDOW`` neighbouring hashes the smallest is kept, the rightmost
if several are equal, with its position.  Texts that share
``GRAM + WINDOW - 1`` = 11 words in a row therefore share a hash, wherever the
passage stands, and the positions tell where.  Short texts have smaller windows,
which keep these hashes and more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 4
WINDOW = 8
#: A text has at least this number of hashes for each place of its window.
HASHES_A_PLACE = 4
#: Longer words are taken apart into characters: Chinese sentences, minified code.
LONGEST_WORD = 24
#: What separates words, for regular expressions.
BLANKS = " \\n\\t\\r"
#: Low bits of a kept value: the position, counted down so that the rightmost of equal hashes is the smallest.
POSITION_BITS = 28
_LAST = (1 << POSITION_BITS) - 1


def _turn(x: Column, n: int) -> Column:
    """Rotate the bits of a hash to the left."""
    return F.shiftleft(x, n).bitwiseOR(F.shiftrightunsigned(x, 64 - n))


def _rolled(size: int):
    """Join the hashes of two neighbouring runs of ``size`` words."""
    return lambda a, b: _turn(a, size).bitwiseXOR(F.coalesce(b, F.lit(0)))


def _with_next(values: str, step: int, join) -> Column:
    """Join each value with the one ``step`` places on (null beyond the end)."""
    return F.zip_with(values, F.slice(values, F.lit(step + 1), F.size(values)), join)


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the kept values of each text, in order of position.

    Words are what white space separates, without regard to case; of those over
    ``LONGEST_WORD`` characters, each character counts as a word.  A text of fewer
    words than a gram has one value.  Null counts as empty, and texts without
    words have no value.
    """
    body = F.lower(F.coalesce(F.col(text), F.lit("")))
    words = F.split(body, f"[{BLANKS}]+")
    apart = F.flatten(F.transform(words, lambda w: F.when(F.length(w) > LONGEST_WORD, F.split(w, "")).otherwise(F.array(w))))
    units = F.array_remove(F.when(body.rlike(f"[^{BLANKS}]{{{LONGEST_WORD + 1}}}"), apart).otherwise(words), "")
    rows = docs.withColumn(name, F.transform(units, lambda w: F.xxhash64(w)))
    size = 1
    while size < GRAM:
        rows = rows.withColumn(name, _with_next(name, size, _rolled(size)))
        size *= 2
    grams = F.slice(name, F.lit(1), F.greatest(F.size(name) - (GRAM - 1), F.lit(1)))
    rows = rows.withColumn(name, F.transform(grams, lambda h, i: F.shiftleft(
        F.shiftrightunsigned(h, POSITION_BITS + 1), POSITION_BITS).bitwiseOR((F.lit(_LAST) - i).cast("bigint"))))
    size, partial = 1, F.lit(0)
    while size < WINDOW:
        wider = F.size(name) >= 2 * size * HASHES_A_PLACE
        rows = rows.withColumn(name, F.when(wider, _with_next(name, size, lambda a, b: F.least(a, b))).otherwise(F.col(name)))
        size *= 2
        partial = F.when(wider, F.lit(size - 1)).otherwise(partial)
    return rows.withColumn(name, F.array_distinct(F.slice(name, F.lit(1), F.size(name) - partial)))


def hashes(fingerprint: str | Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(fingerprint, lambda v: F.shiftright(v, POSITION_BITS)))


def positions(fingerprint: str | Column) -> Column:
    """Word positions of a fingerprint's values, from 0."""
    return F.transform(fingerprint, lambda v: F.lit(_LAST) - v.bitwiseAND(F.lit(_LAST)))


def printed(fingerprint: str | Column) -> Column:
    """A fingerprint as text: hash:position, separated by spaces."""
    return F.array_join(F.transform(fingerprint, lambda v: F.concat_ws(":", F.hex(F.shiftright(v, POSITION_BITS)), (
        F.lit(_LAST) - v.bitwiseAND(F.lit(_LAST))).cast("string"))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of hashes that two fingerprints have in common, 0 to 1 (Dice); 1 if neither has any."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / F.greatest(both, F.lit(1)))
