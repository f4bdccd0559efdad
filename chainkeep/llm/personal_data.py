"""Personal data in texts: fixed patterns, and credentials found by weak supervision.

E-mail and IP addresses, card and phone numbers follow fixed patterns.
Credentials (passwords, tokens, keys) have no pattern of their own.  Every long
word with a digit is a candidate on which three labelers vote: its shape
(regex), a credential word before it (gazetteer), and an assignment sign before
it (context).  Expectation-maximisation over the counts of vote patterns
estimates how reliable each labeler is.  The resulting probabilities train a
classifier on the candidate's features, which decides the span.  Only counts of
feature combinations reach the driver; their number is fixed.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
SPANS = "array<struct<kind string, start int, end int>>"

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WORD_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_/+-")
CREDENTIAL_WORDS = frozenset(["password", "passwd", "pwd", "passphrase", "token", "secret", "key", "apikey", "api_key", "auth", "credential"])
ASSIGNED = re.compile(r"""([A-Za-z_]*)["']?\s?([=:]?)\s?["']?\Z""")
#: Characters before a candidate that the labelers look at, and the shortest candidate.
LOOK_BACK = 24
SHORTEST = 10


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses; each @ is tried once, so long runs cost no more than short ones."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            found.append((start, m.end()))
            free = m.end()
        at = text.find("@", max(at + 1, free))
    return found


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, number of the kind) of e-mail, IP, card and phone matches, in this order."""
    found = [(a, b, 0) for a, b in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((m.start(), m.end(), 1))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), m.end(), 2))
        if "+" in text:
            found += [(m.start(), m.end(), 3) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, str]]:
    """(start, end, votes and features) of long words with a digit outside the ``taken`` spans."""
    found, free, n = [], 0, len(text)
    ends = sorted((b, a) for a, b, _ in taken)
    m = DIGIT.search(text)
    while m:
        start, end = m.start(), m.end()
        while start > free and text[start - 1] in WORD_CHARS:
            start -= 1
        while end < n and text[end] in WORD_CHARS:
            end += 1
        free = end
        if end - start >= SHORTEST:
            i = bisect_right(ends, (start, n))
            if not any(a < end for _, a in ends[i:i + 3]):
                found.append((start, end, describe(text[start:end], text[max(0, start - LOOK_BACK):start])))
        m = DIGIT.search(text, end)
    return found


def describe(word: str, before: str) -> str:
    """Three votes (+, - or 0) and four features, one character each."""
    digits = len(DIGIT.findall(word))
    switches = len(re.findall(r"[0-9](?=[^0-9])|[^0-9](?=[0-9])", word))
    shape = "-" if digits == len(word) or switches < 2 else "+" if switches >= 4 else "0"
    name, sign = ASSIGNED.search(before).groups()
    listed = "+" if name.lower() in CREDENTIAL_WORDS else "0" if not name else "-"
    context = "+" if sign else "-"
    size = str(min(len(word) // 8, 5))
    return shape + listed + context + size + str(4 * digits // len(word)) + str(min(switches // 3, 4)) + ("q" if before[-1:] in "\"'" and before else "n")


def reliabilities(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability that candidates with these votes are credentials, by expectation-maximisation."""
    belief = {v: 0.9 if v.count("+") > v.count("-") else 0.1 for v in patterns}
    for _ in range(rounds):
        weight = [sum(n * abs(c - 1 + belief[v]) for v, n in patterns.items()) + 1 for c in (0, 1)]
        given = [[{s: (sum(n * abs(c - 1 + belief[v]) for v, n in patterns.items() if v[i] == s) + 0.1) / weight[c]
                   for s in "+-0"} for i in range(3)] for c in (0, 1)]
        for v in patterns:
            odds = [math.log(weight[c]) + sum(math.log(given[c][i][s]) for i, s in enumerate(v)) for c in (0, 1)]
            belief[v] = 1 / (1 + math.exp(min(50, odds[0] - odds[1])))
    return belief


def train(counts: dict[str, int]) -> frozenset[str]:
    """Feature combinations that the span classifier accepts; counts are by votes and features."""
    patterns: dict[str, int] = {}
    for d, n in counts.items():
        patterns[d[:3]] = patterns.get(d[:3], 0) + n
    belief = reliabilities(patterns)
    sides = [{}, {}]
    total = [1.0, 1.0]
    for d, n in counts.items():
        for c, p in enumerate((1 - belief[d[:3]], belief[d[:3]])):
            total[c] += n * p
            for i, s in enumerate(d):
                sides[c][i, s] = sides[c].get((i, s), 0.1) + n * p
    odds = {d: math.log(total[1] / total[0]) + sum(
        math.log(sides[1][i, s] / total[1]) - math.log(sides[0][i, s] / total[0]) for i, s in enumerate(d)) for d in counts}
    return frozenset(d for d, o in odds.items() if o > 0)


def fit_credentials(docs: DataFrame, text: str = "text") -> frozenset[str]:
    """Fit the span classifier on the candidates of all texts."""
    @F.pandas_udf("array<string>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([[d for _, _, d in candidates(t, fixed_spans(t))] if t else [] for t in texts])

    rows = docs.select(F.explode(described(text)).alias("d")).groupBy("d").count().collect()
    return train({r["d"]: r["count"] for r in rows})


def personal_spans(accepted: frozenset[str]):
    """A column function: fixed and added spans of each text, by start and kind; null and empty texts have none."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            base = fixed_spans(t) if t else []
            more = [(a, b, len(KINDS)) for a, b, d in candidates(t, base) if d in accepted] if t else []
            out.append([{"kind": (*KINDS, SECRET)[k], "start": a, "end": b} for a, b, k in sorted(base + more, key=lambda s: (s[0], s[2]))])
        return pd.Series(out)
    return spans


def redact(docs: DataFrame) -> DataFrame:
    """Replace each span by its kind in angle brackets; ``n_chars`` follows the new text."""
    accepted = fit_credentials(docs)
    find = personal_spans(accepted).func

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        out = []
        for t, spans in zip(texts, find(texts)):
            parts, end = [], 0
            for s in spans:
                if s["start"] >= end:
                    parts += [t[end:s["start"]], f"<{s['kind']}>"]
                end = max(end, s["end"])
            out.append("".join(parts) + t[end:] if spans else t)
        return pd.Series(out)

    return docs.withColumn("text", cleaned("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    spans = docs.select("doc_id", personal_spans(fit_credentials(docs))("text").alias("s"))
    counts = [F.size(F.filter("s.kind", F.lit(k).__eq__)).cast("bigint").alias(f"n_{k}") for k in KINDS]
    base = F.filter("s", lambda x: x["kind"] != SECRET)
    return spans.select("doc_id", *counts, F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"), _joined(F.col("s")).alias("spans"))
