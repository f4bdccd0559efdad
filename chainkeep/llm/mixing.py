"""Mix a corpus to target token shares of domains that are only partly known.

Labels give the domain of some documents: good, poor or toxic text.  A naive
Bayes classifier over the words and a few traits of a text, fitted on a bounded
sample of labelled documents, predicts for every document the probability of
each domain.  Projected-gradient least squares then fits a rate of zero or more
for each document, so that the expected tokens of each domain meet the targets.
A round is one aggregation over all documents; what the driver keeps of it is
one residual for each domain.

DataFrame functions do all of the work.
"""

from __future__ import annotations

import math
import warnings

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainkeep.session import materialize

#: Target share of tokens.  The first domain sets the total: it is neither thinned out nor repeated.
TARGETS = {"good": 0.9, "poor": 0.1, "toxic": 0.0}
#: Labelled documents of each domain that the fit reads at most.
SLOTS = 2000
#: So many that a word that marks a domain shares its number with hardly any other.
FEATURES = 1 << 24
#: Documents by which a feature's share in a domain is drawn to its share in all.
PRIOR = 10.0
ROUNDS = 15
#: Part of all tokens by which a domain may miss its target.
TOLERANCE = 0.001
#: A document's rate falls by this many times its probability of an unwanted domain at most.
STEEPEST = 5.0
#: A feature marks a domain if its documents there exceed what chance gives by so many standard deviations, and if it is
#: so many times as frequent there as usual. How many of the domain's documents have it does not count, so that words of
#: languages with few documents can mark a domain too.
DEVIATIONS = 4.0
RATIO = 2.0
SYMBOLS = "!*&%$#|<>{}[]=~^_"


def domain() -> Column:
    """Domain of a row of ``labels``; null where the labels do not tell."""
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")


def _features(rows: DataFrame, *keep: str) -> DataFrame:
    """One row for each distinct word, and for each of three traits of the whole text."""
    blank = SYMBOLS + ".,;:\"'()\n\t\r"
    length = F.greatest(F.length("body"), F.lit(1))
    words = F.array_distinct(F.split(F.translate(F.lower("body"), blank, " " * len(blank)), " "))
    rows = rows.select(*keep, "body", words.alias("words"), (length - F.length(F.translate("body", " ", "")) + 1).alias("tokens"))
    traits = F.array(F.concat(F.lit(" varied "), F.floor(2 * F.size("words") / F.col("tokens"))),
                     F.concat(F.lit(" marked "), F.least(F.lit(1), F.floor(40 * (length - F.length(F.translate("body", SYMBOLS, ""))) / length))),
                     F.concat(F.lit(" loud "), (F.col("body") == F.upper("body")).cast("string")))
    return (rows.select(*keep, "tokens", F.explode(F.concat("words", traits)).alias("w"))
            .select(*keep, "tokens", F.pmod(F.xxhash64("w"), F.lit(FEATURES)).cast("int").alias("feature")))


def _exceeds_chance(inside: Column, found: Column, part: float) -> Column:
    """Whether a domain with this part of all documents has more of those found than chance gives.

    The likelihood ratio is used since it also holds for words of a few documents.
    """
    outside = found - inside
    surplus = inside * (F.log(inside) - F.log(found * part)) + F.coalesce(outside * (F.log(outside) - F.log(found * (1 - part))), F.lit(0.0))
    return (inside > found * part) & (2 * surplus > DEVIATIONS ** 2)


def fit_domains(docs: DataFrame, labels: DataFrame, domains: list[str]) -> tuple[DataFrame, dict[str, float]]:
    """Weight of each feature for each domain (only features that mark one), and the weight of a text without any."""
    key = F.xxhash64("doc_id")
    known = labels.select("doc_id", domain().alias("domain")).filter(F.col("domain").isin(domains) & F.col("doc_id").isNotNull())
    sample = (known.groupBy("domain", F.pmod(key, F.lit(SLOTS)).alias("slot")).agg(F.min_by("doc_id", key).alias("doc_id"))
              .groupBy("doc_id").agg(F.min("domain").alias("domain")))
    # SLOTS rows a domain at most, so the sample can be sent to every executor.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body")).join(F.broadcast(sample), "doc_id")
    found = _features(texts, "doc_id", "domain").distinct()
    counts = materialize(found.groupBy("feature").agg(*[F.count_if(F.col("domain") == d).alias(d) for d in domains]), "features")
    sizes = {r["domain"]: r["count"] for r in sample.groupBy("domain").count().collect()}
    found_in, known_texts = sum((F.col(d) for d in domains), F.lit(0)), max(1, sum(sizes.values()))
    share = found_in / known_texts
    size = {d: sizes.get(d, 0) for d in domains}
    own = {d: (F.col(d) + PRIOR * share) / (size[d] + PRIOR) for d in domains}
    marks = F.lit(False)
    for d in domains:
        marks |= _exceeds_chance(F.col(d), found_in, size[d] / known_texts) & (own[d] > RATIO * share)
    inside = lambda p: F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    columns = [c for d in domains for c in (F.log(inside(own[d]) / inside(share)).alias(d),
                                            F.log((1 - inside(own[d])) / (1 - inside(share))).alias(f"no_{d}"))]
    counts = counts.filter(marks)
    weights = counts.select("feature", *columns)
    # What the absence of every feature tells is a constant; each feature that is there takes its part back.
    absent = weights.agg(*[F.sum(f"no_{d}").alias(d) for d in domains]).first()
    rates = known.groupBy("domain").count().collect()
    known_as = {r["domain"]: r["count"] for r in rates}
    start = {d: (absent[d] or 0.0) + math.log((known_as.get(d, 0) + 1) / (sum(known_as.values()) + len(domains))) for d in domains}
    return weights.select("feature", *[(F.col(d) - F.col(f"no_{d}")).alias(d) for d in domains]), start


def domain_posteriors(docs: DataFrame, weights: DataFrame, start: dict[str, float], keep: dict[str, Column]) -> DataFrame:
    """One row for each row of ``docs``: columns ``keep``, tokens (words), and the probability of each domain."""
    domains = list(start)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[c.alias(n) for n, c in keep.items()]).alias("kept"),
                       F.coalesce("text", F.lit("")).alias("body"))
    # The weights come from a sample of fixed size, whatever the corpus.
    scored = _features(rows, "row", "kept").join(F.broadcast(weights), "feature", "left")
    sums = scored.groupBy("row", "kept", "tokens").agg(*[(F.coalesce(F.sum(d), F.lit(0.0)) + start[d]).alias(d) for d in domains])
    top = F.greatest(*domains) if len(domains) > 1 else F.col(domains[0])
    raised = sums.select("kept", "tokens", *[F.exp(F.col(d) - top).alias(d) for d in domains])
    total = sum((F.col(d) for d in domains), F.lit(0.0))
    return raised.select("kept.*", "tokens", *[(F.col(d) / total).alias(d) for d in domains])


def fit_rates(rows: DataFrame, targets: dict[str, float], rounds: int = ROUNDS) -> Column:
    """The rate of each document as a column over tokens and domain probabilities.

    Every rate starts at one.  A round moves all rates against the residuals of
    their domains, weighted by their probabilities, and not below zero.  The step
    is scaled by the products of the probabilities over the documents that still
    have a rate, so it meets the targets at once unless more rates reach zero.
    What the rounds add up to is one number for each domain.  It is limited by
    ``STEEPEST``: where a domain cannot be removed, since most documents have a
    trace of it, they keep their rates, and a warning tells the shares reached.
    """
    domains = list(targets)
    pairs = [(d, e) for i, d in enumerate(domains) for e in domains[i:]]

    def rate(moved: np.ndarray) -> Column:
        return F.greatest(F.lit(0.0), F.lit(1.0) - sum((F.col(d) * float(m) for d, m in zip(domains, moved)), F.lit(0.0)))

    def totals(moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        held = F.when(F.col("rate") > 0, F.col("tokens")).otherwise(0)
        sums = (rows.select("tokens", *domains, rate(moved).alias("rate"))
                .agg(*[F.sum(F.col("tokens") * F.col("rate") * F.col(d)) for d in domains],
                     *[F.sum(held * F.col(d) * F.col(e)) for d, e in pairs]).first())
        products = {pair: x or 0.0 for pair, x in zip(pairs, sums[len(domains):])}
        return (np.array([x or 0.0 for x in sums[:len(domains)]]),
                np.array([[products.get((d, e), products.get((e, d))) for e in domains] for d in domains]))

    moved = np.zeros(len(domains))
    now, products = totals(moved)
    wanted = now[0] / targets[domains[0]] * np.array([targets[d] for d in domains])
    best = np.abs(now - wanted).max(), moved, now
    for _ in range(rounds):
        free = (moved < STEEPEST) | (now < wanted)
        if best[0] <= TOLERANCE * wanted.sum() or not free.any():
            break
        step = np.zeros(len(domains))
        step[free] = np.linalg.lstsq(products[np.ix_(free, free)], (now - wanted)[free], rcond=1e-9)[0]
        last, moved = moved, np.minimum(moved + step, STEEPEST)
        if np.allclose(last, moved, atol=1e-6):
            break
        now, products = totals(moved)
        best = min(best, (np.abs(now - wanted).max(), moved, now), key=lambda found: found[0])
    missed, moved, now = best
    if missed > TOLERANCE * wanted.sum():
        found = {d: round(float(n / max(now.sum(), 1e-300)), 4) for d, n in zip(domains, now)}
        warnings.warn(f"shares {found} miss their targets {targets}")
    return rate(moved)


def mixing_rates(docs: DataFrame, labels: DataFrame, keep: dict[str, Column], targets: dict[str, float] | None = None) -> DataFrame:
    """One row for each row of ``docs``: columns ``keep``, tokens, domain probabilities, rate, and copies.

    copies is the rate rounded up or down by a hash of the columns ``keep``, so
    that it is right on average and the same in every run.  Null and empty texts
    count as one word.  Without labels all domains are equally likely.
    """
    targets = targets or TARGETS
    weights, start = fit_domains(docs, labels, list(targets))
    rows = materialize(domain_posteriors(docs, weights, start, keep), "domains")
    chance = F.pmod(F.xxhash64(*keep, F.lit("mix")), F.lit(1 << 20)) / float(1 << 20)
    return rows.withColumn("rate", fit_rates(rows, targets)).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """Repeat each document as often as its copies say; a document with none goes."""
    key = F.xxhash64("doc_id", "text")
    rates = mixing_rates(docs, labels, {"row_key": key}, targets).groupBy("row_key").agg(F.min("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("row_key")).join(rates.filter("copies > 0"), "row_key")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain probabilities and mixing rate of every document."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return mixing_rates(docs, labels, {"doc_id": F.col("doc_id")})
