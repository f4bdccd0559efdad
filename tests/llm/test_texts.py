"""Text operators against brute force on small, made-up rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainkeep.llm import language_id, mixing, packing, personal_data, repeated_text, simhash, token_counts, winnowing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, a null text, an empty one, a null id, a repeated row."""
    rng = random.Random(4)
    words = ["the", "river", "bends", "slowly", "past", "old", "mills", "and", "quiet", "farms", "under", "grey", "skies"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(20, 90))) for _ in range(40)]
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0], "en", "b", 0), (101, texts[1] + " indeed", "en", "b", 0), (102, None, None, None, None), (103, "", "en", "b", 0),
             (None, texts[2], "en", None, 1), (104, "12 34 !!", None, "b", 8), (5, texts[5], "en", "a", len(texts[5]))]
    return spark.createDataFrame(rows, SCHEMA)


def test_token_counts_equal_the_library():
    library, count = Tokenizer.from_file(VOCABULARY), token_counts.transducer(VOCABULARY).count
    rng = random.Random(1)
    parts = ["a", "'s", "'re", "'l", "'", "  ", " ", "\n", "é", "漢", "!", "12", "the", "tion", "<|endoftext|>", "<|end", "\x85", "\x1c", "aaaa", "🙂"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert count(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_chunk_maps_compose(docs):
    whole = sorted(map(tuple, token_counts.count_tokens(docs).collect()), key=repr)
    assert whole == sorted(map(tuple, token_counts.count_tokens(docs, chunk_chars=7).collect()), key=repr)
    assert len(whole) == docs.count() and (102, 0, 0, False) in whole


def test_near_duplicate_groups_equal_all_pairs(docs):
    rows = simhash.near_duplicate_groups(docs, {"doc_id": docs.doc_id}).collect()
    prints = np.array([r.fingerprint for r in rows])
    group = list(range(len(rows)))
    for _ in rows:
        for i, p in enumerate(prints):
            near = np.flatnonzero(np.bitwise_count((prints ^ p).view(np.uint64)) <= 3)
            group[i] = min(group[j] for j in near)
    for i, r in enumerate(rows):
        ids = [x.doc_id for x, g in zip(rows, group) if g == group[i] and x.doc_id is not None]
        assert r.component_id == min(ids, default=None)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_large_meetings_are_compared_in_shards(spark):
    prints = spark.createDataFrame([(1 << i | 1 << j,) for i in range(12) for j in range(i)], "fingerprint bigint")
    links = {frozenset(r) for r in simhash.close_links(prints, 2, shard=8).collect()}
    seen, edge = set(), {3}
    while edge:
        seen |= edge
        edge = {x for link in links if link & seen for x in link} - seen
    assert len(seen) == 66


def test_repeated_text_equals_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    last = 1 << 62
    first: dict[bytes, int] = {}
    for i, t in sorted((last if i is None else i, t) for i, t in rows):
        for k in range(len(t) - 49):
            first.setdefault(t[k:k + 50], i)
    want = []
    for i, t in rows:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 49):
            if first[t[k:k + 50]] < (last if i is None else i):
                gone[k:k + 50] = True
        want.append((i, len(t), bytes(np.frombuffer(t, np.uint8)[~gone])))
    got = repeated_text.mark_repeats(docs, block_bytes=500, bucket_triggers=4).collect()
    assert sorted(((r.id, r.n_bytes, bytes(r.kept)) for r in got), key=repr) == sorted(want, key=repr)


def test_fixed_patterns_equal_plain_expressions():
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choice("ab.@@-_ 12é") for _ in range(rng.randint(0, 25)))
        plain = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert personal_data.emails(text) == plain
    assert personal_data.luhn("4539578763621486") and not personal_data.luhn("4539578763621487")


def test_credentials_are_learnt_and_redacted(spark):
    """Passwords, addresses and numbers here are made up for the test."""
    rng = random.Random(3)
    token = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(24))
    rows = [(i, f"words before password={token()} words after", "en", "a", 1) for i in range(40)]
    rows += [(100 + i, f"order {rng.randint(10**11, 10**12)} was sent", "en", "a", 1) for i in range(40)]
    rows += [(500, "write to jo@mail.example.com from 10.0.0.1", "en", "a", 1), (501, None, None, None, None)]
    clean = {r.doc_id: r.text for r in personal_data.redact(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert clean[3] == "words before password=<secret> words after"
    assert clean[500] == "write to <email> from <ip>" and clean[501] is None


def test_languages_on_held_out_texts(spark):
    words = {"en": "the of and that with from have this".split(), "de": "der die und nicht mit von haben dies".split()}
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(words[g]) for _ in range(12)), g, None, 0) for i in range(200) for g in [("en", "de")[i % 2]]]
    rows += [(900, None, "en", None, 0), (901, "12 !?", "de", None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language_id.fit_languages(docs, ~language_id.held_out())
    found = docs.select("doc_id", "lang", language_id.held_out().alias("out"), language_id.identify(docs, model).alias("f")).collect()
    assert all(r.f.lang_pred == r.lang and 0 <= r.f.score <= 1 for r in found if r.out and r.doc_id < 900)
    assert all(r.f.lang_pred == "und" for r in found if r.doc_id >= 900)
    empty = language_id.fit_languages(docs.limit(0), ~language_id.held_out())
    assert empty.predict(["text"])[0] == ["und"]


def test_winnowing_guarantee(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    shared = [word() for _ in range(11)]
    rows = [(" ".join([word() for _ in range(rng.randint(0, 30))] + shared + [word() for _ in range(20)]),) for _ in range(20)] + [(None,), ("",)]
    found = winnowing.with_fingerprint(spark.createDataFrame(rows, "text string"), "text", "f").select("text", winnowing.hashes("f").alias("h")).collect()
    sets = [set(r.h) for r in found]
    assert all(a & b for a in sets[:20] for b in sets[:20]) and sets[20] == sets[21]


def test_bucket_boundaries_are_optimal():
    lengths, counts = np.array([1, 2, 5, 9, 10, 30]), np.array([5, 1, 7, 2, 2, 1])
    pad = lambda ends: sum(c * (min(e for e in ends if e >= n) - n) for n, c in zip(lengths, counts))
    from itertools import combinations
    best = min(pad([*c, 30]) for c in combinations(lengths[:-1], 2))
    assert pad(packing.best_boundaries(lengths, counts, 3)) == best


def test_batches_keep_the_budget(spark, docs):
    rows = packing.pack(docs.withColumn("n_tokens", packing.estimated_tokens()), budget=64).collect()
    assert len(rows) == docs.count() and all(r.n_tokens <= r.bucket_tokens for r in rows)
    sizes: dict[tuple, int] = {}
    for r in rows:
        sizes[r.bucket, r.shard, r.batch] = sizes.get((r.bucket, r.shard, r.batch), 0) + r.bucket_tokens
    assert all(n <= 64 or n == next(r.bucket_tokens for r in rows if (r.bucket, r.shard, r.batch) == k) for k, n in sizes.items())
    assert packing.pack(spark.createDataFrame([], "n_tokens bigint")).count() == 0


def test_batches_are_measured_in_tokens(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(VOCABULARY)
    want = [(r.doc_id, len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect()]
    got = packing.document_batches(spark, str(tmp_path)).select("doc_id", "n_tokens").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_rates_meet_the_targets(spark):
    """Labels and texts are made up; the marked word stands for a toxic one."""
    rows = [(i, ("vile " if i % 5 == 0 else "") + "plain words here and there", "en", "a", 1) for i in range(400)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(0, 400, 2)] + [(None, 1, 0)], "doc_id bigint, quality int, toxic int")
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = [r.doc_id for r in mixing.mix(docs, labels, {"good": 1.0, "toxic": 0.0}).collect()]
    assert {i for i in mixed if i % 5} == {i for i in range(400) if i % 5} and len([i for i in mixed if i % 5 == 0]) <= 4
    assert len(mixed) < 340
    assert mixing.mix(docs.limit(0), labels).count() == 0


def test_words_of_a_small_language_mark_a_domain(spark):
    """Labels and texts are made up; "vile" and "fies" stand for toxic words of two languages."""
    text = lambda i: ("vile " if i % 5 == 0 else "") + "plain words here" if i % 10 else ("fies " if i % 100 == 0 else "") + "einfache worte hier"
    docs = spark.createDataFrame([(i, text(i), None, "a", 1) for i in range(2000)], SCHEMA)
    toxic = {i for i in range(2000) if "vile" in text(i) or "fies" in text(i)}
    labels = spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(2000)], "doc_id bigint, quality int, toxic int")
    rates = mixing.mixing_rates(docs, labels, {"doc_id": docs.doc_id}, {"good": 1.0, "toxic": 0.0}).collect()
    assert {r.doc_id for r in rates if r.toxic > 0.5} == toxic


def test_mixed_probabilities_meet_the_targets(spark):
    """Two equal groups, one poor with probability 0.1 and one with 0.4: a tenth of the tokens can be poor."""
    rows = spark.createDataFrame([(10 + i % 7, 1 - p, p) for i in range(500) for p in (0.1, 0.4)], "tokens int, good double, poor double")
    rate = mixing.fit_rates(rows, {"good": 0.9, "poor": 0.1})
    tokens = rows.select(*[F.sum(F.col("tokens") * rate * F.col(d)).alias(d) for d in ("good", "poor")], F.min(rate).alias("low")).first()
    assert abs(tokens.poor / (tokens.good + tokens.poor) - 0.1) < 0.002 and tokens.low >= 0
    with pytest.warns(UserWarning, match="miss their targets"):
        mixing.fit_rates(rows, {"good": 0.99, "poor": 0.01})


def test_small_rates_keep_their_share(spark):
    rows = spark.createDataFrame([(10, float(i % 5 == 0), float(i % 5 > 0)) for i in range(500)], "tokens int, good double, poor double")
    rate = mixing.fit_rates(rows, {"good": 0.9, "poor": 0.1})
    tokens = rows.groupBy("good").agg(F.sum(F.col("tokens") * rate).alias("n")).collect()
    assert {r.good: round(r.n) for r in tokens} == {1.0: 1000, 0.0: 111}
