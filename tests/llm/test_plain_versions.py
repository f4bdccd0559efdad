"""Text operators against plain versions in Python, on made-up texts."""

from __future__ import annotations

import os
import random
import re

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from chainkeep.llm import personal_data, simhash, token_counts, winnowing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_fingerprint_bits_are_majority_votes():
    rng = random.Random(1)
    texts = ["", "One", "one TWO", " a\tb\nc\x0bd e É ", "x y z x y z x y z"]
    texts += [" ".join(rng.choice(["ab", "Ab", "é", "cd", "漢"]) for _ in range(rng.randint(1, 40))) for _ in range(200)]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text.encode()) % (1 << 64) == want, text
    assert simhash.simhash(None) == 0


def luhn_sum(digits: str) -> int:
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled)


def test_fixed_spans_equal_plain_expressions():
    """Numbers and addresses here are random characters."""
    rng = random.Random(2)
    parts = ["4539 5787 6362 1486", "4539578763621486", "10.0.0.1", "256.1.1.1", "1.2.3.4.5", "+49 (30) 1234-567", "+1", "a@b.c", "x@y", *"0123456789.-+() é@a"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        found = [(m.start(), m.end(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [(m.start(), m.end(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if all(int(p) <= 255 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[^0-9]", "", m[0])
            if 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0:
                found.append((m.start(), m.end(), 2))
        found += [(m.start(), m.end(), 3) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                  if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert personal_data.fixed_spans(text) == sorted(found, key=lambda s: (s[0], s[2])), text


def kept_values(text: str) -> list[tuple[int, int]]:
    """(position, hash) of the smallest hash of each window, the rightmost of equal ones."""
    words = [u for w in re.split("[ \n\t\r]+", text.lower()) for u in ([w] if len(w) <= winnowing.LONGEST_WORD else w) if u]
    turn = lambda x, n: (x << n | x >> 64 - n) % (1 << 64) if n else x
    hashes = []
    for i in range(len(words) - winnowing.GRAM + 1):
        h = 0
        for j, word in enumerate(words[i:i + winnowing.GRAM]):
            h ^= turn(xxh64_intdigest(word.encode(), 42), winnowing.GRAM - 1 - j)
        hashes.append(h >> winnowing.POSITION_BITS + 1)
    window = 1
    while window < winnowing.WINDOW and len(hashes) >= 2 * window * winnowing.HASHES_A_PLACE:
        window *= 2
    kept = {min((hashes[j], -j) for j in range(i, i + window)) for i in range(len(hashes) - window + 1)}
    return sorted((-j, h) for h, j in kept)


def test_kept_hashes_are_window_minima(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["a", "B", "é", "long" * 8, "", "d\n"]) for _ in range(n)) for n in range(8, 90)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = winnowing.with_fingerprint(rows, "text", "f").select("text", winnowing.positions("f").alias("at"), winnowing.printed("f").alias("p")).collect()
    for r in found:
        want = kept_values(r.text)
        if want:
            assert sorted((int(at), int(h, 16)) for h, at in (v.split(":") for v in r.p.split())) == want


def test_edited_copies_are_alike_without_blanks_and_when_short(spark):
    rng = random.Random(4)
    chinese = "".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(400))
    short = "nine plain words stand in this very short text"
    pairs = [(chinese, chinese[:300] + "and then something else"), (short, short[:34] + " other end"), ("", None), ("", "some words"), ("a  b", "a b")]
    rows = spark.createDataFrame(pairs, "a string, b string")
    rows = winnowing.with_fingerprint(winnowing.with_fingerprint(rows, "a", "x"), "b", "y")
    alike = [r[0] for r in rows.select(winnowing.likeness(winnowing.hashes("x"), winnowing.hashes("y"))).collect()]
    assert alike[0] > 0.5 and 0.4 < alike[1] < 1 and alike[2:] == [1.0, 0.0, 1.0]


def test_long_texts_are_counted_in_chunks(spark):
    rng = random.Random(5)
    parts = ["a", "'s", "'re", "'", "é", "漢", "!", "12", "½", "x1", "the", "_", "<|endoftext|>", "<|endof", "́", "aaaa", "🙂"]
    texts = ["".join(rng.choice(parts + blanks) for _ in range(rng.randint(1, 300))) for blanks in ([], [" ", "  ", "\n"]) for _ in range(60)]
    texts += ["a" * 500, "(x);" * 2000, None, ""]
    library = Tokenizer.from_file(VOCABULARY)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, VOCABULARY, chunk_chars=11).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
