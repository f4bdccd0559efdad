"""The string kernel and its ridge regression against a plain version, on made-up texts."""

from __future__ import annotations

import random
import unicodedata

import numpy as np

from chainkeep.llm import language_id

ALPHABETS = {"aa": "abcdé ", "bb": "cdefg, ", "cc": "мнопр. "}


def parts(text: str) -> set[str]:
    """Distinct runs of one to three letters; whatever is no letter counts as a blank."""
    folded = "".join(c.lower() if unicodedata.category(c)[0] == "L" else " " for c in text)
    return {folded[i:i + n] for n in (1, 2, 3) for i in range(len(folded) - n + 1)}


def alike(a: set[str], b: set[str]) -> float:
    return len(a & b) / (len(a) * len(b)) ** 0.5


def test_scores_are_those_of_plain_kernel_ridge_regression():
    rng = random.Random(1)
    made = lambda name: "".join(rng.choice(ALPHABETS[name]) for _ in range(rng.randint(20, 60))) + "D"
    labels = [rng.choice(list(ALPHABETS)) for _ in range(60)]
    texts = [made(name) for name in labels]
    new = [made(name) for name in ALPHABETS for _ in range(10)] + ["d", "c D", "x" * 5000]

    # With fewer texts of a language than landmarks, every text is a landmark.
    known = [parts(t) for t in texts]
    kernel = np.array([[alike(a, b) for b in known] for a in known])
    names = sorted(ALPHABETS)
    targets = np.array([[1.0 if x == name else -1.0 for name in names] for x in labels])
    alpha = np.linalg.solve(kernel @ kernel + language_id.RIDGE * len(texts) * kernel + 1e-8 * np.eye(len(texts)), kernel @ targets)
    margins = np.array([[alike(parts(t), b) for b in known] for t in new]) @ alpha

    seen = np.zeros(1 << language_id.FEATURE_BITS, bool)
    model = language_id.fit_kernel([language_id.ngrams(language_id.letters(t), seen) for t in texts], labels)
    found, scores = model.predict(new)
    assert found == [names[i] for i in margins.argmax(axis=1)]
    assert np.allclose(scores, np.clip((margins.max(axis=1) + 1) / 2, 0, 1), atol=0.01)


def test_texts_without_letters_have_no_language():
    seen = np.zeros(1 << language_id.FEATURE_BITS, bool)
    model = language_id.fit_kernel([language_id.ngrams(language_id.letters("abc"), seen)], ["aa"])
    found, scores = model.predict([None, "", "12 !?\n", "abc"])
    assert found == ["und", "und", "und", "aa"] and list(scores[:3]) == [0, 0, 0]
    assert language_id.fit_kernel([], []).predict(["abc"])[0] == ["und"]
