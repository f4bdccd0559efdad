"""A byte-level BPE tokenizer compiled to a transducer that counts tokens.

The transducer reads one character at a time.  Its state holds what later
characters can still change: the kind of the running piece of text (word,
number, symbols, white space, contraction) and the places inside that piece
where a vocabulary token may have begun.  Every transition carries a number of
tokens, so the count of a text is the sum along its path.  The number may be
negative, where a character joins tokens that were apart so far.

Transitions are determinised when a text first takes them, and kept up to a
fixed number; those beyond it are found anew each time, which changes no result.
"""

from __future__ import annotations

import functools
import json
import unicodedata

#: The Unicode property White_Space.
SPACES = frozenset("\t\n\v\f\r \x85\xa0            "
                   "    　")
#: What may follow an apostrophe as a piece of its own.
CONTRACTIONS = frozenset(["s", "t", "re", "ve", "m", "ll", "d"])
NEVER = 1 << 60


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class _State(dict):
    """Transitions by character: (next state, change of the token count)."""

    __slots__ = ("owner", "key")

    def __init__(self, owner: "TokenTransducer", key: tuple):
        self.owner, self.key = owner, key

    def __missing__(self, ch: str) -> tuple["_State", int]:
        return self.owner.extend(self, ch)


class TokenTransducer:
    """Counts tokens as the tokenizer file's own library does, special strings included."""

    def __init__(self, path: str, max_transitions: int = 450_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        alphabet = _byte_alphabet()
        number = {c: b for c, b in alphabet.items()}
        self.parts: list[tuple[int, int] | None] = [None] * 256
        self.merge: dict[tuple[int, int], int] = {}
        spelled = [bytes([b]) for b in range(256)]
        for pair in spec["model"]["merges"]:
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b = number[left], number[right]
            self.merge[a, b] = number[left + right] = len(self.parts)
            self.parts.append((a, b))
            spelled.append(spelled[a] + spelled[b])
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.edges = [self._edge(t, 1) for t in range(len(self.parts))], [self._edge(t, 0) for t in range(len(self.parts))]
        self.children: list[dict[int, int]] = [{}]
        self.token: list[int] = [-1]
        for t, word in enumerate(spelled):
            if t < 256 or self._first_join(*self.parts[t]) == t:
                self._insert(word, t)
        self.max_transitions = max_transitions
        self.states: dict[tuple, _State] = {}
        self.built = 0
        self.apart = functools.lru_cache(maxsize=200_000)(lambda a, b: self._first_join(a, b) is None)
        self.start = self._state(("start",))

    def _edge(self, t: int, side: int) -> list[int]:
        """Tokens that stand at one end of ``t`` while it is put together, the last being ``t``."""
        chain = [t]
        while (p := self.parts[chain[-1]]) is not None:
            chain.append(p[side])
        return chain[::-1]

    def _insert(self, word: bytes, t: int) -> None:
        node = 0
        for b in word:
            nxt = self.children[node].get(b)
            if nxt is None:
                nxt = self.children[node][b] = len(self.children)
                self.children.append({})
                self.token.append(-1)
            node = nxt
        self.token[node] = t

    def _first_join(self, a: int, b: int) -> int | None:
        """The first merge across the boundary of ``a`` and ``b``, if there is one.

        Merges happen in order of rank, which is the token number, and from the
        left among equals.  Both ends grow until one is joined with the other.
        """
        left, right = self.edges[0][a], self.edges[1][b]
        i = j = 0
        while True:
            grow_l = left[i + 1] if i + 1 < len(left) else NEVER
            grow_r = right[j + 1] if j + 1 < len(right) else NEVER
            joined = self.merge.get((left[i], right[j]))
            if joined is not None and joined < grow_l and joined <= grow_r:
                return joined
            if grow_l == grow_r == NEVER:
                return None
            if grow_l <= grow_r:
                i += 1
            else:
                j += 1

    def _state(self, key: tuple) -> _State:
        state = self.states.get(key)
        if state is None:
            state = _State(self, key)
            if self.built < self.max_transitions:
                self.states[key] = state
        return state

    # One piece of text: open places are (trie node, token before the place, tokens up to it less tokens so far).
    _FRESH = ((0, -1, 0),)

    def _feed(self, places: tuple, ch: str) -> tuple[tuple, int]:
        """Add one character to a piece: its open places, and the change of its token count."""
        change = 0
        for b in ch.encode("utf-8"):
            moved, last, delta = [], -1, 0
            for node, before, rel in places:
                child = self.children[node].get(b)
                if child is None:
                    continue
                t = self.token[child]
                if t >= 0 and last < 0 and (before < 0 or self.apart(before, t)):
                    last, delta = t, rel + 1
                if self.children[child]:
                    moved.append((child, before, rel))
            places = tuple((n, t, r - delta) for n, t, r in moved) + ((0, last, 0),)
            change += delta
        return places, change

    @staticmethod
    @functools.lru_cache(maxsize=100_000)
    def _kind(ch: str) -> str:
        if ch in SPACES:
            return "space"
        return {"L": "letter", "N": "number"}.get(unicodedata.category(ch)[0], "symbol")

    def _open(self, ch: str, lead: str = "") -> tuple[tuple, int]:
        """Begin a piece with a character other than white space."""
        places, n = self._FRESH, 0
        for c in lead + ch:
            places, d = self._feed(places, c)
            n += d
        return ("quote" if ch == "'" and not lead else self._kind(ch), places), n

    def extend(self, state: _State, ch: str) -> tuple[_State, int]:
        """Determinise one transition."""
        key, n = self._step(state.key, ch)
        out = self._state(key), n
        if self.built < self.max_transitions:
            self.built += 1
            state[ch] = out
        return out

    def _step(self, key: tuple, ch: str) -> tuple[tuple, int]:
        mode, kind = key[0], self._kind(ch)
        if kind == "space":
            if mode != "space":
                places, n = self._feed(self._FRESH, ch)
                return ("space", places, self._FRESH, n, ch), n
            places, n = self._feed(key[1], ch)
            return ("space", places, key[1], n, ch), n
        if mode == "space":  # the last white space leaves the run: a blank leads the new piece, others stand alone
            _, _, _, last_n, last = key
            if last == " ":
                opened, n = self._open(ch, " ")
                return opened, n - last_n
            opened, n = self._open(ch)
            return opened, n - last_n + self._feed(self._FRESH, last)[1]
        if mode == "quote":
            if ch in CONTRACTIONS:
                n = self._feed(key[1], ch)[1]
                return ("start",), n
            opened, n = self._open(ch)
            if kind == "symbol":
                places, n = self._feed(key[1], ch)
                return ("symbol", places), n
            if any(c[0] == ch for c in CONTRACTIONS):
                return ("half", opened[1], key[1], ch, n), n
            return opened, n
        if mode == "half":
            _, places, quote, first, n_first = key
            if first + ch in CONTRACTIONS:
                places, a = self._feed(quote, first)
                return ("start",), a + self._feed(places, ch)[1] - n_first
            mode, key = "letter", ("letter", places)
        if mode == kind:
            places, n = self._feed(key[1], ch)
            return (mode, places), n
        return self._open(ch)

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        total, runs = 0, [text]
        for s in self.special:
            runs = [r for run in runs for r in run.split(s)]
        total = len(runs) - 1
        for run in runs:
            state = self.start
            for ch in run:
                state, n = state[ch]
                total += n
        return total
