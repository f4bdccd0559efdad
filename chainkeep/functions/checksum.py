"""EIP-55 mixed-case addresses, computed with a vectorised Keccak-256.

Spark ships SHA-1 and SHA-2 only, and SHA3-256 pads differently from the
original Keccak that Ethereum uses, so the permutation is written here with
NumPy.  An address is 40 ASCII hex digits, which fits one 136-byte block, so
each address costs exactly one Keccak-f[1600] permutation, run over a whole
Arrow batch at once.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Ship this module's UDFs by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RATE_BYTES = 136   # Keccak-256: 1600-bit state, 512-bit capacity
_ROUNDS = 24


def _round_constants() -> list[int]:
    """The 24 iota constants, from the degree-8 LFSR x^8+x^6+x^5+x^4+1."""
    state = 1
    constants = []
    for _ in range(_ROUNDS):
        rc = 0
        for j in range(7):
            if state & 1:
                rc |= 1 << ((1 << j) - 1)
            state = ((state << 1) ^ 0x171) if state & 0x80 else (state << 1)
        constants.append(rc)
    return constants


def _rotation_offsets() -> dict[tuple[int, int], int]:
    """The rho offsets: lane (x, y) visited t-th along (x, y) -> (y, 2x+3y)."""
    offsets = {(0, 0): 0}
    x, y = 1, 0
    for t in range(24):
        offsets[(x, y)] = ((t + 1) * (t + 2) // 2) % 64
        x, y = y, (2 * x + 3 * y) % 5
    return offsets


_RC = np.array(_round_constants(), dtype=np.uint64)
_ROT = _rotation_offsets()


def _rotl(a: np.ndarray, r: int) -> np.ndarray:
    if r == 0:
        return a
    return (a << np.uint64(r)) | (a >> np.uint64(64 - r))


def keccak256_single_block(messages: np.ndarray) -> np.ndarray:
    """Keccak-256 digests (N, 32) of N equal-length messages (N, L), L < 136."""
    n, length = messages.shape
    block = np.zeros((n, _RATE_BYTES), dtype=np.uint8)
    block[:, :length] = messages
    block[:, length] ^= 0x01
    block[:, _RATE_BYTES - 1] ^= 0x80
    lanes = block.view("<u8")                      # (n, 17)
    a = [[np.zeros(n, dtype=np.uint64) for _ in range(5)] for _ in range(5)]   # a[x][y]
    for i in range(_RATE_BYTES // 8):
        a[i % 5][i // 5] = a[i % 5][i // 5] ^ lanes[:, i]
    for rnd in range(_ROUNDS):
        c = [a[x][0] ^ a[x][1] ^ a[x][2] ^ a[x][3] ^ a[x][4] for x in range(5)]
        d = [c[(x - 1) % 5] ^ _rotl(c[(x + 1) % 5], 1) for x in range(5)]
        a = [[a[x][y] ^ d[x] for y in range(5)] for x in range(5)]
        b = [[None] * 5 for _ in range(5)]
        for x in range(5):
            for y in range(5):
                b[y][(2 * x + 3 * y) % 5] = _rotl(a[x][y], _ROT[(x, y)])
        a = [[b[x][y] ^ (~b[(x + 1) % 5][y] & b[(x + 2) % 5][y]) for y in range(5)]
             for x in range(5)]
        a[0][0] = a[0][0] ^ _RC[rnd]
    out = np.stack([a[0][0], a[1][0], a[2][0], a[3][0]], axis=1).astype("<u8")
    return out.view(np.uint8).reshape(n, 32)


def keccak256_hex(text: str) -> str:
    """Keccak-256 of a short ASCII text, as hex (for tests and constants)."""
    raw = np.frombuffer(text.encode("ascii"), dtype=np.uint8).reshape(1, -1)
    return keccak256_single_block(raw)[0].tobytes().hex()


def to_checksum_addresses(values: pd.Series) -> pd.Series:
    """EIP-55 form of each ``0x`` + 40-hex address; other values pass unchanged."""
    lowered = values.str.lower()
    valid = lowered.str.fullmatch(r"0x[0-9a-f]{40}").eq(True).to_numpy(dtype=bool)
    out = values.copy()
    if not valid.any():
        return out
    digits = lowered[valid].str.slice(2)
    raw = np.frombuffer("".join(digits.tolist()).encode("ascii"), dtype=np.uint8).reshape(-1, 40)
    digest = keccak256_single_block(raw)
    nibbles = np.empty((raw.shape[0], 40), dtype=np.uint8)
    nibbles[:, 0::2] = digest[:, :20] >> 4
    nibbles[:, 1::2] = digest[:, :20] & 0x0F
    upper = (nibbles >= 8) & (raw >= ord("a"))
    mixed = np.where(upper, raw - 32, raw).astype(np.uint8)
    text = mixed.tobytes().decode("ascii")
    out.loc[valid] = ["0x" + text[i * 40:(i + 1) * 40] for i in range(raw.shape[0])]
    return out


@F.pandas_udf(T.StringType())
def _checksum_udf(values: pd.Series) -> pd.Series:
    return to_checksum_addresses(values)


def checksum_address(col: Column) -> Column:
    """EIP-55 mixed-case form of an address column; empty and NULL stay as they are."""
    return _checksum_udf(col)
