"""Document fingerprints by consistent weighted sampling."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLES = 64
# Random draws that terms share; two terms get the same one for a sample once in so many pairs.
_DRAWS = 1 << 16
# Terms sampled at once: bounds the memory that one very long text takes.
_TERMS_AT_ONCE = 8_192


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, ...]:
    """Gamma(2, 1) r and log c and uniform b of each draw, the key of a term of weight 1, and a multiplier per sample."""
    random = np.random.Generator(np.random.PCG64(2010))
    r, c, b = random.gamma(2, 1, _DRAWS), random.gamma(2, 1, _DRAWS), random.random(_DRAWS)
    multipliers = random.integers(1 << 62, 1 << 63, SAMPLES, np.uint64) | np.uint64(1)
    return r, np.log(c), b, np.log(c) - r * (1 - b), multipliers


def signature(text: str | None) -> bytes:
    """SAMPLES samples of two bytes each; two texts agree on one with the probability of their likeness.

    Terms are pairs of neighbouring words in lower case (a single word stands for itself), weighted by
    how often they occur.  The likeness is the sum of the smaller weights over the sum of the
    larger ones.  For a term of weight w a sample draws r, c and b, rounds log(w) / r + b down to t,
    and gives the key log(c) - r * (t - b + 1); the term with the smallest key, together with t,
    is the sample.  Texts without words share one signature.
    """
    words = (text or "").lower().encode("utf-8", "replace").split()
    if not words:
        return bytes(2 * SAMPLES)
    r, log_c, b, single, multipliers = _draws()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:] if len(words) > 1 else hashes
    terms, weights = np.unique(pairs ^ (pairs >> np.uint64(29)), return_counts=True)
    order = np.argsort(weights == 1, kind="stable")
    terms, weights = terms[order], weights[order]
    repeated = int((weights > 1).sum())
    best, chosen = np.full(SAMPLES, np.inf), np.zeros(SAMPLES, np.uint64)
    for at in range(0, len(terms), _TERMS_AT_ONCE):
        some = terms[at : at + _TERMS_AT_ONCE]
        draw = ((some[None, :] * multipliers[:, None]) >> np.uint64(48)).astype(np.int64)
        keys = single[draw]
        many = max(0, min(len(some), repeated - at))
        rounds = np.zeros((SAMPLES, many))
        if many:
            d = draw[:, :many]
            rounds = np.floor(np.log(weights[at : at + many]) / r[d] + b[d])
            keys[:, :many] = log_c[d] - r[d] * (rounds - b[d] + 1)
        least = keys.argmin(axis=1)
        key = keys[np.arange(SAMPLES), least]
        level = np.zeros(SAMPLES)
        early = least < many
        level[early] = rounds[np.flatnonzero(early), least[early]]
        sample = some[least] + (level.astype(np.int64).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        better = key < best
        best[better], chosen[better] = key[better], sample[better]
    mixed = (chosen ^ (chosen >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(48)).astype("<u2").tobytes()


@F.pandas_udf(T.BinaryType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The signature of each text; NULL counts as empty."""
    return pd.Series([signature(t) for t in texts])


@F.pandas_udf(T.DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """The share of samples, 0 to 1, on which two fingerprints agree; 0 if one is NULL."""
    return pd.Series([0.0 if a is None or b is None else float((np.frombuffer(a, "<u2") == np.frombuffer(b, "<u2")).mean()) for a, b in zip(left, right)], dtype="float64")

