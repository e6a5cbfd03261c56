"""Fingerprints of documents that tell how much of one text is in another.

A fingerprint keeps every word-shingle hash below a fixed fraction of the hash
range.  Its size follows the text's, so a short text compares well with a very
long one, and the fingerprint of two texts together is the union of theirs.
"""

from __future__ import annotations

import numpy as np

from tillwright.llm.text import shingle_hashes

# Short, so that nearly every text has hashes below the fraction.
SHINGLE_WORDS = 3
KEPT_SHARE = 1 / 2


def kept_hashes(text: str | None) -> np.ndarray:
    """The distinct hashes below the fraction, ascending.

    Hashes are the upper halves of XXH64 over lower-case words; a text with
    fewer words than a shingle is one shingle.  Null texts and texts without
    words have none.
    """
    hashes = np.unique(shingle_hashes((text or "").encode().lower().split(), SHINGLE_WORDS) >> np.uint64(32))
    return hashes[: np.searchsorted(hashes, np.uint64(KEPT_SHARE * 2**32))]


def as_text(hashes: np.ndarray) -> str:
    """The fingerprint as text, eight hex digits for each hash."""
    return hashes.astype(">u4").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint64)


def merge(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Fingerprint of two texts taken together."""
    return np.union1d(one, other)


def containment(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the other text has.

    Equal fingerprints give 1, also empty ones; an empty and a filled one give 0.
    """
    if len(one) and len(other):
        return len(np.intersect1d(one, other, assume_unique=True)) / min(len(one), len(other))
    return float(len(one) == len(other))
