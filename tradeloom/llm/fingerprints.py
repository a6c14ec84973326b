"""Homomorphic document fingerprints: sums of wide vectors hashed from paragraphs.

A fingerprint is the sum, lane by lane, of one vector per paragraph (line) of the text. Sums are taken modulo powers
of two, so paragraphs may come in any order, two fingerprints add up to that of the joined texts, and a paragraph can
be added or taken out without reading the rest (:func:`combine`). A vector has two parts:

- eight 64-bit lanes from a cryptographic digest of the paragraph; they decide equality;
- 256 16-bit lanes in which each distinct 16-byte stretch of the paragraph counts +1 or -1 in a lane chosen by its
  hash. The squared distance of two such sums estimates how many stretches differ, which gives a likeness from 0 to 1 with a
  standard error of about 0.06.

Null and empty texts have one empty paragraph. Texts of any length are hashed in pieces of bounded size.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tradeloom._shipping import ship_by_value

IDENTITY_LANES = 8
LIKENESS_LANES = 256
STRETCH = 16
_PIECE = 1 << 20
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def _vector(paragraph: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A paragraph's identity lanes and likeness lanes."""
    identity = np.frombuffer(hashlib.blake2b(paragraph, digest_size=8 * IDENTITY_LANES).digest(), "<u8")
    padded = paragraph + bytes(STRETCH)
    counts = np.zeros(2 * LIKENESS_LANES, dtype=np.int64)
    for start in range(0, len(paragraph), _PIECE):
        n = min(_PIECE, len(paragraph) - start)
        mixed = np.ndarray((n,), "<u8", padded, start, (1,)) * _MULTIPLIERS[0]
        mixed += np.ndarray((n,), "<u8", padded, start + 8, (1,)) * _MULTIPLIERS[1]
        mixed ^= mixed >> np.uint64(32)
        # A stretch counts once however often it is repeated, or a few would outweigh the rest.
        mixed = np.unique(mixed * _MULTIPLIERS[2])
        counts += np.bincount((mixed >> np.uint64(55)).astype(np.int64), minlength=2 * LIKENESS_LANES)
    return identity, counts[0::2] - counts[1::2]


def fingerprint(text: str | None, recent=_vector) -> str:
    """The fingerprint of one text, as printable characters. ``recent`` may remember the vectors of short paragraphs."""
    identity, lanes = np.zeros(IDENTITY_LANES, np.uint64), np.zeros(LIKENESS_LANES, np.int64)
    for paragraph in (text or "").encode("utf-8", "replace").split(b"\n"):
        a, b = (recent if len(paragraph) <= 4096 else _vector)(paragraph)
        identity = identity + a
        lanes += b
    return base64.b64encode(identity.astype("<u8").tobytes() + lanes.astype("<u2").tobytes()).decode("ascii")


def _lanes(value: str) -> tuple[np.ndarray, np.ndarray]:
    raw = base64.b64decode(value)
    return np.frombuffer(raw, "<u8", IDENTITY_LANES), np.frombuffer(raw, "<u2", LIKENESS_LANES, 8 * IDENTITY_LANES)


def combine(first: str, second: str, remove: bool = False) -> str:
    """The fingerprint after the second one's paragraphs are added to the first's, or taken out of them."""
    (a, x), (b, y) = _lanes(first), _lanes(second)
    identity, likeness_lanes = (a - b, x - y) if remove else (a + b, x + y)
    return base64.b64encode(identity.tobytes() + likeness_lanes.tobytes()).decode("ascii")


def likeness(first: str, second: str) -> float:
    """How much two fingerprinted texts share, from 0 (nothing) to 1 (the same paragraphs)."""
    if first == second:
        return 1.0
    (_, x), (_, y) = _lanes(first), _lanes(second)
    squares = [float(np.square(v.view("<i2").astype(np.float64)).sum()) for v in (x, y, x - y)]
    return max(0.0, 1.0 - squares[2] / (squares[0] + squares[1])) if squares[0] + squares[1] else 0.0


def fingerprint_texts(texts: DataFrame, columns: dict[str, str], compared: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace text columns by their fingerprints and compare them.

    ``columns`` maps each text column to the name of its fingerprint. ``compared`` maps the name of each likeness
    column to the two text columns it compares. All other columns stay as they are.
    """
    compared = compared or {}
    kept = [f for f in texts.schema.fields if f.name not in columns]
    schema = T.StructType(
        kept + [T.StructField(name, T.StringType()) for name in columns.values()]
        + [T.StructField(name, T.DoubleType()) for name in compared]
    )
    names = [f.name for f in kept]

    def run(batches):
        recent = lru_cache(maxsize=4096)(_vector)
        for batch in batches:
            prints = {c: [] for c in columns}
            # Row by row, as the texts of a row and its neighbours tend to share paragraphs.
            for texts_of_row in zip(*[batch[c] for c in columns]):
                for column, text in zip(columns, texts_of_row):
                    prints[column].append(fingerprint(text, recent))
            out = batch[names].copy()
            for column, name in columns.items():
                out[name] = pd.Series(prints[column], index=out.index, dtype=object)
            for name, (a, b) in compared.items():
                out[name] = pd.Series([likeness(x, y) for x, y in zip(prints[a], prints[b])], index=out.index, dtype=float)
            yield out

    return texts.mapInPandas(run, schema)


ship_by_value(__name__)
