"""Document fingerprints from closed syncmers.

Every run of RUN bytes is looked at by itself: it is an anchor if the least of its inner runs
of INNER bytes lies at either edge. No neighbour decides on that, so an edit only changes the
anchors that it touches. A fingerprint keeps the anchors with the lowest hashes and their
places. Two fingerprints are alike as far as their anchors agree and keep their distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from nightjar.llm.text import portions, short_batches

RUN, INNER = 24, 8
#: Anchors kept in a fingerprint.
KEPT = 64
#: Anchors that agree may lie this many bytes off the shift that most of them share.
SLACK = 64


def mix(x: np.ndarray) -> np.ndarray:
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and 64-bit hashes of all closed syncmers in a byte array."""
    span = RUN - INNER
    inner = data.astype(np.uint64)
    for width in (1, 2, 4):  # eight neighbouring bytes in one integer
        inner = inner[:-width] | inner[width:] << np.uint64(8 * width)
    inner = mix(inner)
    least = inner
    for width in (1, 2, 4, 8):  # the least of sixteen, then of span + 1 = seventeen
        least = np.minimum(least[:-width], least[width:])
    least = np.minimum(least[:-1], inner[span:])
    first, last = inner[:len(least)], inner[span:]
    at = np.flatnonzero((first == least) | (last == least))
    middle = inner[at + span // 2]
    return at, mix(first[at] ^ mix(middle ^ mix(last[at])))


def fingerprints(texts: list[str | None]) -> list[str]:
    """A fingerprint per text: ``hash@place`` of its anchors by place; empty for no text.

    Texts are padded with zero bytes, so that even one character has anchors.
    """
    pad = bytes(RUN - 1)
    raw = [(t or "").encode() for t in texts]
    at, hashes = anchors(np.frombuffer(pad + pad.join([*raw, b""]), np.uint8))
    starts = np.cumsum([0, *[len(r) + len(pad) for r in raw]])
    # The padding is shorter than a run, so no run reaches from one text into another.
    bounds = np.searchsorted(at, starts)
    found = []
    for text, start, a, b in zip(raw, starts.tolist(), bounds[:-1], bounds[1:], strict=False):
        if not text:
            found.append("")
            continue
        order = np.argsort(hashes[a:b], kind="stable")
        own, place = hashes[a:b][order], at[a:b][order] - start
        # Repeats count: the second, third and later ones get hashes of their own.
        at_first = np.searchsorted(own, own)
        own = mix(own + (np.arange(len(own)) - at_first).astype(np.uint64))
        least = np.argsort(own)[:KEPT]
        own, place = own[least], place[least]
        if not len(own):
            own = np.frombuffer(hashlib.blake2b(text, digest_size=8).digest(), np.uint64)
            place = np.zeros(1, np.int64)
        order = np.lexsort((own, place))
        found.append(" ".join([f"{h >> 24:010x}@{p:x}" for h, p in
                               zip(own[order].tolist(), place[order].tolist(), strict=True)]))
    return found


def likeness(left: str, right: str) -> float:
    """Share of comparable anchors that both fingerprints have at matching places (0 to 1)."""
    if left == right:
        return 1.0
    x, y = ({h: int(p, 16) for h, p in (a.split("@") for a in f.split())} for f in (left, right))
    if not x or not y:
        return 0.0
    # Beyond the lower of the two highest hashes, a full fingerprint says nothing.
    limit = min(max(f) if len(f) == KEPT else "g" for f in (x, y))
    shifts = np.array([y[h] - x[h] for h in x.keys() & y.keys() if h <= limit])
    if not len(shifts):
        return 0.0
    agreed = int((np.abs(shifts - np.median(shifts)) <= SLACK).sum())
    return 2 * agreed / sum(h <= limit for f in (x, y) for h in f)


@F.pandas_udf(StringType())
def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Fingerprint of a text column. Equal texts have equal ones; null and empty texts have ''."""
    for batch in batches:
        yield pd.Series([f for own in portions(batch) for f in fingerprints(own)], dtype=object)


@F.pandas_udf(DoubleType())
def near(left: pd.Series, right: pd.Series) -> pd.Series:
    """Likeness of two fingerprint columns."""
    return pd.Series([likeness(a or "", b or "") for a, b in zip(left, right, strict=True)],
                     dtype=float)


def add_fingerprints(docs: DataFrame, **columns: str | Column) -> DataFrame:
    """Add a fingerprint column for each text column: ``add_fingerprints(docs, mark="text")``."""
    short_batches(docs.sparkSession)
    return docs.withColumns({name: fingerprint(text) for name, text in columns.items()})
