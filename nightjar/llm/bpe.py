"""Byte-level BPE encoding and decoding with batched numpy merge rounds.

The symbols of many words lie in one flat array. Every round finds the lowest-ranked
adjacent pair of each word by binary search over the sorted pair keys and merges all its
occurrences at once, until no word has a pair left to merge. Words repeat a lot, so each
task keeps the ids of the words it has met, up to a fixed number.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from nightjar.llm.text import documents, portions, short_batches

#: Unicode white space, as the split pattern's \s means it.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A split never falls inside white space plus the run that follows it, nor joins two of them.
UNIT = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: How byte-level BPE splits text before merging.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
#: Units whose ids a task remembers before it starts afresh.
REMEMBERED = 400_000
NO_RANK = np.int64(1 << 62)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """Encoder and decoder for one vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids, letters = spec["model"]["vocab"], byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.byte_id = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_id[byte] = ids[letter]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        self.rank_of = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of]
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
            if self.special else r"(?!)()")
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in ids.items()
                            if token not in self.special}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        self.known: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.rank_of[at], NO_RANK)

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of each non-empty piece, all pieces merged round by round together."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = self.byte_id[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        ranks = np.full(len(symbols), NO_RANK)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        ranks[inside] = self._ranks(symbols[inside], symbols[inside + 1])
        done: list[np.ndarray | None] = [None] * len(pieces)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.r_[starts, len(symbols)])
            if (over := lowest == NO_RANK).any():
                for k in np.flatnonzero(over):
                    done[owner[starts[k]]] = symbols[starts[k]:starts[k] + sizes[k]]
                live = ~np.repeat(over, sizes)
                symbols, owner, ranks = symbols[live], owner[live], ranks[live]
                lowest, sizes = lowest[~over], sizes[~over]
                if not len(symbols):
                    break
            hits = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # In a run such as "aaaa" the pairs overlap: every second one merges, from the left.
            first = np.r_[True, np.diff(hits) > 1]
            since = np.arange(len(hits)) - np.maximum.accumulate(
                np.where(first, np.arange(len(hits)), 0))
            hits = hits[since % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            at = hits - np.arange(len(hits))
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            ranks[at] = NO_RANK
            for changed in (at, at[at > 0] - 1):
                changed = changed[changed + 1 < len(symbols)]
                same = owner[changed] == owner[changed + 1]
                ranks[changed[~same]] = NO_RANK
                changed = changed[same]
                ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        return done

    def learn(self, units: set[str]) -> None:
        """Remember the ids of units of text that were not met before."""
        split = [SPLIT.findall(unit) for unit in units]
        pieces = list({p for parts in split for p in parts})
        if not pieces:
            return
        ids = {p: i.astype("<u4").tobytes()
               for p, i in zip(pieces, self.merge([p.encode() for p in pieces]), strict=True)}
        self.known.update(
            (unit, b"".join([ids[p] for p in parts]))
            for unit, parts in zip(units, split, strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids as little-endian unsigned 32-bit integers, for each text; null has none."""
        parts = [self.special_split.split(text or "") for text in texts]
        units = [[p if p in self.special else UNIT.findall(p) for p in own] for own in parts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn({u for own in units for p in own if isinstance(p, list) for u in p}
                   .difference(self.known))
        return [b"".join([b"".join(map(self.known.__getitem__, p)) if isinstance(p, list)
                          else self.special[p].to_bytes(4, "little") for p in own])
                for own in units]

    def decode(self, ids: bytes | None) -> str:
        """The text of packed ids; bytes that are no valid UTF-8 become U+FFFD."""
        tokens = np.frombuffer(ids or b"", "<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, tokens)).decode("utf-8", "replace")


def read_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file (``byte_bpe_50k.json`` in TOKENIZER_DIR by default)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
              encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every whole text as a binary column of packed 32-bit integers.

    Special tokens written out in a text get their own id. A null or empty text has no ids.
    All other columns stay; a column named as ``ids`` is replaced.
    """
    short_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf(BinaryType())
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = BytePairs(shared.value)
        for batch in batches:
            yield pd.Series([ids for texts in portions(batch) for ids in coder.encode(texts)],
                            dtype=object)

    return docs.withColumn(ids, packed(F.col(text)))


def decode(docs: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of packed token ids, special tokens included; null ids give an empty text."""
    short_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf(StringType())
    def unpacked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = BytePairs(shared.value)
        for batch in batches:
            yield pd.Series([coder.decode(i) for i in batch], dtype=object)

    return docs.withColumn(text, unpacked(F.col(ids)))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: token count, digest of the ids and digest of the text decoded from them."""
    coded = decode(encode(docs.select("doc_id", "text"), vocabulary), vocabulary)
    return coded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document and read it back, so that a loader can verify its copy."""
    return token_digests(documents(spark, base), read_vocabulary())
