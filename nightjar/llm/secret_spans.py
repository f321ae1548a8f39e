"""Secret scans: keyword automaton first, anchored patterns at its hits, then checksums.

One Aho-Corasick pass over a text finds the places where a secret could start. Only there
are the patterns tried, anchored at the hit. Tokens that carry a checksum of their own are
reported only if it holds. Long hexadecimal runs have no keyword to anchor on, so a single
run pattern finds them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from nightjar.llm.text import documents, short_batches


class Rule(NamedTuple):
    """A kind of secret. ``group`` must have ``least`` characters, else the match is dropped."""

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    group: int
    least: int
    checksum: bool = False


#: In the order in which spans with the same start are listed.
RULES = (
    Rule("assign", ("password", "passwd", "secret", "token", "api_key", "apikey"),
         re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    rb"([A-Za-z0-9+/_.=-]+)"), 1, 8),
    Rule("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), 0, 16),
    Rule("hex", (), re.compile(rb"[0-9a-f]{32,}"), 0, 32),
    Rule("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
         re.compile(rb"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), 1, 36, True),
    Rule("npm", ("npm_",), re.compile(rb"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), 1, 36, True),
)
BASE_KINDS = ("assign", "access", "hex")
DIGITS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                   StructField("end", IntegerType())])


def checksum_holds(body: bytes) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of those before them."""
    value = 0
    for digit in body[-6:]:
        value = value * 62 + DIGITS.index(digit)
    return value == zlib.crc32(body[:-6])


class Scanner:
    """Finds the secrets of texts; one automaton serves all rules."""

    def __init__(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for order, rule in enumerate(RULES):
            for word in rule.keywords:
                self.automaton.add_word(word, (order, len(word)))
        self.automaton.make_automaton()

    def scan(self, text: str | None) -> list[tuple[str, int, int]]:
        """Spans (kind, start, end) in code points, end exclusive, by start, then rule order."""
        data = (text or "").encode()
        ends, found = [0] * len(RULES), []
        # bytes.lower() folds ASCII letters only and Latin-1 keeps one character per byte.
        folded = data.lower().decode("latin-1")
        starts = sorted((at - size + 1, order)
                        for at, (order, size) in self.automaton.iter(folded))
        for start, order in starts:
            rule = RULES[order]
            if start >= ends[order] and (match := rule.pattern.match(data, start)):
                ends[order] = match.end()
                body = match[rule.group]
                if len(body) >= rule.least and (not rule.checksum or checksum_holds(body)):
                    found.append((start, order, match.end()))
        for order, rule in enumerate(RULES):
            if not rule.keywords:
                found += [(m.start(), order, m.end()) for m in rule.pattern.finditer(data)]
        if not data.isascii():
            found = self._code_points(data, found)
        return [(RULES[order].kind, start, end) for start, order, end in sorted(found)]

    @staticmethod
    def _code_points(data: bytes, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Byte offsets turned into code points with one pass over the text."""
        place, at, points = {}, 0, 0
        for offset in sorted({x for start, _, end in found for x in (start, end)}):
            points += len(data[at:offset].decode())
            place[offset], at = points, offset
        return [(place[start], order, place[end]) for start, order, end in found]


def find_secrets(docs: DataFrame, text: str = "text", secrets: str = "secrets") -> DataFrame:
    """Add an array of (kind, start, end) for each whole text; null and clean texts have none.

    Other columns stay; a column named as ``secrets`` is replaced.
    """
    short_batches(docs.sparkSession)

    @F.pandas_udf(ArrayType(SPAN))
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner()
        for batch in batches:
            yield pd.Series([[dict(zip(SPAN.names, s, strict=True)) for s in scanner.scan(t)]
                             for t in batch], dtype=object)

    return docs.withColumn(secrets, spans(F.col(text)))


def redact(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in a text by ``mark``; overlapping secrets share one mark.

    Texts without secrets and null texts come back unchanged, and no row is dropped.
    """
    short_batches(docs.sparkSession)

    def clean(scanner: Scanner, whole: str | None) -> str | None:
        kept, at = [], 0
        for _, start, end in scanner.scan(whole):
            if start >= at:
                kept += [whole[at:start], mark]
            at = max(at, end)
        return "".join([*kept, whole[at:]]) if at else whole

    @F.pandas_udf(StringType())
    def cleaned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner()
        for batch in batches:
            yield pd.Series([clean(scanner, t) for t in batch], dtype=object)

    return docs.withColumn(text, cleaned(F.col(text)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: secrets by kind, a digest of the keyword and hex spans, and all spans."""
    found = find_secrets(docs.select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def scan_documents(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document, to be revoked at their issuers and cut from the corpus."""
    return secret_report(documents(spark, base))
