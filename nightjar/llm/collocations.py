"""Collocations: phrases whose words occur together more often than their parts suggest.

Phrases are counted in stripes: each prefix keys a counter of the words that follow it. Tasks
count a portion of text into stripes, and stripes of the same prefix are merged by adding their
counters. A merged stripe gives the counts of all one-word extensions of its prefix; the stripe
of the empty prefix counts single words, and its total is the number of all words.

Prefixes grow by one word per pass. Most phrases are rare, and their words are never sent: each
pass also tallies the phrases that are one word longer, by places that their hashes give them.
Only phrases whose place was found often enough are counted in the next pass, and only phrases
whose parts without the last and without the first word passed get a place at all. Where phrases
share a place, a rare one may be counted in vain.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.llm.scratch import Scratch
from nightjar.llm.text import documents, short_batches

LONGEST = 5
LEAST = 100
#: Words that a task counts at once. Until then it holds them as numbers.
PORTION = 6_000_000
#: Bytes of text that are cut into words at once.
CHUNK = 1_000_000
#: Places of phrases. Every task receives a map with a bit for each: 16 MB.
BITS = 1 << 27
#: Places whose tallies are merged together.
BITMAP = 1 << 15
#: Fewer than this many prefixes can each begin more than one in so many of all words. Their
#: stripes are split by the next word, so that no task merges a very common one alone.
HOT = 1000
SPLIT = 64
#: Starts and ends a piece of text; the byte occurs in no UTF-8 text.
BREAK = b"\xff"
#: Lower-cases A-Z, turns tabs into spaces and the ends of pieces into breaks.
FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9
             else 255 if b in b".,;:!?\x0a\x0b\x0c\x0d" else b for b in range(256))
#: A row holds a part of a stripe or, without ``lang`` and ``prefix``, the tallies of BITMAP places.
STRIPES = "lang string, prefix binary, part int, next array<binary>, place array<short>, n array<int>"
COLUMNS = ["lang", "prefix", "part", "next", "place", "n"]
PHRASES = "lang string, prefix string, next string, place long, n long"


def word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


def places(lang: str, hashes: list[np.ndarray], bits: int) -> np.ndarray:
    """The places of phrases, from arrays with the hash of their first word, second word..."""
    mixed = np.full(len(hashes[0]), word_hash(lang.encode()), np.uint64)
    for own in hashes:
        mixed = (mixed ^ own) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed % np.uint64(bits)


class Stripes:
    """Counts phrases of ``size`` words of a portion of text into stripes.

    ``frequent`` is the bitmap of their places that were found often, ``hot`` the set of (lang,
    prefix) whose stripes are split. ``portion`` is the portion's least size in words. Phrases one
    word longer are tallied by ``bits`` places, or not at all if there are none.
    """

    def __init__(self, size: int, frequent: np.ndarray | None, hot: set[tuple[str, bytes]],
                 portion: int, bits: int):
        self.size, self.frequent, self.hot, self.portion, self.bits = size, frequent, hot, portion, bits

    def starts(self, lang: str, ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases that may be frequent start, and the places of those one word longer.

        Id 0 is a break.
        """
        size, n = self.size, max(0, len(ids) - self.size + 1)
        start = np.flatnonzero(np.logical_and.reduce([ids[i:i + n] != 0 for i in range(size)]))
        if size > 1:
            at = places(lang, [hashes[ids[start + i]] for i in range(size)], 8 * len(self.frequent))
            known = self.frequent[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1
            start = start[known.astype(bool)]
        if not self.bits:
            return start, np.empty(0, np.int32)
        longer = start[:-1][np.diff(start) == 1]
        at = places(lang, [hashes[ids[longer + i]] for i in range(size + 1)], self.bits)
        return start, at.astype(np.int32)

    def count(self, lang: str, number: dict[bytes, int], ids: np.ndarray
              ) -> tuple[pa.RecordBatch, np.ndarray]:
        """The stripes of a text given as numbers of its words, and the places of longer phrases."""
        vocabulary, n_words = list(number), len(number)
        hashes = np.fromiter(map(word_hash, vocabulary), np.uint64, n_words)
        start, longer = self.starts(lang, ids, hashes)

        # Equal phrases get equal codes; those of one prefix are neighbours in their order.
        prefix = np.zeros(len(start), np.int64)
        for i in range(self.size - 1):
            prefix = prefix * n_words + ids[start + i]
            prefix = np.unique(prefix, return_inverse=True)[1] if i else prefix
        code, first, n = np.unique(prefix * n_words + ids[start + self.size - 1],
                                   return_index=True, return_counts=True)
        first, prefix = start[first], code // n_words
        following = ids[first + self.size - 1]
        begins = np.flatnonzero(np.r_[True, prefix[1:] != prefix[:-1]][:len(prefix)])
        names = [b" ".join([vocabulary[w] for w in ids[i:i + self.size - 1]])
                 for i in first[begins].tolist()]
        split = np.repeat([(lang, name) in self.hot for name in names],
                          np.diff(np.r_[begins, len(prefix)])).astype(bool)
        part = np.where(split, (hashes[following] % np.uint64(SPLIT)).astype(np.int64), 0)
        order = np.lexsort([part, prefix])
        prefix, part, following, n = prefix[order], part[order], following[order], n[order]
        changed = (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])
        rows = np.flatnonzero(np.r_[True, changed][:len(prefix)])
        ends = pa.array(np.r_[rows, len(prefix)], pa.int32())
        name = np.searchsorted(begins, rows, side="right") - 1
        return pa.RecordBatch.from_arrays([
            pa.array([lang] * len(rows), pa.string()),
            pa.array(names, pa.binary()).take(pa.array(name)), pa.array(part[rows], pa.int32()),
            pa.ListArray.from_arrays(ends, pa.array(vocabulary, pa.binary()).take(
                pa.array(following))),
            pa.nulls(len(rows), pa.list_(pa.int16())),
            pa.ListArray.from_arrays(ends, pa.array(n, pa.int32()))], COLUMNS), longer

    def counted(self, words: dict[str, Words]) -> Iterator[pa.RecordBatch]:
        """The stripes of a portion by language, then its tallies of longer phrases."""
        longer = []
        for lang in list(words):
            stripes, found = self.count(lang, *words.pop(lang).taken())
            longer.append(found)
            yield stripes
        if longer:
            yield tallies(np.concatenate(longer))

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stripes of each portion of ``lang, text``, counted by language."""
        texts, size = defaultdict(list), 0
        words, held = defaultdict(Words), 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts[lang].append(text := text.as_py())
                size += len(text)
                if size >= min(CHUNK, self.portion):
                    held += sum(words[own].add(texts[own]) for own in texts)
                    texts, size = defaultdict(list), 0
                if held >= self.portion:
                    yield from self.counted(words)
                    held = 0
        for own in texts:
            words[own].add(texts[own])
        yield from self.counted(words)


def tallies(found: np.ndarray) -> pa.RecordBatch:
    """How often each place was found, in rows of BITMAP places."""
    place, n = np.unique(found, return_counts=True)
    part = place // BITMAP
    rows = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][:len(part)])
    ends = pa.array(np.r_[rows, len(place)], pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.nulls(len(rows), pa.string()), pa.nulls(len(rows), pa.binary()),
        pa.array(part[rows], pa.int32()), pa.nulls(len(rows), pa.list_(pa.binary())),
        pa.ListArray.from_arrays(ends, pa.array(place % BITMAP, pa.int16())),
        pa.ListArray.from_arrays(ends, pa.array(n, pa.int32()))], COLUMNS)


class Words:
    """Texts as numbers of their words, in the order in which these first came; 0 is a break."""

    def __init__(self) -> None:
        self.number = defaultdict(count().__next__)
        self.ids = [np.array([self.number[BREAK]], np.int32)]

    def add(self, texts: list[bytes]) -> int:
        words = BREAK.join([b"", *texts]).translate(FOLD).replace(BREAK, b" \xff ").split()
        self.ids.append(np.fromiter(map(self.number.__getitem__, words), np.int32, len(words)))
        return len(words)

    def taken(self) -> tuple[dict[bytes, int], np.ndarray]:
        return self.number, np.concatenate(self.ids)


def merged(stripes: DataFrame, least: int) -> DataFrame:
    """Add up the stripes of each prefix: one row per extension found ``least`` times or more.

    A further row without ``next`` holds the total of the stripe, or of its part. Tallies are added
    up too and give one row per ``place`` found as often.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, counter, tally, rows = None, Counter(), np.zeros(BITMAP, np.int64), []

        def close() -> None:
            lang, prefix, part = key
            if prefix is None:
                often = np.flatnonzero(tally >= least)
                rows.extend(zip(repeat(None), repeat(None), repeat(None),
                                (part * BITMAP + often).tolist(), tally[often].tolist()))
                tally[:] = 0
            else:
                rows.append((lang, prefix, None, None, counter.total()))
                rows.extend((lang, prefix, word, None, n) for word, n in counter.items() if n >= least)
                counter.clear()

        for batch in batches:
            *keys, following, place, n = batch.columns
            for i, own in enumerate(zip(*(c.to_pylist() for c in keys))):
                if own != key:
                    if key:
                        close()
                    key = own
                if own[1] is None:
                    tally[place[i].values.to_numpy()] += n[i].values.to_numpy()
                else:
                    for word, times in zip(following[i].as_py(), n[i].as_py()):
                        counter[word] += times
            yield table(rows)
            rows.clear()
        if key:
            close()
            yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = [[row[i] for row in rows] for i in range(5)]
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), *[pa.array(c, pa.binary()).cast(pa.string())
                                                  for c in columns[1:3]],
             *[pa.array(c, pa.int64()) for c in columns[3:]]],
            ["lang", "prefix", "next", "place", "n"])

    key = ["lang", "prefix", "part"]
    return stripes.repartition(*key).sortWithinPartitions(*key).mapInArrow(add, PHRASES)


def joined(prefix: Column, following: Column) -> Column:
    return F.when(prefix == "", following).otherwise(F.concat_ws(" ", prefix, following))


def bitmap(found: DataFrame) -> np.ndarray:
    """The column ``place`` as bits."""
    bits = np.zeros(BITS // 8, np.uint8)
    chunks = (found.groupBy(F.expr(f"place div {BITMAP}").alias("chunk"))
              .agg(F.bitmap_construct_agg(F.col("place") % BITMAP).alias("bits")))
    for chunk, own in chunks.collect():
        place = bits[chunk * BITMAP // 8:][:len(own)]
        place[:] = np.frombuffer(own, np.uint8)[:len(place)]
    return bits


def frequent_phrases(docs: DataFrame, scratch: Scratch, least: int, longest: int
                     ) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, n`` of all phrases found ``least`` times, and ``lang, total`` words."""
    context = docs.sparkSession.sparkContext
    short_batches(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.col("text").cast("binary")).where("text is not null")
    found, frequent, total = [], None, None
    hot = {(lang, b"") for lang, in texts.select("lang").distinct().limit(HOT).collect()}
    for size in range(1, longest + 1):
        shared = context.broadcast((size, frequent, hot, PORTION, BITS if size < longest else 0))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            return Stripes(*shared.value).scan(batches)

        level = scratch.keep(merged(texts.mapInArrow(scan, STRIPES), least))
        if size == 1:
            total = (level.where("next is null and place is null").groupBy("lang")
                     .agg(F.sum("n").alias("total")))
            words = total.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
        found.append(level.where("next is not null").select(
            "lang", joined(F.col("prefix"), F.col("next")).alias("phrase"),
            F.lit(size).alias("size"), "n"))
        if size < longest:
            frequent = bitmap(level.where("place is not null"))
            hot = {(lang, phrase.encode()) for lang, phrase in found[-1].where(
                F.col("n") * HOT > words).select("lang", "phrase").collect()}
    return reduce(DataFrame.unionAll, found), total


def lowest_cuts(candidates: DataFrame, phrases: DataFrame, total: DataFrame) -> DataFrame:
    """Add ``l, r, total, score`` of the cut at which each candidate's parts explain most of it."""
    def part(name: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))

    words = F.split("phrase", " ")
    cuts = (candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("l_part", F.array_join(F.slice(words, F.lit(1), F.col("k")), " "))
            .withColumn("r_part", F.array_join(
                F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " "))
            .join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"])
            .join(total, "lang"))
    wide = "decimal(38, 0)"
    score = F.expr(f"(1000 * cast(n as {wide}) * cast(total as {wide}))"
                   f" div (cast(l as {wide}) * cast(r as {wide}))")
    return (cuts.groupBy("lang", "phrase", "size", "n", "total")
            .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "n", "total", "cut.l", "cut.r", "cut.score"))


def collocations(docs: DataFrame, most: int = 2000, least: int = LEAST, longest: int = LONGEST
                 ) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``most`` best collocations per language.

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends and into words at
    spaces and tabs. A phrase has 2 to ``longest`` words of one piece and occurs ``a >= least``
    times. Its score compares ``a`` with what its two parts, found ``l`` and ``r`` times among
    the language's ``n`` words, would give by chance; the cut that explains most counts. Phrases
    that occur only inside one and the same longer phrase are left out.

    Every row counts, repeated ones too. Null texts have no words and a null ``lang`` counts as
    ``und``. Other columns play no part.
    """
    scratch = Scratch(docs.sparkSession, "collocations")
    phrases, total = frequent_phrases(docs, scratch, least, longest)
    candidates = phrases.where("size > 1")
    inner = F.explode(F.array(F.regexp_replace("phrase", " [^ ]*$", ""),
                              F.regexp_replace("phrase", "^[^ ]* ", "")))
    longer = (candidates.where("size > 2").select("lang", inner.alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    apart = (candidates.join(longer, ["lang", "phrase"], "left")
             .where("longer is null or longer < n").drop("longer"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    return (lowest_cuts(apart, phrases, total)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase",
                    F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score"))


def mine_documents(spark: SparkSession, base: str) -> DataFrame:
    """The set phrases of each language of a corpus, such as terms, names and boilerplate."""
    return collocations(documents(spark, base))


MINE_DOCUMENTS_SQL = r"""
with p as (
  select coalesce(lang, 'und') as lang, unnest(regexp_split_to_array(translate(text,
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) as piece
  from documents where text is not null),
q as (select lang, row_number() over () as piece_id, list_filter(
    regexp_split_to_array(piece, '[\x20\x09]+'), lambda x: x != '') as ws from p),
w as (select lang, piece_id, unnest(ws) as w1, unnest(range(len(ws))) as i from q),
s as (select lang, w1, lead(w1, 1) over o as w2, lead(w1, 2) over o as w3, lead(w1, 3) over o as w4,
        lead(w1, 4) over o as w5
      from w window o as (partition by piece_id order by i)),
o as (
  select lang, 1 as k, w1 as phrase from s
  union all select lang, 2, w1 || ' ' || w2 from s where w2 is not null
  union all select lang, 3, concat_ws(' ', w1, w2, w3) from s where w3 is not null
  union all select lang, 4, concat_ws(' ', w1, w2, w3, w4) from s where w4 is not null
  union all select lang, 5, concat_ws(' ', w1, w2, w3, w4, w5) from s where w5 is not null),
f as (select lang, phrase, k, count(*)::hugeint as a from o group by all having count(*) >= 100 or k = 1),
t as (select lang, sum(a)::hugeint as n from f where k = 1 group by lang),
c as (select * from f where k > 1 and a >= 100),
cuts as (
  select c.lang, c.phrase, c.a, t.n, l.a as l, r.a as r, cut, (1000 * c.a * t.n) // (l.a * r.a) as score
  from c, range(1, 5) s(cut), f l, f r, t
  where cut < c.k and l.lang = c.lang and r.lang = c.lang and t.lang = c.lang
    and l.phrase = array_to_string(string_split(c.phrase, ' ')[:cut], ' ')
    and r.phrase = array_to_string(string_split(c.phrase, ' ')[cut + 1:], ' ')),
best as (select * from cuts qualify row_number() over (partition by lang, phrase order by score, cut) = 1)
select lang, row_number() over (partition by lang order by score desc, a desc, phrase) as rank,
  phrase, a::bigint as a, l::bigint as l, r::bigint as r, n::bigint as n, score::bigint as score
from best where not exists (
  select 1 from c longer where longer.lang = best.lang and longer.a >= best.a
    and longer.phrase != best.phrase
    and contains(' ' || longer.phrase || ' ', ' ' || best.phrase || ' '))
qualify rank <= 2000
"""
