"""Text helpers shared by the corpus operators.

A word is a run of characters other than ASCII white space, everywhere in this package.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

#: Rows sent to a Python worker at once. Texts can be megabytes long, so batches are short.
ARROW_ROWS = 256
#: Characters of text that a Python worker handles together.
PORTION = 2_000_000


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it many times inside ``body``.

    A column that a lambda refers to can be inlined by the optimizer and then runs once
    per array element; a lambda variable cannot.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def short_batches(spark: SparkSession) -> None:
    """Keep Arrow batches small enough for long texts, unless the session asks for less."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    asked = int(spark.conf.get(key))
    if not 0 < asked <= ARROW_ROWS:
        spark.conf.set(key, str(ARROW_ROWS))


def portions(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """Texts in lists of about PORTION characters, one text at least."""
    own, size = [], 0
    for text in texts:
        own.append(text)
        size += len(text or "")
        if size >= PORTION:
            yield own
            own, size = [], 0
    if own:
        yield own
