"""Scalar column expressions used across operators.

Everything here compiles to JVM expressions inside whole-stage code generation; no
Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity rank: low 1, medium 2, high 3, critical 4, anything else 0.
SEVERITY_RANKS = {"low": 1, "medium": 2, "high": 3, "critical": 4}
SEVERITY_BY_RANK = {v: k for k, v in SEVERITY_RANKS.items()}

MICROS_PER_SECOND = 1_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it.

    A column used twice inside an expression is written out, and computed, twice; nested uses
    multiply. The variable of a lambda is not.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def norm(c: str | Column) -> Column:
    """Lower-cased text without surrounding spaces (types and severities arrive dirty)."""
    return F.lower(F.trim(col(c)))


def severity_rank(c: str | Column) -> Column:
    """Rank of an already normalised severity; unknown values rank 0."""
    c = col(c)
    expr = F.lit(0)
    for name, rank in SEVERITY_RANKS.items():
        expr = F.when(c == name, F.lit(rank)).otherwise(expr)
    return expr


def severity_of_rank(c: str | Column) -> Column:
    """Severity name of a rank 1..4, else null."""
    c = col(c)
    return (F.when(c == 4, "critical").when(c == 3, "high")
            .when(c == 2, "medium").when(c == 1, "low"))


def micros(c: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(col(c).cast("timestamp"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Elapsed seconds as a double, exact to the microsecond."""
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def short_hash(c: str | Column, prefix: str = "", digits: int = 16) -> Column:
    """``prefix`` + the first ``digits`` hex digits of SHA-256 of the text."""
    return F.concat(F.lit(prefix), F.substring(F.sha2(col(c).cast("string"), 256), 1, digits))


def json_text(data: str | Column, path: str) -> Column:
    """A JSON field as text; null for missing fields and for unparsable documents."""
    return F.get_json_object(col(data), path)


def json_number(data: str | Column, path: str) -> Column:
    """A JSON field read as a number; text that is not numeric gives null."""
    return json_text(data, path).try_cast("double")


def any_contains(c: str | Column, words: Iterable[str]) -> Column:
    """True when the text contains any of the literal words."""
    c = col(c)
    out = F.lit(False)
    for w in words:
        out = out | c.contains(w)
    return out


def ordered_labels(pairs: Sequence[tuple[str, Column]]) -> Column:
    """Array of the labels whose condition holds, in the given order.

    One projection evaluates every condition, so a table of rules costs one scan.
    """
    return F.array_compact(F.array(*[F.when(cond, F.lit(label)) for label, cond in pairs]))


def first_label(pairs: Sequence[tuple[str, Column]], default: str | None = None) -> Column:
    """Label of the first condition that holds, else ``default``."""
    expr = F.lit(default)
    for label, cond in reversed(pairs):
        expr = F.when(cond, F.lit(label)).otherwise(expr)
    return expr


def null_as(c: str | Column, value: str = "unknown") -> Column:
    return F.coalesce(col(c).cast("string"), F.lit(value))


def group_key(fields: Sequence[str]) -> Column:
    """``field:value`` parts joined by a vertical bar; a missing part reads 'unknown'."""
    return F.concat_ws("|", *[F.concat(F.lit(f + ":"), null_as(f)) for f in fields])


def ipv4_to_long(c: str | Column) -> Column:
    """Dotted IPv4 text to its 32-bit number; null unless four octets 0..255."""
    c = F.trim(col(c))
    parts = F.split(c, r"\.")
    octets = [F.get(parts, i).try_cast("long") for i in range(4)]
    valid = c.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$")
    for o in octets:
        valid = valid & (o <= 255)
    value = (octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3])
    return F.when(valid, value)


IPV6_PATTERN = (
    r"^(([0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(([0-9A-Fa-f]{1,4}:){0,7}[0-9A-Fa-f]{1,4})?::(([0-9A-Fa-f]{1,4}:){0,7}[0-9A-Fa-f]{1,4})?)$"
)


def is_ipv6(c: str | Column) -> Column:
    """IPv6 text, full or with one ``::``; the last two groups may be a dotted IPv4 address."""
    c = F.trim(col(c))
    tail = F.substring_index(c, ":", -1)
    head = F.substring(c, F.lit(1), F.length(c) - F.length(tail))
    c = F.when(c.contains(":") & ipv4_to_long(tail).isNotNull(),
               F.concat(head, F.lit("0:0"))).otherwise(c)
    groups = F.size(F.filter(F.split(c, ":"), lambda g: g != ""))
    return c.rlike(IPV6_PATTERN) & (groups <= 8) & ~c.contains(":::") & (
        (F.size(F.split(c, "::")) <= 2))
