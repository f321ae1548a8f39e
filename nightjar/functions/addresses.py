"""IPv4 and IPv6 addresses and ranges as numbers, in every notation.

An address is a struct of its version and 128 bits in two longs. IPv4 addresses use the first
32 bits, so a prefix is cut off alike in both versions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightjar.functions.columns import bound

OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
IPV4 = rf"{OCTET}(\.{OCTET}){{3}}"
ADDRESS = "struct<version: int, high: bigint, low: bigint>"


def _packed(numbers: Column, bits: int) -> Column:
    """Numbers of ``bits`` bits each, joined into one long."""
    return F.aggregate(numbers, F.lit(0).cast("long"),
                       lambda sum_, x: F.shiftleft(sum_, bits).bitwiseOR(x))


def _ipv4(text: Column) -> Column:
    return _packed(F.transform(F.split(text, r"\."), lambda x: x.try_cast("long")), 8)


def _groups(text: Column) -> Column:
    """The eight groups of an IPv6 address; null if the text is none."""
    def of_sides(sides: Column, given: Column) -> Column:
        missing = 8 - F.size(given)
        filled = F.concat(F.get(sides, F.lit(0)), F.array_repeat(F.lit("0"), missing),
                          F.get(sides, F.lit(1)))
        return (F.when(~F.forall(given, lambda x: x.rlike(r"\A[0-9A-Fa-f]{1,4}\z")), None)
                .when((F.size(sides) == 1) & (missing == 0), given)
                .when((F.size(sides) == 2) & (missing > 0), filled))

    sides = F.transform(F.split(text, "::"), lambda side: F.when(
        side == "", F.array().cast("array<string>")).otherwise(F.split(side, ":")))
    return bound(sides, lambda s: bound(F.flatten(s), lambda given: of_sides(s, given)))


def _without_ipv4_tail(text: Column) -> Column:
    """An IPv6 address whose last two groups are not written as an IPv4 address."""
    def replaced(tail: Column) -> Column:
        head = F.substring(text, F.lit(1), F.length(text) - F.length(tail))
        return F.when(tail.rlike(rf"\A{IPV4}\z"), bound(_ipv4(tail), lambda x: F.concat(
            head, F.hex(F.shiftright(x, 16)), F.lit(":"), F.hex(x.bitwiseAND(0xFFFF))))
        ).otherwise(text)
    return bound(F.substring_index(text, ":", -1), replaced)


def parse_address(text: Column) -> Column:
    """The address as ``version, high, low``; null if the text is no address.

    IPv4 needs four numbers from 0 to 255 without leading zeros. IPv6 may leave out one run of
    zero groups by ``::`` and may end in an IPv4 address. Spaces at the ends are not taken off.
    """
    def address(version: int, high: Column, low: Column) -> Column:
        return F.struct(F.lit(version).alias("version"), high.alias("high"), low.alias("low"))

    numbers = F.transform(bound(_without_ipv4_tail(text), _groups),
                          lambda x: F.conv(x, 16, 10).try_cast("long"))
    ipv6 = bound(numbers, lambda n: F.when(n.isNotNull(), address(
        6, _packed(F.slice(n, 1, 4), 16), _packed(F.slice(n, 5, 4), 16))))
    return (F.when(text.rlike(rf"\A{IPV4}\z"), address(
                4, F.shiftleft(_ipv4(text), 32), F.lit(0).cast("long")))
            .when(text.contains(":"), ipv6)).cast(ADDRESS)


def prefix_of(address: Column, bits: Column) -> Column:
    """The address with all but its first ``bits`` bits cleared."""
    def cut(half: Column, kept: Column) -> Column:
        # Shifts take their distance modulo 64, so a whole half needs cases of its own.
        mask = F.call_function("shiftleft", F.lit(-1).cast("long"), (64 - kept).cast("int"))
        return F.when(kept <= 0, F.lit(0).cast("long")).when(kept >= 64, half).otherwise(
            half.bitwiseAND(mask))
    return F.when(address.isNotNull(), F.struct(
        address["version"].alias("version"), cut(address["high"], bits).alias("high"),
        cut(address["low"], bits - 64).alias("low")))


def parse_range(text: Column) -> Column:
    """A range as ``network, bits``; null unless it is an address, or one with a prefix length.

    An address alone is a range of one. The prefix length must fit the version, and the address
    must have no bits beyond it.
    """
    def fitting(network: Column) -> Column:
        most = F.when(network["version"] == 4, 32).otherwise(128)
        bits = F.when(~text.contains("/"), most).when(
            text.rlike(r"\A[^/]*/[0-9]{1,3}\z"), F.substring_index(text, "/", -1).try_cast("int"))
        return bound(bits, lambda n: F.when(
            (n <= most) & (prefix_of(network, n) == network),
            F.struct(network.alias("network"), n.alias("bits"))))
    return bound(parse_address(F.substring_index(text, "/", 1)), fitting)
