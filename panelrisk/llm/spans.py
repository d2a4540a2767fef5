"""Places of pattern matches in texts, as SQL expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCHES = "array<struct<start: int, end: int, value: string>>"
SPANS = "array<struct<start: int, rank: int, end: int, kind: string>>"

# Values per block of a running total, and code points per piece of a text, as powers of two.
BLOCK_BITS, PIECE_BITS = 6, 8


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, combine: Callable[[Column, Column], Column], first: Column, levels: int = 2) -> Column:
    """For each value, all values before it combined, starting from ``first``.

    A fold copies its result at every step, so long arrays are folded in blocks, and the
    totals of the blocks likewise. ``combine`` must be associative with ``first`` as neutral value.
    """

    def fold(block: Column, start: Column) -> Column:
        step = lambda done, value: F.concat(done, F.array(combine(F.element_at(done, -1), value)))
        return F.slice(F.aggregate(block, F.array(start), step), 1, F.size(block))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, first, combine))
        return F.flatten(F.zip_with(blocks, running(totals, combine, first, levels - 1), fold))

    if levels == 0:
        return fold(values, first)
    numbers = lambda own: F.sequence(F.lit(0), F.shiftright(F.greatest(F.size(own) - 1, F.lit(0)), BLOCK_BITS))
    cut = lambda own: F.transform(numbers(own), lambda k: F.slice(own, F.shiftleft(k, BLOCK_BITS) + 1, 1 << BLOCK_BITS))
    return let(let(values, cut), joined)


def matches(text: Column, pattern: str, when: Column | None = None) -> Column:
    """All leftmost non-overlapping matches with code point offsets, end exclusive.

    The texts between the matches and the matches themselves alternate, so running
    sums of their lengths give the offsets. ``when`` is a cheap test that every text
    with a match passes; others are not searched.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.split(text, pattern, -1), hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))

    def located(pairs: Column) -> Column:
        def place(pair: Column, before: Column) -> Column:
            start = before + pair["gap"]
            return F.struct(start.alias("start"), (start + F.length(pair["hit"])).alias("end"), pair["hit"].alias("value"))

        sizes = F.transform(pairs, lambda pair: pair["gap"] + F.length(pair["hit"]))
        return F.zip_with(pairs, running(sizes, lambda a, b: a + b, F.lit(0)), place)

    found = let(F.filter(pairs, lambda p: p["hit"].isNotNull()), located)
    return F.when(text.rlike(pattern) if when is None else when & text.rlike(pattern), found).otherwise(F.array().cast(MATCHES))


def pieces(text: Column) -> Column:
    """The text cut into pieces of equal length, for ``part``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << PIECE_BITS}}}"), F.lit(0))


def part(pieces: Column, start: Column, length: Column | int) -> Column:
    """A short substring by code points, which takes the same time wherever in the text it lies."""
    piece = lambda k: F.coalesce(F.get(pieces, F.shiftright(start, PIECE_BITS) + k), F.lit(""))
    length = F.lit(length) if isinstance(length, int) else length
    return F.substring(F.concat(piece(0), piece(1)), start.bitwiseAND((1 << PIECE_BITS) - 1) + 1, length)


def as_spans(found: Column, kind: str, rank: int) -> Column:
    """Matches as spans of one kind; ``rank`` orders the kinds where starts are equal."""
    return F.transform(
        found,
        lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")),
    )


def compared(found: Column, others: Column) -> Column:
    """The matches in order, each with ``apart``: whether it shares no character with any of the other spans."""
    far = F.lit((1 << 31) - 1)
    own = F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(True).alias("own"), m["end"].alias("end"), m["value"].alias("value")))
    other = F.transform(others, lambda o: F.struct(o["start"].alias("start"), F.lit(False).alias("own"), o["end"].alias("end"), F.lit("").alias("value")))

    def judged(spans: Column) -> Column:
        ends = F.transform(spans, lambda s: F.when(s["own"], 0).otherwise(s["end"]))
        starts = F.transform(F.reverse(spans), lambda s: F.when(s["own"], far).otherwise(s["start"]))
        pair = lambda since, until: F.struct(since.alias("since"), until.alias("until"))
        since = running(ends, lambda a, b: F.greatest(a, b), F.lit(0))
        until = F.reverse(running(starts, lambda a, b: F.least(a, b), far))
        room = F.zip_with(since, until, pair)

        def judge(s: Column, free: Column) -> Column:
            apart = (free["since"] <= s["start"]) & (s["end"] <= free["until"])
            return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), apart.alias("apart"), s["own"].alias("own"))

        return F.filter(F.zip_with(spans, room, judge), lambda s: s["own"])

    return let(F.array_sort(F.concat(own, other)), judged)


def apart_from(found: Column, others: Column) -> Column:
    """Those matches, in order, that share no character with any of the other spans."""
    return F.transform(F.filter(compared(found, others), lambda m: m["apart"]), lambda m: F.struct(*[m[k].alias(k) for k in ("start", "end", "value")]))


def listed(spans: Column) -> Column:
    """Spans in order as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def masked(text: Column, spans: Column, mask: str) -> Column:
    """The text with every span, in order, replaced by ``mask``; overlapping spans count once."""

    def cut(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        new = F.concat(done["out"], before, F.when(span["start"] >= done["at"], F.lit(mask)).otherwise(F.lit("")))
        return F.struct(F.greatest(span["end"], done["at"]).alias("at"), new.alias("out"))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, first, cut, rest)).otherwise(text)
