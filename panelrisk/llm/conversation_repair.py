"""Repair of the turn order of conversations at least cost.

A well-formed conversation is empty, or an optional system message and then pairs of a user
message and an answer. Messages may be kept, given another role or deleted, and empty ones
inserted. The cheapest edits come from a chart over spans of messages: a cell holds, for each
pair of grammar positions before and after the span, the least (cost, edits). Cells of
neighbouring spans combine into one of double length, and insertions close each cell.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.shared_files import saved

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
SPACE = r"\x20\x09-\x0D"

# Positions in the grammar: nothing yet, after the system message, after a user's, after an answer.
START, SYSTEM, USER, ANSWER = range(4)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ANSWER, "u"): USER, (USER, "a"): ANSWER}
NEXT = {START: "u", SYSTEM: "u", USER: "a", ANSWER: "u"}

# How many insertions lead from one position to another.
INSERTED = {p: {p: 0} for p in range(4)}
for _p in range(4):
    _q = _p
    for _n in (1, 2):
        _q = AFTER[_q, NEXT[_q]]
        INSERTED[_p].setdefault(_q, _n)

Cell = dict[tuple[int, int], tuple[int, str]]


def _put(cell: Cell, key: tuple[int, int], cost: int, edits: str) -> None:
    if key not in cell or (cost, edits) < cell[key]:
        cell[key] = (cost, edits)


def _leaf(symbol: str) -> Cell:
    """One message: the letter of its role, a capital if cut off, or ``-`` if it must go.

    Insertions stand before the edit of the message, so no edits of a span are the beginning
    of other edits of it, and the least of two spans joined is the least of each.
    """
    cell: Cell = {}
    extra = TRUNCATED if symbol.isupper() else 0
    for p, reached in INSERTED.items():
        for at, n in reached.items():
            before, cost = "I" * n, INSERT * n
            _put(cell, (p, at), cost + DELETE, before + "D")
            if symbol != "-":
                _put(cell, (p, AFTER[at, NEXT[at]]), cost + REROLE + extra, before + "R")
                if (at, symbol.lower()) in AFTER:
                    _put(cell, (p, AFTER[at, symbol.lower()]), cost + KEEP + extra, before + "K")
    return cell


def _joined(left: Cell, right: Cell) -> Cell:
    cell: Cell = {}
    for (p, at), (cost, edits) in left.items():
        for q in range(4):
            if (at, q) in right:
                more, rest = right[at, q]
                if (p, q) not in cell or cost + more <= cell[p, q][0]:
                    _put(cell, (p, q), cost + more, edits + rest)
    return cell


def combine(cells: list[Cell]) -> Cell:
    """The cell over all spans in a row, built from the shortest spans up."""
    while len(cells) > 1:
        pairs = [_joined(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(cells) - len(cells) % 2 :]
    return cells[0] if cells else {(p, p): (0, "") for p in range(4)}


@lru_cache(maxsize=1 << 16)
def _short(symbols: str) -> Cell:
    return combine([_leaf(x) for x in symbols])


def parse(symbols: str) -> Cell:
    """The cell over a string of messages; short strings that come again are not parsed again."""
    return combine([_short(symbols[i : i + 8]) for i in range(0, len(symbols), 8)])


def cheapest(spans: list[Cell]) -> tuple[int, list[tuple[int, str]]]:
    """The cost of the best repair, and for each span its position at the start and its edits."""
    done = combine(spans)
    cost, edits = min(
        (cost + INSERT * n, edits + "I" * n)
        for (p, q), (cost, edits) in done.items()
        for end, n in INSERTED[q].items()
        if p == START and end in (START, ANSWER)
    )
    parts, at = [], START
    for cell in spans:
        q, part = next((q, own) for (p, q), (_, own) in cell.items() if p == at and edits.startswith(own))
        parts.append((at, part))
        edits, at = edits[len(part) :], q
    if parts:
        parts[-1] = (parts[-1][0], parts[-1][1] + edits)
    return cost, parts


def edited(messages: list[tuple[str, str]], at: int, edits: str) -> list[tuple[str, str]]:
    """The messages (role, text) of a span after its edits, which start at a position of the grammar."""
    out, rows = [], iter(messages)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit != "D":
            if edit != "K":
                role = "user" if NEXT[at] == "u" else "assistant"
            out.append((role, text))
            at = AFTER[at, role[0]]
    return out


BEST = "struct<cost: long, parts: array<struct<slice: int, at: int, edits: string>>>"
MESSAGES = "array<struct<role: string, text: string>>"


def _span_cell(symbols: pd.Series) -> pd.Series:
    return symbols.map(lambda x: json.dumps([(*ends, *best) for ends, best in parse(x).items()]))


def _cheapest(slices: pd.Series, cells: pd.Series) -> pd.DataFrame:
    rows = []
    for numbers, spans in zip(slices, cells):
        cost, parts = cheapest([{(p, q): (cost, edits) for p, q, cost, edits in json.loads(span)} for span in spans])
        rows.append((cost, [(int(k), at, edits) for k, (at, edits) in zip(numbers, parts)]))
    return pd.DataFrame(rows, columns=["cost", "parts"])


def _edited(messages: pd.Series, at: pd.Series, edits: pd.Series) -> pd.Series:
    return pd.Series([edited([(m["role"], m["text"]) for m in ms for _ in range(m["n"])], p, e) for ms, p, e in zip(messages, at, edits)])


class Repaired(NamedTuple):
    """``summary``: one row per conversation. ``messages``: (conv_id, slice, place, role, text), in that order."""

    summary: DataFrame
    messages: DataFrame


def _same(a: DataFrame, b: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on keys of which any may be null."""
    b = b.withColumnsRenamed({k: f"_{k}" for k in keys})
    on = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return a.join(b, on, how).drop(*[f"_{k}" for k in keys])


def _sliced(rows: DataFrame) -> DataFrame:
    """The messages in order, equal ones of a turn as one row with their number, cut into slices of even size.

    ``fault`` is the first of blank, duplicate (an equal message came earlier) and truncated;
    of ``n`` copies all but the first are duplicates, unless they are blank.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = rows.select("conv_id", F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    copies = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("n")).withColumn("digest", F.md5("text"))
    order = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    first = rows.groupBy("conv_id", "role", F.md5("text").alias("digest")).agg(F.min(order).alias("first"))
    marked = _same(copies, first, ["conv_id", "role", "digest"], "inner")
    text = F.col("text")
    fault = (
        F.when(~text.rlike(f"[^{SPACE}]"), "blank")
        .when(~F.col("turn").eqNullSafe(F.col("first.turn")), "duplicate")
        .when(~text.rlike(f"[.!?][{SPACE}]*\\z"), "truncated")
    )
    place = ["conv_id", "turn", "role", "text"]
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = marked.select(*place, "n", fault.alias("fault")).repartitionByRange(n, *place).sortWithinPartitions(*place)
    return saved(ordered.withColumn("slice", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()), "message-slices")


def repair(rows: DataFrame) -> Repaired:
    """Repair each conversation of ``conv_id, turn, role, text`` rows at least cost.

    Messages stand in order of turn (nulls first), then role and text. A null role has no
    letter and a null text is blank. Rows without a ``conv_id`` are a conversation of their
    own. Blank and duplicate messages must go; keeping a truncated one costs extra. ``summary``
    has counts of missing turns (``gaps``), of each fault, of neighbours whose roles do not
    follow each other (``illegal``), and the cost and edits of the repair. A conversation that
    is very long is cut into slices, parsed side by side and joined by their cells.
    """
    parts = _sliced(rows)
    n, letter = F.col("n").cast("int"), F.substring("role", 1, 1)
    letter = F.when(letter.isin("s", "u", "a"), letter).otherwise("x")
    symbol = F.when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    symbols = F.when(F.col("fault").isin("blank", "duplicate"), F.repeat(F.lit("-"), n)).otherwise(F.concat(symbol, F.repeat(F.lit("-"), n - 1)))
    one = F.struct("place", symbols.alias("symbols"), F.repeat(letter, n).alias("letters"), "turn", "role", "text", "n")
    faults = {
        "blank": F.when(F.col("fault") == "blank", F.col("n")),
        "duplicate": F.when(F.col("fault") == "duplicate", F.col("n")).when(F.col("fault").isNull() | (F.col("fault") == "truncated"), F.col("n") - 1),
        "truncated": F.when(F.col("fault") == "truncated", 1),
    }
    sums = [F.coalesce(F.sum(x), F.lit(0)).alias(k) for k, x in faults.items()]
    narrow = F.array_sort(F.collect_list(one.dropFields("role", "text", "n")))
    slices = parts.groupBy("conv_id", "slice").agg(narrow.alias("all"), F.min("turn").alias("low"), F.max("turn").alias("high"), *sums)
    joined = lambda field: F.array_join(F.transform("all", lambda x: x[field]), "")
    turns = F.size(F.array_distinct(F.filter(F.transform("all", lambda x: x["turn"]), lambda t: t.isNotNull())))
    slices = slices.select("*", F.pandas_udf(_span_cell, "string")(joined("symbols")).alias("cell"), joined("letters").alias("letters"), turns.alias("turns"))
    state = F.array_sort(F.collect_list(F.struct("slice", "cell", "letters", "low", "high", "turns")))
    whole = slices.groupBy("conv_id").agg(state.alias("slices"), F.min("low").alias("low"), F.max("high").alias("high"), *[F.sum(k).alias(k) for k in faults])
    field = lambda name: F.transform("slices", lambda x: x[name])
    letters = F.array_join(field("letters"), "")
    legal = F.regexp_count(letters, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    # A turn that two slices share counts once.
    shared = F.size(F.filter("slices", lambda x, i: x["low"] == F.get(field("high"), i - 1)))
    distinct = F.aggregate(field("turns"), F.lit(0), lambda a, x: a + x) - shared
    whole = whole.select(
        "conv_id",
        F.coalesce(F.col("high") - F.col("low") + 1 - distinct, F.lit(0)).alias("gaps"),
        *faults,
        (F.length(letters) - 1 - legal).cast("long").alias("illegal"),
        F.pandas_udf(_cheapest, BEST)(field("slice"), field("cell")).alias("best"),
    )
    # Both results read this table; without it, each would parse all slices again.
    whole = saved(whole, "repaired-conversations")
    edits = F.array_join(F.transform("best.parts", lambda x: x["edits"]), "")
    summary = whole.select("conv_id", "gaps", *faults, "illegal", F.col("best.cost").alias("cost"), edits.alias("edits"))
    chosen = whole.select("conv_id", F.inline("best.parts"))
    texts = parts.groupBy("conv_id", "slice").agg(F.array_sort(F.collect_list(F.struct("place", "role", "text", "n"))).alias("all"))
    done = _same(texts, chosen, ["conv_id", "slice"], "inner").select("conv_id", "slice", F.posexplode(F.pandas_udf(_edited, MESSAGES)("all", "at", "edits")).alias("place", "m"))
    return Repaired(summary, done.select("conv_id", "slice", "place", "m.role", "m.text"))


def digests(messages: DataFrame) -> DataFrame:
    """(conv_id, digest): SHA-256 of the ``role:text`` lines of each conversation, joined by newlines.

    A digest reads its lines in order, so a task takes all lines of a conversation, one after the other.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, done = None, None, []
        for batch in batches:
            for key, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if digest is None or key != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], batch.column("conv_id").type), pa.array([d for _, d in done])], ["conv_id", "digest"])
                done = []
            kind = batch.column("conv_id").type
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], ["conv_id", "digest"])

    lines = messages.select("conv_id", "slice", "place", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "slice", "place").select("conv_id", "line")
    return ordered.mapInArrow(read, f"conv_id {messages.schema['conv_id'].dataType.simpleString()}, digest string")


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """The summary and digest of every ``conv_id`` in ``conversations``, also of those without rows.

    A conversation without rows has counts and cost of 0, no edits and the digest of an empty text.
    """
    repaired = repair(rows)
    out = _same(conversations.select("conv_id").distinct(), repaired.summary, ["conv_id"], "left")
    out = _same(out, digests(repaired.messages), ["conv_id"], "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return out.select("conv_id", *counts, F.coalesce("edits", F.lit("")).alias("edits"), F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("digest"))
