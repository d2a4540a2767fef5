"""Find personal data: fixed formats, and look-alikes that boosted trees accept, in SQL expressions only."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm import boosting
from panelrisk.llm.shared_files import saved
from panelrisk.llm.spans import apart_from, as_spans, compared, let, matches, part, pieces

# Possessive repeats and look-behinds find the same matches as the plain formats,
# without trying every start within a long run of characters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone"]

# Generous patterns for the trees to judge: anything around an @, long groups of digits.
MAIL_LIKE = r"(?<![^\s@<>()\[\],;:])[^\s@<>()\[\],;:]++@[^\s@<>()\[\],;:]++"
NUMBER_LIKE = r"(?<![0-9])[+(]?[0-9](?:[\x20().+/-]{0,2}[0-9]){6,}+"
# Single numbers inside a longer run of digits: card numbers in one piece or in their
# usual groups, and phone numbers whose last groups are parted by the same character.
CARD_PARTS = [
    r"[0-9]{12,19}",
    r"[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
    r"[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}\1[0-9]{1,3}",
    r"[0-9]{4}([\x20-])[0-9]{6}\1[0-9]{4,5}",
]
CARD_START = r"(?<![0-9])[0-9](?=[0-9]{11,18}(?![0-9])|[0-9]{3}([\x20-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})(?![0-9]))"
PHONE_PART = (
    r"\+(?:1[\x20.-]?(?:\([0-9]{3}\)|[0-9]{3})[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}|[0-9]{9,15}"
    r"|[0-9]{1,3}[\x20.-]?(?:\([0-9]{1,5}\)[\x20.-]?)?[0-9]{1,5}(?:([\x20.-])[0-9]{2,8}(?:\1[0-9]{2,8})*+)?)(?![0-9])"
)
MAIL = r"^[\p{L}\p{N}._%+-]+@(?:[\p{L}\p{N}-]+\.)+\p{L}{2,}[^\p{L}\p{N}]*$"
PHONE_HINTS = r"(?i)\b(?:phone|tel|call|fax|mobile)\b"
FEATURES = ["length", "digits", "groups", "dots", "plus", "at", "joined_before", "joined_after", "hinted", "luhn"]
HINTS = r"(?i)\b(?:e-?mail|mail|phone|tel|call|fax|mobile|card|visa|account|address|contact|ip)\b"
CONTEXT = 24


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def worth(digit: Column, i: Column) -> Column:
        n = F.ascii(digit) - 48
        return F.when(i % 2 == 0, n).otherwise(F.when(n > 4, 2 * n - 9).otherwise(2 * n))

    terms = F.transform(F.split(F.reverse(digits), ""), worth)
    return F.aggregate(terms, F.lit(0), lambda a, b: a + b) % 10 == 0


def known_formats(text: Column) -> Column:
    """E-mail and IP addresses, card numbers that pass the Luhn test and phone numbers, as spans."""
    has_digit = text.rlike("[0-9]")
    n_digits = lambda m: F.length(_digits(m["value"]))
    cards = F.filter(matches(text, CARD, has_digit), lambda m: n_digits(m).between(12, 19))
    return F.concat(
        as_spans(matches(text, EMAIL, text.contains("@")), "email", 0),
        as_spans(F.filter(matches(text, ADDRESS, has_digit), lambda m: m["value"].rlike(OCTETS)), "ip", 1),
        as_spans(F.filter(cards, lambda m: _luhn(_digits(m["value"]))), "card", 2),
        as_spans(F.filter(matches(text, PHONE, text.contains("+")), lambda m: n_digits(m).between(9, 15)), "phone", 3),
    )


def candidates(text: Column, cut: Column) -> Column:
    """Everything that looks at all like personal data, with generous limits.

    Of a run of digits, the single numbers in it are proposed too; runs of more than 19
    digits are too long for any one number and are proposed only in parts. ``cut`` has the
    ``pieces`` of the text.
    """

    def parts(start: Column) -> Column:
        ahead = part(cut, start["start"], 24)
        values = F.array(*[F.regexp_extract(ahead, f"^(?:{form})(?![0-9])", 0) for form in CARD_PARTS])
        place = lambda v: F.struct(start["start"].alias("start"), (start["start"] + F.length(v)).alias("end"), v.alias("value"))
        return F.transform(F.filter(values, lambda v: v != ""), place)

    has_digit = text.rlike("[0-9]")
    found = F.concat(
        matches(text, MAIL_LIKE, text.contains("@")),
        F.filter(matches(text, NUMBER_LIKE, has_digit), lambda m: F.length(_digits(m["value"])) <= 19),
        F.flatten(F.transform(matches(text, CARD_START, has_digit), parts)),
        matches(text, PHONE_PART, text.contains("+")),
    )
    return let(F.array_sort(found), lambda all: F.filter(all, lambda m, i: (i == 0) | (m != F.get(all, i - 1))))


def _before(cut: Column, m: Column) -> Column:
    return part(cut, F.greatest(m["start"] - CONTEXT, F.lit(0)), F.least(m["start"], F.lit(CONTEXT)))


def plausible(cut: Column, m: Column) -> Column:
    """Whether a candidate holds up by itself: its form, its length, the Luhn test of cards and what stands around it."""
    value, digits = m["value"], F.length(_digits(m["value"]))
    joined = _before(cut, m).rlike(r"[\p{L}\p{N}]$") | part(cut, m["end"], 1).rlike(r"[\p{L}\p{N}]")
    card = value.rlike(f"^{CARD}$") & digits.between(12, 19) & _luhn(_digits(value))
    phone = digits.between(9, 15) & (value.rlike(f"^{PHONE_PART}$") | _before(cut, m).rlike(PHONE_HINTS))
    return F.when(value.contains("@"), value.rlike(MAIL)).otherwise(~joined & (value.rlike(OCTETS) | card | phone))


def features(cut: Column, m: Column) -> list[Column]:
    """Format and context of a candidate, in the order of ``FEATURES``."""
    value = m["value"]
    before = _before(cut, m)
    after = part(cut, m["end"], 1)
    return [
        f.cast("double")
        for f in (
            F.length(value),
            F.length(_digits(value)),
            F.size(F.split(value, "[^0-9A-Za-z]+")),
            F.length(F.regexp_replace(value, r"[^.]", "")),
            value.contains("+"),
            value.contains("@"),
            before.rlike(r"[\p{L}\p{N}]$"),
            after.rlike(r"[\p{L}\p{N}]"),
            before.rlike(HINTS),
            F.length(_digits(value)).between(12, 19) & _luhn(_digits(value)),
        )
    ]


@dataclass
class CandidateModel:
    trees: boosting.BoostedTrees | None
    least_margin: float


def fit_candidates(docs: DataFrame, *, max_examples: int = 50_000, precision: float = 0.98) -> CandidateModel:
    """Learn from format and context which candidates are personal data.

    Candidates that are ``plausible`` are the examples to accept, the others those to
    refuse. Equal examples of all documents are counted, not repeated; the trees learn
    from at most ``max_examples`` different ones. Right and wrong examples, inside and
    outside the known formats, weigh the same. The margin is the lowest from which at
    least ``precision`` of what the model adds to the known formats is right, over all
    documents. If there is no such margin, or only one sort of example, the model
    accepts nothing.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(text.alias("text")).where(text.rlike("[0-9@]"))
    text, cut = F.col("text"), F.col("cut")
    rows = rows.select("text", pieces(text).alias("cut"))
    rows = rows.select("cut", compared(candidates(text, cut), known_formats(text)).alias("found"))

    def example(m: Column) -> Column:
        return F.struct(plausible(cut, m).alias("right"), m["apart"].alias("new"), F.array(*features(cut, m)).alias("x"))

    counted = rows.select(F.inline(F.transform("found", example))).groupBy("right", "new", "x").agg(F.count("*").alias("n"))
    counted = saved(counted, "personal-data-examples")
    sorts = {(r["right"], r["new"]): r["n"] for r in counted.groupBy("right", "new").agg(F.sum("n").alias("n")).collect()}
    if len({right for right, _ in sorts}) < 2:
        return CandidateModel(None, np.inf)
    table = counted.orderBy(F.xxhash64("x"), "x", "right", "new").limit(max_examples).collect()
    weight = np.array([r["n"] / sorts[r["right"], r["new"]] for r in table]) * sum(sorts.values()) / len(sorts)
    x, y = np.array([r["x"] for r in table], float), np.array([r["right"] for r in table], float)
    trees = boosting.fit(x, y, weight=weight, trees=12, depth=3, step=0.4)

    margin = trees.margin_column([F.col("x")[i] for i in range(len(FEATURES))])
    count = lambda right: F.sum(F.when(F.col("right") == right, F.col("n")).otherwise(0))
    bins = counted.where("new").groupBy((F.floor(margin * 100) / 100).alias("least")).agg(count(True), count(False)).collect()
    least, right, wrong = np.array(sorted(map(tuple, bins), reverse=True), float).reshape(-1, 3).T
    right, wrong = np.cumsum(right), np.cumsum(wrong)
    good = np.flatnonzero((right > 0) & (right >= precision * (right + wrong)))
    return CandidateModel(trees, float(least[good[-1]]) if len(good) else np.inf)


def find_personal_data(text: Column, model: CandidateModel) -> Column:
    """A struct of ordered spans (start, rank, end, kind), offsets in code points.

    ``base`` has the known formats, ``spans`` also the candidates that overlap none of
    them and that the model accepts, under the kind they resemble most. A null text
    has no spans.
    """
    text = F.coalesce(text, F.lit(""))

    def resembles(m: Column) -> Column:
        digits = F.length(_digits(m["value"]))
        dots = F.length(F.regexp_replace(m["value"], r"[^.]", ""))
        return F.when(m["value"].contains("@"), 0).when(m["value"].startswith("+"), 3).when(dots == 3, 1).when(digits >= 12, 2).otherwise(3)

    def span(m: Column) -> Column:
        kind = F.element_at(F.array(*map(F.lit, KINDS)), resembles(m) + 1)
        return F.struct(m["start"].alias("start"), resembles(m).alias("rank"), m["end"].alias("end"), kind.alias("kind"))

    def accepted(cut: Column, m: Column) -> Column:
        judge = lambda f: model.trees.margin_column([f[i] for i in range(len(FEATURES))]) >= F.lit(model.least_margin)
        return let(F.array(*features(cut, m)), judge)

    def untangled(new: Column) -> Column:
        """Without spans inside longer ones, and without those that reach from one number into the next."""

        def stays(m: Column, i: Column) -> Column:
            near = F.slice(new, F.greatest(i - 8, F.lit(0)) + 1, F.lit(18))
            inside = F.exists(near, lambda o: (o["start"] <= m["start"]) & (m["end"] <= o["end"]) & (o["end"] - o["start"] > m["end"] - m["start"]))
            first = F.filter(near, lambda o: (o["start"] < m["start"]) & (m["start"] < o["end"]))
            across = F.exists(first, lambda a: F.exists(near, lambda o: (a["end"] <= o["start"]) & (o["start"] < m["end"])))
            return ~inside & ~across

        return F.filter(new, stays)

    def added(cut: Column, base: Column) -> Column:
        new = F.filter(apart_from(candidates(text, cut), base), lambda m: accepted(cut, m))
        return let(new, lambda found: F.transform(untangled(found), span))

    def both(base: Column) -> Column:
        more = base
        if model.trees is not None and np.isfinite(model.least_margin):
            more = F.concat(base, let(pieces(text), lambda cut: added(cut, base)))
        return F.struct(F.array_sort(base).alias("base"), F.array_sort(more).alias("spans"))

    return let(known_formats(text), both)
