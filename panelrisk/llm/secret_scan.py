"""Find credentials in texts: known formats and strings of high entropy, in SQL expressions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelrisk.llm.spans import apart_from, as_spans, let, matches

# Formats of credentials, in the order in which kinds are reported.
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
LONG_HEX = r"[0-9a-f]{32,}+"
KINDS = ["assign", "access", "hex", "entropy"]

# Strings that may be keys, and the least entropy (bits per character within any
# window) that each alphabet must show; the first pattern that fits decides. About one
# in fifty random windows of 20 characters has less than the level of its alphabet.
# Joined words reach the levels of letters with digits as well, but have their number
# at an end: those levels need digits between letters. All else, such as file names,
# paths and base 64 with symbols, must exceed what words usually show.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
ONE_CASE = "|".join(f"(?=[{c}0-9]{{20}})[0-9]*+[{c}]++[0-9]++[{c}][{c}0-9]*+" for c in ("a-z", "A-Z"))
LEAST_BITS = {
    r"^[0-9]+$": 2.55,
    r"^[0-9a-fA-F]+$": 2.9,
    rf"(?<![A-Za-z0-9])(?:{ONE_CASE})(?![A-Za-z0-9])": 3.4,
    r"^[0-9]*+[A-Za-z]++[0-9]++[A-Za-z][A-Za-z0-9]*$": 3.65,
}
OTHER_BITS = 3.8

# Look-alikes that are no secrets: samples in manuals, filler and counting digits.
ALLOWED = r"(?i)example|sample|placeholder|dummy|changeme|x{6,}|0{8,}|12345678|abcdefgh"


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy of any ``window`` consecutive ASCII characters, in bits.

    One pass keeps a count per character and the sum of ``n * log2(n)`` over them; a
    step changes only the counts of the character that enters and the one that leaves.
    """
    weight = lambda n: F.when(n > 0, n * F.log2(n)).otherwise(F.lit(0.0))

    def slide(state: Column, move: Column) -> Column:
        enters, leaves = move["enters"], move["leaves"]
        up, down = F.element_at(state["counts"], enters), F.element_at(state["counts"], leaves)
        down = F.when(enters == leaves, down + 1).otherwise(down)
        counts = F.transform(
            state["counts"],
            lambda n, i: n + F.when(i + 1 == enters, 1).otherwise(0) - F.when((i + 1 == leaves) & (leaves < 128), 1).otherwise(0),
        )
        total = state["total"] + weight(up + 1) - weight(up)
        total = total + F.when(leaves < 128, weight(down - 1) - weight(down)).otherwise(F.lit(0.0))
        full = F.log2(F.lit(float(window))) - total / window
        best = F.when(move["at"] >= window - 1, F.greatest(state["best"], full)).otherwise(state["best"])
        return F.struct(counts.alias("counts"), total.alias("total"), best.alias("best"))

    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    # Until the window is full, code 128 leaves it, which is never counted.
    moves = lambda a: F.transform(
        a,
        lambda c, i: F.struct(
            i.alias("at"),
            c.alias("enters"),
            F.when(i >= window, F.element_at(a, F.greatest(i - window + 1, F.lit(1)))).otherwise(F.lit(128)).alias("leaves"),
        ),
    )
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(let(codes, moves), start, slide, lambda state: state["best"])


def find_secrets(text: Column, *, allowed: str = ALLOWED) -> Column:
    """Credentials in a text as ordered spans (start, rank, end, kind), offsets in code points.

    Known formats are always reported. Other strings of key-like characters that
    hold a digit are reported as ``entropy`` if some window of them is random enough
    for their alphabet, unless they match ``allowed``. A null text has no spans.
    """
    text = F.coalesce(text, F.lit(""))
    assigned = F.filter(
        matches(text, ASSIGNED, text.contains("=") | text.contains(":")),
        lambda m: F.length(F.regexp_extract(m["value"], ASSIGNED, 1)) >= 8,
    )
    known = F.concat(
        as_spans(assigned, "assign", 0),
        as_spans(matches(text, ACCESS_KEY, text.contains("AKIA")), "access", 1),
        as_spans(matches(text, LONG_HEX, text.rlike("[0-9]") | text.rlike("[a-f]{32}")), "hex", 2),
    )

    def random_enough(m: Column) -> Column:
        levels = [F.when(m["value"].rlike(alphabet), bits) for alphabet, bits in LEAST_BITS.items()]
        least = F.coalesce(*levels, F.lit(OTHER_BITS))
        return m["value"].rlike("[0-9]") & ~m["value"].rlike(allowed) & (window_entropy(m["value"]) >= least)

    def with_random(spans: Column) -> Column:
        candidates = apart_from(matches(text, CANDIDATE, text.rlike("[0-9]")), spans)
        return F.array_sort(F.concat(spans, as_spans(F.filter(candidates, random_enough), "entropy", 3)))

    return let(known, with_random)
