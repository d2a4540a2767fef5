"""Conversation repair against a search over all repairs, on made-up chats."""

import hashlib
import heapq
import random
import re

from panelrisk.llm.conversation_repair import repair_report

DRAW = random.Random(4)


def by_hand(rows: list[tuple]) -> tuple:
    """Faults, and the cheapest repair by uniform-cost search with the edits as tie-break."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    seen, faults = set(), []
    for _, _, role, text in rows:
        blank, cut = not re.search(r"[^\x20\x09-\x0D]", text), not re.search(r"[.!?][\x20\x09-\x0D]*\Z", text)
        faults.append("blank" if blank else "duplicate" if (role, text) in seen else "truncated" if cut else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, edits, i, out = heapq.heappop(queue)
        roles = "".join(r[:1] for r, _ in out)
        if (i, len(out), roles[:1]) in done:
            continue
        done.add((i, len(out), roles[:1]))
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        role, text = rows[i][2:] if i < len(rows) else ("", "")
        steps = [(5, "I", 0, ("user", "")), (5, "I", 0, ("assistant", ""))]
        if i < len(rows):
            steps.append((2, "D", 1, None))
            if faults[i] not in ("blank", "duplicate"):
                more = 5 * (faults[i] == "truncated")
                steps += [(more, "K", 1, (role, text)), (1 + more, "R", 1, ("user", text)), (1 + more, "R", 1, ("assistant", text))]
        for more, edit, used, new in steps:
            grown = out + ((new,) if new else ())
            if re.fullmatch("(s?(ua)*u?)?", "".join(r[:1] or "-" for r, _ in grown)) and len(grown) < 2 * len(rows) + 4:
                heapq.heappush(queue, (cost + more, edits + edit, i + used, grown))
    turns = [t for known, t, _, _ in rows if known]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    pairs = [a[2][:1] + b[2][:1] for a, b in zip(rows, rows[1:])]
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    text = "\n".join(f"{r}:{x}" for r, x in out)
    return (gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, hashlib.sha256(text.encode()).hexdigest())


def test_repairs_are_the_cheapest(spark):
    roles = ["user", "user", "assistant", "assistant", "system", "tool", "", None]
    texts = ["Hello.", "Yes!", "cut off", "", " \n", None, "Why? ", "Well...\n", "é."]
    chats = {i: [(DRAW.choice([None, *range(6)]), DRAW.choice(roles), DRAW.choice(texts)) for _ in range(DRAW.randrange(1, 8))] for i in range(150)}
    # A long one spans several slices; a null id is a conversation too.
    chats[500] = [(t, DRAW.choice(roles[:4]), f"{DRAW.randrange(300)}.") for t in range(400)]
    chats[501] = [(t, "user", "" if t < 150 else f"{t}?") for t in range(300)]
    chats[None] = [(0, "user", "Hi."), (1, "assistant", "Yes.")]
    rows = [(k, *r, "x") for k, chat in chats.items() for r in chat]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string").repartition(4)
    asked = spark.createDataFrame([(k,) for k in [*chats, 999]] + [(1,)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair_report(table, asked).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for key, chat in chats.items():
        assert got.pop(key) == by_hand(chat), (key, chat)
    assert not got
    assert repair_report(table.where("false"), asked.where("false")).count() == 0
