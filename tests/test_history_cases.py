"""Hand-computed per-customer features on a small panel with nulls, ties and one-row histories."""

import datetime as dt

import pytest
from panelrisk.operators.history import history_ranks


def _d(month: int) -> dt.date:
    return dt.date(2018, month, 1)


ROWS = [
    ("a", _d(1), 1, 1.0, 1.0), ("a", _d(2), 2, 3.0, 1.0), ("a", _d(3), 3, None, None), ("a", _d(4), 4, 3.0, 2.0),
    ("b", _d(4), 1, 5.0, 1.0),
    ("c", _d(3), 1, 2.0, 1.0), ("c", _d(4), 2, None, None),
    ("d", _d(4), 1, None, None),
    ("e", _d(4), 1, 7.0, 1.0), ("e", _d(4), 2, 3.0, 1.0),
]

EXPECTED = {
    #     count mean    std     sum last diff  last3 rank    ym     nuniq count
    "a": (4, 2.3333, 1.1547, 7, 3, 2, 3, 0.8333, 0.375, 3, 3),
    "b": (1, 5, None, 5, 5, 0, 5, 1, 0.75, 1, 1),
    "c": (2, 2, None, 2, None, None, 2, None, None, 2, 1),
    "d": (1, None, None, 0, None, None, None, None, None, 1, 0),
    "e": (2, 5, 2.8284, 10, 3, -4, 5, 0.5, 0.375, 1, 2),
}

COLS = ["record_count", "x_mean", "x_std", "x_sum", "x_last", "x_last_first_diff", "x_last3_mean", "x_rank",
        "x_ym_rank", "cat_nunique", "cat_count"]


@pytest.mark.parametrize("shares", [1, 4, 1000])
def test_rank_of_a_customer_with_most_rows(spark, shares):
    """One customer holds most rows; its ranks do not depend on how many keys it is spread over."""
    rows = [("big", _d(1) + dt.timedelta(days=i), i, float(i % 50)) for i in range(330)] + [("one", _d(1), 0, 1.0)]
    panel = spark.createDataFrame(rows, "customer_ID string, statement_date date, row_seq int, x double")
    got = {r["customer_ID"]: r["x_rank"] for r in history_ranks(panel, ["x"], shares=shares).collect()}
    values = [r[3] for r in rows[:330]]
    below, equal = sum(v < values[-1] for v in values), values.count(values[-1])
    assert got == {"big": pytest.approx((below + (equal + 1) / 2) / 330), "one": 1.0}
