"""How far the distribution of each column differs between two groups of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.operators.history import long_values
from panelrisk.operators.prefix import running_totals

LEAST_SHARE = 0.0001


def decile_cuts(values: DataFrame) -> DataFrame:
    """(feature, cuts) from (feature, value) rows without nulls.

    Cut k of 1 to 9 is the smallest value with at least k tenths of the values at or below
    it; equal cuts count once.
    """
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(counts, ["feature"], [F.col("value")], ["n"])
    # The last tenth reached at this value; it is a cut if the value before had not reached it.
    tenth = F.least(F.floor(F.col("cum_n") * 10 / F.col("total_n")), F.lit(9))
    first = (tenth >= 1) & (tenth * F.col("total_n") > (F.col("cum_n") - F.col("n")) * 10)
    return ranked.where(first).groupBy("feature").agg(F.collect_list("value").alias("cuts"))


def group_drift(rows: DataFrame, columns: Sequence[str], baseline: str) -> DataFrame:
    """Per column: shares of nulls in both groups and the population stability index.

    ``baseline`` is a boolean column: true for the rows whose deciles set the bins. Nulls
    are a bin of their own. All results are null if either group is empty. ``rows`` is read
    twice and should be stored.
    """
    long = long_values(rows, columns, [baseline])
    cuts = decile_cuts(long.where(F.col(baseline) & F.col("value").isNotNull()).select("feature", "value"))
    # At most nine cuts per column, so the broadcast is bounded by the width of the table.
    binned = long.join(F.broadcast(cuts), "feature", "left").select(
        "feature",
        baseline,
        F.when(F.col("value").isNull(), -1)
        .otherwise(F.coalesce(F.size(F.filter("cuts", lambda c: c < F.col("value"))), F.lit(0)))
        .alias("bin"),
    )
    bins = binned.groupBy("feature", "bin").agg(
        F.count_if(F.col(baseline)).alias("base"), F.count_if(~F.col(baseline)).alias("other")
    )
    sizes = rows.agg(F.count_if(F.col(baseline)).alias("n_base"), F.count_if(~F.col(baseline)).alias("n_other"))
    shares = bins.join(F.broadcast(sizes)).select(
        "feature", "bin", F.try_divide("base", "n_base").alias("p0"), F.try_divide("other", "n_other").alias("q0")
    )
    p, q = F.greatest("p0", F.lit(LEAST_SHARE)), F.greatest("q0", F.lit(LEAST_SHARE))
    filled = F.col("p0").isNotNull() & F.col("q0").isNotNull()

    def missing(share: str):
        return F.when(F.bool_and(filled), F.coalesce(F.max(F.when(F.col("bin") == -1, F.col(share))), F.lit(0.0)))

    return shares.groupBy("feature").agg(
        missing("p0").alias("baseline_missing"),
        missing("q0").alias("other_missing"),
        F.when(F.bool_and(filled), F.sum((q - p) * F.ln(q / p))).alias("psi"),
    )
