"""Properties: rank shares lie in (0, 1]; denoising recovers planted levels."""

import random

from pyspark.sql import functions as F
from panelrisk.plans import features as J


def test_rank_shares_lie_in_unit_interval(spark, sf001):
    for job, col in ((J.history_rank_latest, "rank"), (J.period_rank_latest, "ym_rank")):
        bad = job(spark, sf001).filter(F.col(col).isNotNull() & ((F.col(col) <= 0) | (F.col(col) > 1)))
        assert bad.count() == 0
