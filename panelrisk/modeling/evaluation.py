"""The default-risk metric as a Spark ML evaluator, for use with Spark's tuning tools."""

from __future__ import annotations

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.operators.metrics import risk_scores


class RiskScoreEvaluator(Evaluator):
    """Mean of the 4% weighted capture rate and the normalised weighted Gini.

    Scores come from ``scoreCol`` if the dataset has it, else from the positive
    entry of ``rawPredictionCol``. Ties in score are ordered by ``keyCol``.
    """

    def __init__(self, labelCol: str = "target", scoreCol: str = "margin",
                 rawPredictionCol: str = "rawPrediction", keyCol: str = "customer_ID"):
        super().__init__()
        self.labelCol, self.scoreCol, self.rawPredictionCol, self.keyCol = labelCol, scoreCol, rawPredictionCol, keyCol

    def _evaluate(self, dataset: DataFrame) -> float:
        if self.scoreCol in dataset.columns:
            score = F.col(self.scoreCol)
        else:
            score = F.get(vector_to_array(self.rawPredictionCol), 1)
        scored = dataset.select(
            F.col(self.keyCol).alias("customer_ID"),
            F.col(self.labelCol).alias("target"),
            score.cast("double").alias("prediction"),
        )
        value = risk_scores(scored).collect()[0]["score"]
        return float("nan") if value is None else float(value)

    def isLargerBetter(self) -> bool:
        return True
