"""panelrisk: credit-default analytics on customer statement panels, built on Spark.

Raw monthly statements are validated, denoised and deduplicated into a silver
table; each customer's history becomes summary, recency and rank features;
features are profiled and screened against the default label; boosted-tree
models are tuned, cross-validated and used to score unlabelled customers; and
prediction files are judged by the default-risk metric (the mean of the 4%
weighted capture rate and the normalised weighted Gini).

Every operator is a DataFrame-to-DataFrame function that Catalyst plans; only
small per-column statistics, bucket offsets and trial results reach the driver.
"""

__version__ = "0.1.0"
