"""ratecast: star-rating prediction for review-site data on Spark.

The package turns raw rating, pair and profile tables into a numeric feature
matrix, trains a boosted regression-tree model with ``pyspark.ml``, scores
user-business pairs and reports the error.  Every step is a DataFrame plan, so
the same code runs on a laptop and on a large cluster.
"""

from ratecast.schemas import FEATURES

__all__ = ["FEATURES"]
