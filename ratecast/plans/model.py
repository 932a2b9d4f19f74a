"""The rating model: boosted regression trees over the 23 features.

The trees are grown from distributed histograms (``ratecast.plans.boosting``), so no
row of the matrix leaves the cluster.  A fitted model is a ``PipelineModel`` of
``pyspark.ml`` (feature assembly plus trees) that keeps the feature order with it, so
a model saved today scores tomorrow's matrix the same way.

The default configuration is 275 trees of depth 8, learning rate 0.07, 0.875
of the rows and 0.7 of the features per tree, L1 and L2 leaf penalties of
0.01.  The trees of Spark's models estimate the squared error's gradient, which is
twice the residual, so their weight is half the learning rate (``spark_step``).
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecast.plans import boosting, scoring
from ratecast.schemas import FEATURES, LABEL
from ratecast.session import checkpoint_dir

# Version of the training code; part of every model-store key, so a model
# stored by earlier training code is never reused.
TRAINING_FORMAT = 5


@dataclass(frozen=True)
class BoostParams:
    """Boosting configuration, stated with the usual (unhalved) learning rate."""

    n_trees: int = 275
    max_depth: int = 8
    learning_rate: float = 0.07
    row_subsample: float = 0.875
    feature_subsample: float = 0.7
    l1: float = 0.01
    l2: float = 0.01
    max_bins: int = 64
    seed: int = 42

    @property
    def spark_step(self) -> float:
        return self.learning_rate / 2.0

    def regressor(self) -> GBTRegressor:
        """The configuration as a fitted model states it."""
        subset = "all" if self.feature_subsample >= 1.0 else str(self.feature_subsample)
        return GBTRegressor(
            featuresCol="features", labelCol=LABEL, predictionCol="prediction",
            lossType="squared", maxIter=self.n_trees, maxDepth=self.max_depth,
            stepSize=self.spark_step, subsamplingRate=self.row_subsample,
            featureSubsetStrategy=subset, maxBins=self.max_bins, seed=self.seed,
            checkpointInterval=10,
        )


# The default configuration and the grid searched by the tuning job.
FINAL = BoostParams()
GRID_TREES = (50, 100, 150)
GRID_DEPTHS = (3, 5, 7)
GRID_RATES = (0.05, 0.1, 0.15)
# Rounds without gain on the validation rows after which boosting stops.
PATIENCE = 10
# Settings of the grid search: full rows and features per tree.
GRID_BASE = BoostParams(row_subsample=1.0, feature_subsample=1.0)


def assembler(features: list[str] = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def model_input(matrix: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """The label and features of a matrix, features as doubles."""
    return matrix.select(F.col(LABEL).cast("double").alias(LABEL),
                         *[F.col(f).cast("double").alias(f) for f in features])


# Rows per partition of a table that many fits are tried on.  Small tables are cut into
# few pieces (every piece costs a task per pass) and large ones into more, until a piece
# reaches about 200 MB.
FITTING_ROWS = 50_000
FITTING_PIECES = 1_000
LARGEST_PIECE = 1_000_000


def in_pieces(rows: DataFrame) -> DataFrame:
    """``rows`` stored for repeated passes, cut and ordered by their content alone."""
    checkpoint_dir(rows.sparkSession)
    stored = rows.checkpoint(eager=True)
    n = stored.count()
    pieces = max(1, min(math.ceil(n / FITTING_ROWS), FITTING_PIECES), math.ceil(n / LARGEST_PIECE))
    return stored.repartition(pieces, F.xxhash64(*rows.columns)).sortWithinPartitions(*rows.columns).checkpoint(eager=True)


def fitting_rows(matrix: DataFrame, features: list[str] = FEATURES,
                 max_bins: int = FINAL.max_bins) -> boosting.BinnedRows:
    """The label and features of a matrix, stored for boosting."""
    checkpoint_dir(matrix.sparkSession)
    return boosting.binned(model_input(matrix, features).checkpoint(eager=True), LABEL, features, max_bins)


def fit_on(rows: boosting.BinnedRows, params: BoostParams, features: list[str] = FEATURES) -> PipelineModel:
    """Fit boosted trees on the result of ``fitting_rows``."""
    return PipelineModel(stages=[assembler(features), boosting.fit_trees(rows, params, params.regressor())])


def fit_rating_model(matrix: DataFrame, params: BoostParams = FINAL,
                     features: list[str] = FEATURES) -> PipelineModel:
    """Fit the feature assembly and the boosted trees on a labelled matrix."""
    return fit_on(fitting_rows(matrix, features, params.max_bins), params, features)


def predict(model: PipelineModel, matrix: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each matrix row with its prediction; keys, label and ``extra`` stay in the row."""
    keep = [c for c in ("user_id", "business_id", LABEL, *extra) if c in matrix.columns]
    feats = model.stages[0].getInputCols()
    others = [c for c in keep if c not in feats]
    scored = model.transform(matrix.select(*others, *[F.col(f).cast("double").alias(f) for f in feats]))
    return scored.select(*keep, F.col("prediction").cast("double").alias("prediction"))


def loss_curve(model: PipelineModel, matrix: DataFrame) -> list[float]:
    """Mean squared error of the first r trees, for r = 1 .. number of trees.

    One pass over ``matrix`` evaluates every prefix of the ensemble.
    """
    feats = model.stages[0].getInputCols()
    return scoring.squared_errors(model, model_input(matrix.filter(F.col(LABEL).isNotNull()), feats), LABEL)


def stop_round(curve: list[float], patience: int = PATIENCE) -> int:
    """First round (1-based) that none of the next ``patience`` rounds beats.

    That round is the best one seen when boosting with early stopping halts;
    rounds too close to the end to have ``patience`` successors never stop
    it, and the last round is returned when no round qualifies.
    """
    n = len(curve)
    for r in range(n - patience):
        if min(curve[r + 1:r + 1 + patience]) >= curve[r]:
            return r + 1
    return n


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature, importance) of the fitted trees, importances summing to 1."""
    names = model.stages[0].getInputCols()
    weights = model.stages[-1].featureImportances.toArray()
    return [(n, float(w)) for n, w in zip(names, weights)]


# --- the model store -----------------------------------------------------------

class ModelStore:
    """Fitted models saved under one shared folder, found again by key.

    A key names the training data and parameters.  Saving writes the model to a
    fresh folder and then appends one row to a Parquet manifest; readers trust
    only manifest rows, so an interrupted save is never loaded.
    """

    _loaded: dict[str, PipelineModel] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    @property
    def manifest(self) -> str:
        return f"{self.folder}/manifest"

    @staticmethod
    def key(*parts: object) -> str:
        blob = json.dumps([TRAINING_FORMAT] + [asdict(p) if isinstance(p, BoostParams) else p
                                               for p in parts],
                          sort_keys=True, default=str)
        return hashlib.sha256(blob.encode()).hexdigest()[:32]

    def _lookup(self, key: str) -> str | None:
        try:
            saved = self.spark.read.parquet(self.manifest)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # nothing was saved yet
        rows = saved.filter(F.col("key") == key).select("path").collect()
        return rows[-1]["path"] if rows else None

    def _memo(self, key: str) -> str:
        # Loaded models belong to one Spark application.
        return f"{self.spark.sparkContext.applicationId}/{key}"

    def get(self, key: str) -> PipelineModel | None:
        if self._memo(key) in self._loaded:
            return self._loaded[self._memo(key)]
        path = self._lookup(key)
        if path is None:
            return None
        model = PipelineModel.load(path)
        self._loaded[self._memo(key)] = model
        return model

    def put(self, key: str, model: PipelineModel) -> str:
        path = f"{self.folder}/models/{key}-{uuid.uuid4().hex[:12]}"
        model.save(path)
        row = self.spark.createDataFrame([(key, path)], "key string, path string")
        row.write.mode("append").parquet(self.manifest)
        self._loaded[self._memo(key)] = model
        return path

    def fit_or_load(self, key: str, fit) -> PipelineModel:
        model = self.get(key)
        if model is None:
            model = fit()
            self.put(key, model)
        return model


# --- grid search -----------------------------------------------------------------

TUNING_SCHEMA = T.StructType([
    T.StructField("n_trees", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("mean_cv_mse", T.DoubleType()),
    T.StructField("is_best", T.BooleanType()),
])


def fold_column(n_folds: int = 3, seed: int = 42) -> F.Column:
    """A fold number from a hash of the whole row: stable under recomputation."""
    cols = ["user_id", "business_id", LABEL] + FEATURES
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(n_folds)).cast("int")


def tune_rating_model(matrix: DataFrame, validation: DataFrame,
                      trees: tuple[int, ...] = GRID_TREES, depths: tuple[int, ...] = GRID_DEPTHS,
                      rates: tuple[float, ...] = GRID_RATES, n_folds: int = 3,
                      base: BoostParams = GRID_BASE, patience: int = PATIENCE,
                      parallelism: int = 8) -> DataFrame:
    """Cross-validated MSE of every grid point, with early stopping.

    For each depth, rate and fold, one ensemble of the largest tree count is grown
    on the other folds.  Boosting is sequential and the grid samples neither rows
    nor features, so its first ``n`` trees are exactly the ensemble of ``n`` trees:
    one fit serves every tree count.  Per tree count, early stopping picks the round
    after which ``patience`` rounds bring no gain on ``validation``, and the fold's
    score is the held-out MSE at that round.

    The folds and the validation rows are stored once and shared by all fits, which
    run as independent Spark jobs, ``parallelism`` at a time, deep trees first.
    """
    spark = matrix.sparkSession
    folded = in_pieces(matrix.select(fold_column(n_folds).alias("_fold"), *model_input(matrix).columns))
    learned = [fitting_rows(folded.filter(F.col("_fold") != k), max_bins=base.max_bins) for k in range(n_folds)]
    held_out = [in_pieces(model_input(folded.filter(F.col("_fold") == k))) for k in range(n_folds)]
    watched = in_pieces(model_input(validation.filter(F.col(LABEL).isNotNull())))

    def run(fit: tuple[int, float, int]) -> list[tuple]:
        depth, rate, k = fit
        model = fit_on(learned[k], replace(base, n_trees=max(trees), max_depth=depth, learning_rate=rate))
        seen, held = loss_curve(model, watched), loss_curve(model, held_out[k])
        return [((n, depth, rate), held[stop_round(seen[:n], patience) - 1]) for n in trees]

    fits = [(d, r, k) for d in sorted(depths, reverse=True) for r in rates for k in range(n_folds)]
    scores: dict[tuple, list[float]] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for results in pool.map(run, fits):
            for point, mse in results:
                scores.setdefault(point, []).append(mse)
    means = {k: sum(v) / len(v) for k, v in scores.items()}
    best = min(means, key=lambda k: (means[k], k[0], k[1], k[2]))
    rows = [(n, d, float(r), float(m), (n, d, r) == best) for (n, d, r), m in sorted(means.items())]
    return spark.createDataFrame(rows, TUNING_SCHEMA)


def best_params(tuning: DataFrame, base: BoostParams = GRID_BASE) -> BoostParams:
    row = tuning.filter("is_best").first()
    return replace(base, n_trees=int(row["n_trees"]), max_depth=int(row["max_depth"]),
                   learning_rate=float(row["learning_rate"]))


# --- learning curve ------------------------------------------------------------------

CURVE_SCHEMA = T.StructType([
    T.StructField("round", T.IntegerType()),
    T.StructField("train_rmse", T.DoubleType()),
    T.StructField("holdout_rmse", T.DoubleType()),
    T.StructField("is_stop", T.BooleanType()),
])


def early_stopping_curve(model: PipelineModel, training: DataFrame, holdout: DataFrame,
                         patience: int = PATIENCE) -> DataFrame:
    """Train and hold-out RMSE after each round, and the early-stopping round."""
    train = loss_curve(model, training)
    held = loss_curve(model, holdout)
    stop = stop_round(held, patience)
    rows = [(r + 1, float(train[r]) ** 0.5, float(held[r]) ** 0.5, r + 1 == stop)
            for r in range(len(held))]
    return training.sparkSession.createDataFrame(rows, CURVE_SCHEMA)
