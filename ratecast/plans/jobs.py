"""The rating jobs: validate, build features, train, score, write.

Each job validates its inputs first and fails before writing anything when
they hold rows the features cannot be computed from.  Jobs that train always fit a
new model and leave it in the ``ModelStore`` they are given; queries that only
score load it from there, as long as the training matrix is the same.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecast.operators import item_cf, own_averages
from ratecast.operators.features import feature_matrix
from ratecast.operators.recommend import best_per_user, candidates
from ratecast.operators.similar import kept, rating_deviations, similar_businesses
from ratecast.operators.validation import require_valid_inputs
from ratecast.plans import evaluation as E
from ratecast.plans import model as M
from ratecast.plans.inputs import RatingInputs
from ratecast.plans.refresh import PredictionStore
from ratecast.sources import sinks


def table_fingerprint(df: DataFrame) -> list:
    """Row count and an order-independent sum of row hashes of ``df``.

    One aggregation pass; equal tables give equal fingerprints, and a changed
    row changes the sum with near certainty.
    """
    cols = [F.array_sort(F.map_entries(F.col(f.name))) if isinstance(f.dataType, T.MapType)
            else F.col(f.name) for f in df.schema.fields]
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h")).first()
    return [int(row["n"]), str(row["h"])]


def validate(inputs: RatingInputs) -> None:
    """Fail on refused input rows, then store the entity tables the job reuses."""
    require_valid_inputs(inputs.raw("ratings"), inputs.raw("users"),
                         inputs.raw("businesses"), inputs.raw("checkins"))
    if "training_matrix" not in inputs.__dict__ and "scoring_matrix" not in inputs.__dict__:
        inputs.materialise_entities()


def model_key(inputs: RatingInputs, params: M.BoostParams) -> str:
    """Names a model by its parameters and the content of its training matrix."""
    return M.ModelStore.key("rating-model", table_fingerprint(inputs.stored_training_matrix()), params)


def train(inputs: RatingInputs, params: M.BoostParams = M.FINAL,
          store: M.ModelStore | None = None) -> PipelineModel:
    """The rating model fitted on the training matrix of ``inputs``, and left in ``store``."""
    model = M.fit_rating_model(inputs.stored_training_matrix(), params)
    if store is not None:
        store.put(model_key(inputs, params), model)
    return model


def trained_model(inputs: RatingInputs, store: M.ModelStore,
                  params: M.BoostParams = M.FINAL) -> PipelineModel:
    """A model for scoring: the last one trained on this matrix, else a new one."""
    return store.get(model_key(inputs, params)) or train(inputs, params, store)


def scored_pairs(inputs: RatingInputs, model: PipelineModel, cold_start: str = "drop") -> DataFrame:
    """Predictions for the scoring matrix, label kept in each row."""
    matrix = inputs.scoring_matrix if cold_start == "drop" else inputs.imputed_scoring_matrix
    return M.predict(model, matrix)


def predict_ratings_job(inputs: RatingInputs, out_path: str, cold_start: str = "drop",
                        params: M.BoostParams = M.FINAL,
                        store: M.ModelStore | None = None) -> DataFrame:
    """Train, score the pairs and write predictions; returns the written rows."""
    validate(inputs)
    model = train(inputs, params, store)
    # Computed before writing, which replaces the earlier output.
    preds = kept(scored_pairs(inputs, model, cold_start).select(*sinks.PREDICTION_COLUMNS))
    sinks.write_predictions(preds, out_path)
    return sinks.read_predictions(inputs.spark, out_path)


def rating_report_job(inputs: RatingInputs, out_path: str, params: M.BoostParams = M.FINAL,
                      store: M.ModelStore | None = None) -> DataFrame:
    """Hold-out RMSE and error buckets of the trained model, as a one-row table."""
    validate(inputs)
    model = train(inputs, params, store)
    report = E.error_report(scored_pairs(inputs, model))
    sinks.write_table(report, out_path)
    return inputs.spark.read.parquet(out_path)


def tune(inputs: RatingInputs, out_path: str, **search) -> DataFrame:
    """Grid search over the 27 default points, recorded as a table at ``out_path``.

    ``search`` passes a smaller grid or other settings to ``tune_rating_model``.
    """
    grid = M.tune_rating_model(inputs.stored_training_matrix(), inputs.scoring_matrix, **search)
    sinks.write_table(grid, out_path)
    return inputs.spark.read.parquet(out_path)


def tune_and_predict_job(inputs: RatingInputs, out_path: str, grid_path: str,
                         store: M.ModelStore | None = None, **search) -> tuple[DataFrame, DataFrame]:
    """Grid-search, train the best point, score and write; returns (grid, predictions)."""
    validate(inputs)
    grid = tune(inputs, grid_path, **search)
    model = train(inputs, M.best_params(grid), store)
    sinks.write_predictions(scored_pairs(inputs, model).select(*sinks.PREDICTION_COLUMNS), out_path)
    return grid, sinks.read_predictions(inputs.spark, out_path)


def feature_tables_job(inputs: RatingInputs, out_folder: str) -> DataFrame:
    """Write user features, business profiles and both matrices as Parquet tables."""
    validate(inputs)
    out = out_folder.rstrip("/")
    tables = {
        "user_features": inputs.user_features,
        "business_profile": inputs.profile,
        "training_matrix": inputs.training_matrix,
        "scoring_matrix_drop": inputs.scoring_matrix,
    }
    for name, df in tables.items():
        sinks.write_table(df, f"{out}/{name}")
    return inputs.spark.read.parquet(f"{out}/training_matrix")


def score_with_saved_model_job(spark: SparkSession, inputs: RatingInputs,
                               model_path: str, out_path: str) -> DataFrame:
    """Load a saved model and score the pairs without retraining."""
    validate(inputs)
    model = PipelineModel.load(model_path)
    preds = M.predict(model, inputs.scoring_matrix).select(*sinks.PREDICTION_COLUMNS)
    sinks.write_predictions(preds, out_path)
    return sinks.read_predictions(spark, out_path)


def refresh_predictions_job(inputs: RatingInputs, model: PipelineModel, store: PredictionStore) -> DataFrame:
    """Score only the pairs that are new or whose features changed; see ``PredictionStore``."""
    validate(inputs)
    return store.refresh(model, inputs.scoring_matrix)


def leak_free_report_job(inputs: RatingInputs, params: M.BoostParams = M.FINAL) -> DataFrame:
    """Hold-out error of a model whose averages come from the training ratings alone.

    User and business averages of the profiles may already contain the hold-out
    labels.  Here they are rebuilt for training and scoring (see
    ``ratecast.operators.own_averages``), so the error is an honest one.  One row:
    n_scored, rmse and baseline_rmse, the error of always predicting the mean rating.
    """
    validate(inputs)
    matrix, ratings = inputs.stored_training_matrix(), kept(inputs.ratings)
    model = M.fit_rating_model(own_averages.training_averages(matrix, ratings), params)
    return E.holdout_rmse(matrix, M.predict(model, own_averages.scoring_averages(inputs.scoring_matrix, ratings)))


def recommend_businesses_job(inputs: RatingInputs, model: PipelineModel, k: int = 10) -> DataFrame:
    """For every user, the ``k`` open, unrated businesses the model expects them to like best.

    Candidates are the businesses most similar to those the user rated.  Columns:
    user_id, rank, business_id, prediction.
    """
    neighbours = kept(similar_businesses(kept(rating_deviations(inputs.ratings))))
    wanted = candidates(inputs.ratings, neighbours, inputs.profile.filter("is_open = 1"))
    rows = feature_matrix(wanted.withColumn("stars", F.lit(None).cast("double")), inputs.user_features, inputs.profile)
    return best_per_user(M.predict(model, rows), k)


def hybrid_report_job(inputs: RatingInputs, model: PipelineModel) -> DataFrame:
    """Hold-out RMSE of the model, of item-based estimates, and of blends of both."""
    scored = M.predict(model, inputs.scoring_matrix).filter(F.col("stars").isNotNull())
    both = item_cf.item_based_scores(inputs.ratings, kept(scored.withColumnRenamed("prediction", "by_model")), extra=("by_model",))
    return E.blend_report(both, "by_model", "prediction")


def error_quantiles(matrix: DataFrame, params: M.BoostParams, coverage: float, parts: int = 5) -> tuple[float, float]:
    """The range that holds ``coverage`` of a model's errors on ratings it hasn't seen.

    A model is trained without one part of the rated pairs and tried on that part.
    The quantiles come from a mergeable sketch with a rank error of one in 10,000.
    """
    held_out = own_averages.part_of(parts) == 0
    model = M.fit_rating_model(matrix.filter(~held_out), params)
    error = F.col("stars") - F.col("prediction")
    tails = F.array(F.lit((1 - coverage) / 2), F.lit((1 + coverage) / 2))
    low, high = M.predict(model, matrix.filter(held_out)).agg(F.percentile_approx(error, tails, 10_000)).first()[0] or (0.0, 0.0)
    return min(low, 0.0), max(high, 0.0)


def prediction_intervals_job(inputs: RatingInputs, model: PipelineModel, coverage: float = 0.9,
                             params: M.BoostParams = M.FINAL) -> DataFrame:
    """Every prediction with the range that holds the true rating with probability ``coverage``."""
    low, high = error_quantiles(inputs.stored_training_matrix(), params, coverage)
    scored = M.predict(model, inputs.scoring_matrix)
    return scored.select("*", (F.col("prediction") + low).alias("lower"), (F.col("prediction") + high).alias("upper"))
