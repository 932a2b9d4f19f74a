"""Every report and job of the library, run on the tables of one folder.

Each function takes a session and a folder holding the stored tables
(``ratings``, ``pairs``, ``users``, ``businesses``, ``checkins`` and
``photos``, one Parquet file each) and returns the result as a DataFrame.
Jobs that write output put it in a new folder under the session's checkpoint
folder.  Queries that train always fit a new model and store it there; queries
that only score load the stored one while the training matrix is unchanged.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ratecast.functions import columns as C
from ratecast.operators import features as X
from ratecast.operators import attributes, drift, factors, item_cf, similar
from ratecast.operators import quality as Q
from ratecast.operators.split import write_split
from ratecast.operators.validation import input_violations as _violations
from ratecast.plans import evaluation as E
from ratecast.plans import jobs as J
from ratecast.plans import model as M
from ratecast.plans.explain import explain_predictions
from ratecast.plans.inputs import RatingInputs
from ratecast.session import checkpoint_dir, run_folder
from ratecast.sources import sinks
from ratecast.sources import tables as S


def _inputs(spark: SparkSession, folder: str) -> RatingInputs:
    return RatingInputs(spark, folder)


def model_store(spark: SparkSession) -> M.ModelStore:
    """The store of fitted models under the session's checkpoint folder."""
    return M.ModelStore(spark, f"{checkpoint_dir(spark)}/rating-models")


# --- readers -------------------------------------------------------------------

def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).ratings


def read_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).pairs


def drop_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    return S.drop_header_lines(S.load_table(spark, folder, "ratings"))


def read_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).users


def read_business_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).businesses


def read_checkins(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).checkins


def read_photos(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).photos


# --- feature columns -------------------------------------------------------------

def tenure_days(spark: SparkSession, folder: str) -> DataFrame:
    return X.tenure_days(_inputs(spark, folder).users)


def _business_column(spark: SparkSession, folder: str, *cols) -> DataFrame:
    return _inputs(spark, folder).businesses.select("business_id", *cols)


def price_tier(spark: SparkSession, folder: str) -> DataFrame:
    return _business_column(spark, folder, C.price_tier("attributes").alias("pricing_biz"))


def noise_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    return _business_column(spark, folder, *C.one_hot("attributes", C.NOISE_KEY, C.NOISE_LEVELS))


def attire_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    return _business_column(spark, folder, *C.one_hot("attributes", C.ATTIRE_KEY, C.ATTIRE_LEVELS))


def attire_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    return _business_column(spark, folder, C.attire_ordinal("attributes").alias("attire_num"))


def attribute_count(spark: SparkSession, folder: str) -> DataFrame:
    return _business_column(spark, folder, C.attribute_count("attributes").alias("num_attributes"))


def true_attribute_count(spark: SparkSession, folder: str) -> DataFrame:
    return _business_column(spark, folder,
                            C.true_attribute_count("attributes").alias("num_true_attributes"))


def category_size(spark: SparkSession, folder: str) -> DataFrame:
    return _business_column(spark, folder, C.category_size("categories").alias("num_categories"))


def category_count_split(spark: SparkSession, folder: str) -> DataFrame:
    return _business_column(spark, folder,
                            C.category_count_split("categories").alias("num_categories"))


def checkin_totals(spark: SparkSession, folder: str) -> DataFrame:
    return X.checkin_totals(_inputs(spark, folder).checkins)


def photo_counts(spark: SparkSession, folder: str) -> DataFrame:
    return X.photo_counts(_inputs(spark, folder).photos)


# --- feature tables ----------------------------------------------------------------

def user_features(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).user_features


def business_features(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).business_features


def business_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).profile


def business_activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).profile.select("business_id", "num_checkin", "num_photos")


def attach_checkins(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    ids = i.businesses.select("business_id")
    return X.attach_checkins(ids, X.checkin_totals(i.checkins))


def attach_photos(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return X.attach_photos(i.businesses.select("business_id"), X.photo_counts(i.photos))


def ratings_with_users(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return X.with_users(i.ratings, i.user_features)


def ratings_with_businesses(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return X.with_businesses(i.ratings, i.profile)


def pairs_with_users(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return X.with_users(i.pairs, i.user_features)


def pairs_with_businesses(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return X.with_businesses(i.pairs, i.profile)


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).training_matrix


def scoring_matrix_drop(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).scoring_matrix


def scoring_matrix_impute(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).imputed_scoring_matrix


def impute_means(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return X.impute_means(i.pairs, i.user_features, i.profile, i.user_means, i.business_means)


def user_means(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).user_means


def business_means(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).business_means


# --- data-quality reports -------------------------------------------------------------

def pair_coverage(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return Q.pair_coverage(i.pairs, i.raw("users"), i.raw("businesses"))


def orphan_checkins(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return Q.orphan_checkins(i.checkins, i.raw("businesses"))


def orphan_photos(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return Q.orphan_photos(i.photos, i.raw("businesses"))


def repeated_checkin_businesses(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return Q.repeated_checkin_businesses(i.checkins, i.raw("businesses"), i.ratings, i.pairs)


def duplicate_rating_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_rating_pairs(_inputs(spark, folder).ratings)


def rating_key_skew(spark: SparkSession, folder: str) -> DataFrame:
    return Q.rating_key_skew(_inputs(spark, folder).ratings)


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return Q.label_distribution(i.ratings, i.pairs)


def header_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return Q.header_row_counts(i.raw("ratings"), i.raw("pairs"))


def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Q.feature_summary(_inputs(spark, folder).training_matrix)


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return Q.approx_feature_quantiles(_inputs(spark, folder).training_matrix)


def approx_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return Q.approx_distinct_ids(i.ratings, i.pairs)


def join_sizing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes, broadcast decisions and hottest keys of the four entity joins."""
    i = _inputs(spark, folder)
    parts = [
        Q.join_sizing(i.ratings, i.profile, "business_id", "ratings_businesses"),
        Q.join_sizing(i.ratings, i.user_features, "user_id", "ratings_users"),
        Q.join_sizing(i.pairs, i.profile, "business_id", "pairs_businesses"),
        Q.join_sizing(i.pairs, i.user_features, "user_id", "pairs_users"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def input_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Offending input rows, written to a quarantine table and returned from it."""
    i = _inputs(spark, folder)
    report = _violations(i.raw("ratings"), i.raw("users"), i.raw("businesses"), i.raw("checkins"))
    path = run_folder(spark, "quarantine")
    sinks.write_table(report, path)
    return spark.read.parquet(path)


# --- metrics of a fixed stand-in score ----------------------------------------------------

def rating_rmse(spark: SparkSession, folder: str) -> DataFrame:
    return E.rmse(E.stand_in_scores(_inputs(spark, folder).scoring_matrix))


def error_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return E.error_histogram(E.stand_in_scores(_inputs(spark, folder).scoring_matrix))


def mean_baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return E.mean_baseline(i.training_matrix, i.scoring_matrix)


def write_predictions(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    out = run_folder(spark, "stand-in-predictions")
    sinks.write_predictions(E.stand_in_scores(i.scoring_matrix), out)
    return sinks.read_predictions(spark, out)


# --- the model ----------------------------------------------------------------------------------

def _trained(spark: SparkSession, folder: str) -> tuple[RatingInputs, PipelineModel]:
    """The inputs of a folder and a model for scoring them."""
    i = _inputs(spark, folder)
    return i, J.trained_model(i, model_store(spark))


def train_rating_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the model, store it for scoring and return its in-sample predictions."""
    i = _inputs(spark, folder)
    return M.predict(J.train(i, M.FINAL, model_store(spark)), i.stored_training_matrix())


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    i, model = _trained(spark, folder)
    return M.predict(model, i.scoring_matrix)


def holdout_rmse(spark: SparkSession, folder: str) -> DataFrame:
    i, model = _trained(spark, folder)
    return E.holdout_rmse(i.training_matrix, M.predict(model, i.scoring_matrix))


def holdout_error_histogram(spark: SparkSession, folder: str) -> DataFrame:
    i, model = _trained(spark, folder)
    return E.error_histogram(M.predict(model, i.scoring_matrix))


def early_stopping_curve(spark: SparkSession, folder: str) -> DataFrame:
    i, model = _trained(spark, folder)
    return M.early_stopping_curve(model, i.training_matrix, i.scoring_matrix)


def tune_rating_model(spark: SparkSession, folder: str) -> DataFrame:
    return J.tune(_inputs(spark, folder), run_folder(spark, "grid-search"))


# --- whole jobs -------------------------------------------------------------------------------------

def predict_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return J.predict_ratings_job(_inputs(spark, folder), run_folder(spark, "predictions"),
                                 "drop", M.FINAL, model_store(spark))


def predict_ratings_impute_job(spark: SparkSession, folder: str) -> DataFrame:
    return J.predict_ratings_job(_inputs(spark, folder), run_folder(spark, "predictions"),
                                 "impute", M.FINAL, model_store(spark))


def rating_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return J.rating_report_job(_inputs(spark, folder), run_folder(spark, "rating-report"),
                               M.FINAL, model_store(spark))


def tune_and_predict_job(spark: SparkSession, folder: str) -> DataFrame:
    _, preds = J.tune_and_predict_job(_inputs(spark, folder), run_folder(spark, "predictions"),
                                      run_folder(spark, "grid-search"), model_store(spark))
    return preds


def feature_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    return J.feature_tables_job(_inputs(spark, folder), run_folder(spark, "feature-tables"))


def score_with_saved_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train (or reuse) the model, save it, and score from the saved copy in a new session."""
    i, model = _trained(spark, folder)
    path = run_folder(spark, "saved-model")
    model.save(path)
    fresh = spark.newSession()
    return J.score_with_saved_model_job(fresh, RatingInputs(fresh, folder), path,
                                        run_folder(spark, "predictions"))


def feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each feature in the trained model, ranked."""
    _, model = _trained(spark, folder)
    rows = sorted(M.feature_importances(model), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(n, w, k + 1) for k, (n, w) in enumerate(rows)],
                                 "feature string, importance double, rank int")


def cold_start_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the imputed predictions by whether user and business were known."""
    i, model = _trained(spark, folder)
    flagged = X.imputed_matrix(i.pairs, i.user_features, i.profile, i.user_means, i.business_means)
    scored = M.predict(model, flagged, ("_user_known", "_business_known"))
    return E.grouped_rmse(scored.withColumnRenamed("_user_known", "user_known")
                          .withColumnRenamed("_business_known", "business_known"),
                          ["user_known", "business_known"])


def profile_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return Q.profile_rating_gap(i.ratings, i.users, i.businesses)


def leak_free_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out error with user and business averages rebuilt from the training ratings."""
    return J.leak_free_report_job(_inputs(spark, folder))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature of the pairs to score has moved from the training data."""
    i = _inputs(spark, folder).materialise_entities()
    return drift.feature_drift(i.training_matrix, i.scoring_matrix)


def explain_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every prediction broken down into what each feature added or took away."""
    i, model = _trained(spark, folder)
    return explain_predictions(model, i.scoring_matrix)


def prediction_intervals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every prediction with the range that holds nine of ten true ratings."""
    i, model = _trained(spark, folder)
    return J.prediction_intervals_job(i, model)


def ranking_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often the model, and the displayed rating, order two businesses as their user does."""
    i, model = _trained(spark, folder)
    scored = M.predict(model, i.scoring_matrix, extra=("stars_biz",))
    return E.ranking_report(scored, {"model_accuracy": "prediction", "displayed_accuracy": "stars_biz"})


def split_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings cut into a training and a hold-out part, each written as a CSV folder."""
    return write_split(_inputs(spark, folder).ratings, run_folder(spark, "split-ratings"))


def attribute_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every attribute value of the business profiles, how often it occurs and its mean stars."""
    return attributes.attribute_values(_inputs(spark, folder).businesses)


# --- collaborative filtering and recommendations ----------------------------------------------

def similar_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """The ten businesses most similar to each one by how the same users rated them."""
    return similar.similar_businesses(similar.kept(similar.rating_deviations(_inputs(spark, folder).ratings)))


def latent_factor_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict pairs from tastes learned from the ratings alone, without any profile."""
    i, out = _inputs(spark, folder), run_folder(spark, "latent-factors")
    factors.learn_factors(i.ratings, out)
    return factors.factor_scores(i.pairs, out)


def recommend_businesses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten open businesses for every user that they haven't rated and should like."""
    i = _inputs(spark, folder).materialise_entities()
    return J.recommend_businesses_job(i, J.trained_model(i, model_store(spark)))


def hybrid_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether mixing item-based estimates into the model's predictions helps."""
    i = _inputs(spark, folder).materialise_entities()
    return J.hybrid_report_job(i, J.trained_model(i, model_store(spark)))


def item_based_cf_scores(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return item_cf.item_based_scores(i.ratings, i.pairs)
