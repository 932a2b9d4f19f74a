"""The typed inputs and shared feature frames of one data folder.

``RatingInputs`` reads each stored table once, with its declared schema, and
builds the shared feature frames lazily, so a job that needs only the
business profile never plans the rating scan.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ratecast.operators import features as X
from ratecast.session import DEFAULT_AS_OF, checkpoint_dir, configure_session
from ratecast.sources import tables as S


class RatingInputs:
    """Typed tables and feature frames of the folder ``folder``."""

    def __init__(self, spark: SparkSession, folder: str,
                 as_of: str | datetime = DEFAULT_AS_OF) -> None:
        self.spark = configure_session(spark)
        self.folder = folder
        self.as_of = as_of

    def raw(self, name: str) -> DataFrame:
        return S.load_table(self.spark, self.folder, name)

    # typed inputs
    @cached_property
    def ratings(self) -> DataFrame:
        return S.read_ratings(S.spread_partitions(self.raw("ratings")))

    @cached_property
    def pairs(self) -> DataFrame:
        return S.read_pairs(S.spread_partitions(self.raw("pairs")))

    @cached_property
    def users(self) -> DataFrame:
        return S.read_user_profiles(self.raw("users"))

    @cached_property
    def businesses(self) -> DataFrame:
        return S.read_business_profiles(self.raw("businesses"))

    @cached_property
    def checkins(self) -> DataFrame:
        return S.read_checkins(self.raw("checkins"))

    @cached_property
    def photos(self) -> DataFrame:
        return S.read_photos(self.raw("photos"))

    def materialise_entities(self) -> RatingInputs:
        """Compute user features and business profiles once, as reliable checkpoints.

        Jobs join both entity tables several times (training and scoring
        matrices, each after a size check); storing them once avoids parsing
        every attribute object again for each use and cuts their lineage.
        Call before the matrices are first used.
        """
        checkpoint_dir(self.spark)
        self.__dict__["user_features"] = self.user_features.checkpoint(eager=True)
        self.__dict__["profile"] = self.profile.checkpoint(eager=True)
        return self

    def stored_training_matrix(self) -> DataFrame:
        """The training matrix, computed once and kept as a reliable checkpoint."""
        if "_stored_matrix" not in self.__dict__:
            checkpoint_dir(self.spark)
            self.__dict__["_stored_matrix"] = self.training_matrix.checkpoint(eager=True)
        return self.__dict__["_stored_matrix"]

    # feature frames
    @cached_property
    def user_features(self) -> DataFrame:
        return X.user_features(self.users, self.as_of)

    @cached_property
    def business_features(self) -> DataFrame:
        return X.business_features(self.businesses)

    @cached_property
    def profile(self) -> DataFrame:
        return X.business_profile(self.businesses, self.checkins, self.photos)

    @cached_property
    def user_means(self) -> DataFrame:
        return X.user_means(self.user_features)

    @cached_property
    def business_means(self) -> DataFrame:
        return X.business_means(self.business_features)

    @cached_property
    def training_matrix(self) -> DataFrame:
        return X.training_matrix(self.ratings, self.user_features, self.profile)

    @cached_property
    def scoring_matrix(self) -> DataFrame:
        return X.scoring_matrix(self.pairs, self.user_features, self.profile, "drop")

    @cached_property
    def imputed_scoring_matrix(self) -> DataFrame:
        return X.scoring_matrix(self.pairs, self.user_features, self.profile, "impute",
                                self.user_means, self.business_means)


class ExportInputs(RatingInputs):
    """The same inputs read from line-oriented exports.

    ``folder`` holds ratings.csv and users.json, businesses.json, checkins.json and
    photos.json; the pairs to score lie in a CSV file of their own, with or without a
    label.  Each may be one file or a folder of parts.
    """

    def __init__(self, spark: SparkSession, folder: str, pairs_path: str,
                 as_of: str | datetime = DEFAULT_AS_OF) -> None:
        super().__init__(spark, folder, as_of)
        self.pairs_path = pairs_path

    def raw(self, name: str) -> DataFrame:
        if name == "pairs":
            return S.read_ratings_csv(self.spark, self.pairs_path)
        if name == "ratings":
            return S.read_ratings_csv(self.spark, f"{self.folder}/ratings.csv")
        return S.read_profiles_json(self.spark, f"{self.folder}/{name}.json", name)
