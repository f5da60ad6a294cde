"""The additive model: mean rating + movie effect + user effect + era effect.

Each effect is the mean residual after the preceding terms. Movie and user effects are regularized
towards 0, so that a few extreme ratings do not produce an extreme effect.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.defaults import LAMBDA_ITEM, LAMBDA_USER, LAST_CLASSIC_YEAR
from tastegrid.functions.measures import zero_if_null, regularized_mean
from tastegrid.operators.features import release_eras
from tastegrid.operators.lookup import lookup, lookup_all, ensure_size_stats
from tastegrid.operators.summaries import overall_mean, rating_totals
from tastegrid.operators.support import drop_missing_ratings
from tastegrid.session import create_local_dataframe
from tastegrid.sources.dataset import PAIR_KEYS
from tastegrid.sources.folders import Folder
from tastegrid.sources.scratch import Scratch

# Maps each era to its ``is_classic`` flag. Movies without a release year form a separate era.
ERAS = {"classic": 1, "modern": 0, "undated": None}
MODEL_FILE = "additive.json"


class EraEffect(NamedTuple):
    """The mean residual of one era after the movie and user effects."""

    is_classic: int | None
    n_rows: int
    b_era: float


def compute_item_effects(
    totals: DataFrame, lambda_item: float = LAMBDA_ITEM, mu: float | None = None
) -> DataFrame:
    """Add the global mean ``mu`` and the effects ``b_plain`` and ``b_item`` to per-movie totals."""
    global_mean = (
        totals.agg(overall_mean()).scalar() if mu is None else F.lit(float(mu))
    )
    n = F.col("n")
    residual_sum = F.col("rating_sum") - n * F.col("mu")
    return totals.withColumn("mu", global_mean).withColumns(
        {
            "b_plain": regularized_mean(residual_sum, n, 0),
            "b_item": regularized_mean(residual_sum, n, lambda_item),
        }
    )


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model, including the unregularized effects for comparison.

    ``items`` has ``item_id, n_item, rating_sum, b_item, b_item_plain, is_classic``; unrated
    catalogue movies are included so that their era is known. ``users`` has ``user_id, n_user,
    b_user, b_user_plain``.
    """

    mu: float | None
    lambda_item: float
    lambda_user: float
    eras: tuple[EraEffect, ...]
    items: DataFrame
    users: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        movies: DataFrame | None = None,
        lambda_item: float = LAMBDA_ITEM,
        lambda_user: float = LAMBDA_USER,
        *,
        last_classic_year: int = LAST_CLASSIC_YEAR,
        mu: float | None = None,
        item_totals: DataFrame | None = None,
        save_to: Folder | None = None,
    ) -> "AdditiveModel":
        """Fit all terms in two scans of the ratings. Without ``movies`` there is no era term.

        Effects are relative to ``mu``, which defaults to the mean of these ratings. Pass up-to-date
        ``item_totals`` to skip the first scan. Era effects need no extra scan: an era's residual
        sum is its residual sum after movie effects, minus each user's effect times that user's
        rating count in the era.
        """
        folder = save_to or Scratch(ratings.sparkSession)
        ratings = drop_missing_ratings(ratings).select(*PAIR_KEYS, "rating")
        if item_totals is None:
            item_totals = rating_totals(ratings, "item_id")
        effects = compute_item_effects(item_totals, lambda_item, mu)
        if movies is None:
            eras, effects = {}, effects.withColumn(
                "is_classic", F.lit(None).cast("int")
            )
        else:
            movie_eras = release_eras(movies, last_classic_year)
            eras, effects = ERAS, effects.join(movie_eras, "item_id", "full")

        items, item_stats = _write_item_effects(effects, eras, folder)
        mu = item_stats["mu"]
        users, user_stats = _write_user_effects(
            ratings, items, mu, lambda_user, eras, folder
        )
        era_effects = tuple(
            EraEffect(
                flag,
                n_rows,
                (item_stats[f"left_{era}"] - user_stats[f"taken_{era}"]) / n_rows,
            )
            for era, flag in eras.items()
            if (n_rows := item_stats[f"n_{era}"])
        )
        model = cls(mu, lambda_item, lambda_user, era_effects, items, users)
        model._describe(folder)
        return model

    @classmethod
    def load(cls, folder: Folder) -> "AdditiveModel":
        """Load a saved model from a folder."""
        metadata = folder.read_json(MODEL_FILE)
        metadata["eras"] = tuple(EraEffect(**era) for era in metadata["eras"])
        return cls(
            **metadata,
            items=folder.read("item_effects"),
            users=folder.read("user_effects"),
        )

    def save(self, folder: Folder) -> None:
        """Save a copy of the model to a folder. Fitting with ``save_to`` avoids this copy."""
        folder.write_all(item_effects=self.items, user_effects=self.users)
        self._describe(folder)

    def era_effects(self) -> DataFrame:
        """Return the era effects as a DataFrame."""
        schema = "is_classic INT, n_rows BIGINT, b_era DOUBLE"
        return create_local_dataframe(self.items.sparkSession, self.eras, schema)

    def predict(
        self,
        df: DataFrame,
        user_tables: Sequence[DataFrame] = (),
        item_tables: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Add the model terms, rating counts, ``is_cold`` and the unclipped ``prediction``.

        All rows are kept. A cold-start row has a user or movie unseen in training; that effect
        is 0. Additional ``user_tables`` and ``item_tables`` are looked up in the same joins.
        """
        users = [self.users, *user_tables]
        items = [self.items.drop("rating_sum"), *item_tables]
        df = lookup_all(df, {"user_id": users, "item_id": items})
        b_era = F.lit(0.0)
        for era in self.eras:
            b_era = F.when(_is_in_era(era.is_classic), era.b_era).otherwise(b_era)
        lookup_columns = (
            "n_item",
            "b_item",
            "b_item_plain",
            "n_user",
            "b_user",
            "b_user_plain",
        )
        terms = df.withColumns(
            {
                **{name: zero_if_null(name) for name in lookup_columns},
                "mu": F.lit(self.mu).cast("double"),
                "b_era": b_era,
                "is_cold": F.isnull("n_item") | F.isnull("n_user"),
            }
        )
        return terms.withColumn("prediction", F.expr("mu + b_item + b_user + b_era"))

    def residuals(self, ratings: DataFrame) -> DataFrame:
        """Run ``predict`` on the rows that have a rating and add the ``residual``."""
        predicted = self.predict(drop_missing_ratings(ratings))
        return predicted.withColumn("residual", F.col("rating") - F.col("prediction"))

    def residual_triples(self, ratings: DataFrame) -> DataFrame:
        """Return ``user_id, item_id, residual`` as input for matrix factorization."""
        return self.residuals(ratings).select(*PAIR_KEYS, "residual")

    def _describe(self, folder: Folder) -> None:
        scalars = {
            "mu": self.mu,
            "lambda_item": self.lambda_item,
            "lambda_user": self.lambda_user,
        }
        folder.write_json(
            MODEL_FILE, {**scalars, "eras": [era._asdict() for era in self.eras]}
        )


def predict_from_items(
    df: DataFrame, item_totals: DataFrame, lambda_item: float = LAMBDA_ITEM
) -> DataFrame:
    """Add a ``prediction`` of global mean plus movie effect. Rows of unrated movies are dropped."""
    effects = compute_item_effects(item_totals, lambda_item)
    predictions = effects.select("item_id", F.expr("mu + b_item").alias("prediction"))
    return lookup(df, ensure_size_stats(predictions), "item_id", "inner")


def _is_in_era(flag: int | None) -> Column:
    return F.col("is_classic").eqNullSafe(flag)


def _write_item_effects(
    effects: DataFrame, eras: dict, folder: Folder
) -> tuple[DataFrame, dict]:
    """Write the movie effects; return them with ``mu`` and per-era counts and residual sums."""
    renamed = effects.withColumnsRenamed({"n": "n_item", "b_plain": "b_item_plain"})
    residual_sum = F.expr("rating_sum - n_item * (mu + b_item)")
    totals = {"mu": F.max("mu")}
    for era, flag in eras.items():
        totals[f"n_{era}"] = F.sum(F.when(_is_in_era(flag), F.col("n_item")))
        totals[f"left_{era}"] = F.sum(F.when(_is_in_era(flag), residual_sum))
    output_columns = (
        "item_id",
        "n_item",
        "rating_sum",
        "b_item",
        "b_item_plain",
        "is_classic",
    )
    return folder.write_with_totals("item_effects", renamed, totals, output_columns)


def _write_user_effects(
    ratings: DataFrame,
    items: DataFrame,
    mu: float,
    lambda_user: float,
    eras: dict,
    folder: Folder,
) -> tuple[DataFrame, dict]:
    """Write the user effects; return them with the residual sum they explain in each era."""
    centred_rating = F.col("rating") - F.lit(mu)
    n_user = F.count("*")
    effects = (
        lookup(ratings, items, "item_id")
        .groupBy("user_id")
        .agg(
            n_user.alias("n_user"),
            regularized_mean(
                F.sum(centred_rating - F.col("b_item")), n_user, lambda_user
            ).alias("b_user"),
            F.avg(centred_rating - F.col("b_item_plain")).alias("b_user_plain"),
            *(
                F.count_if(_is_in_era(flag)).alias(f"n_{era}")
                for era, flag in eras.items()
            ),
        )
    )
    totals = {
        f"taken_{era}": F.sum(F.col(f"n_{era}") * F.col("b_user")) for era in eras
    }
    output_columns = ("user_id", "n_user", "b_user", "b_user_plain")
    return folder.write_with_totals("user_effects", effects, totals, output_columns)
