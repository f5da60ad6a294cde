"""Retrain the hybrid model on new ratings, and promote it only if it beats the serving model.

The registry stores every trained model and every promotion decision::

    output/models/000001-first/...
    output/models/000002-candidate.<digest>/...
    output/decisions/000001-candidate.<digest>/predictions, decision.json

The latest committed decision identifies the serving model, so promotion is atomic.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.defaults import FACTOR_PASSES, FACTOR_SEED
from tastegrid.functions.measures import rmse
from tastegrid.models.factorization import FactorSettings
from tastegrid.models.hybrid import HybridModel
from tastegrid.operators.events import deduplicate_events, is_valid
from tastegrid.plans.current_ratings import merged_ratings
from tastegrid.sources.dataset import MOVIE_COLUMNS, PAIR_KEYS, RATING_COLUMNS
from tastegrid.sources.folders import Folder
from tastegrid.sources.outputs import (
    VersionedOutput,
    content_digest,
    fingerprint,
    table_digest,
)
from tastegrid.sources.scratch import Scratch, materialize, scratch_scope

DECISION_FILE = "decision.json"
# Models are evaluated on the last four weeks of events.
TEST_HOURS = 672


class ModelRegistry:
    """A registry of saved hybrid ``models`` and their promotion ``decisions`` under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.models = VersionedOutput(spark, f"{path}/models")
        self.decisions = VersionedOutput(spark, f"{path}/decisions")

    def in_service(self) -> Folder | None:
        """Return the serving model's folder, or None if the registry is empty.

        This is the model selected by the latest decision, falling back to the first model.
        """
        if self.decisions.versions:
            return (
                self.models.root
                / self.decisions.latest().read_json(DECISION_FILE)["in_service"]
            )
        return self.models.versions[0].folder if self.models.versions else None

    def challenge(
        self, label: str, train_fn: Callable[[Folder], object], test_df: DataFrame
    ) -> Folder:
        """Save a candidate, evaluate it against the serving model, and return the decision folder.

        Steps already completed under this label are skipped. Promotion requires a strictly lower
        RMSE, so a candidate is never promoted on an empty test set.
        """
        candidate = self.models.once(label, train_fn)
        return self.decisions.once(label, partial(self._decide, candidate, test_df))

    def _decide(
        self, candidate: Folder, test_df: DataFrame, decision_folder: Folder
    ) -> None:
        model_folders = {"serving": self.in_service(), "candidate": candidate}
        for role, model_folder in model_folders.items():
            column_mapping = {
                name: f"{role}_{name}" for name in ("additive", "prediction")
            }
            predictions = (
                HybridModel.load(model_folder).predict(test_df).drop("is_cold")
            )
            test_df = materialize(predictions.withColumnsRenamed(column_mapping))
        rmse_exprs = (
            rmse(F.col("rating") - F.col(f"{role}_prediction"))
            for role in model_folders
        )
        n_test, serving_rmse, candidate_rmse = test_df.agg(
            F.count("*"), *rmse_exprs
        ).first()
        promoted = (
            None not in (serving_rmse, candidate_rmse) and candidate_rmse < serving_rmse
        )

        decision_folder.write(
            "predictions", test_df.withColumn("promoted", F.lit(promoted))
        )
        versions = {
            role: model_folder.path.rpartition("/")[2]
            for role, model_folder in model_folders.items()
        }
        outcome = {
            "n_test": n_test,
            "serving_rmse": serving_rmse,
            "candidate_rmse": candidate_rmse,
            "promoted": promoted,
            "in_service": versions["candidate" if promoted else "serving"],
        }
        decision_folder.write_json(DECISION_FILE, versions | outcome)


def retrain_and_promote(
    ratings: DataFrame,
    movies: DataFrame,
    events: DataFrame,
    output: str,
    test_hours: int = TEST_HOURS,
    settings: FactorSettings = FactorSettings(),
    n_passes: int = FACTOR_PASSES,
    seed: int = FACTOR_SEED,
) -> Folder:
    """Retrain the hybrid model on the history and event feed, and promote it if its RMSE is lower.

    An empty registry is initialized with a model trained on the history alone. Valid events first
    received within ``test_hours`` of the latest are held out from training, and both models are
    compared on their ``predictions`` for them. A rerun on the same inputs resumes unfinished steps
    without adding duplicate versions.
    """
    registry = ModelRegistry(ratings.sparkSession, output)

    def fit_and_save(training: DataFrame, folder: Folder) -> None:
        HybridModel.fit(training, movies, settings, n_passes, seed=seed, save_to=folder)

    if registry.in_service() is None:
        registry.models.once("first", partial(fit_and_save, ratings))

    with scratch_scope():
        received_micros = F.unix_micros("received_at")
        aggregates = {
            "newest": F.max(received_micros),
            "digest": content_digest(*events.columns),
        }
        events, event_stats = Scratch(ratings.sparkSession).write_with_totals(
            "events", deduplicate_events(events.filter(is_valid())), aggregates
        )
        is_test = (
            F.lit(event_stats["newest"]) - received_micros < test_hours * 3_600_000_000
        ).eqNullSafe(True)
        tables = (ratings.select(*RATING_COLUMNS), movies.select(*MOVIE_COLUMNS))
        input_digests = [*map(table_digest, tables), event_stats["digest"]]
        digest = fingerprint(input_digests, test_hours, settings, n_passes, seed)
        return registry.challenge(
            f"candidate.{digest}",
            lambda folder: fit_and_save(
                materialize(merged_ratings(ratings, events.filter(~is_test))), folder
            ),
            events.filter(is_test).select("event_id", *PAIR_KEYS, "rating"),
        )
