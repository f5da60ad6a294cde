"""Jobs that each tune, train, save or evaluate one type of model.

Factorization tuning jobs store a ``TrialLog`` in their output. When rerun with the same output,
they fit only the trials missing from the log.
"""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.defaults import (
    FACTOR_PASSES,
    FACTOR_SEED,
    FINAL_FACTOR_PASSES,
    LAMBDA_ITEM,
    LAMBDA_USER,
    N_FOLDS,
    SPLIT_SEED,
)
from tastegrid.evaluation.errors import error, score, warm
from tastegrid.evaluation.factor_tuning import (
    SETTING_STEPS,
    STOPPING_FOLD,
    CrossValidation,
    Measure,
    RankSearch,
    SettingsGrid,
    choose_passes,
    choose_rank,
    setting_influence,
    sweep_settings,
)
from tastegrid.evaluation.leaderboard import additive_contest, leaderboard
from tastegrid.evaluation.penalties import PenaltySearch
from tastegrid.evaluation.trial_log import TrialLog
from tastegrid.functions.measures import rmse
from tastegrid.models.additive import AdditiveModel
from tastegrid.models.baselines import random_guess
from tastegrid.models.factorization import (
    FactorModel,
    FactorSettings,
    Trial,
    trial_errors,
)
from tastegrid.models.hybrid import HybridModel
from tastegrid.sources.folders import Folder
from tastegrid.sources.outputs import VersionedOutput
from tastegrid.sources.scratch import materialize

PENALTIES_FILE = "penalties.json"
RANK_FILE = "rank.json"


def guess_at_random(test: DataFrame, output: str, seed: int = SPLIT_SEED) -> Folder:
    """Write random baseline ``predictions`` for the test set, along with their ``score``."""
    predictions = test.withColumn("prediction", random_guess(seed))
    with VersionedOutput(test.sparkSession, output).publish() as folder:
        folder.write_all(predictions=predictions, score=score(predictions))
    return folder


def tune_additive(
    training: DataFrame, test: DataFrame, movies: DataFrame, output: str
) -> Folder:
    """Tune both penalties, save the additive ``model``, then reload it and write its ``score``."""
    with VersionedOutput(training.sparkSession, output).publish() as folder:
        penalties = write_penalties(training, test, folder)
        AdditiveModel.fit(training, movies, **penalties, save_to=folder / "model")
        model = AdditiveModel.load(folder / "model")
        model_params = {"mu": model.mu, **penalties}
        columns = {
            name: F.lit(value).cast("double") for name, value in model_params.items()
        }
        folder.write("score", score(warm(model.predict(test))).withColumns(columns))
    return folder


def compare_additive(
    training: DataFrame, test: DataFrame, movies: DataFrame, output: str
) -> Folder:
    """Write the test RMSE of the eight additive predictors as ``results``."""
    with VersionedOutput(training.sparkSession, output).publish() as folder:
        comparison = additive_contest(
            training, test, movies, AdditiveModel.fit(training, movies)
        )
        folder.write("results", leaderboard(*comparison))
    return folder


def factorize(
    ratings: DataFrame,
    output: str,
    settings: FactorSettings = FactorSettings(),
    n_passes: int = FACTOR_PASSES,
    seed: int = FACTOR_SEED,
) -> Folder:
    """Fit a factorization ``model`` with the given settings and save it with its training curve."""
    with VersionedOutput(ratings.sparkSession, output).publish() as folder:
        FactorModel.fit(
            ratings, settings, n_passes, seed=seed, save_to=folder / "model"
        )
    return folder


def tune_factorization(
    training: DataFrame, test: DataFrame, output: str, search: RankSearch = RankSearch()
) -> Folder:
    """Cross-validate the rank, save the factorization-only ``model`` and write its ``score``."""
    with VersionedOutput(training.sparkSession, output).publish() as folder:
        rank = write_rank(training, "rating", search, folder, TrialLog(output).errors)
        model = fit_at_rank(training, "rating", search, rank, folder / "model")
        n_train = model.item_vectors.agg(F.zeroifnull(F.sum("n"))).scalar()
        metrics = warm(model.predict(test)).agg(
            F.count("*").alias("n_warm"),
            rmse(F.col("rating") - F.lit(model.mean)).alias("mean_rmse"),
            rmse(error()).alias("rmse"),
        )
        summary = metrics.select(
            F.lit(rank).alias("factor_rank"), n_train.alias("n_train"), "*"
        )
        folder.write("score", summary)
    return folder


def search_factorization(
    ratings: DataFrame,
    output: str,
    grid: SettingsGrid = SettingsGrid(),
    n_folds: int = N_FOLDS,
    n_passes: int = FACTOR_PASSES,
    n_final_passes: int = FINAL_FACTOR_PASSES,
    seed: int = FACTOR_SEED,
) -> Folder:
    """Grid-search six hyperparameters, write CV results as ``grid`` and save the best ``model``."""
    with VersionedOutput(ratings.sparkSession, output).publish() as folder:
        cv = CrossValidation.run(
            ratings,
            grid.combinations(),
            n_folds,
            n_passes,
            seed,
            measure=TrialLog(output).errors,
        )
        folder.write("grid", cv.by_candidate(folder.spark))
        FactorModel.fit(
            ratings, cv.best, n_final_passes, seed=seed, save_to=folder / "model"
        )
    return folder


def sweep_factorization(
    training: DataFrame,
    test: DataFrame,
    output: str,
    steps: SettingsGrid = SettingsGrid(**SETTING_STEPS),
    settings: FactorSettings = FactorSettings(),
    n_passes: int = FACTOR_PASSES,
    seed: int = FACTOR_SEED,
) -> Folder:
    """Sweep one hyperparameter at a time and write its test ``errors`` and ``influence``."""
    with VersionedOutput(training.sparkSession, output).publish() as folder:
        evaluator = TrialLog(output).errors
        errors = sweep_settings(
            training, test, asdict(steps), settings, n_passes, seed, evaluator
        )
        folder.write_all(errors=errors, influence=setting_influence(errors))
    return folder


def train_additive(
    ratings: DataFrame,
    movies: DataFrame | None,
    output: str,
    lambda_item: float = LAMBDA_ITEM,
    lambda_user: float = LAMBDA_USER,
) -> Folder:
    """Fit and save an additive ``model``. The era term is omitted if ``movies`` is None."""
    with VersionedOutput(ratings.sparkSession, output).publish() as folder:
        AdditiveModel.fit(
            ratings, movies, lambda_item, lambda_user, save_to=folder / "model"
        )
    return folder


def train_hybrid(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    settings: FactorSettings = FactorSettings(),
    n_passes: int = FACTOR_PASSES,
    seed: int = FACTOR_SEED,
) -> Folder:
    """Fit and save a hybrid ``model`` with the given settings."""
    with VersionedOutput(ratings.sparkSession, output).publish() as folder:
        HybridModel.fit(
            ratings, movies, settings, n_passes, seed=seed, save_to=folder / "model"
        )
    return folder


def train_final_model(
    training: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    output: str,
    lambda_item: float = LAMBDA_ITEM,
    lambda_user: float = LAMBDA_USER,
    search: RankSearch = RankSearch(),
) -> Folder:
    """Save the hybrid ``model`` at its best rank, with holdout ``predictions`` and ``score``."""
    with VersionedOutput(training.sparkSession, output).publish() as folder:
        model_dir = folder / "model"
        additive = AdditiveModel.fit(
            training, movies, lambda_item, lambda_user, save_to=model_dir
        )
        residuals = materialize(additive.residual_triples(training))
        rank = write_rank(
            residuals, "residual", search, folder, TrialLog(output).errors
        )
        fit_at_rank(residuals, "residual", search, rank, model_dir)
        write_holdout_score(HybridModel.load(model_dir), holdout, folder)
    return folder


def write_penalties(
    training: DataFrame, test: DataFrame, folder: Folder
) -> dict[str, float]:
    """Write both tuning curves and the best regularization penalties.

    Falls back to the default penalties if the test set has no warm-start rows.
    """
    item_curve, user_curve = PenaltySearch(training, test).in_turn()
    lambda_item, lambda_user, _ = user_curve.best or (LAMBDA_ITEM, LAMBDA_USER, None)
    penalties = {"lambda_item": lambda_item, "lambda_user": lambda_user}
    spark = folder.spark
    folder.write_all(
        item_curve=item_curve.table(spark), user_curve=user_curve.table(spark)
    )
    folder.write_json(PENALTIES_FILE, penalties)
    return penalties


def write_rank(
    df: DataFrame,
    column: str,
    search: RankSearch,
    folder: Folder,
    evaluator: Measure | None = None,
) -> int:
    """Write the cross-validation errors as ``rank_tuning``, then save and return the best rank.

    Unless a custom ``evaluator`` runs the trials, this also writes the item factors that
    ``fit_at_rank`` can resume from when early stopping is enabled.
    """
    on_items = (
        partial(_write_item_factors, folder) if column in search.stop_early else None
    )
    evaluator = evaluator or partial(trial_errors, on_items=on_items)
    result = choose_rank(df, search, column, evaluator)
    folder.write("rank_tuning", result.folds)
    folder.write_json(RANK_FILE, {"rank": result.rank})
    return result.rank


def fit_at_rank(
    df: DataFrame,
    column: str,
    search: RankSearch,
    rank: int,
    folder: Folder,
    tuning_dir: Folder | None = None,
) -> FactorModel:
    """Fit and save the final model at ``rank``, writing ``pass_tuning`` if early stopping is on.

    ``tuning_dir`` is the output of ``write_rank`` for the same data and search. It only avoids
    repeating training passes.
    """
    settings = search.at_rank(rank)
    n_passes = search.n_final_passes
    if column in search.stop_early:
        table = _item_factors_table_name(rank)
        item_factors = (
            tuning_dir.read(table) if tuning_dir and tuning_dir.has(table) else None
        )
        n_passes, curve = choose_passes(df, rank, search, column, item_factors)
        folder.write("pass_tuning", curve)
    return FactorModel.fit(
        df, settings, n_passes, value=column, seed=search.seed, save_to=folder
    )


def write_holdout_score(model: HybridModel, holdout: DataFrame, folder: Folder) -> None:
    """Write the ``predictions`` for the warm-start holdout rows and their ``score``."""
    rank = F.lit(model.factors.settings.rank)
    predictions = warm(model.predict(holdout)).withColumn("factor_rank", rank)
    folder.write("score", score(folder.write("predictions", predictions)))


def _item_factors_table_name(rank: int) -> str:
    return f"items_at_rank_{rank}"


def _write_item_factors(folder: Folder, items: dict[Trial, DataFrame]) -> None:
    tables = {
        _item_factors_table_name(settings.rank): item_factors
        for (settings, fold), item_factors in items.items()
        if fold == STOPPING_FOLD
    }
    folder.write_all(**tables)
