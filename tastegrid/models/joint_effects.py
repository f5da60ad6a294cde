"""Movie and user effects that are fitted jointly rather than sequentially.

Given the movie effects, each user effect has a closed form. Substituting it leaves a symmetric,
positive definite system with one unknown per movie, which preconditioned conjugate gradients
(Hestenes and Stiefel, 1952) solve in far fewer scans than alternating least squares.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.defaults import LAMBDA_ITEM, LAMBDA_USER
from tastegrid.functions.measures import regularized_mean
from tastegrid.operators.lookup import fits_broadcast, lookup, ensure_size_stats
from tastegrid.operators.summaries import overall_mean, rating_totals
from tastegrid.session import cached, task_count
from tastegrid.sources.dataset import PAIR_KEYS
from tastegrid.sources.folders import Folder
from tastegrid.sources.scratch import Scratch

log = logging.getLogger(__name__)

# The minimum and maximum number of ratings per task in the repeated scans.
RATINGS_PER_TASK_RANGE = (50_000, 4_000_000)


@dataclass(frozen=True)
class JointEffects:
    """A fit that converged after ``n_iterations``. ``effects`` has ``side, key_id, n, effect``."""

    mu: float | None
    n_iterations: int
    effects: DataFrame


def fit_joint_effects(
    ratings: DataFrame,
    lambda_item: float = LAMBDA_ITEM,
    lambda_user: float = LAMBDA_USER,
    *,
    tolerance: float = 1e-9,
    max_iterations: int = 200,
    save_to: Folder | None = None,
) -> JointEffects:
    """Fit movie and user effects by minimizing L2-regularized squared error at a fixed mean.

    The fit has converged when refitting the movies would change no effect by more than
    ``tolerance``. If it has not after ``max_iterations``, that is reported and ``RuntimeError`` is
    raised.
    """
    spark = ratings.sparkSession
    scratch = Scratch(spark)
    output_folder = save_to or Scratch(spark)
    effects = None
    items, totals = scratch.write_with_totals(
        "items",
        rating_totals(ratings, "item_id"),
        {"mu": overall_mean(), "n_ratings": F.zeroifnull(F.sum("n"))},
    )
    centered_rating = F.col("rating_sum") / F.col("n") - F.lit(totals["mu"])
    pairs = rating_totals(ratings, *PAIR_KEYS).select(
        *PAIR_KEYS, "n", centered_rating.alias("surplus")
    )
    # A user has at most one pair per movie, so with few movies every user fits in one task.
    partition_by_user = fits_broadcast(items)
    partition_keys = ["user_id"] if partition_by_user else PAIR_KEYS
    pairs = pairs.repartition(
        task_count(spark, totals["n_ratings"], *RATINGS_PER_TASK_RANGE), *partition_keys
    )

    with cached(pairs.sortWithinPartitions("user_id")) as pairs:
        system = _ItemNormalEquations(
            pairs, partition_by_user, lambda_item, lambda_user
        )
        solution, n_iterations, converged = system.solve(
            scratch, tolerance, max_iterations
        )
        if converged:
            effects = output_folder.write("effects", system.both_sides(solution))
    scratch.discard()

    report = {"mu": totals["mu"], "n_iterations": n_iterations, "settled": converged}
    output_folder.write_json("fit.json", report)
    log.info("Joint effects: %s", report)
    if not converged:
        raise RuntimeError(
            f"The effects have not settled after {n_iterations} iterations."
        )
    return JointEffects(totals["mu"], n_iterations, effects)


@dataclass(frozen=True)
class _ItemNormalEquations:
    """The normal equations of the movie effects, over rated pairs with their counts ``n``."""

    pairs: DataFrame
    by_user: bool
    lambda_item: float
    lambda_user: float

    def solve(
        self, scratch: Folder, tolerance: float, max_iterations: int
    ) -> tuple[DataFrame, int, bool]:
        """Return the movie effects, the iteration count, and whether the solver converged.

        Per movie, the ``gap`` column is the residual and ``direction`` is the search direction.
        Each iteration writes these once, and computes its dot products in the same pass.
        """
        residual = F.col("gap")
        direction = F.col("direction")
        matvec = F.col("response")
        diagonal = F.col("n") + self.lambda_item
        aggregates = {
            "largest_move": F.max(F.abs(residual) / diagonal),
            "gap_gap": F.sum(residual * residual / diagonal),
            "gap_response": F.sum(residual * matvec / diagonal),
            "response_response": F.sum(matvec * matvec / diagonal),
            "curvature": F.sum(direction * matvec),
        }
        initial_state = self._left_by_users(
            self.pairs, F.col("surplus")
        ).withColumnRenamed("left", "gap")
        initial_state = initial_state.withColumns(
            {"effect": F.lit(0.0), "direction": residual / diagonal}
        )
        state = scratch.write("start", initial_state)
        for iteration in range(max_iterations):
            state, totals = scratch.write_with_totals(
                f"step-{iteration}", self._respond(state), aggregates
            )
            if (totals["largest_move"] or 0) <= tolerance:
                return state, iteration, True
            step = totals["gap_gap"] / totals["curvature"]
            sq_norm_delta = step * (
                step * totals["response_response"] - 2 * totals["gap_response"]
            )
            new_sq_norm = max(totals["gap_gap"] + sq_norm_delta, 0)
            new_residual = residual - step * matvec
            state = state.select(
                "item_id",
                "n",
                (F.col("effect") + step * direction).alias("effect"),
                new_residual.alias("gap"),
                (
                    new_residual / diagonal
                    + new_sq_norm / totals["gap_gap"] * direction
                ).alias("direction"),
            )
        return state, max_iterations, False

    def both_sides(self, solution: DataFrame) -> DataFrame:
        """Return the union of the movie effects and the user effects derived from them."""
        pairs = lookup(self.pairs, solution.select("item_id", "effect"), "item_id")
        users = self._user_effects(pairs, F.col("surplus") - F.col("effect"))
        items = solution.select(F.lit("item"), "item_id", "n", "effect")
        return items.union(users.select(F.lit("user"), "*")).toDF(
            "side", "key_id", "n", "effect"
        )

    def _user_effects(self, pairs: DataFrame, value: Column) -> DataFrame:
        """Compute each user's regularized mean of a per-pair value."""
        b_user = regularized_mean(
            F.sum(F.col("n") * value), F.sum("n"), self.lambda_user
        )
        return pairs.groupBy("user_id").agg(
            F.sum("n").alias("n_user"), b_user.alias("b_user")
        )

    def _respond(self, state: DataFrame) -> DataFrame:
        """Add ``response``, the product of the system matrix and the search direction."""
        pairs = lookup(self.pairs, state.select("item_id", "direction"), "item_id")
        residual_sums = self._left_by_users(pairs, F.col("direction")).drop("n")
        matvec = F.col("left") + self.lambda_item * F.col("direction")
        return (
            residual_sums.join(state, "item_id")
            .withColumn("response", matvec)
            .drop("left")
        )

    def _left_by_users(self, pairs: DataFrame, value: Column) -> DataFrame:
        """Sum a per-pair value by movie, weighted by ``n``, after subtracting the user effects."""
        n = F.col("n")
        if self.by_user:
            user_window = Window.partitionBy("user_id")
            b_user = regularized_mean(
                F.sum(n * value).over(user_window),
                F.sum(n).over(user_window),
                self.lambda_user,
            )
            pairs = pairs.withColumn("b_user", b_user)
        else:
            pairs = lookup(
                pairs, ensure_size_stats(self._user_effects(pairs, value)), "user_id"
            )
        residual_sum = F.sum(n * (value - F.col("b_user"))).alias("left")
        return pairs.groupBy("item_id").agg(F.sum(n).alias("n"), residual_sum)
