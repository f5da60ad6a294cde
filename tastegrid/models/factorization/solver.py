"""Fit matrix factorizations by alternating user and movie updates. Every pass updates both.

Ratings are partitioned into blocks once and never reshuffled. In each pass, every block solves for
its users' optimal vectors given the movie vectors and accumulates the movie gradients; the movie
vectors then take a proximal gradient step. User vectors are derived from the movie vectors, so they
are neither stored nor shuffled between passes. A user split across several blocks gets the same
vector as if unsplit, by summing the blocks' partial normal equations.

Many trials can share each pass, so a hyperparameter search needs no more stages than a single fit.
"""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.defaults import FACTOR_SEED
from tastegrid.models.factorization import sharing, tasks
from tastegrid.models.factorization.blocks import PartitionedRatings
from tastegrid.models.factorization.settings import Trial, TrialIteration
from tastegrid.operators.lookup import lookup
from tastegrid.session import cached, run_concurrently, use_small_arrow_batches
from tastegrid.sources.scratch import scratch_scope

# Approximate limit on the total rank of trials trained together. Larger searches are split into
# batches that reuse the same blocks.
MAX_SHARED_RANKS = 512


class TrialError(NamedTuple):
    """A trial's validation and training RMSE. Validation excludes cold-start users and movies."""

    trial: Trial
    n_passes: int
    n_scored: int = 0
    rmse: float | None = None
    n_train: int = 0
    train_rmse: float | None = None


class GradientDescentSolver:
    """Solver that trains a batch of trials on partitioned ratings.

    Movie vectors are initialized randomly or from the ``factors`` column of ``items``. They are the
    only training state, so a fit can resume from the vectors saved after ``n_done`` passes.
    """

    def __init__(
        self,
        ratings: PartitionedRatings,
        trials: Sequence[Trial],
        seed: int,
        items: DataFrame | None = None,
        n_done: int = 0,
    ):
        self._dealt = ratings
        self._trials = trials
        self._n_done = n_done
        self._n_passes = n_done
        self.means = [ratings.means[fold] for _, fold in trials]
        keys_df = ratings.shared_keys(trials)
        # Each row holds a whole block, so the default Arrow batch size would load too many at once.
        use_small_arrow_batches(keys_df.sparkSession)
        if items is None:
            init_fn = partial(tasks.start_shared, self._turns(), seed)
        else:
            keys_df = _with_item_vectors(keys_df, items, _total_rank(trials))
            init_fn = tasks.as_shared
        if (
            n_bytes := _estimate_sums_bytes(ratings, trials)
        ) <= sharing.MAX_BROADCAST_BYTES:
            self._shared = sharing.BroadcastVectors(ratings, keys_df, init_fn, n_bytes)
        else:
            self._shared = sharing.JoinedVectors(ratings, keys_df, init_fn)

    def run(self, after_passes: Collection[int]) -> list[TrialError]:
        """Train up to ``max(after_passes)`` passes, evaluating all trials at each listed pass."""
        return list(chain.from_iterable(self.measurements(after_passes)))

    def measurements(self, after_passes: Collection[int]) -> Iterator[list[TrialError]]:
        """Yield the evaluations of ``run`` lazily, training only when the next one is requested."""
        if min(after_passes, default=0) < 1:
            raise ValueError("A factorization needs at least one pass.")
        if min(after_passes) < self._n_done:
            raise ValueError(f"This fit has made {self._n_done} passes already.")
        self._n_passes = max(after_passes)
        for n_done in range(self._n_done, self._n_passes + 1):
            self._n_done = n_done
            trial_states = self._turns()
            should_evaluate = n_done in after_passes
            self._fit_split_users(trial_states)
            block_fn = partial(
                tasks.visit_block,
                trial_states,
                should_evaluate,
                n_done < self._n_passes,
            )
            sums_df = self._shared.visit(self._dealt.blocks, block_fn, tasks.SUMS)
            totals = self._shared.absorb(
                sums_df, partial(tasks.move_side, "item", trial_states)
            )
            if should_evaluate:
                yield list(
                    self._errors(
                        totals.reshape(-1, 4).tolist() or [[0] * 4] * len(trial_states)
                    )
                )

    def vectors(self, side: str) -> DataFrame:
        """Return a single trial's current user or item vectors as ``<side>_id, n, factors``."""
        vectors_df = (
            self._users()
            if side == "user"
            else self._shared.table().filter("side = 'item'")
        )
        return vectors_df.selectExpr(f"key_id AS {side}_id", "n[0] AS n", "factors")

    def items_by_trial(self) -> dict[Trial, DataFrame]:
        """Return each trial's current movie vectors as ``item_id, factors``."""
        items_df = self._shared.table().filter("side = 'item'")
        offset = 1
        trial_dfs = {}
        for trial in self._trials:
            factors = F.slice("factors", offset, trial.settings.rank).alias("factors")
            trial_dfs[trial] = items_df.select(
                F.col("key_id").alias("item_id"), factors
            )
            offset += trial.settings.rank
        return trial_dfs

    def _users(self) -> DataFrame:
        trial_states = self._turns()
        self._fit_split_users(trial_states)
        blocks_df = self._dealt.blocks.filter("NOT is_split")
        unsplit_users_df = self._shared.visit(
            blocks_df, partial(tasks.whole_users, trial_states), tasks.SHARED
        )
        if not self._dealt.n_split:
            return unsplit_users_df
        return self._shared.table().filter("side = 'user'").union(unsplit_users_df)

    def _turns(self) -> list[TrialIteration]:
        n_done = self._n_done
        return [
            TrialIteration(
                settings.warmed_up(n_done, self._n_passes),
                fold,
                mean or 0.0,
                n_done + 1,
            )
            for (settings, fold), mean in zip(self._trials, self.means)
        ]

    def _fit_split_users(self, trial_states: list[TrialIteration]) -> None:
        if self._dealt.n_split:
            block_fn = partial(tasks.sum_split_users, trial_states)
            sums_df = self._shared.visit(
                self._dealt.blocks.filter("is_split"), block_fn, tasks.SUMS
            )
            self._shared.absorb(sums_df, partial(tasks.move_side, "user", trial_states))

    def _errors(self, totals: list[list[float]]) -> Iterator[TrialError]:
        for trial, (n_train, train_sse, n_scored, val_sse) in zip(self._trials, totals):
            val_metrics = int(n_scored), (
                math.sqrt(val_sse / n_scored) if n_scored else None
            )
            train_metrics = int(n_train), (
                math.sqrt(train_sse / n_train) if n_train else None
            )
            yield TrialError(trial, self._n_done, *val_metrics, *train_metrics)


@contextmanager
def descent(
    rows: DataFrame,
    trials: Sequence[Trial],
    seed: int = FACTOR_SEED,
    items: DataFrame | None = None,
    n_done: int = 0,
) -> Iterator[GradientDescentSolver]:
    """Yield a ``GradientDescentSolver`` that is valid until the ``with`` block exits.

    ``rows`` has columns ``user_id, item_id, fold, value``. It is scanned several times before the
    first pass, so materialize it if it is expensive to compute.
    """
    with scratch_scope():
        ratings = PartitionedRatings(rows, trials, _total_rank(trials))
        with _cache_blocks(ratings, [trials]):
            yield GradientDescentSolver(ratings, trials, seed, items, n_done)


def trial_errors(
    rows: DataFrame,
    trials: Sequence[Trial],
    after_passes: Collection[int],
    seed: int = FACTOR_SEED,
    on_batch: Callable[[list[TrialError]], object] | None = None,
    on_items: Callable[[dict[Trial, DataFrame]], object] | None = None,
) -> list[TrialError]:
    """Fit all trials and evaluate them at each pass count in ``after_passes``.

    ``on_batch`` is called with the errors of each completed batch of trials, possibly from multiple
    threads. ``on_items`` likewise receives the batch's ``GradientDescentSolver.items_by_trial``
    DataFrames, which are valid only for the duration of the callback.
    """
    if not trials:
        raise ValueError("A factorization needs at least one trial.")

    def evaluate_batch(batch: Sequence[Trial]) -> list[TrialError]:
        with scratch_scope():
            solver = GradientDescentSolver(ratings, batch, seed)
            errors = solver.run(after_passes)
            if on_items:
                on_items(solver.items_by_trial())
        if on_batch:
            on_batch(errors)
        return errors

    with scratch_scope():
        ratings = PartitionedRatings(rows, trials, MAX_SHARED_RANKS)
        batches = _balance_batches(trials, ratings.layout.n_lanes)
        with _cache_blocks(ratings, batches):
            jobs = [partial(evaluate_batch, batch) for batch in batches]
            errors = chain(
                *run_concurrently(rows.sparkSession, jobs, ratings.layout.n_lanes)
            )
    return sorted(errors, key=lambda error: (trials.index(error.trial), error.n_passes))


def _balance_batches(trials: Sequence[Trial], concurrency: int) -> list[list[Trial]]:
    n_batches = concurrency * math.ceil(
        _total_rank(trials) / MAX_SHARED_RANKS / concurrency
    )
    batches = [[] for _ in range(min(n_batches, len(trials)))]
    for trial in sorted(trials, key=lambda trial: -trial.settings.rank):
        min(batches, key=_total_rank).append(trial)
    return batches


def _cache_blocks(
    ratings: PartitionedRatings, batches: Sequence[Sequence[Trial]]
) -> AbstractContextManager:
    """Cache the blocks, pre-partitioning them if a join is needed so Spark can skip the shuffle."""
    if (
        max(_estimate_sums_bytes(ratings, batch) for batch in batches)
        > sharing.MAX_BROADCAST_BYTES
    ):
        ratings.blocks = ratings.layout.spread(ratings.blocks).sortWithinPartitions(
            "block"
        )
    return cached(ratings.blocks)


def _total_rank(trials: Sequence[Trial]) -> int:
    return sum(trial.settings.rank for trial in trials)


def _estimate_sums_bytes(ratings: PartitionedRatings, trials: Sequence[Trial]) -> int:
    ranks = [trial.settings.rank for trial in trials]
    return tasks.estimate_sums_bytes(ranks, ratings.n_items, ratings.n_split)


def _with_item_vectors(
    keys_df: DataFrame, items: DataFrame, total_rank: int
) -> DataFrame:
    item_vectors_df = items.selectExpr("'item' AS side", "item_id AS key_id", "factors")
    zero_vector = F.array_repeat(F.lit(0).cast("float"), total_rank)
    return lookup(keys_df, item_vectors_df, sharing.KEY).withColumn(
        "factors", F.coalesce("factors", zero_vector)
    )
