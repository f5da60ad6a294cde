"""Hyperparameters and trial definitions for matrix factorization."""

from dataclasses import dataclass, replace
from typing import NamedTuple

# Sentinel fold ID that matches no row.
NO_FOLD = -1
# Without a warm-up, the full L1 penalty would zero all vectors before they could grow.
L1_WARM_UP_PASSES = 10
# Lower ranks cannot spare two coordinates for bias terms.
MIN_RANK_FOR_OFFSETS = 16


@dataclass(frozen=True)
class FactorSettings:
    """Hyperparameters for a single fit.

    For user vectors p and movie vectors q, the fit minimizes the sum over all rated rows of::

        (value - p.q)**2 / 2 + user_l1 * |p|_1 + user_l2 * |p|**2 / 2
                             + item_l1 * |q|_1 + item_l2 * |q|**2 / 2

    Each pass updates a vector with few ratings by about ``learning_rate`` times its gradient, as
    in stochastic gradient descent. A low learning rate keeps such vectors from overfitting.
    """

    rank: int = 10
    user_l1: float = 0.0
    user_l2: float = 0.1
    item_l1: float = 0.0
    item_l2: float = 0.1
    learning_rate: float = 0.1

    def __post_init__(self) -> None:
        if self.rank < 1 or self.learning_rate <= 0:
            raise ValueError(f"The rank and the learning rate must be positive: {self}")
        if min(self.user_l1, self.user_l2, self.item_l1, self.item_l2) < 0:
            raise ValueError(f"Penalties cannot be negative: {self}")

    def warmed_up(self, completed_passes: int, n_passes: int) -> "FactorSettings":
        """Return a copy with the L1 penalties scaled by the linear warm-up schedule."""
        warm_up_passes = min(L1_WARM_UP_PASSES, n_passes // 2)
        l1_scale = (
            completed_passes / warm_up_passes
            if completed_passes < warm_up_passes
            else 1
        )
        return replace(
            self, user_l1=l1_scale * self.user_l1, item_l1=l1_scale * self.item_l1
        )


class Trial(NamedTuple):
    """One of several fits trained in the same passes, evaluated on its held-out fold."""

    settings: FactorSettings
    held_out_fold: int = NO_FOLD


class TrialIteration(NamedTuple):
    """A trial's state in one pass: effective settings, fold, training mean and pass number."""

    settings: FactorSettings
    held_out_fold: int
    mean: float
    pass_no: int

    @property
    def learns_offsets(self) -> bool:
        """Whether a residual fit is initialized with bias terms to correct noisy baseline effects.

        The effects were estimated on every fold, so any correction looks like error on a held-out
        fold and would penalize higher ranks. Only fits on the full dataset learn these terms.
        """
        return (
            self.held_out_fold == NO_FOLD and self.settings.rank >= MIN_RANK_FOR_OFFSETS
        )
