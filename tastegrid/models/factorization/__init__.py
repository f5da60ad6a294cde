"""Matrix factorization: user and movie factor vectors whose dot product predicts a value.

MLlib's ALS is not used because it has no L1 or separate user and item regularization, supports only
32-bit ids, and gathers all ratings of one movie in a single task.
"""

from pyspark import cloudpickle

from tastegrid.models.factorization import (
    in_step,
    packing,
    search,
    settings,
    sharing,
    tasks,
    updates,
)
from tastegrid.models.factorization.settings import FactorSettings, Trial
from tastegrid.models.factorization.solver import TrialError, descent, trial_errors

__all__ = ["FactorSettings", "Trial", "TrialError", "descent", "trial_errors"]

# Pickle the modules used inside tasks by value so that executors do not need them installed.
for _module in (in_step, packing, search, settings, sharing, tasks, updates):
    cloudpickle.register_pickle_by_value(_module)
