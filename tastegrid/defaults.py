"""Default thresholds, regularization penalties, tuning grids and seeds for the rating study."""

# The rating scale: half stars from 0.5 to 5.
RATING_LEVELS = tuple(half_stars / 2 for half_stars in range(1, 11))

# Quartiles reported in profiles and box plots, keyed by column name.
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A popular movie or heavy user has more than 150 ratings; an active user has at least 150.
MIN_POPULAR_RATINGS = 151
MIN_ACTIVE_RATINGS = 150

# Catalogue features: maximum genres used per movie, and the latest release year for a classic.
MAX_GENRES = 8
LAST_CLASSIC_YEAR = 1980

# Regularization penalties for movie and user effects, and their tuning grid.
LAMBDA_ITEM = 1.75
LAMBDA_USER = 5.0
LAMBDA_GRID = tuple(quarters / 4 for quarters in range(41))

# Data splits for final evaluation and model selection.
HOLDOUT_FRACTION = 0.1
TEST_FRACTION = 0.2
N_FOLDS = 5

# Random seeds for splitting and sampling, and for matrix factorization.
SPLIT_SEED = 1
FACTOR_SEED = 130484

# Factorization training passes for regular runs and for the final model.
FACTOR_PASSES = 20
FINAL_FACTOR_PASSES = 75

# Acceptance threshold: a model's holdout RMSE must be below this value.
TARGET_RMSE = 0.8649
