"""Rating predictors, from a random baseline to additive effects plus matrix factorization."""
