"""Model evaluation, tuning and comparison."""
