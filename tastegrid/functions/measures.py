"""Error metrics and arithmetic helpers shared by the models."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rmse(error: Column) -> Column:
    """Aggregate errors into the root mean squared error.

    Returns null if any error is null, so a model cannot improve its score by skipping rows.
    """
    return F.when(F.count(error) == F.count("*"), F.sqrt(F.avg(error * error)))


def rmse_from_totals(squared_error: Column, n_rows: Column) -> Column:
    """Aggregate per-group squared error sums and row counts into the root mean squared error."""
    mse = F.try_divide(F.sum(squared_error), F.sum(n_rows))
    # For a perfect fit, rounding in the expanded squares can make the MSE slightly negative.
    return F.sqrt(F.abs(mse))


def adjusted_squared_error(
    effect: Column, n_rows: Column, error_sum: Column, sum_squares: Column
) -> Column:
    """Compute the sum of ``(error - effect) ** 2`` from the error count, sum and sum of squares."""
    return sum_squares - effect * (2 * error_sum - n_rows * effect)


def regularized_mean(total: Column, n_rows: Column, penalty: Column | float) -> Column:
    """Compute a mean shrunk towards 0, equivalent to adding ``penalty`` zero-valued rows."""
    return F.try_divide(total, n_rows + penalty)


def zero_if_null(effect: Column | str) -> Column:
    """Replace a null (unfitted) effect with 0."""
    return F.coalesce(effect, F.lit(0))


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two array columns, unrolled to stay in whole-stage codegen."""
    return F.expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(length))
    )


def isolate_codegen(value: Column) -> Column:
    """Return the value unchanged, making a projection compute it in a separate generated method.

    The JVM does not JIT-compile methods over 8,000 bytes, and a long ``dot`` after a few joins
    exceeds that. Spark extracts a long expression into its own method if it is referenced twice.
    """
    return F.greatest(value, value)
