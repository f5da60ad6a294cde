"""Skew-safe many-to-one joins against lookup tables of any size.

A single movie or user can account for a large share of all ratings. A broadcast join is unaffected
by that skew, but needs a small table. A large table is first pruned to the requested keys, if there
are few. Failing that, the hot keys are salted: AQE skew join handling cannot be relied on, as it
is skipped whenever an aggregation shares the join's partitioning.
"""

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.session import shuffle_partitions
from tastegrid.sources.scratch import materialize

# Fraction of rows sampled to detect hot keys. It affects partitioning, never the result.
HOT_KEY_SAMPLE_FRACTION = 0.02
# Plan nodes with unbounded output, whose size the planner still estimates from their input.
UNKNOWN_SIZE_NODE_PATTERN = re.compile(
    r"^[\s:+-]*(Generate|MapIn|FlatMap|MapPartitions|\w+UDTF)", re.MULTILINE
)
# Temporary column names, with a random suffix to avoid collisions with the caller's columns.
KEY, SALT, N_SALTS = (
    f"_{name}_{uuid.uuid4().hex[:8]}" for name in ("key", "salt", "n_salts")
)


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is known to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    plan = table._jdf.queryExecution().optimizedPlan()
    is_small = int(str(plan.stats().sizeInBytes())) <= threshold
    return is_small and not UNKNOWN_SIZE_NODE_PATTERN.search(plan.treeString())


def ensure_size_stats(table: DataFrame) -> DataFrame:
    """Materialize a table to get accurate size statistics, unless it can already be broadcast.

    The planner estimates an aggregate's size from its input, so per-movie totals look as large as
    the ratings. Once materialized they can be broadcast, which avoids shuffling the ratings.
    """
    return table if fits_broadcast(table) else materialize(table)


def lookup(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``table``, which must have one row per key, and append the table's columns.

    A left lookup keeps unmatched rows and an inner lookup drops them.
    """
    return lookup_all(df, {on if isinstance(on, str) else tuple(on): [table]}, how)


def lookup_with_key_counts(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], key_counts: DataFrame
) -> DataFrame:
    """Run an inner ``lookup`` with precomputed key counts, for an input that is costly to compute.

    ``key_counts`` holds the row ``count`` per key, and may omit rare keys. Hot keys are read from
    it instead of being sampled, so ``df`` is evaluated only for the join itself.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return lookup(df, table, keys, "inner")
    hot_keys = _compute_salts(key_counts.select(F.struct(*keys).alias(KEY), "count"))
    joined = _salted_join(df, [table], keys, "inner", F.broadcast(hot_keys))
    added_columns = [name for name in table.columns if name not in keys]
    return joined.select(*map(_quote_identifier, [*df.columns, *added_columns]))


def lookup_all(
    df: DataFrame,
    tables_by_key: Mapping[str | tuple[str, ...], Sequence[DataFrame]],
    how: str = "left",
) -> DataFrame:
    """Join multiple lookup tables, grouped by join key, shuffling ``df`` at most once per key.

    Hot keys are always sampled from the original ``df``, so no join is run just to plan the next.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup is 'left' or 'inner', not {how!r}")
    joined, added_columns = df, []
    for on, tables in tables_by_key.items():
        keys = [on] if isinstance(on, str) else list(on)
        pruned = [_prune_lookup_table(table, df, keys) for table in tables]
        if large_tables := [table for table, is_small in pruned if not is_small]:
            joined = _salted_join(
                joined, large_tables, keys, how, F.broadcast(_sample_hot_keys(df, keys))
            )
        for table in (table for table, is_small in pruned if is_small):
            joined = joined.join(F.broadcast(table), keys, how)
        added_columns += [
            name for table in tables for name in table.columns if name not in keys
        ]
    return joined.select(*map(_quote_identifier, [*df.columns, *added_columns]))


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _prune_lookup_table(
    table: DataFrame, df: DataFrame, keys: list[str]
) -> tuple[DataFrame, bool]:
    """Prune a large table to the keys in ``df``, if there are few.

    Return the resulting table and whether it can be broadcast.
    """
    if fits_broadcast(table):
        return table, True
    distinct_keys = df.select(*keys).distinct()
    # The planner only estimates the keys' share of the row size, so materialize them to be sure.
    if not fits_broadcast(distinct_keys) or not fits_broadcast(
        distinct_keys := materialize(distinct_keys)
    ):
        return table, False
    table = materialize(table.join(F.broadcast(distinct_keys), keys, "left_semi"))
    return table, fits_broadcast(table)


def _salted_join(
    df: DataFrame,
    tables: list[DataFrame],
    keys: list[str],
    how: str,
    hot_keys: DataFrame,
) -> DataFrame:
    """Join with each hot key's rows spread across salts and its lookup rows replicated per salt."""
    n_salts = F.coalesce(N_SALTS, F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.withColumn(KEY, F.struct(*keys)).join(
            hot_keys, KEY, "left"
        )
        return with_salt_counts.select(
            *map(_quote_identifier, side.columns), salt.alias(SALT)
        )

    # Salting by partition id spreads even identical rows, and is stable across task retries.
    joined = add_salt(df, F.spark_partition_id() % n_salts)
    for table in tables:
        replicated = add_salt(table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
        # Without the hint, the planner would broadcast an input whose size it underestimates.
        joined = joined.join(replicated.hint("merge"), [*keys, SALT], how)
    return joined


def _sample_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Estimate the hot keys and their salt counts from a sample of ``df``."""
    sample = df.select(F.struct(*keys).alias(KEY)).sample(
        HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    return _compute_salts(sample.groupBy(KEY).count())


def _compute_salts(key_counts: DataFrame) -> DataFrame:
    """Return the salt count of each key, including null, that exceeds half a shuffle partition.

    There are fewer such keys than twice the number of shuffle partitions. They are materialized so
    that both sides of the join see the same ones.
    """
    n_partitions = shuffle_partitions(key_counts.sparkSession)
    share = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    salt_counts = key_counts.select(
        KEY, F.ceil(share * 2 * n_partitions).cast("int").alias(N_SALTS)
    )
    return materialize(salt_counts.filter(F.col(N_SALTS) > 1))
