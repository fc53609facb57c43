"""Size-aware, skew-tolerant joins between a large table and a smaller lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.runtime import get_broadcast_threshold, checkpoint


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join ``df`` to ``lookup`` on ``keys``; ``how`` is left, inner, semi or anti.

    ``lookup`` is materialised and measured first. If it fits within
    ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast and ``df`` is never shuffled. Without
    this step, Spark would only detect that an aggregated input is small after shuffling both sides.
    Above the threshold, a sort-merge join is used and adaptive query execution splits skewed
    partitions, which is possible because the materialised lookup is read as a plain scan. In both
    cases ``df`` is read once.
    """
    lookup = checkpoint(lookup)
    hinted_lookup = (
        F.broadcast(lookup) if _fits_broadcast(lookup) else lookup.hint("merge")
    )
    return join_on(df, hinted_lookup, keys, how, nulls_match)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, preserving the left column order. Null-safe if ``nulls_match``."""
    aliases = {key: f"_right_{key}" for key in keys}
    operator = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"`{key}` {operator} `{alias}`" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame of scalar columns fits within the session's broadcast threshold."""
    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return False
    row_bytes = F.lit(8 * (len(df.columns) + 1))
    for name, dtype in df.dtypes:
        if dtype == "string":
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold
