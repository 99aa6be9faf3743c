"""Deterministic deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starkeep.functions.columns import quote_identifiers, quote_identifier


def deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Return the greatest row per key. Null keys compare equal, and null values sort lowest.

    Rows are ordered by `order` and then by all remaining columns, so only identical rows tie and
    the result doesn't depend on input order or task retries. If set, `copies` names an extra
    column holding the number of input rows for each key.

    Uses an aggregate rather than a window, so each task shuffles at most one row per key,
    however many duplicates there are.
    """
    order_cols = quote_identifiers(
        dict.fromkeys(name for name in (*order, *df.columns) if name not in key)
    )
    aggregated = df.groupBy(*quote_identifiers(key)).agg(
        expr(f"max(struct({', '.join(order_cols)})) AS _greatest"),
        expr("count(*) AS _copies"),
    )
    select_exprs = [
        quote_identifier(c) if c in key else f"_greatest.{quote_identifier(c)}"
        for c in df.columns
    ]
    if copies:
        select_exprs.append(f"_copies AS {quote_identifier(copies)}")
    return aggregated.selectExpr(*select_exprs)
