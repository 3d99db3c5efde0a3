"""Incremental updates to a cache replay as new requests or clears arrive, including arbitrarily late ones.

Results are stored as a changelog: a row with ``sign`` 1 is an insertion, and the same row with -1 is its
retraction. The table is append-only, and counts are computed by summing the signs.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wagemill.operators.cache import CACHE_LIFETIME, hits_across_clears, replay_cache
from wagemill.operators.joins import lookup_join
from wagemill.session import materialize

SIGN_COLUMN = "sign"


def as_insertions(df: DataFrame) -> DataFrame:
    """Mark the rows as insertions (sign 1)."""
    return df.withColumn(SIGN_COLUMN, lit(1))


def as_retractions(df: DataFrame) -> DataFrame:
    """Mark the rows as retractions (sign -1)."""
    return df.withColumn(SIGN_COLUMN, lit(-1))


def consolidate_changes(changes: DataFrame) -> DataFrame:
    """Sum the signs of identical rows and drop the rows that net to zero."""
    net_changes = changes.groupBy(*changes.drop(SIGN_COLUMN).columns).agg(
        F.sum(SIGN_COLUMN).cast("int").alias(SIGN_COLUMN)
    )
    return net_changes.filter(col(SIGN_COLUMN) != 0)


def compute_cache_changes(
    history: DataFrame,
    requests: DataFrame,
    clears: DataFrame | None = None,
    lifetime: timedelta = CACHE_LIFETIME,
) -> DataFrame:
    """Return the changes that update ``history`` to a replay of both its own requests and the new ``requests``.

    ``history`` is a changelog of ``replay_cache`` results, starting one lifetime before the oldest new request.
    Hits do not change the cache state, so new requests are replayed with only the previous misses for their keys.
    A key's later hits are replayed as well only if a late request turns one of those misses into a hit.
    """

    def replay_with(previous_requests: DataFrame) -> DataFrame:
        return replay_cache(
            requests.unionByName(previous_requests, allowMissingColumns=True),
            clears,
            lifetime,
        )

    is_hit = col("from_cache")
    join_kwargs = {"on": ["cache_key"], "spread_by": ["request_id"]}
    affected_keys = materialize(requests.select("cache_key").distinct())
    previous_results = materialize(
        consolidate_changes(
            lookup_join(
                history.filter(~is_hit), affected_keys, how="left_semi", **join_kwargs
            )
        )
    )
    new_results = materialize(replay_with(previous_results))

    invalidated_misses = new_results.filter(is_hit).join(
        previous_results, "request_id", "left_semi"
    )
    invalidated_keys = materialize(
        invalidated_misses.groupBy("cache_key").agg(F.min("request_ts").alias("since"))
    )
    if not invalidated_keys.isEmpty():
        hits = lookup_join(
            history.filter(is_hit), invalidated_keys, how="inner", **join_kwargs
        )
        later_hits = consolidate_changes(
            hits.filter(col("request_ts") >= col("since")).drop("since")
        )
        previous_results = materialize(previous_results.unionByName(later_hits))
        new_results = replay_with(previous_results)
    return consolidate_changes(
        as_insertions(new_results).unionByName(as_retractions(previous_results))
    )


def compute_changes_for_clears(
    history: DataFrame,
    requests: DataFrame,
    clears: DataFrame,
    lifetime: timedelta = CACHE_LIFETIME,
) -> DataFrame:
    """Like :func:`compute_cache_changes`, but also retract and replay the hits invalidated by new ``clears``."""
    invalidated_hits = materialize(
        consolidate_changes(hits_across_clears(history, clears))
    )
    retractions = as_retractions(invalidated_hits)
    replay_requests = requests.unionByName(invalidated_hits, allowMissingColumns=True)
    return consolidate_changes(
        compute_cache_changes(
            history.unionByName(retractions), replay_requests, clears, lifetime
        ).unionByName(retractions)
    )
