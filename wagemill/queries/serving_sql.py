"""The request and cache queries as DuckDB SQL."""

from wagemill.queries.shared_sql import VALIDATED_REQUESTS, REQUEST_INPUTS
from wagemill.schema import MODEL_INPUTS, REQUEST_TYPES

REQUEST_STATUSES = f"SELECT request_id, status, if(status = 'ok', duration, NULL) AS days_open FROM ({VALIDATED_REQUESTS})"

REQUEST_MODEL_INPUTS = (
    f"SELECT request_id, {', '.join(MODEL_INPUTS)} FROM ({REQUEST_INPUTS})"
)

CACHE_RESULTS = f"""
WITH RECURSIVE queued AS MATERIALIZED (
    SELECT request_id, request_ts, dense_rank() OVER (ORDER BY {", ".join(REQUEST_TYPES)}) AS entry,
        row_number() OVER (ORDER BY request_ts, request_id) AS turn,
        least(request_ts + INTERVAL 1 HOUR,
            (SELECT min(cleared_at) FROM cache_clears WHERE cleared_at > request_ts)) AS expiry
    FROM ({VALIDATED_REQUESTS}) WHERE status = 'ok'
),
links AS MATERIALIZED (
    SELECT queued.turn, firsts.turn AS next_turn
    FROM queued ASOF JOIN (SELECT entry, request_ts, min(turn) AS turn FROM queued GROUP BY ALL) AS firsts
        ON queued.entry = firsts.entry AND queued.expiry <= firsts.request_ts
),
misses AS (
    SELECT min(turn) AS turn FROM queued GROUP BY entry
    UNION ALL SELECT next_turn FROM misses JOIN links USING (turn)
)
SELECT queued.request_id, queued.turn <> miss.turn AS from_cache, miss.request_id AS source_request_id,
    miss.request_ts AS answered_at
FROM queued ASOF JOIN (SELECT * FROM queued JOIN misses USING (turn)) AS miss
    ON queued.entry = miss.entry AND queued.turn >= miss.turn
"""

HOURLY_TRAFFIC = f"""
SELECT date_trunc('hour', request_ts) AS hour_start, count(*) AS n_requests,
    count(*) FILTER (status <> 'ok') AS n_rejected,
    count(*) FILTER (from_cache) AS n_hits, count(*) FILTER (NOT from_cache) AS n_misses
FROM ({VALIDATED_REQUESTS}) LEFT JOIN ({CACHE_RESULTS}) USING (request_id) GROUP BY hour_start
"""

CACHE_CLEAR_EFFECTS = f"""
WITH asked AS MATERIALIZED (
    SELECT request_ts, from_cache, dense_rank() OVER (ORDER BY {", ".join(REQUEST_TYPES)}) AS entry
    FROM ({VALIDATED_REQUESTS}) JOIN ({CACHE_RESULTS}) USING (request_id)
), removed AS (
    SELECT clear.clear_id, EXISTS (
        FROM asked AS later
        WHERE later.entry = miss.entry AND later.request_ts >= clear.cleared_at
            AND later.request_ts < miss.request_ts + INTERVAL 1 HOUR
    ) AS asked_again
    FROM asked AS miss JOIN cache_clears AS clear
        ON miss.request_ts < clear.cleared_at AND clear.cleared_at < miss.request_ts + INTERVAL 1 HOUR
    WHERE NOT miss.from_cache
    QUALIFY row_number() OVER (PARTITION BY miss.entry, miss.request_ts ORDER BY clear.cleared_at, clear.clear_id) = 1
)
SELECT clear_id, cleared_at, count(asked_again) AS entries_cleared, count(*) FILTER (asked_again) AS forced_misses
FROM cache_clears LEFT JOIN removed USING (clear_id) GROUP BY ALL
"""
