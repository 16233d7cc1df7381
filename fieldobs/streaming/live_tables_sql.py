"""DuckDB reference queries for the contents of the live tables after all input is processed."""

from fieldobs.plans.shared_sql import (
    ATLAS_CTE,
    CLEAN_CTE,
    HEXAGON_DENSITY_CTE,
    START_TIMESTAMP,
    VALID_DATE,
)

STREAM_DAILY_SPECIES_COUNTS = f"""
WITH {CLEAN_CTE}
SELECT heard_on AS date, accepted_species, count(*) AS observations,
       count(*) FILTER (make_timestamp(epoch_us(received_at))::DATE - heard_on > 7) AS late,
       max(prediction) AS best_prediction
FROM (SELECT *, {VALID_DATE} AS heard_on FROM clean) WHERE heard_on IS NOT NULL GROUP BY ALL
"""

STREAM_HEX_DENSITY = f"""
WITH {HEXAGON_DENSITY_CTE}
SELECT hex_row, hex_col, observation_count, make_timestamp(epoch_us(last_received_at)) AS last_received_at FROM density
"""

STREAM_ATLAS_ALERTS = f"""
WITH {ATLAS_CTE}
SELECT DISTINCT ON (n, e, identifier)
       n, e, identifier, finnish_name, line_no, rec_id, prediction, make_timestamp(epoch_us(received_at)) AS received_at
FROM new_to_square ORDER BY received_at, line_no
"""

STREAM_USER_OUTINGS = f"""
WITH started AS (SELECT *, {START_TIMESTAMP} AS began FROM recordings WHERE user_anon IS NOT NULL AND began IS NOT NULL),
paused AS (
    SELECT *, coalesce(epoch(began) - epoch(lag(began) OVER own) > 1800, true) AS opens
    FROM started WINDOW own AS (PARTITION BY user_anon ORDER BY began)
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_anon ORDER BY began) AS outing FROM paused)
SELECT user_anon, min(began) AS first_at, max(began) AS last_at, count(*) AS recordings,
       count(*) FILTER (rec_type = 'point') AS point_counts
FROM numbered GROUP BY user_anon, outing
"""
