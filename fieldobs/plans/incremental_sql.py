"""DuckDB SQL for the monthly summary of the incrementally loaded observation store."""

from fieldobs.plans.shared_sql import OBSERVATIONS_CTE

INCREMENTAL_OBSERVATION_LOAD = f"""
WITH {OBSERVATIONS_CTE}
SELECT year, month, count(*) AS observations, count(*) - count(recording_line_no) AS without_recording,
       CASE WHEN max(greatest(received_at, recording_received_at)) < TIMESTAMPTZ '2024-05-15 00:00:00+00' THEN 1
            WHEN max(greatest(received_at, recording_received_at)) < TIMESTAMPTZ '2025-05-15 00:00:00+00' THEN 2
            ELSE 3 END AS last_batch
FROM traced_observations GROUP BY year, month
"""
