"""DuckDB SQL for the observation tables."""

from fieldobs.plans.shared_sql import (
    GRIDDED_CTE,
    IN_NATIONAL_BOX,
    OBSERVATIONS_CTE,
    PROJECTED_CTE,
    TRACE_COLUMNS,
)

INGEST_OBSERVATIONS = f"WITH {OBSERVATIONS_CTE} SELECT * EXCLUDE ({TRACE_COLUMNS}) FROM traced_observations"

ASSIGN_GRID_SQUARES = (
    f"WITH {GRIDDED_CTE} SELECT * EXCLUDE ({TRACE_COLUMNS}) FROM gridded"
)

PROJECT_COORDINATES = f"""
WITH {PROJECTED_CTE}
SELECT line_no, rec_id, northing, easting, n || ':' || e AS square
FROM recordings JOIN projected USING (lat, lon) WHERE {IN_NATIONAL_BOX}
"""
