"""DuckDB SQL for the data bank release and the generalised public occurrences."""

from fieldobs.plans.shared_sql import (
    CLEAN_CTE,
    IN_NATIONAL_BOX,
    FEEDBACK_LABEL,
    PROJECTED_CTE,
    VALID_DATE,
)
from fieldobs.plans.taxonomy_sql import UPSERT_SPECIES_LIST
from fieldobs.plans.updates_sql import LATEST_IDENTIFICATIONS, UPSERT_RECORDINGS

_RELEASE_QUERY = f"""
SELECT result_id,
       struct_pack(rec_id, user_anon, date := {VALID_DATE}, lat, lon, accepted_species, identifier, prediction) AS row
FROM ({LATEST_IDENTIFICATIONS}) JOIN ({UPSERT_RECORDINGS}) USING (rec_id) JOIN ({UPSERT_SPECIES_LIST}) USING (species)
WHERE prediction > 0.9 AND NOT isnan(prediction) AND {FEEDBACK_LABEL} IS DISTINCT FROM 0 AND identifier IS NOT NULL
  AND user_anon IS NOT NULL AND {VALID_DATE} IS NOT NULL AND {IN_NATIONAL_BOX}
"""

_BEFORE_CUTOFF = "epoch_us(received_at) < epoch_us(TIMESTAMP '2025-05-15')"

DATA_BANK_RELEASE = f"""
WITH early_identifications AS (FROM identifications WHERE {_BEFORE_CUTOFF}),
early_recordings AS (FROM recordings WHERE {_BEFORE_CUTOFF}),
no_uploads AS (FROM upload_lines LIMIT 0),
no_names AS (FROM app_species LIMIT 0),
earlier AS (
    WITH identifications AS (FROM early_identifications), recordings AS (FROM early_recordings),
         upload_lines AS (FROM no_uploads), app_species AS (FROM no_names)
    {_RELEASE_QUERY}
),
latest AS ({_RELEASE_QUERY})
SELECT result_id,
       CASE WHEN earlier.result_id IS NULL THEN 'insert' WHEN latest.result_id IS NULL THEN 'delete'
            WHEN latest.row IS DISTINCT FROM earlier.row THEN 'update' ELSE 'unchanged' END AS action,
       unnest(coalesce(latest.row, earlier.row))
FROM latest FULL JOIN earlier USING (result_id)
"""


def _assign_cell_size_sql(size_km: int, relation: str) -> str:
    """Build a subquery that fills null ``cell_km`` with ``size_km`` where the cell of that size has enough users."""
    cell_key = f"accepted_species, year, cell_km, floor(northing / {1000 * size_km}), floor(easting / {1000 * size_km})"
    size_expr = f"if(count(DISTINCT user_anon) OVER (PARTITION BY {cell_key}) >= 3, {size_km}, NULL)"
    return f"(SELECT * REPLACE (coalesce(cell_km, {size_expr}) AS cell_km) FROM {relation})"


GENERALISED_PUBLIC_OCCURRENCES = f"""
WITH {CLEAN_CTE}, {PROJECTED_CTE},
placed AS (
    SELECT accepted_species, year({VALID_DATE})::INTEGER AS year, user_anon, northing, easting, NULL::INTEGER AS cell_km
    FROM clean JOIN projected USING (lat, lon) WHERE {VALID_DATE} IS NOT NULL
)
SELECT accepted_species, year, cell_km,
       floor(northing / (1000 * cell_km))::INTEGER AS n, floor(easting / (1000 * cell_km))::INTEGER AS e,
       count(*) AS observations, count(DISTINCT user_anon) AS users
FROM {_assign_cell_size_sql(100, _assign_cell_size_sql(50, _assign_cell_size_sql(10, _assign_cell_size_sql(1, "placed"))))}
GROUP BY ALL
"""
