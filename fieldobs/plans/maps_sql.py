"""DuckDB SQL for the species maps."""

from fieldobs.plans.shared_sql import IN_NATIONAL_BOX, OBSERVATIONS_CTE
from fieldobs.plans.statistics_sql import SLUG

MAPPABLE_CTE = f"""{OBSERVATIONS_CTE},
mappable AS (
    SELECT *, {SLUG} AS slug FROM traced_observations
    WHERE accepted_species IS NOT NULL AND month IN (5, 6, 7) AND {IN_NATIONAL_BOX}
)"""

SPECIES_MAP_EXPORT = f"""
WITH {MAPPABLE_CTE}
SELECT accepted_species, slug, lon, lat, count(*) OVER (PARTITION BY accepted_species) AS map_total
FROM mappable QUALIFY user_anon IS NOT NULL
"""

SPECIES_MAP_TOTALS = f"""
WITH {MAPPABLE_CTE}
SELECT accepted_species, slug, count(*) AS map_total, count(user_anon) AS points FROM mappable GROUP BY ALL
"""
