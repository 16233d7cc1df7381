"""DuckDB SQL for the per-stage row counts of a full run with one restart."""

from fieldobs.plans.atlas_sql import ATLAS_CANDIDATES
from fieldobs.plans.density_sql import HEX_DENSITY
from fieldobs.plans.ingest_sql import ASSIGN_GRID_SQUARES, INGEST_OBSERVATIONS
from fieldobs.plans.maps_sql import SPECIES_MAP_EXPORT
from fieldobs.plans.statistics_sql import MONTHLY_SPECIES_PROFILE, SPECIES_COUNTS

FULL_RUN_WITH_RESTART = f"""
SELECT 'ingest_observations' AS stage, count(*) AS row_count, 1 AS finished_in_run FROM ({INGEST_OBSERVATIONS})
UNION ALL SELECT 'assign_grid_squares', count(*), 1 FROM ({ASSIGN_GRID_SQUARES})
UNION ALL SELECT 'species_counts', count(*), 2 FROM ({SPECIES_COUNTS})
UNION ALL SELECT 'monthly_species_profile', count(*), 2 FROM ({MONTHLY_SPECIES_PROFILE})
UNION ALL SELECT 'species_map_export', count(*), 2 FROM ({SPECIES_MAP_EXPORT})
UNION ALL SELECT 'hex_density', count(*), 2 FROM ({HEX_DENSITY})
UNION ALL SELECT 'atlas_candidates', count(*), 2 FROM ({ATLAS_CANDIDATES})
"""
