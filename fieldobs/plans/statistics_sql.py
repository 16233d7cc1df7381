"""DuckDB SQL for observation counts and distributions."""

from fieldobs.plans.shared_sql import CLEAN_CTE, OBSERVATIONS_CTE

SLUG = "regexp_replace(accepted_species, '[^a-zA-Z0-9]', '_', 'g')"

SPECIES_COUNTS = f"WITH {CLEAN_CTE} SELECT accepted_species, count(*) AS count FROM clean GROUP BY ALL"

CONFIDENCE_HISTOGRAM = f"""
WITH {CLEAN_CTE},
finite AS (SELECT prediction FROM clean WHERE isfinite(prediction)),
extremes AS (SELECT coalesce(min(prediction), 0) AS least, coalesce(max(prediction), 1) AS most FROM finite),
bins AS (
    SELECT least - if(least = most, 0.5, 0) AS low, most + if(least = most, 0.5, 0) AS high,
           unnest(range(100))::INTEGER AS bin
    FROM extremes
),
bounds AS (
    SELECT bin, low + bin * ((high - low) / 100) AS lower, coalesce(lead(lower) OVER (ORDER BY bin), high) AS upper
    FROM bins
)
SELECT *, (SELECT count(*) FROM finite WHERE prediction >= lower AND (prediction < upper OR bin = 99)) AS count
FROM bounds
"""

MONTHLY_SPECIES_PROFILE = f"""
WITH {OBSERVATIONS_CTE},
counts AS (
    SELECT accepted_species, month, count(*) AS count FROM traced_observations
    WHERE user_anon IS NOT NULL AND accepted_species IS NOT NULL AND month IS NOT NULL GROUP BY ALL
),
months AS (SELECT accepted_species, unnest(range(1, 13))::INTEGER AS month FROM counts GROUP BY accepted_species)
SELECT accepted_species, {SLUG} AS slug, month, coalesce(count, 0) AS count
FROM months LEFT JOIN counts USING (accepted_species, month)
"""

TOP_SPECIES_AND_USERS = f"""
WITH {CLEAN_CTE},
counts AS (
    SELECT 'species' AS kind, accepted_species AS name, count(*) AS count FROM clean GROUP BY accepted_species
    UNION ALL
    SELECT 'user', user_anon, count(*) FROM clean GROUP BY user_anon
)
SELECT kind, (row_number() OVER (PARTITION BY kind ORDER BY count DESC, name))::INTEGER AS rank, name, count
FROM counts QUALIFY rank <= 10
"""

SPECIES_SLUG_CATALOG = f"""
WITH named AS (
    SELECT accepted_species, {SLUG} AS slug, count(DISTINCT species) AS app_names
    FROM identifications JOIN species_list USING (species)
    WHERE prediction >= 0.7 AND NOT isnan(prediction) AND accepted_species IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY slug) > 1 AS shares_slug FROM named
"""

APPROX_FREQUENT_USER_SPECIES = f"""
WITH {CLEAN_CTE}
SELECT user_anon, accepted_species, count(*) AS observations, (sum(count(*)) OVER ())::BIGINT AS total
FROM clean GROUP BY user_anon, accepted_species QUALIFY observations * 1000 >= total
"""
