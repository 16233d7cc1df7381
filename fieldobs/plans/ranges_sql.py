"""DuckDB SQL for the range, effort and community queries."""

from fieldobs.plans.shared_sql import (
    GRIDDED_CTE,
    RECORDING_SPECIES_CTE,
    IN_NATIONAL_BOX,
    PROJECTED_CTE,
    VALID_DATE,
)

# Find the connected components of ``cells`` by propagating the smallest cell ID through neighbours of the same kind.
_PATCHES_CTE = """
neighbours AS MATERIALIZED (
    SELECT kind, a.cell, b.cell AS other
    FROM (SELECT *, unnest([-1, 0, 1]) AS step FROM cells) a JOIN cells b USING (kind)
    WHERE b.cell[1] = a.cell[1] + step AND abs(a.cell[2] - b.cell[2]) <= 1
),
reached AS (
    SELECT kind, cell, cell AS origin FROM neighbours GROUP BY kind, cell HAVING cell = min(other)
    UNION
    SELECT kind, other, origin FROM reached JOIN neighbours USING (kind, cell) WHERE other > origin
),
patches AS (SELECT kind, cell, min(origin) AS patch FROM reached GROUP BY ALL)"""

SQUARE_SURVEY_EFFORT = f"""
WITH {PROJECTED_CTE},
listed AS (SELECT DISTINCT ykj_n AS n, ykj_e AS e FROM atlas_squares WHERE ykj_n IS NOT NULL AND ykj_e IS NOT NULL),
visits AS (
    SELECT n, e, rec_id, user_anon, date FROM recordings JOIN projected USING (lat, lon)
    WHERE rec_id IS NOT NULL AND month({VALID_DATE}) BETWEEN 5 AND 7
),
heard AS (
    SELECT rec_id, identifier FROM identifications JOIN species_list USING (species)
    WHERE prediction >= 0.95 AND NOT isnan(prediction)
)
SELECT n, e, count(DISTINCT rec_id) AS recordings, count(DISTINCT user_anon) AS users, count(DISTINCT date) AS days,
       count(DISTINCT identifier) AS species
FROM listed LEFT JOIN visits USING (n, e) LEFT JOIN heard USING (rec_id) GROUP BY ALL
"""

SQUARE_LIST_COMPLETENESS = f"""
WITH {GRIDDED_CTE},
dated AS (SELECT * FROM breeding WHERE {VALID_DATE} IS NOT NULL),
finds AS (SELECT n, e, identifier, count(DISTINCT date) AS times FROM dated GROUP BY ALL)
SELECT n, e, days, count(*) AS species, count(*) FILTER (times = 1) AS found_once,
       count(*) FILTER (times = 2) AS found_twice,
       species + (1 - 1 / days) * found_once * (found_once - 1) / (2 * found_twice + 2) AS estimated_species,
       species / estimated_species AS completeness
FROM finds JOIN (SELECT n, e, count(DISTINCT date) AS days FROM dated GROUP BY ALL) USING (n, e)
GROUP BY n, e, days
"""

SQUARE_SPECIES_EVIDENCE = f"""
WITH {GRIDDED_CTE}
SELECT n, e, identifier, year, count(*) AS observations, count(DISTINCT rec_id) AS recordings,
       count(DISTINCT user_anon) AS users, count(DISTINCT date) AS days, min(date)::DATE AS first_date,
       max(date)::DATE AS last_date, max(prediction) AS best_prediction,
       coalesce(bool_or(isseen OR isheard), false) AS confirmed
FROM breeding WHERE {VALID_DATE} IS NOT NULL GROUP BY ALL
"""

OCCUPANCY_CHANGE = f"""
WITH {GRIDDED_CTE},
present AS (SELECT DISTINCT n, e, identifier, year, true AS now FROM breeding WHERE year IS NOT NULL),
earlier AS (SELECT n, e, identifier, year + 1 AS year, true AS was FROM present),
comparable AS (SELECT n, e, year FROM present INTERSECT SELECT n, e, year FROM earlier)
SELECT identifier, year, count(*) FILTER (now AND was) AS kept, count(*) FILTER (was IS NULL) AS gained,
       count(*) FILTER (now IS NULL) AS lost
FROM (SELECT * FROM present FULL JOIN earlier USING (n, e, identifier, year)) JOIN comparable USING (n, e, year)
GROUP BY ALL
"""

SPECIES_RANGE_PATCHES = f"""
WITH RECURSIVE {GRIDDED_CTE}, cells AS (SELECT DISTINCT identifier AS kind, [n, e] AS cell FROM breeding), {_PATCHES_CTE}
SELECT kind AS identifier, cell[1] AS n, cell[2] AS e, patch[1] AS patch_n, patch[2] AS patch_e,
       count(*) OVER (PARTITION BY kind, patch) AS patch_squares
FROM patches
"""

RECORDING_HOTSPOTS = f"""
WITH RECURSIVE {PROJECTED_CTE},
visits AS (
    SELECT [floor(northing / 1000)::INTEGER, floor(easting / 1000)::INTEGER] AS cell, rec_id, user_anon
    FROM recordings JOIN projected USING (lat, lon) WHERE rec_id IS NOT NULL AND {IN_NATIONAL_BOX}
),
cells AS (SELECT 'dense' AS kind, cell FROM visits GROUP BY cell HAVING count(DISTINCT rec_id) >= 5), {_PATCHES_CTE}
SELECT patch[1] AS cell_n, patch[2] AS cell_e, count(DISTINCT cell) AS cells, count(DISTINCT rec_id) AS recordings,
       count(DISTINCT user_anon) AS users
FROM visits JOIN patches USING (cell) GROUP BY ALL
"""

SPECIES_COOCCURRENCE = f"""
WITH {RECORDING_SPECIES_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY accepted_species) AS recordings FROM held)
SELECT a.accepted_species AS species_a, b.accepted_species AS species_b, count(*) AS together,
       a.recordings AS recordings_a, b.recordings AS recordings_b,
       count(*) * (SELECT count(DISTINCT rec_id) FROM held) / (a.recordings * b.recordings) AS lift
FROM counted a JOIN counted b ON a.rec_id = b.rec_id AND a.accepted_species < b.accepted_species
GROUP BY species_a, species_b, recordings_a, recordings_b
"""
