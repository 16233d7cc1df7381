"""DuckDB SQL for the trend index. The other models have no fixed expected result."""

from fieldobs.plans.shared_sql import IN_NATIONAL_BOX, PROJECTED_CTE, VALID_DATE

SPECIES_TREND_INDEX = f"""
WITH RECURSIVE {PROJECTED_CTE},
visits AS MATERIALIZED (
    SELECT DISTINCT rec_id, n, e, year({VALID_DATE})::INTEGER AS year
    FROM recordings JOIN projected USING (lat, lon)
    WHERE rec_id IS NOT NULL AND month({VALID_DATE}) BETWEEN 5 AND 7 AND {IN_NATIONAL_BOX}
),
detected AS MATERIALIZED (
    SELECT identifier, n, e, year, count(DISTINCT rec_id) AS found
    FROM visits JOIN identifications USING (rec_id) JOIN species_list USING (species)
    WHERE prediction >= 0.95 AND NOT isnan(prediction) AND identifier IS NOT NULL GROUP BY ALL
),
cells AS MATERIALIZED (
    SELECT identifier, n, e, year, effort, coalesce(found, 0) AS found
    FROM (SELECT DISTINCT identifier, n, e FROM detected)
    JOIN (SELECT n, e, year, count(*) AS effort FROM visits GROUP BY ALL) USING (n, e)
    LEFT JOIN detected USING (identifier, n, e, year)
),
fitted(step, identifier, year, effect) AS (
    SELECT DISTINCT 0, identifier, year, 1e0 FROM cells
    UNION ALL
    SELECT step + 1, identifier, year, sum(found) / sum(effort * square_effect)
    FROM (SELECT *, sum(found) OVER square / sum(effort * effect) OVER square AS square_effect
          FROM fitted JOIN cells USING (identifier, year)
          WHERE step < 50 WINDOW square AS (PARTITION BY identifier, n, e))
    GROUP BY step, identifier, year
)
SELECT identifier, year, count(*) AS squares, sum(effort)::BIGINT AS recordings, sum(found)::BIGINT AS detections,
       effect / first(effect) OVER (PARTITION BY identifier ORDER BY detections = 0, year) AS trend_index
FROM cells JOIN fitted USING (identifier, year) WHERE step = 50 GROUP BY identifier, year, effect
"""
