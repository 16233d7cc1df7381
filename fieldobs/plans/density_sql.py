"""The region and density map queries in DuckDB SQL."""

from fieldobs.plans.shared_sql import (
    CLEAN_CTE,
    HEXAGON_DENSITY_CTE,
    HEXAGON_GRID_CTE,
    IN_NATIONAL_BOX,
    OBSERVATIONS_CTE,
    PROJECTED_CTE,
)

HEX_DENSITY = (
    f"WITH {HEXAGON_DENSITY_CTE} SELECT * EXCLUDE (last_received_at) FROM density"
)

DENSITY_REPORT = f"""
WITH {HEXAGON_DENSITY_CTE}
SELECT count(*) AS observations, count(DISTINCT accepted_species) AS species, count(DISTINCT user_anon) AS users,
       min(lat) AS lat_min, max(lat) AS lat_max, min(lon) AS lon_min, max(lon) AS lon_max,
       avg(prediction) AS prediction_mean, stddev_samp(prediction) AS prediction_std,
       (SELECT count(*) FROM density) AS active_hexagons,
       (SELECT avg(observation_count) FROM density) AS hexagon_mean,
       (SELECT max(observation_count) FROM density) AS hexagon_max,
       count(*) - (SELECT coalesce(sum(observation_count), 0)::BIGINT FROM density) AS uncounted
FROM clean
"""

HEX_GRID_CELLS = f"""
WITH {HEXAGON_GRID_CTE}
SELECT hex_row, hex_col, vertex_no, center_lon, center_lat, ax AS lon, ay AS lat,
       EXISTS (FROM hexagons_meeting m WHERE m.hex_row = s.hex_row AND m.hex_col = s.hex_col) AS meets_region
FROM hex_sides s
"""

REGION_BOUNDS = f"""
WITH {HEXAGON_GRID_CTE},
rings AS (SELECT name, polygon_no, ring_no, abs(sum(x1 * y2 - x2 * y1)) / 2 AS area FROM edges GROUP BY ALL),
parts AS (
    SELECT name, (count(*) FILTER (ring_no = 0))::INTEGER AS polygons,
           (count(*) FILTER (ring_no <> 0))::INTEGER AS holes,
           sum(if(ring_no = 0, area, -area)) AS area
    FROM rings GROUP BY name
)
SELECT name, polygons, holes, count(*) AS vertices,
       min(lon) AS lon_min, min(lat) AS lat_min, max(lon) AS lon_max, max(lat) AS lat_max, area
FROM boundaries JOIN parts USING (name) GROUP BY ALL
"""

OBSERVATIONS_BY_REGION = f"""
WITH {OBSERVATIONS_CTE}, {HEXAGON_GRID_CTE},
positioned AS (SELECT * FROM traced_observations WHERE NOT isnan(lat) AND NOT isnan(lon)),
rings_around AS (
    SELECT lat, lon, name, polygon_no, ring_no
    FROM (SELECT DISTINCT lat, lon FROM positioned) JOIN edges ON lat >= least(y1, y2) AND lat < greatest(y1, y2)
    WHERE lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY ALL HAVING count(*) % 2 = 1
),
inside AS (
    SELECT DISTINCT lat, lon, name AS region FROM rings_around
    GROUP BY lat, lon, name, polygon_no HAVING bool_and(ring_no = 0)
)
SELECT region, {IN_NATIONAL_BOX} AS in_box, count(*) AS observations, count(DISTINCT accepted_species) AS species,
       count(DISTINCT user_anon) AS users
FROM positioned LEFT JOIN inside USING (lat, lon) GROUP BY ALL
"""

GRID_PYRAMID = f"""
WITH {CLEAN_CTE}, {PROJECTED_CTE}
SELECT cell_km, floor(northing / (1000 * cell_km))::INTEGER AS n, floor(easting / (1000 * cell_km))::INTEGER AS e,
       count(*) AS observations, count(DISTINCT accepted_species) AS species, count(DISTINCT user_anon) AS users
FROM (SELECT northing, easting, accepted_species, user_anon, unnest([1, 10, 50, 100]) AS cell_km
      FROM clean JOIN projected USING (lat, lon))
GROUP BY ALL
"""
