"""Common table expressions shared by the DuckDB SQL queries.

The queries read each input as a table of the same name. They favour obvious correctness over performance,
and share no code with the Spark implementation. DuckDB may optimise away a range predicate based on a Parquet
file's statistics, which ignore NaN, so NaN is always filtered out explicitly.
"""

IN_NATIONAL_BOX = (
    "(lat BETWEEN 59.719384 AND 70.095071 AND lon BETWEEN 19.032174 AND 31.587662"
    " AND NOT isnan(lat) AND NOT isnan(lon))"
)
VALID_CONFIDENCE = "(prediction BETWEEN 0 AND 1 AND NOT isnan(prediction))"
VALID_DATE = "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001' THEN try_cast(date AS DATE) END"
VALID_TIME = "CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}') THEN try_cast(time AS TIME) END"
START_TIMESTAMP = f"({VALID_DATE} + {VALID_TIME})"
FEEDBACK_LABEL = (
    "CASE lower(trim(feedback, ' ')) WHEN 'correct' THEN 1 WHEN 'wrong' THEN 0 END"
)

OBSERVATIONS_CTE = """
dated_recordings AS (
    SELECT *, [if(regexp_full_match(piece, '[0-9]{1,9}'), try_cast(piece AS INTEGER), NULL)
               FOR piece IN string_split(date, '-')] AS pieces
    FROM recordings
),
traced_observations AS (
    SELECT user_anon, date, time, rec_type, point_count_loc, lat, lon, url,
           pieces[1] AS year, pieces[2] AS month, pieces[3] AS day,
           i.species, prediction, song_start, i.rec_id, result_id, isseen, isheard, accepted_species, identifier,
           i.line_no, i.received_at, r.line_no AS recording_line_no, r.received_at AS recording_received_at
    FROM identifications i
    LEFT JOIN dated_recordings r ON r.rec_id = i.rec_id
    LEFT JOIN species_list s ON s.species = i.species
    WHERE prediction >= 0.7 AND NOT isnan(prediction)
)"""

TRACE_COLUMNS = "line_no, received_at, recording_line_no, recording_received_at"

CLEAN_CTE = f"""{OBSERVATIONS_CTE},
clean AS (
    SELECT * FROM traced_observations
    WHERE prediction > 0.9 AND user_anon IS NOT NULL AND accepted_species IS NOT NULL AND {IN_NATIONAL_BOX}
)"""

RECORDING_SPECIES_CTE = """
held AS (
    SELECT DISTINCT rec_id, accepted_species
    FROM identifications JOIN species_list USING (species)
    WHERE prediction > 0.9 AND NOT isnan(prediction) AND rec_id IS NOT NULL AND accepted_species IS NOT NULL
)"""

PROJECTED_CTE = """
angles AS (
    SELECT DISTINCT lat, lon, radians(lat) AS phi, radians(lon) AS lam,
           (2 - 1 / 298.257223563e0) / 298.257223563e0 AS wgs_e2, (2 - 1 / 297e0) / 297 AS e2, 1 / 593e0 AS f3,
           radians(4.801e0 / 3600) AS rx, radians(0.345e0 / 3600) AS ry, radians(-1.376e0 / 3600) AS rz
    FROM recordings
    WHERE lat BETWEEN -84 AND 84 AND lon BETWEEN -13 AND 67 AND NOT isnan(lat) AND NOT isnan(lon)
),
translated AS MATERIALIZED (
    SELECT *, 6378137 / sqrt(1 - wgs_e2 * sin(phi) ^ 2) AS nu,
           nu * cos(phi) * cos(lam) + 96.062 AS u, nu * cos(phi) * sin(lam) + 82.428 AS v,
           nu * (1 - wgs_e2) * sin(phi) + 121.753 AS w
    FROM angles
),
shifted AS MATERIALIZED (
    SELECT *, rx * u + ry * v + rz * w AS along, (1 + 1.496e-6) * (1 + rx * rx + ry * ry + rz * rz) AS stretch,
           (u + rz * v - ry * w + rx * along) / stretch AS x, (v - rz * u + rx * w + ry * along) / stretch AS y,
           (w + ry * u - rx * v + rz * along) / stretch AS z
    FROM translated
),
geodetic AS MATERIALIZED (
    SELECT *, atan2(y, x) - radians(27) AS dlam,
           list_reduce([phi, 0, 0, 0, 0, 0, 0], lambda guess, step:
               atan2(z + e2 * 6378388 * sin(guess) / sqrt(1 - e2 * sin(guess) ^ 2), sqrt(x * x + y * y))) AS local_phi
    FROM shifted
),
conformal AS MATERIALIZED (
    SELECT *, atan(sinh(atanh(sin(local_phi)) - sqrt(e2) * atanh(sqrt(e2) * sin(local_phi)))) AS chi,
           atan2(tan(chi), cos(dlam)) AS xi, atanh(cos(chi) * sin(dlam)) AS eta,
           6378388 / (1 + f3) * (1 + f3 ^ 2 / 4 + f3 ^ 4 / 64) AS arc,
           [f3 / 2 - 2 * f3 ^ 2 / 3 + 5 * f3 ^ 3 / 16 + 41 * f3 ^ 4 / 180,
            13 * f3 ^ 2 / 48 - 3 * f3 ^ 3 / 5 + 557 * f3 ^ 4 / 1440,
            61 * f3 ^ 3 / 240 - 103 * f3 ^ 4 / 140,
            49561 * f3 ^ 4 / 161280] AS alpha
    FROM geodetic
),
projected AS MATERIALIZED (
    SELECT lat, lon,
           arc * (xi + list_sum([alpha[j] * sin(2 * j * xi) * cosh(2 * j * eta) FOR j IN [1, 2, 3, 4]])) AS northing,
           arc * (eta + list_sum([alpha[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN [1, 2, 3, 4]])) + 3500000
               AS easting,
           floor(northing / 10000)::INTEGER AS n, floor(easting / 10000)::INTEGER AS e
    FROM conformal
)"""

GRIDDED_CTE = f"""{OBSERVATIONS_CTE}, {PROJECTED_CTE},
gridded AS (
    SELECT o.*, n, e
    FROM traced_observations o LEFT JOIN projected p ON p.lat = o.lat AND p.lon = o.lon
    WHERE NOT isnan(o.lat) AND NOT isnan(o.lon)
),
in_season AS MATERIALIZED (SELECT * FROM gridded WHERE month BETWEEN 5 AND 7 AND prediction >= 0.95),
breeding AS (SELECT * FROM in_season WHERE n IS NOT NULL AND identifier IS NOT NULL)"""

HEXAGON_GRID_CTE = """
edges AS (
    SELECT name, polygon_no, ring_no, lon AS x1, lat AS y1,
           coalesce(lead(lon) OVER ring, first(lon) OVER ring) AS x2,
           coalesce(lead(lat) OVER ring, first(lat) OVER ring) AS y2
    FROM boundaries WINDOW ring AS (PARTITION BY name, polygon_no, ring_no ORDER BY vertex_no)
),
hex_rows AS (
    SELECT min(lon) AS x0, min(lat) AS y0, floor((max(lon) - min(lon)) / 0.2e0)::INTEGER + 2 AS width,
           unnest(range(floor((max(lat) - min(lat)) / (0.2e0 * sqrt(3) / 2))::INTEGER + 2))::INTEGER AS hex_row
    FROM boundaries WHERE name = 'Finland'
),
hex_cells AS (
    SELECT hex_row, hex_col, x0 + hex_col * 0.2e0 + hex_row % 2 * 0.15e0 AS center_lon,
           y0 + hex_row * 0.2e0 * sqrt(3) / 2 AS center_lat
    FROM (SELECT *, unnest(range(width))::INTEGER AS hex_col FROM hex_rows)
),
hex_sides AS MATERIALIZED (
    SELECT *, center_lon + 0.1 * cos(vertex_no * pi() / 3) AS ax, center_lat + 0.1 * sin(vertex_no * pi() / 3) AS ay,
           center_lon + 0.1 * cos((vertex_no + 1) * pi() / 3) AS zx,
           center_lat + 0.1 * sin((vertex_no + 1) * pi() / 3) AS zy
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS vertex_no FROM hex_cells)
),
rings_around_centres AS (
    SELECT hex_row, hex_col, polygon_no, ring_no
    FROM hex_cells JOIN edges ON name = 'Finland' AND (y1 > center_lat) <> (y2 > center_lat)
    WHERE center_lon < x1 + (center_lat - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY ALL HAVING count(*) % 2 = 1
),
hexagons_meeting AS (
    SELECT hex_row, hex_col FROM rings_around_centres GROUP BY hex_row, hex_col, polygon_no HAVING max(ring_no) = 0
    UNION
    SELECT hex_row, hex_col
    FROM hex_sides JOIN edges ON name = 'Finland'
     AND least(x1, x2) <= greatest(ax, zx) AND least(ax, zx) <= greatest(x1, x2)
     AND least(y1, y2) <= greatest(ay, zy) AND least(ay, zy) <= greatest(y1, y2)
    WHERE ((zx - ax) * (y1 - ay) - (zy - ay) * (x1 - ax)) * ((zx - ax) * (y2 - ay) - (zy - ay) * (x2 - ax)) <= 0
      AND ((x2 - x1) * (ay - y1) - (y2 - y1) * (ax - x1)) * ((x2 - x1) * (zy - y1) - (y2 - y1) * (zx - x1)) <= 0
    UNION
    SELECT hex_row, hex_col
    FROM hex_sides JOIN edges ON name = 'Finland' AND abs(y1 - center_lat) < 0.11
    GROUP BY hex_row, hex_col, x1, y1 HAVING bool_and((zx - ax) * (y1 - ay) - (zy - ay) * (x1 - ax) >= 0)
)"""

HEXAGON_DENSITY_CTE = f"""{CLEAN_CTE}, {HEXAGON_GRID_CTE},
places AS (SELECT lon, lat, count(*) AS count, max(received_at) AS received_at FROM clean GROUP BY ALL),
places_in_hexagons AS (
    SELECT hex_row, hex_col, center_lon, center_lat, lon, lat, count, received_at
    FROM places JOIN hex_sides
      ON lat BETWEEN center_lat - 0.11 AND center_lat + 0.11 AND lon BETWEEN center_lon - 0.11 AND center_lon + 0.11
    GROUP BY ALL HAVING bool_and((zx - ax) * (lat - ay) - (zy - ay) * (lon - ax) >= 0)
),
density AS (
    SELECT hex_row, hex_col, center_lon, center_lat, sum(count)::BIGINT AS observation_count,
           max(received_at) AS last_received_at
    FROM places_in_hexagons SEMI JOIN hexagons_meeting USING (hex_row, hex_col)
    GROUP BY ALL
)"""

SQUARE_DOCUMENTS_CTE = r"""
square_bodies AS MATERIALIZED (
    SELECT file_name, if(json_valid(body), body, 'null')::JSON AS document
    FROM square_documents WHERE regexp_full_match(file_name, '[1-9][0-9]{0,8}_[1-9][0-9]{0,8}\.json')
),
squares AS MATERIALIZED (
    SELECT file_name, split_part(file_name, '_', 1)::INTEGER AS n,
           regexp_extract(file_name, '_([0-9]+)', 1)::INTEGER AS e, (document ->> '$.name') AS square_name,
           (document ->> '$.activityCategory.value') AS activity_category,
           (document ->> '$.birdAssociationArea.value') AS bird_association_area,
           json_extract(document, '$.data[*]') AS data
    FROM square_bodies
    WHERE json_type(document, '$.data') = 'ARRAY'
      AND square_name IS NOT NULL AND activity_category IS NOT NULL AND bird_association_area IS NOT NULL
),
square_entries AS MATERIALIZED (
    SELECT n, e, (entry ->> '$.speciesId') AS identifier, (entry ->> '$.atlasClass') AS class,
           coalesce(regexp_full_match(class, 'MY\.atlasClassEnum[A-D]'), false) AS classified
    FROM (SELECT n, e, unnest(data) AS entry FROM squares) WHERE identifier IS NOT NULL
),
recorded AS (SELECT DISTINCT n, e, identifier FROM square_entries WHERE classified),
unclassified AS (SELECT DISTINCT n, e, identifier FROM square_entries WHERE NOT classified)"""

MODEL_VALUES_CTE = r"""
prediction_bodies AS MATERIALIZED (
    SELECT file_name, if(json_valid(body), body, 'null')::JSON AS document
    FROM prediction_documents WHERE regexp_full_match(file_name, '[1-9][0-9]{0,8}_[1-9][0-9]{0,8}\.json')
),
prediction_entries AS MATERIALIZED (
    SELECT file_name, finnish_name, arg_max_null(entry, place) AS entry
    FROM (SELECT file_name, unnest(json_keys(document)) AS finnish_name, unnest(json_extract(document, '$.*')) AS entry,
                 generate_subscripts(json_keys(document), 1) AS place
          FROM prediction_bodies WHERE json_type(document) = 'OBJECT')
    GROUP BY ALL
),
model_values AS MATERIALIZED (
    SELECT split_part(file_name, '_', 1)::INTEGER AS n, regexp_extract(file_name, '_([0-9]+)', 1)::INTEGER AS e,
           finnish_name, (entry ->> '$.predictions[0].value')::DOUBLE AS value, printf('%.2f', value)::DOUBLE AS rounded
    FROM prediction_entries WHERE json_type(entry, '$.predictions[0].value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
)"""

FINNISH_NAMES_CTE = r"""
finnish_names AS (
    SELECT fields[2] AS identifier, arg_max(fields[3], line_no) AS finnish_name
    FROM (SELECT line_no,
                 string_split(regexp_replace(line, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), chr(9)) AS fields
          FROM finnish_name_lines QUALIFY row_number() OVER (ORDER BY line_no) > 1)
    WHERE len(fields) >= 3 GROUP BY ALL
)"""

ATLAS_CTE = f"""{GRIDDED_CTE}, {SQUARE_DOCUMENTS_CTE}, {MODEL_VALUES_CTE}, {FINNISH_NAMES_CTE},
listed AS MATERIALIZED (
    SELECT line_no AS list_line_no, n, e, s.square_name, activity_category, bird_association_area
    FROM atlas_squares JOIN squares s ON n = ykj_n AND e = ykj_e
),
expected AS MATERIALIZED (
    SELECT * FROM model_values JOIN finnish_names USING (finnish_name) WHERE value >= 1 AND finnish_name <> ''
),
expected_observations AS MATERIALIZED (
    SELECT * FROM in_season JOIN listed USING (n, e) JOIN expected USING (n, e, identifier)
),
new_to_square AS (SELECT * FROM expected_observations ANTI JOIN recorded USING (n, e, identifier))"""


def distance_km(a: str, b: str) -> str:
    """Return a SQL expression for the great-circle distance in km between two rows or structs."""
    return f"""2 * 6371 * asin(sqrt(least(1,
        sin(radians({b}.lat - {a}.lat) / 2) ^ 2
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * sin(radians({b}.lon - {a}.lon) / 2) ^ 2)))"""
