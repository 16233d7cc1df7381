"""The atlas queries in DuckDB SQL."""

from fieldobs.plans.shared_sql import (
    ATLAS_CTE,
    FINNISH_NAMES_CTE,
    GRIDDED_CTE,
    MODEL_VALUES_CTE,
    SQUARE_DOCUMENTS_CTE,
    VALID_DATE,
    distance_km,
)

_CANDIDATE_COLUMNS = """
lat, lon, n, e, prediction, month, identifier, rec_id, result_id, song_start, isseen, isheard, date,
finnish_name, rounded AS atlas_prediction, square_name, activity_category, bird_association_area
"""

ATLAS_CANDIDATES = f"""
WITH {ATLAS_CTE} SELECT {_CANDIDATE_COLUMNS} FROM expected_observations ANTI JOIN unclassified USING (n, e, identifier)
"""

ATLAS_UNRECORDED_CANDIDATES = (
    f"WITH {ATLAS_CTE} SELECT {_CANDIDATE_COLUMNS} FROM new_to_square"
)

BREEDING_TIME_CANDIDATES = f"""
WITH {ATLAS_CTE},
timed AS MATERIALIZED (
    SELECT *, CASE WHEN species IN (SELECT species FROM species_list WHERE breedingtime = 'early') THEN 'early'
                   WHEN species IN (SELECT species FROM species_list WHERE breedingtime = 'late') THEN 'late'
              END AS breedingtime
    FROM gridded WHERE prediction >= 0.95
)
SELECT {_CANDIDATE_COLUMNS}, species, breedingtime
FROM timed JOIN listed USING (n, e) JOIN expected USING (n, e, identifier) ANTI JOIN recorded USING (n, e, identifier)
WHERE CASE breedingtime WHEN 'early' THEN month BETWEEN 3 AND 7 WHEN 'late' THEN month BETWEEN 6 AND 8
                        ELSE month BETWEEN 5 AND 7 END
"""

ATLAS_TERRITORY_EVIDENCE = f"""
WITH {GRIDDED_CTE}, {SQUARE_DOCUMENTS_CTE},
heard AS MATERIALIZED (
    SELECT DISTINCT n, e, identifier, year, lat, lon, {VALID_DATE} AS day FROM breeding SEMI JOIN squares USING (n, e)
),
longest AS (
    SELECT DISTINCT ON (n, e, identifier, year)
           n, e, identifier, year, (b.day - a.day)::INTEGER AS span_days, a.day AS first_date
    FROM heard a JOIN heard b USING (n, e, identifier, year)
    WHERE span_days >= 7 AND {distance_km("a", "b")} <= 0.2 ORDER BY span_days DESC, first_date
),
classes AS (SELECT n, e, identifier, max(class[-1]) AS best_class FROM square_entries WHERE classified GROUP BY ALL)
SELECT n, e, identifier, year, best_class, span_days, first_date
FROM longest LEFT JOIN classes USING (n, e, identifier) WHERE coalesce(best_class, '') NOT IN ('C', 'D')
"""

ATLAS_SQUARE_FUNNEL = f"""
WITH {ATLAS_CTE},
passing AS (SELECT * FROM breeding ANTI JOIN unclassified USING (n, e, identifier)),
surviving AS (SELECT * FROM passing SEMI JOIN expected USING (n, e, identifier))
SELECT list_line_no AS line_no, n, e,
       (SELECT count(*) FROM in_season o WHERE o.n = listed.n AND o.e = listed.e) AS observations,
       (SELECT count(*) FROM passing o WHERE o.n = listed.n AND o.e = listed.e) AS not_excluded,
       (SELECT count(*) FROM surviving o WHERE o.n = listed.n AND o.e = listed.e) AS candidates
FROM listed
"""

ATLAS_FETCH_WORKLIST = f"""
WITH {SQUARE_DOCUMENTS_CTE},
wanted AS (
    SELECT ykj_n, ykj_e, min(line_no) AS first_line_no, ykj_n || '_' || ykj_e || '.json' AS file_name,
           ykj_n || ':' || ykj_e AS request_key
    FROM atlas_squares WHERE ykj_n IS NOT NULL AND ykj_e IS NOT NULL GROUP BY ykj_n, ykj_e
)
SELECT *, if(file_name IN (SELECT file_name FROM square_documents), 'unusable', 'missing') AS reason
FROM wanted ANTI JOIN squares USING (file_name)
"""

ATLAS_REVIEW_SHORTLIST = f"""
WITH {ATLAS_CTE},
best AS (
    SELECT DISTINCT ON (n, e, identifier, rec_id)
           n, e, identifier, finnish_name, rec_id, prediction, if(isnan(song_start), NULL, song_start) AS song
    FROM new_to_square ORDER BY prediction DESC, song NULLS LAST
)
SELECT n, e, identifier,
       (row_number() OVER (PARTITION BY n, e, identifier ORDER BY prediction DESC, rec_id))::INTEGER AS rank,
       finnish_name, rec_id, prediction, song AS song_start, count(*) OVER (PARTITION BY n, e, identifier) AS recordings
FROM best QUALIFY rank <= 3
"""

_WORKLOAD_AGGREGATES = """
count(*) AS candidates, count(DISTINCT (n, e)) AS squares, count(DISTINCT identifier) AS species,
count(DISTINCT (n, e, identifier)) AS new_records FROM new_to_square
"""

ATLAS_AREA_ROLLUP = f"""
WITH {ATLAS_CTE}
SELECT 'category' AS level, bird_association_area, activity_category, {_WORKLOAD_AGGREGATES} GROUP BY 2, 3
UNION ALL SELECT 'area', bird_association_area, NULL, {_WORKLOAD_AGGREGATES} GROUP BY 2
UNION ALL SELECT 'total', NULL, NULL, {_WORKLOAD_AGGREGATES}
"""

ATLAS_AGREEMENT = f"""
WITH {GRIDDED_CTE}, {SQUARE_DOCUMENTS_CTE},
app AS (SELECT DISTINCT n, e, identifier, true AS heard FROM breeding SEMI JOIN squares USING (n, e)),
atlas AS (SELECT *, true AS known FROM recorded SEMI JOIN app USING (n, e))
SELECT identifier, count(*) FILTER (heard AND known) AS both_squares, count(*) FILTER (known IS NULL) AS app_only,
       count(*) FILTER (heard IS NULL) AS atlas_only, both_squares / count(*) AS jaccard
FROM app FULL JOIN atlas USING (n, e, identifier) GROUP BY identifier
"""

ATLAS_EXPECTED_MISSING = f"""
WITH {ATLAS_CTE}
SELECT n, e, identifier, finnish_name, value,
       (row_number() OVER (PARTITION BY n, e ORDER BY value DESC, identifier))::INTEGER AS rank
FROM expected
SEMI JOIN listed USING (n, e) ANTI JOIN recorded USING (n, e, identifier) ANTI JOIN breeding USING (n, e, identifier)
"""

NEAREST_ATLAS_RECORD = f"""
WITH {GRIDDED_CTE}, {SQUARE_DOCUMENTS_CTE},
finds AS (
    SELECT n, e, identifier, count(*) AS observations
    FROM breeding SEMI JOIN squares USING (n, e) ANTI JOIN recorded USING (n, e, identifier) GROUP BY ALL
)
SELECT DISTINCT ON (f.n, f.e, f.identifier)
       f.*, r.n AS nearest_n, r.e AS nearest_e, 10 * sqrt((r.n - f.n) ^ 2 + (r.e - f.e) ^ 2) AS distance_km
FROM finds f LEFT JOIN recorded r USING (identifier) ORDER BY distance_km, nearest_n, nearest_e
"""

FINNISH_NAME_LOOKUP = f"WITH {FINNISH_NAMES_CTE} SELECT * FROM finnish_names"

READ_SQUARE_DOCUMENTS = f"""
WITH {SQUARE_DOCUMENTS_CTE} SELECT * EXCLUDE (file_name, data), len(data)::INTEGER AS entries FROM squares
"""

SQUARE_SPECIES_RECORDS = f"""
WITH {SQUARE_DOCUMENTS_CTE}
SELECT n, e, identifier, count(*)::INTEGER AS entries, bool_or(classified) AS recorded,
       max(class[-1]) FILTER (classified) AS best_class, NOT bool_and(classified) AS excluded_as_coded
FROM square_entries GROUP BY ALL
"""

READ_PREDICTION_DOCUMENTS = (
    f"WITH {MODEL_VALUES_CTE} SELECT *, value >= 1 AS expected FROM model_values"
)

UNUSABLE_ATLAS_DOCUMENTS = f"""
WITH {SQUARE_DOCUMENTS_CTE}, {MODEL_VALUES_CTE}
SELECT 'square' AS kind, file_name,
       CASE WHEN document IS NULL THEN 'file_name' WHEN json_type(document) <> 'OBJECT' THEN 'malformed'
            WHEN json_type(document, '$.data') NOT IN ('ARRAY', 'NULL')
              OR json_type(document, '$.activityCategory') NOT IN ('OBJECT', 'NULL')
              OR json_type(document, '$.birdAssociationArea') NOT IN ('OBJECT', 'NULL') THEN 'malformed'
            ELSE 'incomplete' END AS problem
FROM square_documents LEFT JOIN square_bodies USING (file_name) ANTI JOIN squares USING (file_name)
UNION ALL
SELECT 'prediction', file_name, if(document IS NULL, 'file_name', 'malformed')
FROM prediction_documents LEFT JOIN prediction_bodies USING (file_name)
WHERE json_type(document) IS DISTINCT FROM 'OBJECT'
"""
