"""DuckDB SQL for the upload and update queries."""

_FIELDS = (
    "rec_id",
    "user_anon",
    "date",
    "time",
    "rec_type",
    "point_count_loc",
    "lat",
    "lon",
    "url",
)
_FIELD_LIST = ", ".join(_FIELDS)

_UPLOADS_CTE = rf"""
split_lines AS (
    SELECT *, if(regexp_full_match(line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*'),
                 [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                  FOR field IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^",]*)', 1)],
                 NULL) AS fields
    FROM upload_lines
),
body_lines AS (
    SELECT *, coalesce(first(fields) OVER file, []) AS header
    FROM split_lines WINDOW file AS (PARTITION BY file_name ORDER BY line_no) QUALIFY row_number() OVER file > 1
),
checked_lines AS (
    SELECT line_no, file_name,
           {", ".join(f"nullif(fields[list_position(header, '{name}')], '') AS {name}" for name in _FIELDS)},
           CASE WHEN line = '' THEN 'blank' WHEN fields IS NULL THEN 'quoting'
                WHEN len(fields) <> len(header) THEN 'field_count' WHEN rec_id IS NULL THEN 'no_rec_id'
                WHEN NOT regexp_full_match(lat, '-?[0-9]+(\.[0-9]+)?')
                  OR NOT regexp_full_match(lon, '-?[0-9]+(\.[0-9]+)?')
                THEN 'bad_number' END AS problem
    FROM body_lines
),
sound_lines AS (
    SELECT * REPLACE (try_cast(lat AS DOUBLE) AS lat, try_cast(lon AS DOUBLE) AS lon)
    FROM checked_lines WHERE problem IS NULL
)"""

READ_RECORDING_UPLOADS = f"""
WITH {_UPLOADS_CTE}
SELECT line_no, file_name, problem FROM checked_lines WHERE problem IS NOT NULL
UNION ALL BY NAME
SELECT * FROM sound_lines
"""

UPSERT_RECORDINGS = f"""
WITH {_UPLOADS_CTE},
versions AS (
    SELECT {_FIELD_LIST}, line_no, false AS uploaded FROM recordings WHERE rec_id IS NOT NULL
    UNION ALL
    SELECT {_FIELD_LIST}, line_no, true FROM sound_lines
)
SELECT {_FIELD_LIST},
       CASE WHEN NOT uploaded THEN 'kept' WHEN bool_and(uploaded) OVER (PARTITION BY rec_id) THEN 'inserted'
            ELSE 'updated' END AS action
FROM versions QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY uploaded DESC, line_no DESC) = 1
"""

LATEST_IDENTIFICATIONS = """
SELECT result_id, line_no, rec_id, species, prediction, feedback, model_version,
       first(prediction) OVER arrivals AS first_prediction, count(*) OVER (PARTITION BY result_id) AS deliveries
FROM identifications WHERE result_id IS NOT NULL
WINDOW arrivals AS (PARTITION BY result_id ORDER BY received_at, line_no)
QUALIFY row_number() OVER arrivals = deliveries
"""
