"""DuckDB SQL for the data quality checks."""

from fieldobs.plans.shared_sql import (
    IN_NATIONAL_BOX,
    VALID_CONFIDENCE,
    VALID_DATE,
    VALID_TIME,
)

VALIDATE_RECORDINGS = f"""
WITH faults AS (
    SELECT line_no, rec_id,
           coalesce(rec_id, '') = '' AS missing_rec_id,
           rec_id <> '' AND row_number() OVER (PARTITION BY rec_id ORDER BY line_no) > 1 AS repeated_rec_id,
           coalesce(user_anon, '') = '' AS missing_user,
           {VALID_DATE} IS NULL AS bad_date,
           {VALID_DATE} > make_timestamp(epoch_us(received_at))::DATE AS future_date,
           {VALID_TIME} IS NULL AS bad_time,
           coalesce(rec_type, '') NOT IN ('direct', 'interval', 'point') AS bad_rec_type,
           lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) AS missing_position,
           NOT missing_position AND NOT {IN_NATIONAL_BOX} AS outside_box
    FROM recordings
)
SELECT line_no, rule, rec_id
FROM (UNPIVOT faults ON COLUMNS(* EXCLUDE (line_no, rec_id)) INTO NAME rule VALUE broken) WHERE broken
"""

VALIDATE_IDENTIFICATIONS = f"""
WITH faults AS (
    SELECT line_no, result_id,
           coalesce(result_id, '') = '' AS missing_result_id,
           result_id <> '' AND row_number() OVER (PARTITION BY result_id ORDER BY line_no) > 1 AS repeated_result_id,
           NOT EXISTS (FROM recordings r WHERE r.rec_id = i.rec_id) AS no_recording,
           NOT EXISTS (FROM species_list s WHERE s.species = i.species) AS unlisted_species,
           {VALID_CONFIDENCE} IS NOT TRUE AS bad_prediction,
           song_start IS NULL OR isnan(song_start) OR song_start < 0
               OR song_start > (SELECT max(len) FROM recordings r WHERE r.rec_id = i.rec_id AND NOT isnan(len))
               AS bad_song_start
    FROM identifications i
)
SELECT line_no, rule, result_id
FROM (UNPIVOT faults ON COLUMNS(* EXCLUDE (line_no, result_id)) INTO NAME rule VALUE broken) WHERE broken
"""

CLEANING_FUNNEL = f"""
WITH fates AS (
    SELECT CASE WHEN prediction IS NULL OR isnan(prediction) OR prediction < 0.7 THEN 1
                WHEN r.line_no IS NULL THEN 2
                WHEN user_anon IS NULL THEN 3
                WHEN accepted_species IS NULL THEN 4
                WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) THEN 5
                WHEN prediction <= 0.9 THEN 6
                WHEN NOT {IN_NATIONAL_BOX} THEN 7
                ELSE 8 END AS fate
    FROM identifications LEFT JOIN recordings r USING (rec_id) LEFT JOIN species_list USING (species)
)
SELECT step, outcome, (SELECT count(*) FROM fates WHERE fate = step) AS row_count,
       (SELECT count(*) FROM fates WHERE fate >= step) AS entering
FROM (VALUES (1, 'below_ingest'), (2, 'no_recording'), (3, 'no_user'), (4, 'no_accepted_name'), (5, 'no_position'),
             (6, 'low_confidence'), (7, 'outside_box'), (8, 'kept')) AS outcomes(step, outcome)
"""

DELIVERY_LAG_PROFILE = """
WITH lags AS (
    SELECT line_no, epoch_us(received_at)
                    - (SELECT epoch_us(min(received_at)) FROM recordings r WHERE r.rec_id = i.rec_id) AS lag
    FROM identifications i WHERE prediction >= 0.7 AND NOT isnan(prediction)
),
waits AS (SELECT wait_hours, wait_hours * 3600000000 AS wait FROM unnest([1, 6, 24, 72, 168, 720]) AS hours(wait_hours))
SELECT wait_hours, count(line_no) AS identifications, count(*) FILTER (lag BETWEEN -wait AND wait) AS in_time,
       count(*) FILTER (lag < -wait) AS too_early, count(*) FILTER (lag > wait) AS too_late,
       count(line_no) - count(lag) AS without_recording
FROM waits LEFT JOIN lags ON true GROUP BY wait_hours
"""
