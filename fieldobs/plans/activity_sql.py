"""DuckDB SQL reference implementations of the bird and user activity queries."""

from fieldobs.plans.shared_sql import (
    CLEAN_CTE,
    RECORDING_SPECIES_CTE,
    IN_NATIONAL_BOX,
    START_TIMESTAMP,
    VALID_DATE,
    VALID_TIME,
    distance_km,
)

_DISTANCE_KM = distance_km("a", "b")

WEEKLY_DETECTION_RATE = f"""
WITH {RECORDING_SPECIES_CTE},
visits AS (
    SELECT DISTINCT rec_id, date_trunc('week', {VALID_DATE})::DATE AS week_start FROM recordings
    WHERE rec_id IS NOT NULL AND week_start IS NOT NULL AND {IN_NATIONAL_BOX}
),
hits AS (SELECT accepted_species, week_start, count(*) AS count FROM visits JOIN held USING (rec_id) GROUP BY ALL),
weeks AS (
    SELECT unnest((SELECT list(DISTINCT accepted_species) FROM hits)) AS accepted_species, week_start,
           count(*) AS recordings
    FROM visits GROUP BY week_start
)
SELECT weeks.*, coalesce(count, 0) AS detections, detections / recordings AS rate,
       sum(detections) OVER around / sum(recordings) OVER around AS smoothed_rate
FROM weeks LEFT JOIN hits USING (accepted_species, week_start)
WINDOW around AS (PARTITION BY accepted_species ORDER BY week_start
                  RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS FOLLOWING)
"""

HOURLY_SPECIES_PROFILE = f"""
WITH {RECORDING_SPECIES_CTE},
visits AS (
    SELECT DISTINCT rec_id, hour({VALID_TIME})::INTEGER AS hour FROM recordings
    WHERE rec_id IS NOT NULL AND hour IS NOT NULL AND {IN_NATIONAL_BOX}
),
hits AS (SELECT accepted_species, hour, count(*) AS count FROM visits JOIN held USING (rec_id) GROUP BY ALL),
hours AS (SELECT accepted_species, unnest(range(24))::INTEGER AS hour FROM hits GROUP BY accepted_species),
rates AS (
    SELECT hours.*, coalesce(effort, 0) AS recordings, coalesce(count, 0) AS detections, detections / effort AS rate
    FROM hours LEFT JOIN hits USING (accepted_species, hour)
    LEFT JOIN (SELECT hour, count(*) AS effort FROM visits GROUP BY hour) USING (hour)
)
SELECT *, row_number() OVER (PARTITION BY accepted_species ORDER BY rate DESC NULLS LAST, hour) = 1 AS is_peak
FROM rates
"""

POINT_COUNT_DIVERSITY = f"""
WITH {RECORDING_SPECIES_CTE},
visits AS (
    SELECT DISTINCT rec_id, lower(trim(point_count_loc, ' ')) AS site, year({VALID_DATE})::INTEGER AS year
    FROM recordings WHERE rec_type = 'point' AND rec_id IS NOT NULL AND site <> '' AND year IS NOT NULL
),
shares AS (
    SELECT site, year, accepted_species, count(*) / sum(count(*)) OVER (PARTITION BY site, year) AS share
    FROM visits JOIN held USING (rec_id) GROUP BY site, year, accepted_species
)
SELECT site, year, recordings, count(accepted_species) AS species, sum(-share * ln(share)) + 0 AS shannon,
       first(accepted_species ORDER BY share DESC, accepted_species) AS top_species
FROM (SELECT site, year, count(*) AS recordings FROM visits GROUP BY ALL) LEFT JOIN shares USING (site, year)
GROUP BY ALL
"""

SPRING_ARRIVAL = f"""
WITH {CLEAN_CTE},
user_days AS (
    SELECT DISTINCT accepted_species, year, floor(lat)::INTEGER AS lat_band, user_anon, {VALID_DATE} AS heard_on
    FROM clean WHERE month(heard_on) <= 6
),
springs AS (
    SELECT accepted_species, year, lat_band, list(heard_on ORDER BY heard_on) AS dates FROM user_days GROUP BY ALL
)
SELECT accepted_species, year, lat_band, len(dates) AS user_days, dates[1] AS first_date,
       dates[ceil(len(dates) / 20)::BIGINT] AS arrival_date, dates[ceil(len(dates) / 2)::BIGINT] AS median_date
FROM springs
"""

INDEPENDENT_DETECTIONS = f"""
WITH {CLEAN_CTE},
started AS (SELECT *, {START_TIMESTAMP} AS began FROM clean WHERE began IS NOT NULL),
paused AS (
    SELECT *, coalesce(epoch(began) - epoch(lag(began) OVER bird) > 1800, true) AS opens
    FROM started WINDOW bird AS (PARTITION BY user_anon, accepted_species ORDER BY began)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_anon, accepted_species ORDER BY began) AS encounter
    FROM paused
)
SELECT user_anon, accepted_species, min(began) AS first_at, max(began) AS last_at, count(*) AS observations,
       count(DISTINCT rec_id) AS recordings, max(prediction) AS best_prediction
FROM numbered GROUP BY user_anon, accepted_species, encounter
"""

CORROBORATED_SIGHTINGS = f"""
WITH {CLEAN_CTE},
sightings AS MATERIALIZED (
    SELECT user_anon, accepted_species, {VALID_DATE} AS date, lat, lon, count(*) AS observations
    FROM clean WHERE {VALID_DATE} IS NOT NULL GROUP BY ALL
),
vouching AS (SELECT *, date + unnest([-3, -2, -1, 0, 1, 2, 3]) AS for_date FROM sightings)
SELECT *, EXISTS (FROM vouching b WHERE b.accepted_species = a.accepted_species AND b.for_date = a.date
                                    AND b.user_anon <> a.user_anon AND {_DISTANCE_KM} <= 2) AS corroborated
FROM sightings a
"""

IMPLAUSIBLE_TRAVEL = f"""
WITH tracks AS MATERIALIZED (
    SELECT *, {START_TIMESTAMP} AS began, row_number() OVER (PARTITION BY user_anon ORDER BY began, line_no) AS stop
    FROM recordings
    WHERE began IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT isnan(lat) AND NOT isnan(lon)
)
SELECT b.line_no, a.line_no AS previous_line_no, b.user_anon, b.rec_id,
       date_diff('second', a.began, b.began) AS seconds, {_DISTANCE_KM} AS distance_km
FROM tracks a JOIN tracks b ON b.user_anon = a.user_anon AND b.stop = a.stop + 1
WHERE distance_km > 10 + seconds / 12
"""


def _travel_conflict_sql(left_alias: str, right_alias: str) -> str:
    return f"{distance_km(left_alias, right_alias)} > 10 + abs({left_alias}.began - {right_alias}.began) / 12"


REPAIRED_POSITIONS = f"""
WITH turned AS MATERIALIZED (
    SELECT *, epoch({START_TIMESTAMP}) AS began,
           coalesce(lon BETWEEN 59.719384 AND 70.095071 AND lat BETWEEN 19.032174 AND 31.587662
                    AND NOT isnan(lat) AND NOT isnan(lon), false) AS swapped,
           if(swapped, lon, lat) AS fix_lat, if(swapped, lat, lon) AS fix_lon
    FROM recordings
),
fixes AS (
    SELECT user_anon, began, fix_lat AS lat, fix_lon AS lon, row_number() OVER track AS stop,
           coalesce(began - lag(began) OVER track > 1800, true) AS opens
    FROM turned
    WHERE user_anon IS NOT NULL AND began IS NOT NULL AND abs(fix_lat) <= 90 AND abs(fix_lon) <= 180
    GROUP BY user_anon, began, fix_lat, fix_lon WINDOW track AS (PARTITION BY user_anon ORDER BY began, min(line_no))
),
in_outings AS (SELECT *, count_if(opens) OVER (PARTITION BY user_anon ORDER BY stop) AS outing FROM fixes),
bounded AS MATERIALIZED (
    SELECT *, min(stop) OVER whole AS first_stop, max(stop) OVER whole AS last_stop
    FROM in_outings WINDOW whole AS (PARTITION BY user_anon, outing)
),
wrong AS (
    SELECT f.user_anon, f.began, f.lat AS fix_lat, f.lon AS fix_lon,
           if(abs(a.began - f.began) <= abs(b.began - f.began), [a.lat, a.lon], [b.lat, b.lon]) AS witness
    FROM bounded f
    JOIN bounded a ON a.user_anon = f.user_anon
     AND a.stop = f.stop + CASE f.stop WHEN f.first_stop THEN 1 WHEN f.last_stop THEN -2 ELSE -1 END
    JOIN bounded b ON b.user_anon = f.user_anon
     AND b.stop = f.stop + CASE f.stop WHEN f.first_stop THEN 2 WHEN f.last_stop THEN -1 ELSE 1 END
    WHERE f.last_stop - f.first_stop >= 2
      AND {_travel_conflict_sql("f", "a")} AND {_travel_conflict_sql("f", "b")} AND NOT {_travel_conflict_sql("a", "b")}
)
SELECT line_no, rec_id, user_anon, lat, lon, if(witness IS NULL, 'swapped', 'wrong_fix') AS reason,
       coalesce(witness[1], fix_lat) AS new_lat, coalesce(witness[2], fix_lon) AS new_lon
FROM turned LEFT JOIN wrong USING (user_anon, began, fix_lat, fix_lon) WHERE swapped OR witness IS NOT NULL
"""
