"""DuckDB reference queries for the output of the append-only streams after all input is processed."""

from fieldobs.plans.shared_sql import GRIDDED_CTE

STREAM_INGEST_OBSERVATIONS = f"""
WITH {GRIDDED_CTE}
SELECT line_no, recording_line_no, result_id, rec_id, user_anon, date, prediction, accepted_species, identifier, n, e
FROM gridded
"""

STREAM_DEDUPLICATE_RESULTS = """
SELECT DISTINCT * EXCLUDE (line_no) REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM identifications
"""

STREAM_MATCH_RECORDINGS = """
SELECT i.line_no, r.line_no AS recording_line_no, i.rec_id, species, user_anon,
       floor((epoch_us(i.received_at) - epoch_us(r.received_at)) / 1000000)::BIGINT AS lag_seconds
FROM identifications i
LEFT JOIN recordings r ON r.rec_id = i.rec_id AND abs(epoch_us(i.received_at) - epoch_us(r.received_at)) <= 86400000000
WHERE prediction >= 0.7 AND NOT isnan(prediction)
"""
