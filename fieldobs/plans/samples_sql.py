"""DuckDB SQL for the head sample."""

EXTRACT_HEAD_SAMPLE = """
(SELECT 'recordings' AS source, line_no, rec_id, point_count_loc AS note FROM recordings ORDER BY line_no LIMIT 100000)
UNION ALL
(SELECT 'identifications', line_no, rec_id, feedback FROM identifications ORDER BY line_no LIMIT 100000)
"""
