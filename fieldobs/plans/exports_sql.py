"""The export queries in DuckDB SQL."""

from fieldobs.plans.shared_sql import GRIDDED_CTE, IN_NATIONAL_BOX, VALID_DATE

SQUARE_EXTRACT = f"""
WITH {GRIDDED_CTE},
busiest AS (SELECT n, e FROM gridded WHERE n IS NOT NULL GROUP BY n, e ORDER BY count(*) DESC, n, e LIMIT 1)
SELECT n, e, rec_id, result_id, date, lat, lon, accepted_species, identifier, prediction
FROM gridded JOIN busiest USING (n, e)
"""

OCCURRENCE_DOCUMENT_EXPORT = f"""
WITH latest AS (SELECT DISTINCT ON (rec_id) * FROM recordings ORDER BY line_no DESC),
occurrences AS (
    SELECT rec_id, identifier, count(DISTINCT result_id) AS results, max(prediction) AS best_prediction
    FROM identifications JOIN species_list USING (species)
    WHERE prediction > 0.9 AND NOT isnan(prediction) AND identifier IS NOT NULL GROUP BY ALL
)
SELECT rec_id, identifier,
       (row_number() OVER (PARTITION BY rec_id ORDER BY best_prediction DESC, identifier))::INTEGER AS occurrence_no,
       user_anon, {VALID_DATE} AS date, lat, lon, results, best_prediction
FROM latest JOIN occurrences USING (rec_id)
WHERE user_anon IS NOT NULL AND {VALID_DATE} IS NOT NULL AND {IN_NATIONAL_BOX}
"""
