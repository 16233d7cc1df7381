"""The evaluation queries for the identification model in DuckDB SQL."""

from fieldobs.plans.shared_sql import FEEDBACK_LABEL, VALID_CONFIDENCE

_LABELLED_CTE = f"labelled AS (SELECT *, {FEEDBACK_LABEL} AS label FROM identifications WHERE {VALID_CONFIDENCE})"

THRESHOLD_SWEEP = f"""
WITH {_LABELLED_CTE},
tried AS (
    SELECT *, prediction >= threshold_pct / 100 AS passes
    FROM (SELECT *, unnest([50, 70, 80, 90, 95, 99]) AS threshold_pct FROM labelled WHERE species IS NOT NULL)
)
SELECT species, threshold_pct, count(*) FILTER (passes) AS kept, count(DISTINCT rec_id) FILTER (passes) AS recordings,
       count(label) FILTER (passes) AS reviewed, avg(label) FILTER (passes) AS correct_share
FROM tried GROUP BY ALL
"""

SPECIES_SAFE_THRESHOLDS = f"""
WITH {_LABELLED_CTE},
checked AS (SELECT * FROM labelled WHERE species IS NOT NULL AND label IS NOT NULL),
tried AS (
    SELECT species, threshold_pct, count(*) AS reviewed, avg(label) AS correct_share,
           (correct_share + 1.645e0 ^ 2 / (2 * reviewed)
            - 1.645e0 * sqrt(correct_share * (1 - correct_share) / reviewed + 1.645e0 ^ 2 / (4 * reviewed ^ 2)))
           / (1 + 1.645e0 ^ 2 / reviewed) AS lower_bound
    FROM (SELECT *, unnest(range(101))::INTEGER AS threshold_pct FROM checked)
    WHERE prediction >= threshold_pct / 100
    GROUP BY species, threshold_pct HAVING min(prediction) < (threshold_pct + 1) / 100
)
SELECT * FROM (SELECT DISTINCT species FROM checked)
LEFT JOIN (SELECT DISTINCT ON (species) * FROM tried WHERE lower_bound >= 0.9 ORDER BY threshold_pct) USING (species)
"""

MODEL_VERSION_COMPARISON = f"""
WITH {_LABELLED_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_version, label IS NULL ORDER BY prediction)
              + (count(*) OVER (PARTITION BY model_version, label IS NULL, prediction) - 1) / 2 AS mid_rank
    FROM labelled
)
SELECT model_version, count(*) AS identifications, avg((prediction > 0.9)::INTEGER) AS confident_share,
       count(*) FILTER (prediction >= 0.7 AND orig_prediction < 0.7 AND NOT isnan(orig_prediction)) AS raised,
       count(*) FILTER (prediction < 0.7 AND orig_prediction >= 0.7 AND NOT isnan(orig_prediction)) AS lowered,
       count(label) AS reviewed,
       (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM ranked GROUP BY model_version
"""
