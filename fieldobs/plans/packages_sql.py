"""DuckDB SQL for the review packages."""

from fieldobs.plans import atlas_sql, ranges_sql
from fieldobs.plans.shared_sql import SQUARE_DOCUMENTS_CTE

_REPORT_QUERIES = {
    "atlas_square_funnel": atlas_sql.ATLAS_SQUARE_FUNNEL,
    "atlas_unrecorded_candidates": atlas_sql.ATLAS_UNRECORDED_CANDIDATES,
    "atlas_review_shortlist": atlas_sql.ATLAS_REVIEW_SHORTLIST,
    "atlas_expected_missing": atlas_sql.ATLAS_EXPECTED_MISSING,
    "nearest_atlas_record": atlas_sql.NEAREST_ATLAS_RECORD,
    "square_species_evidence": ranges_sql.SQUARE_SPECIES_EVIDENCE,
}
_REPORTS_UNION = " UNION ALL ".join(
    f"SELECT '{name}' AS report, n, e FROM ({sql})"
    for name, sql in _REPORT_QUERIES.items()
)

ATLAS_REVIEW_PACKAGES = f"""
WITH reported AS ({_REPORTS_UNION}),
{SQUARE_DOCUMENTS_CTE},
counted AS (
    SELECT bird_association_area AS area, report AS name, count(*) AS row_count, count(DISTINCT (n, e)) AS squares
    FROM reported LEFT JOIN squares USING (n, e) GROUP BY ALL
),
packages AS (
    SELECT *, unnest({list(_REPORT_QUERIES)}) AS report FROM (SELECT bird_association_area FROM squares UNION SELECT NULL)
)
SELECT packages.*, coalesce(row_count, 0) AS row_count, coalesce(squares, 0) AS squares
FROM packages LEFT JOIN counted ON area IS NOT DISTINCT FROM bird_association_area AND name = report
"""
