"""DuckDB SQL for the species name queries."""

# Resolves the ``names`` table by comparing every name with every taxonomy row.
_MATCHES_CTE = """
accepted AS (
    SELECT species,
           if(species IN (SELECT scientific_name FROM taxonomy), species,
              (SELECT scientific_name FROM taxonomy WHERE contains(synonyms, species) ORDER BY line_no LIMIT 1))
               AS accepted_species
    FROM (SELECT DISTINCT species FROM names WHERE species <> '')
),
matches AS (
    SELECT *, (SELECT identifier FROM taxonomy WHERE scientific_name = accepted_species ORDER BY line_no DESC LIMIT 1)
                  AS identifier
    FROM accepted
)"""

_CONFIDENT_CTE = "confident AS (SELECT * FROM identifications WHERE prediction >= 0.7 AND NOT isnan(prediction))"

RESOLVE_SPECIES_NAMES = f"""
WITH names AS (SELECT species FROM app_species), {_MATCHES_CTE}
SELECT species, count, breedingtime, accepted_species, identifier FROM app_species LEFT JOIN matches USING (species)
"""

UPSERT_SPECIES_LIST = f"""
WITH names AS (SELECT DISTINCT species FROM app_species WHERE species IS NOT NULL), {_MATCHES_CTE},
earlier AS (
    SELECT DISTINCT ON (species) species, accepted_species AS old_species, identifier AS old_identifier, true AS listed
    FROM species_list WHERE species IS NOT NULL ORDER BY accepted_species NULLS LAST, identifier NULLS LAST
),
decided AS (
    SELECT *, CASE WHEN listed IS NULL THEN 'inserted'
                   WHEN accepted_species IS NOT NULL
                    AND (accepted_species IS DISTINCT FROM old_species OR identifier IS DISTINCT FROM old_identifier)
                   THEN 'updated' ELSE 'kept' END AS action
    FROM (SELECT * FROM names LEFT JOIN matches USING (species)) FULL JOIN earlier USING (species)
)
SELECT species, if(action = 'kept', old_species, accepted_species) AS accepted_species,
       if(action = 'kept', old_identifier, identifier) AS identifier, action
FROM decided
"""

UNLISTED_SPECIES_NAMES = f"""
WITH {_CONFIDENT_CTE},
names AS (
    SELECT species, count(*) AS identifications, count(DISTINCT rec_id) AS recordings
    FROM confident ANTI JOIN (SELECT species FROM species_list WHERE accepted_species IS NOT NULL) USING (species)
    WHERE species <> '' GROUP BY species
), {_MATCHES_CTE}
SELECT names.*, accepted_species AS suggested_species, identifier AS suggested_identifier
FROM names JOIN matches USING (species)
"""

TAXONOMY_REVISION_IMPACT = f"""
WITH {_CONFIDENT_CTE},
names AS (SELECT DISTINCT species, accepted_species AS old_species, identifier AS old_identifier FROM species_list),
{_MATCHES_CTE}
SELECT names.*, accepted_species AS new_species, identifier AS new_identifier,
       CASE WHEN new_species IS NULL THEN 'lost' WHEN old_species IS NULL THEN 'found'
            WHEN new_species <> old_species THEN 'renamed' ELSE 'new_identifier' END AS change,
       (SELECT count(*) FROM confident WHERE confident.species = names.species) AS identifications
FROM names JOIN matches USING (species)
WHERE accepted_species IS DISTINCT FROM old_species OR identifier IS DISTINCT FROM old_identifier
"""

AMBIGUOUS_SYNONYM_MATCHES = """
WITH names AS (
    SELECT DISTINCT species FROM app_species ANTI JOIN taxonomy ON species = scientific_name WHERE species <> ''
)
SELECT species, first(scientific_name ORDER BY line_no) AS chosen_species, count(*) AS hit_rows,
       count(DISTINCT scientific_name) AS hit_taxa,
       first(list_contains([trim(name, ' ') FOR name IN string_split(synonyms, ',')], species) ORDER BY line_no)
           AS whole_name
FROM names JOIN taxonomy ON contains(synonyms, species)
GROUP BY species HAVING hit_taxa > 1 OR NOT whole_name
"""

SYNONYM_GROUPS = f"""
WITH RECURSIVE {_CONFIDENT_CTE},
mentions AS (
    SELECT DISTINCT line_no, trim(raw, ' ') AS name
    FROM (SELECT line_no, unnest(list_append(string_split(synonyms, ','), scientific_name)) AS raw FROM taxonomy)
    WHERE name <> ''
),
links AS (SELECT DISTINCT a.name, b.name AS other FROM mentions a JOIN mentions b USING (line_no)),
reached AS (
    SELECT name, name AS origin FROM links GROUP BY name HAVING name = min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (name) WHERE other > origin
),
members AS (SELECT name, min(origin) AS group_name FROM reached GROUP BY name)
SELECT name, group_name, count(*) OVER whole AS group_size,
       (sum(coalesce(count, 0)) OVER whole)::BIGINT AS group_identifications
FROM members LEFT JOIN (SELECT species AS name, count(*) AS count FROM confident GROUP BY ALL) USING (name)
WINDOW whole AS (PARTITION BY group_name)
"""
