"""Resolve the app's species names against the taxonomy and maintain the species list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, max_by, min_by

from fieldobs import rules
from fieldobs.functions.predicates import confidence_at_least
from fieldobs.operators.components import connected_components
from fieldobs.operators.joins import join_by_species
from fieldobs.sources.scratch import materialize

_PREFIX_LENGTH = 8
_SYNONYM_NAMES = "transform(split(synonyms, ','), synonym -> trim(synonym))"


def resolve_names(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add ``accepted_species`` and ``identifier`` for each row's ``species``.

    A scientific name resolves to itself. Any other name resolves to the first taxonomy row whose synonyms
    contain it as a substring. The identifier comes from the last row with the accepted name.
    """
    names = _get_distinct_names(df)
    taxa = taxonomy.groupBy(col("scientific_name").alias("accepted_species")).agg(
        max_by("identifier", "line_no").alias("identifier")
    )
    synonym_matches = (
        _find_synonym_matches(names, taxonomy)
        .groupBy("species")
        .agg(min_by("scientific_name", "line_no").alias("accepted_species"))
    )
    candidates = names.withColumn("accepted_species", col("species")).unionByName(
        synonym_matches
    )
    matches = candidates.join(taxa, "accepted_species")
    return df.join(matches, "species", "left").select(
        *df.columns, "accepted_species", "identifier"
    )


def find_ambiguous_matches(app_species: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return synonym matches that need manual review because they depend on row order or match only part of a name."""
    return (
        _find_synonym_matches(_get_distinct_names(app_species), taxonomy)
        .groupBy("species")
        .agg(
            min_by("scientific_name", "line_no").alias("chosen_species"),
            count("*").alias("hit_rows"),
            count_distinct("scientific_name").alias("hit_taxa"),
            expr(
                f"min_by(array_contains({_SYNONYM_NAMES}, species), line_no) AS whole_name"
            ),
        )
        .filter("hit_taxa > 1 OR NOT whole_name")
    )


def merge_species_list(
    species_list: DataFrame, app_species: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Upsert the app's names into the species list, returning one row per name with the ``action`` taken.

    An existing entry is updated only if it resolves to an accepted name, so no earlier match is lost. The
    manually maintained ``count`` and ``breedingtime`` of existing entries are preserved.
    """
    match_sort_key = "struct(accepted_species IS NULL, accepted_species, identifier IS NULL, identifier)"
    notes_expr = "max(struct(count, breedingtime))"
    existing = species_list.groupBy("species").agg(
        expr(f"min({match_sort_key}) AS old"), expr(f"{notes_expr} AS old_notes")
    )
    incoming = resolve_names(
        app_species.groupBy("species").agg(expr(f"{notes_expr} AS new_notes")), taxonomy
    )
    action_expr = """CASE WHEN old IS NULL THEN 'inserted'
                     WHEN accepted_species IS NULL THEN 'kept'
                     WHEN accepted_species <=> old.accepted_species AND identifier <=> old.identifier THEN 'kept'
                     ELSE 'updated' END"""
    return (
        existing.join(incoming, "species", "full")
        .filter("species IS NOT NULL")
        .withColumn("action", expr(action_expr))
        .selectExpr(
            "species",
            "coalesce(old_notes, new_notes).count AS count",
            "coalesce(old_notes, new_notes).breedingtime AS breedingtime",
            "if(action = 'kept', old.accepted_species, accepted_species) AS accepted_species",
            "if(action = 'kept', old.identifier, identifier) AS identifier",
            "action",
        )
    )


def find_unlisted_names(
    identifications: DataFrame, species_list: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Return names the species list can't map, with their usage counts and the match suggested by the taxonomy."""
    unmatched_counts = (
        join_by_species(
            identifications,
            species_list.filter("accepted_species IS NOT NULL"),
            "left_anti",
        )
        .filter(confidence_at_least(rules.INGEST_CONFIDENCE))
        .filter("species <> ''")
        .groupBy("species")
        .agg(
            count("*").alias("identifications"),
            count_distinct("rec_id").alias("recordings"),
        )
    )
    return resolve_names(materialize(unmatched_counts), taxonomy).withColumnsRenamed(
        {"accepted_species": "suggested_species", "identifier": "suggested_identifier"}
    )


def compute_revision_impact(
    species_list: DataFrame, taxonomy: DataFrame, identifications: DataFrame
) -> DataFrame:
    """Return species list entries that the taxonomy now resolves differently, with counts of affected identifications."""
    entries = (
        species_list.filter("species <> ''")
        .selectExpr(
            "species", "accepted_species AS old_species", "identifier AS old_identifier"
        )
        .distinct()
    )
    return (
        resolve_names(entries, taxonomy)
        .filter(
            "NOT (accepted_species <=> old_species AND identifier <=> old_identifier)"
        )
        .join(_count_identifications_per_name(identifications), "species", "left")
        .selectExpr(
            *entries.columns,
            "accepted_species AS new_species",
            "identifier AS new_identifier",
            """CASE WHEN accepted_species IS NULL THEN 'lost'
                    WHEN old_species IS NULL THEN 'found'
                    WHEN accepted_species <> old_species THEN 'renamed'
                    ELSE 'new_identifier' END AS change""",
            "coalesce(identifications, 0) AS identifications",
        )
    )


def group_synonyms(taxonomy: DataFrame, identifications: DataFrame) -> DataFrame:
    """Group all scientific names and synonyms into connected components, linking names that share a taxonomy row."""
    row_names = (
        f"array_prepend(coalesce({_SYNONYM_NAMES}, array()), trim(scientific_name))"
    )
    edges = taxonomy.selectExpr(
        f"filter({row_names}, name -> name <> '') AS names"
    ).selectExpr("get(names, 0) AS a", "explode(names) AS b")
    members = connected_components(edges).withColumnRenamed("node", "species")
    groups = (
        members.join(
            _count_identifications_per_name(identifications), "species", "left"
        )
        .groupBy("component")
        .agg(
            F.min("species").alias("group_name"),
            count("*").alias("group_size"),
            expr("coalesce(sum(identifications), 0) AS group_identifications"),
        )
    )
    return members.join(groups, "component").selectExpr(
        "species AS name", "group_name", "group_size", "group_identifications"
    )


def _get_distinct_names(df: DataFrame) -> DataFrame:
    return df.filter("species <> ''").select("species").distinct()


def _count_identifications_per_name(identifications: DataFrame) -> DataFrame:
    filtered = identifications.filter(confidence_at_least(rules.INGEST_CONFIDENCE))
    return filtered.groupBy("species").agg(count("*").alias("identifications"))


def _find_synonym_matches(names: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Match each name that is not a scientific name to every taxonomy row whose synonyms contain it.

    Testing every name against every row would be quadratic. Instead, the prefix at each offset of the synonym
    text is used to look up the lengths of names with that prefix. Only substrings of those lengths are
    extracted, and they are equi-joined to the full names.
    """
    unresolved = materialize(
        names.join(
            taxonomy.selectExpr("scientific_name AS species"), "species", "left_anti"
        )
    )
    min_length, max_length = unresolved.selectExpr(
        "min(length(species))", "max(length(species))"
    ).first()
    prefix_length = min(min_length or 1, _PREFIX_LENGTH)
    lengths_by_prefix = unresolved.selectExpr(
        f"left(species, {prefix_length}) AS opening", "length(species) AS characters"
    ).distinct()
    substrings_expr = f"regexp_extract_all(synonyms, '(?s)(?=(.{{{prefix_length},{max_length or 1}}})).', 1)"
    matches = (
        taxonomy.selectExpr("line_no", f"explode({substrings_expr}) AS ahead")
        .join(lengths_by_prefix, expr(f"left(ahead, {prefix_length}) = opening"))
        .selectExpr("line_no", "left(ahead, characters) AS species")
        .join(unresolved, "species", "left_semi")
        .distinct()
    )
    return matches.join(taxonomy, "line_no")
