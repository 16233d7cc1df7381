"""Tests for species name resolution and Finnish name parsing against hand-computed results."""

import pytest

from fieldobs.operators.documents import finnish_names
from fieldobs.operators.taxonomy import (
    find_ambiguous_matches,
    group_synonyms,
    resolve_names,
    compute_revision_impact,
)
from tests.building import make_dataframe
from tests.comparing import sorted_rows


@pytest.fixture
def taxonomy(spark):
    rows = [
        (1, "Alia avis", "Avis una, Vetus nomen minor", "T.1"),
        (2, "Avis una", None, "T.2"),
        (3, None, "Orba", "T.3"),
        (4, "Novum nomen", "Vetus nomen, Orba, Sola", "T.4"),
        (5, "Avis una", None, "T.5"),
    ]
    return make_dataframe(spark, "taxonomy", rows[::-1])


def app_names(spark, *names):
    return make_dataframe(spark, "app_species", [{"species": name} for name in names])


def test_resolve_names_prefers_exact_match_then_first_synonym_and_uses_last_identifier(
    spark, taxonomy
):
    expected = {
        "Avis una": ("Avis una", "T.5"),
        "Vetus nomen": ("Alia avis", "T.1"),
        "Sola": ("Novum nomen", "T.4"),
        "S": ("Novum nomen", "T.4"),
        **dict.fromkeys(["Orba", "sola", "Sola ", "S.la", "%", "", None], (None, None)),
    }
    resolved = sorted_rows(
        resolve_names(app_names(spark, *expected), taxonomy),
        "species",
        "accepted_species",
        "identifier",
    )
    assert {row[0]: row[1:] for row in resolved} == expected


def test_order_dependent_and_partial_matches_are_ambiguous(spark, taxonomy):
    result_df = find_ambiguous_matches(
        app_names(spark, "Avis una", "Vetus nomen", "Orba", "Sola", "Sol"), taxonomy
    )
    assert sorted_rows(result_df) == [
        ("Sol", "Novum nomen", 1, 1, False),
        ("Vetus nomen", "Alia avis", 2, 2, False),
    ]


def test_revision_impact_classifies_each_change_type(spark, taxonomy):
    entries = [
        ("Gone", "Gone", "T.9"),
        ("Sola", None, None),
        ("Sol", "Sol", "T.4"),
        ("Avis una", "Avis una", "T.2"),
    ]
    species_rows = [
        (name, 0, None, *match)
        for name, *match in [*entries, ("Alia avis", "Alia avis", "T.1")]
    ]
    result_df = compute_revision_impact(
        make_dataframe(spark, "species_list", species_rows),
        taxonomy,
        make_dataframe(spark, "identifications", [{}, {}]),
    )
    assert sorted_rows(result_df, "species", "change", "identifications") == [
        ("Avis una", "new_identifier", 2),
        ("Gone", "lost", 0),
        ("Sol", "renamed", 0),
        ("Sola", "found", 0),
    ]


def test_synonyms_are_grouped_by_exact_match_only(spark, taxonomy):
    groups_df = group_synonyms(
        taxonomy, make_dataframe(spark, "identifications", [{}, {"prediction": 0.1}])
    )
    assert set(sorted_rows(groups_df.drop("name"))) == {
        ("Alia avis", 3, 1),
        ("Novum nomen", 4, 0),
    }


def test_name_lines_are_stripped_before_splitting(spark):
    lines = [
        "x\tT.0\theader",
        "a\tT.1\told",
        "a\tT.1\t new \textra",
        "a\tT.1\t",
        "\ta\tT.2\tkaksi\r",
        "\tT.3\tkolme",
        "",
    ]
    names_df = finnish_names(
        make_dataframe(spark, "finnish_name_lines", [{"line": line} for line in lines])
    )
    assert sorted_rows(names_df) == [("T.1", " new "), ("T.2", "kaksi")]
