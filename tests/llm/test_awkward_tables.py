"""Test every corpus query on tables with nulls, duplicate rows and column names that collide with the operators'.

The email address and the toxic word are fictitious.
"""

from random import Random

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from fieldobs.llm import queries
from fieldobs.llm.workers import create_small_dataframe
from tests.comparing import sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, random_words

CONFLICTING_COLUMNS = """id key name size row rows kept rank score target taken block shard epoch draw number document pii
    component_id held_out lang_pred toxicity licenses fingerprint vector scope _text _span _i""".split()

COPIED_ID = 30
IDS = range(60 + len(EDGE_CASE_TEXTS))


def with_conflicting_columns(df):
    edge_case_columns = {"with.dot": lit("own"), "tags": create_map(lit("own"), lit(1))}
    return df.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS} | edge_case_columns
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = Random(0)
    data_dir = tmp_path_factory.mktemp("awkward_corpus")
    texts = [
        " ".join(random_words(rng, 50) + ["grobnitz"] * 2 * (n < 15)) for n in range(59)
    ]
    texts += ["Write to someone@mail.example. All rights reserved.", *EDGE_CASE_TEXTS]
    docs = [
        (n, text, [None, "xx", "yy"][n % 3], [None, "a"][n % 2])
        for n, text in enumerate(texts)
    ]
    vectors = [[rng.gauss(0, 1) for _ in range(8)] for _ in IDS]
    vectors[1:7] = [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, vectors[0]]
    embeddings = [(n, vector, [0, 1, None][n % 3]) for n, vector in enumerate(vectors)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string"),
        "embeddings": (embeddings, "vec_id long, embedding array<float>, label int"),
        "labels": ([(n, int(n < 15)) for n in range(59)], "doc_id long, toxic int"),
    }
    for name, (rows, schema) in tables.items():
        df = create_small_dataframe(
            spark, [*rows, rows[COPIED_ID], (None,) * len(rows[0])], schema
        )
        with_conflicting_columns(df).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "column", "of_null_text"),
    [
        (queries.document_languages, "lang_pred", "und"),
        (queries.personal_data, "spans", ""),
        (queries.document_licenses, "licenses", ""),
        (queries.piece_encodings, "n_tokens", 0),
        (queries.toxicity_scores, "predicted", 0),
        (queries.token_counts, "n_tokens", 0),
        (queries.document_quality, "kept", False),
    ],
)
def test_per_document_queries_return_one_row_per_input_row(
    spark, folder, query, column, of_null_text
):
    result = sorted_rows(query(spark, folder), "doc_id", column)
    assert [doc_id for doc_id, _ in result] == [None, *sorted([*IDS, COPIED_ID])]
    assert result[0] == (None, of_null_text)
    assert not {"own", None} & {value for _, value in result}


def test_source_mix_aggregates_duplicate_rows_by_doc_id(spark, folder):
    mix = sorted_rows(queries.source_mix(spark, folder), "doc_id", "size", "taken")
    assert [doc_id for doc_id, _, _ in mix] == [None, *IDS]
    assert (COPIED_ID, 100) in {(doc_id, size) for doc_id, size, _ in mix}
    assert all(taken <= 3 * size for _, size, taken in mix)


def test_only_duplicate_vector_is_linked_and_search_returns_it(spark, folder):
    linked = sorted_rows(
        queries.embedding_duplicates(spark, folder), "vec_id", "n_links", "component_id"
    )
    assert linked == [(n, 1, 0) if n in (0, 6) else (n, 0, n) for n in IDS]
    neighbors = sorted_rows(
        queries.nearest_embeddings(spark, folder), "query_id", "vec_id"
    )
    assert [query_id for query_id, _ in neighbors] == [0] * 5 + [50] * 5
    assert (0, 6) in neighbors


def test_pipeline_preserves_extra_columns(spark, folder):
    encoded_df = corpus_pipeline.run(spark, folder)
    overwritten_dtypes = {"shard": "int", "epoch": "int"}
    passthrough_columns = [
        name
        for name in [*CONFLICTING_COLUMNS, "with.dot"]
        if name not in overwritten_dtypes
    ]
    assert set(sorted_rows(encoded_df, *passthrough_columns)) == {
        ("own",) * len(passthrough_columns)
    }
    assert overwritten_dtypes.items() <= set(encoded_df.dtypes)
    assert sorted_rows(
        encoded_df.selectExpr("min(doc_id) >= 15", "bool_and(tags.own = 1)")
    ) == [(True, True)]
