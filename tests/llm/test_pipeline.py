"""Test each stage of the corpus pipeline. The injected email address and toxic term are synthetic."""

from random import Random

import pyarrow.parquet as pq

import corpus_pipeline
from fieldobs.llm.piece_encoding import decode
from fieldobs.llm.workers import create_small_dataframe
from tests.comparing import sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, random_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, number string"

MIX_POSITION_COLUMNS = [("epoch", "int"), ("shard", "int"), ("shuffle_key", "bigint")]


def write_folder(spark, data_dir, rows, labels):
    create_small_dataframe(spark, rows, SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = Random(0)
    texts = [
        " ".join(random_words(rng, 80) + ["grobnitz"] * 2 * (doc_id < 20))
        for doc_id in range(120)
    ]
    texts += [
        texts[50],
        texts[51] + " more",
        "write to someone@mail.example today",
        "long " * 30_000,
        *EDGE_CASE_TEXTS[:-1],
    ]
    rows = [
        (n, text, None, [None, "a", "b"][n % 3], None, "own", "own")
        for n, text in enumerate(texts)
    ]
    data_dir = write_folder(
        spark, tmp_path, [*rows, rows[60]], [(n, int(n < 20)) for n in range(120)]
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1] if results else docs, data_dir).write.parquet(
            f"{data_dir}/{name}"
        )
        results.append(spark.read.parquet(f"{data_dir}/{name}"))
    filtered, deduplicated, masked, mixed, encoded = results

    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 3 + [
        docs.dtypes + MIX_POSITION_COLUMNS
    ]
    assert sorted_rows(filtered) == sorted_rows(docs.filter("doc_id >= 20"))
    assert sorted_rows(deduplicated) == sorted_rows(
        filtered.filter("doc_id NOT IN (120, 121)").distinct()
    )
    changed = set(sorted_rows(masked, "doc_id", "text")) ^ set(
        sorted_rows(deduplicated, "doc_id", "text")
    )
    assert changed == {(122, texts[122]), (122, "write to <EMAIL> today")}
    assert set(sorted_rows(mixed, *docs.columns)) <= set(sorted_rows(masked))
    assert sorted_rows(
        mixed.filter("source = 'a'")
        .groupBy("doc_id")
        .count()
        .select("count")
        .distinct()
    ) == [(3,)]
    assert sorted_rows(decode(encoded), "doc_id", "decoded_text") == sorted_rows(
        mixed.fillna({"text": ""}), "doc_id", "text"
    )


def test_output_shards_and_order_are_independent_of_input_partitioning(spark, tmp_path):
    rng = Random(1)
    texts = [
        " ".join(random_words(rng, 30_000 if doc_id == 7 else 300))
        for doc_id in range(150)
    ]
    rows = [(doc_id, text, "ab"[doc_id % 2]) for doc_id, text in enumerate(texts)]
    docs = create_small_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )
    outputs = []
    for num_partitions in (1, 5):
        mixed, output_dir = corpus_pipeline.mixed(
            spark, docs.repartition(num_partitions), ""
        ), tmp_path / str(num_partitions)
        corpus_pipeline.write_shards(
            corpus_pipeline.encoded(spark, mixed.checkpoint(), "").checkpoint(),
            str(output_dir),
        )
        outputs.append(
            [
                pq.read_table(path).to_pydict()
                for path in sorted(output_dir.glob("shard=*/*.parquet"))
            ]
        )
    assert len(outputs[0]) == 8 and outputs[0] == outputs[1]
    assert all(
        shard["shuffle_key"] == sorted(shard["shuffle_key"]) for shard in outputs[0]
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert (
        sorted_rows(corpus_pipeline.run(spark, write_folder(spark, tmp_path, [], [])))
        == []
    )
