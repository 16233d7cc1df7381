"""Queries that run each corpus operator on a full table in a data directory, using production settings.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet`` (doc_id, toxic)
and ``embeddings.parquet`` (vec_id, embedding, label).
"""

from collections.abc import Iterable
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from fieldobs.llm import mixing, piece_encoding
from fieldobs.llm.embedding_dedup import link_near_duplicates
from fieldobs.llm.jaccard import jaccard_join
from fieldobs.llm.language import fit_languages, identify_language
from fieldobs.llm.licenses import scan_licenses
from fieldobs.llm.manifest import build_manifest
from fieldobs.llm.periodic_runs import find_periodic_runs
from fieldobs.llm.pii import BASE_DETECTORS, find_pii
from fieldobs.llm.quality import evaluate_quality
from fieldobs.llm.token_counts import count_tokens
from fieldobs.llm.top_k import quantize, top_k_search
from fieldobs.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    read_dictionary,
    score_toxicity,
)
from fieldobs.llm.workers import create_small_dataframe
from fieldobs.sources.scratch import materialize

# Documents with a toxicity score at or above this threshold are rejected.
TOXIC_FROM = 0.3

CONTEXT_TOKENS = 1024

# Weights assigned to sources in round-robin order.
WEIGHT_CYCLE = (5, 2, 1)

# Columns hashed into the document manifest.
MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.9 over three-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), words=3, threshold=0.9
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are ``held_out`` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions_df = identify_language(
        docs.select("doc_id", "text"), fit_languages(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the PII spans of the base kinds, plus a list of all spans."""
    kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("pii", lambda span: span.kind.isin(*selected_kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("pii")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and are linked by a cosine similarity of at least 0.98."""
    return link_near_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words a corpus-sized mix samples from each document, and which ``shards`` sampled it."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes_df = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    sizes = mixing.source_sizes(doc_sizes_df, col("size"))
    weights = cyclic_weights(sizes)
    targets = [
        (name, sizes[name], float(target))
        for name, target in mixing.source_targets(sizes, weights).items()
    ]
    targets = create_small_dataframe(
        spark, targets, "name string, source_size long, target double"
    )
    mixed_df = mixing.mix_sources(doc_sizes_df, weights, size=col("size"))
    return (
        doc_sizes_df.selectExpr("*", "0L AS taken", "int(NULL) AS shard")
        .union(mixed_df.selectExpr("doc_id", "source", "0L", "size", "shard"))
        .groupBy("doc_id", "source")
        .agg(
            F.sum("size").alias("size"),
            F.sum("taken").alias("taken"),
            expr(
                "array_join(CAST(array_sort(collect_set(shard)) AS array<string>), ',') AS shards"
            ),
        )
        .join(broadcast(targets), expr("source <=> name"))
        .select("doc_id", "size", "source_size", "target", "taken", "source", "shards")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct licenses (comma-separated), most restrictive category and top Dice coefficient."""
    return scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "array_join(array_sort(array_distinct(licenses.license)), ',') AS licenses",
        "license_category",
        "array_max(licenses.dice) AS dice",
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they round-trip to its text."""
    encoded_df = piece_encoding.encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "round_trip", "token_ids"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A quarter of the labels are ``held_out`` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors of every fiftieth embedding by inner product, with vectors quantized to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize(col("embedding"), 256)
    )
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    return count_tokens(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, ``base_failed`` and ``kept`` flags, and rejection reason."""
    quality_df = evaluate_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "rejection",
        "compression_ratio",
    )


def verify_documents(published_df: DataFrame, received_df: DataFrame) -> DataFrame:
    """Verify received documents against the manifest of the published ones, which has one Merkle tree per language."""
    verification_df = build_manifest(
        published_df, MANIFEST_COLUMNS, within="lang", arity=8
    ).verify(received_df)
    proof_digest = "sha2(array_join(transform(proof, step -> step.before || step.after), ''), 256) AS proof_sha256"
    return verification_df.selectExpr(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run (earliest on ties), and digests of its runs and collapsed text."""
    serialized_runs = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || chr(10))"
    return (
        find_periodic_runs(docs.select("doc_id", "text"))
        .withColumn(
            "longest",
            expr(
                "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
            ),
        )
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.*",
            "1000 * longest.length DIV longest.period AS exponent_milli",
            f"sha2(array_join({serialized_runs}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
            "n_dropped",
        )
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the documents and labels in ``data_dir``, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return fit_toxicity(
        read_table(spark, data_dir, "documents"), labels, dictionary=read_dictionary()
    )


def cyclic_weights(sources: Iterable[mixing.Source]) -> dict[mixing.Source, int]:
    return dict(zip(sources, cycle(WEIGHT_CYCLE)))


def _is_toxicity_holdout() -> Column:
    return _in_fold(2, of=4)


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold
