"""Build a tokenised training mix from raw documents: filter, deduplicate, mask, mix and encode.

Each stage consumes the previous stage's output. All but the last preserve their input columns, and the mixing stage
adds columns for each row's position in the mix. Every stage accepts nulls in any column and returns an empty
DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, size

from fieldobs.llm import mixing, piece_encoding
from fieldobs.llm.jaccard import drop_near_duplicates
from fieldobs.llm.pii import mask_pii
from fieldobs.llm.queries import TOXIC_FROM, cyclic_weights, read_table, toxicity_model
from fieldobs.llm.toxicity import drop_toxic
from fieldobs.session import build_session
from fieldobs.sources.scratch import scratch_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept. A text of any length is dropped if any of its windows is toxic. Duplicate rows are
    kept or dropped together, and all columns pass through unchanged, regardless of name.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXIC_FROM)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 over five-word shingles).

    Full texts are compared. Rows with a null text, no words or no id never match and are kept. Rows that share an id
    are deduplicated to one. All columns pass through, regardless of name.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags throughout texts of any length, and recompute ``n_chars`` if present.

    All rows are kept, including duplicates. Null and empty texts are unchanged, as are other columns of any name.
    """
    masked_df = mask_pii(docs)
    return (
        masked_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a shuffled source mix with the input's word count, with one row for each time a document is sampled.

    Adds ``epoch``, ``shard`` and ``shuffle_key`` for the row's position, overwriting columns with those names.
    Texts are never truncated, and null texts count as zero words. A null source is treated as its own source, and
    duplicate rows are sampled together.
    """
    return mixing.mix_sources(docs, cyclic_weights(mixing.source_sizes(docs, lit(1))))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with SentencePiece token ids. Mixed input is partitioned by shard, in shuffle order.

    Null and empty texts produce no ids, and long texts are never truncated. Duplicate rows are preserved. Existing
    ``token_ids``, ``round_trip`` and ``n_tokens`` columns are overwritten.
    """
    tokens_df = (
        piece_encoding.encode(docs)
        .withColumn("n_tokens", size("token_ids").cast("long"))
        .drop("text")
    )
    is_mix = {("shard", "int"), ("shuffle_key", "bigint")} <= set(docs.dtypes)
    return (
        mixing.partition_by_shard(tokens_df, _count_shards(docs))
        if is_mix
        else tokens_df
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("source_mix", mixed),
    ("piece_encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def write_shards(mix_df: DataFrame, path: str) -> None:
    """Write one Parquet file per shard to a new directory, with rows sorted in training order."""
    mixing.partition_by_shard(mix_df, _count_shards(mix_df)).write.partitionBy(
        "shard"
    ).parquet(path)


def _count_shards(mix_df: DataFrame) -> int:
    return (mix_df.agg(F.max("shard")).first()[0] or 0) + 1


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="new folder for the encoded mix, with a folder per shard",
    )
    args = parser.parse_args()
    write_shards(run(build_session(), args.data_dir), args.output)


if __name__ == "__main__":
    main()
