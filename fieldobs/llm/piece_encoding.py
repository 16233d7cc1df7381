"""SentencePiece encoding and decoding, with a max-plus parallel scan for large documents.

A document that fits in one chunk is encoded without a shuffle. A larger one is split at fixed byte offsets, regardless
of word boundaries, and its chunks are distributed across tasks. Each chunk yields a small transfer matrix between its
entry and exit states. A scan over these matrices finds where the best path crosses each boundary, and each chunk is
then segmented independently.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
)

from fieldobs.llm.arrays import iter_bounded_slices
from fieldobs.llm.piece_model import PieceModel, boundary_states
from fieldobs.llm.workers import (
    SLICE_BYTES,
    text_slices,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
    with_text_columns,
)
from fieldobs.sources.scratch import materialize
from fieldobs.sources.shipping import ship_package

CHUNK_BYTES = 2**16


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    *,
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add ``token_ids``, matching the SentencePiece library's output without BOS and EOS tokens, and ``round_trip``.

    ``round_trip`` is true if decoding reproduces the text, which it does unless the model normalizes the text or it
    contains U+2581, the model's whitespace marker. A null or empty text has no ids and passes the check. Duplicate rows
    are preserved, empty input gives empty output, and input columns with the same name as an added one are overwritten.
    """
    model = PieceModel.load(model_path)
    if chunk_bytes < model.margin:
        raise ValueError(
            f"Chunks must have at least {model.margin} bytes, so that no piece covers a whole one"
        )
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def encode_batch(texts: pa.Array) -> tuple[pa.Array, list[bool]]:
        originals = texts.to_pylist()
        ids = model_bc.value.segment(
            [model_bc.value.normalize(original) for original in originals]
        )
        return ids, [
            decoded == original
            for decoded, original in zip(model_bc.value.decode(ids), originals)
        ]

    is_large = coalesce(octet_length(text), lit(0)) > chunk_bytes
    small_df = with_text_columns(
        docs.filter(~is_large),
        text,
        "token_ids array<int>, round_trip boolean",
        encode_batch,
    )

    # Materialize large rows with a surrogate key, so they need no unique id and duplicates don't skew a single task.
    key = temp_column_name()
    temp_col = temp_column_name()
    large_df = materialize(
        docs.filter(is_large).withColumn(key, monotonically_increasing_id())
    )
    encoded_df = _encode_in_chunks(
        large_df.select(key, sanitize_text(text)).toDF("key", "text"),
        model_bc,
        chunk_bytes,
    )
    decoded_digest = sha2(_decode_ids(model_bc, col("token_ids")), 256).alias("digest")
    joined_df = large_df.join(
        encoded_df.select("key", struct("token_ids", decoded_digest)).toDF(
            key, temp_col
        ),
        key,
    )
    round_trip = col(temp_col).digest == sha2(sanitize_text(text), 256)
    results = struct(
        col(temp_col).token_ids.alias("token_ids"), round_trip.alias("round_trip")
    )
    return small_df.unionByName(
        with_struct_fields(joined_df, results).drop(key, temp_col)
    )


def decode(
    df: DataFrame, model_path: str | None = None, *, ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded_text``, which is empty for a null or empty list.

    Ids with no text (null, control, unknown or out of vocabulary) are skipped, and invalid UTF-8 bytes are replaced
    with U+FFFD.
    """
    ship_package(df.sparkSession)
    model_bc = df.sparkSession.sparkContext.broadcast(PieceModel.load(model_path))
    return df.withColumn("decoded_text", _decode_ids(model_bc, col(ids)))


def _decode_ids(model: Broadcast, ids: Column) -> Column:
    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for part in iter_bounded_slices(
                id_lists.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield pa.array(model.value.decode(id_lists[part]), pa.string())

    return decode_batches(ids)


def _encode_in_chunks(
    large_df: DataFrame, model: Broadcast, chunk_bytes: int
) -> DataFrame:
    """Compute ``token_ids`` for each ``key`` and ``text``. The data collected per key is bounded by one text's size."""

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                chunks = _split_into_chunks(
                    model.value.normalize(text.as_py()), chunk_bytes, model.value.margin
                )
                yield pa.RecordBatch.from_pylist(
                    [{"key": key.as_py(), **chunk} for chunk in chunks]
                )

    def add_transfer_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                chunks = batch[part]
                results = [
                    model.value.transfer(row["text"], row["start"], row["stop"])
                    for row in chunks.to_pylist()
                ]
                matrices = [matrix.ravel() for matrix, _ in results]
                overhangs = [overhang for _, overhang in results]
                yield chunks.append_column("matrix", pa.array(matrices)).append_column(
                    "overhangs", pa.array(overhangs)
                )

    @arrow_udf("array<long>")
    def compute_offsets(documents: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_boundary_offsets(chunks.as_py()) for chunks in documents],
            pa.list_(pa.int64()),
        )

    @arrow_udf("array<int>")
    def segment_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                model.value.segment(texts[part].to_pylist())
                for part in text_slices(texts)
            )

    chunk_schema = "key long, number long, text binary, start long, stop long"
    chunks_df = materialize(
        large_df.mapInArrow(split_documents, chunk_schema)
        .repartition(
            int(large_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "key",
            "number",
        )
        .mapInArrow(
            add_transfer_matrices,
            f"{chunk_schema}, matrix array<double>, overhangs array<long>",
        )
    )
    offsets_df = (
        chunks_df.groupBy("key")
        .agg(
            expr(
                "sort_array(collect_list(struct(number, matrix, overhangs))) AS transfers"
            )
        )
        .select("key", compute_offsets("transfers").alias("past"))
        .selectExpr(
            "key",
            "inline(transform(slice(past, 2, size(past)), (late, i) -> (bigint(i), past[i], late)))",
        )
        .toDF("key", "number", "late_start", "late_stop")
    )
    aligned_text = expr(
        "substr(text, int(start + late_start + 1), int(stop + late_stop - start - late_start))"
    )
    return (
        chunks_df.join(offsets_df, ["key", "number"])
        .select("key", "number", segment_chunks(aligned_text).alias("ids"))
        .groupBy("key")
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(number, ids))).ids) AS token_ids"
            )
        )
    )


def _split_into_chunks(text: bytes, size: int, margin: int) -> Iterator[dict]:
    for index, start in enumerate(range(0, max(len(text), 1), size)):
        offset = max(start - margin, 0)
        stop = min(start + size, len(text))
        yield {
            "number": index,
            "text": text[offset : stop + margin],
            "start": start - offset,
            "stop": stop - offset,
        }


def _compute_boundary_offsets(chunks: list[dict]) -> list[int]:
    """Return the offset from each chunk boundary, including the document start, to the best path's next split."""
    states = boundary_states(
        [np.reshape(chunk["matrix"], (-1, len(chunk["overhangs"]))) for chunk in chunks]
    )
    return [0, *(chunk["overhangs"][state] for chunk, state in zip(chunks, states[1:]))]
