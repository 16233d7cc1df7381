"""Split CSV files of any size into records in parallel, with support for multiline quoted fields.

At a line break the parser is in one of two states: inside a quoted field, or outside, where the record ends. Each line
has a **state transition** (the ``effect`` column) that maps its start state to its end state. Transitions compose, so
the first pass reduces each input split to a single transition, and a prefix scan over those gives each split's initial
state. The second pass joins lines into records and persists them. Only records that span splits are shuffled.

A stray quote corrupts only its own record. In the middle of a field it does not open a quoted field. At the start of a
field it does, but eventually the file ends or a line that cannot belong to that field **aborts** the record. The lines
consumed after the quote are then recovered as separate records. If the next quote happens to close the field validly,
the error is undetectable and the lines in between remain one record.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_remove,
    broadcast,
    col,
    concat,
    expr,
    first,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    when,
)

from fieldobs.sources.scratch import materialize, store
from fieldobs.sources.shipping import ship_package

# Each record becomes one row, so records that exceed this byte limit are rejected before they are assembled.
MAX_RECORD_BYTES_SETTING = "spark.fieldobs.csv.maxRecordBytes"
_DEFAULT_MAX_RECORD_BYTES = 128 * 2**20

_MOST_SPLITS = 2_000_000

# A transition's bits are set if it ends inside a quoted field: the low bit when starting outside, the high bit inside.
_LEADS_OUT, _SWAPS, _KEEPS, _LEADS_IN = range(4)

# Flag added to a line's transition if, when starting inside a quoted field, it aborts the record and starts a new one.
_ABORTS_RECORD = 4

# Regex for the content between a field's quotes.
QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'

# Each row holds a complete record (``text``) or a fragment (``piece``) of one that spans splits or is oversized.
_FRAGMENT_SCHEMA = (
    "split long, starts_file boolean, opens boolean, text string, piece string"
)


def read_records(
    spark: SparkSession,
    path: str | list[str],
    separator: str,
    parse: Callable[[DataFrame], DataFrame],
    infer_layout: Callable[[Column], Column] = isnotnull,
) -> DataFrame:
    """Parse each non-empty record in the files or directory once, persisting the result in the shared scratch directory.

    ``parse`` receives each record's ``text``, ``starts_file`` flag and ``layout``, a small fixed-size value that
    ``infer_layout`` derives from the file's first line. It may drop records and modify the text, but must pass through
    other columns and rows with null text. Its output gains the source ``file``, that file's modification time
    (``written_at``) and a 1-based ``record_no`` that runs across files in name order.

    Records are never truncated. If a record or an unclosed quote exceeds spark.fieldobs.csv.maxRecordBytes (128 MiB by
    default), an error naming the file is raised, regardless of split boundaries.
    """
    ship_package(spark)
    max_record_bytes = int(
        spark.conf.get(MAX_RECORD_BYTES_SETTING, str(_DEFAULT_MAX_RECORD_BYTES))
    )
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "_metadata.file_modification_time AS written_at",
        "make_valid_utf8(value) AS line",
    )
    lines_df = lines_df.withColumn("effect", _quote_transition(col("line"), separator))
    splits_df = _build_split_metadata(lines_df, infer_layout)

    def clean_and_parse(df: DataFrame) -> DataFrame:
        text = expr(r"if(endswith(text, '\r'), left(text, length(text) - 1), text)")
        clean_df = (
            _split_unterminated_records(df, separator)
            .withColumn("text", text)
            .filter("text IS DISTINCT FROM ''")
        )
        return parse(clean_df.join(splits_df.select("split", "layout"), "split")).drop(
            "layout"
        )

    assembled_df = (
        lines_df.join(splits_df, ["file", "block"])
        .selectExpr("split", "block = 0 AS is_first", "in_field", "line", "effect")
        .mapInArrow(
            lambda batches: _join_lines(batches, max_record_bytes), _FRAGMENT_SCHEMA
        )
    )
    staged_df = store(
        clean_and_parse(assembled_df)
        .drop("shift")
        .withColumn("serial", monotonically_increasing_id())
    )
    spanning_df = _assemble_fragments(
        staged_df.filter("piece IS NOT NULL").join(splits_df, "split"), max_record_bytes
    )
    spanning_df = (
        clean_and_parse(spanning_df)
        .withColumn("serial", expr("serial + shift"))
        .drop("shift")
    )
    complete_df = staged_df.filter("piece IS NULL").drop("opens", "piece")
    return _with_record_no(complete_df.unionByName(materialize(spanning_df)), splits_df)


def escape_separator(separator: str) -> str:
    """Escape a separator for use anywhere in a regex."""
    return rf"\x{{{ord(separator):x}}}"


def _unclosed_quote_pattern(escaped_sep: str) -> str:
    """Return a regex for text ending inside a quoted field. Text after a closing quote extends to the next separator."""
    return rf'\A(?:(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^{escaped_sep}]*+{escaped_sep})*+"(?={QUOTED_CONTENT_PATTERN}\z)'


def _quote_transition(line: Column, separator: str) -> Column:
    """Compute a line's quote state transition.

    A line aborts the current record if its closing quote would not end a field, or if it is only valid as a new record.
    """
    sep = escape_separator(separator)
    continued = concat(lit('"'), line)
    field_pattern = f'(?:"{QUOTED_CONTENT_PATTERN}"|[^"{sep}]*+)'
    well_formed = rf'\A(?:{field_pattern}{sep})*+(?:"{QUOTED_CONTENT_PATTERN}|{field_pattern}\r?)\z'
    bad_quote = line.rlike(rf'\A{QUOTED_CONTENT_PATTERN}"(?!{sep}|\r?\z)')
    from_outside, from_inside = (
        text.rlike(_unclosed_quote_pattern(sep)).cast("int")
        for text in (line, continued)
    )
    return (
        when(~line.contains('"'), _KEEPS)
        .when(
            bad_quote | (line.rlike(well_formed) & ~continued.rlike(well_formed)),
            _ABORTS_RECORD + 3 * from_outside,
        )
        .otherwise(from_outside + 2 * from_inside)
        .cast("byte")
    )


def _split_unterminated_records(records_df: DataFrame, separator: str) -> DataFrame:
    """Split each record with an unclosed quote after the line that opened the quote.

    The remaining lines contain only paired quotes, so each becomes a complete record, with its offset in ``shift``.
    """
    text = col("text")
    pattern = rf"{_unclosed_quote_pattern(escape_separator(separator))}[^\n]*+"
    remaining_lines = array_remove(
        array_remove(F.split(regexp_replace(text, pattern, ""), "\n"), ""), "\r"
    )
    recovered = array_prepend(remaining_lines, regexp_extract(text, pattern, 0))
    record_texts = when(text.contains("\n") & text.rlike(pattern), recovered).otherwise(
        array(text)
    )
    return records_df.select(
        *records_df.drop("text").columns,
        posexplode(record_texts).alias("shift", "text"),
    )


def _scan_quote_states(transitions: np.ndarray, in_field: bool) -> np.ndarray:
    """Return whether each line ends inside a quoted field, given the initial state ``in_field``.

    Each state follows from the last transition that set it unconditionally and the parity of the toggles since.
    """
    transitions = transitions & ~_ABORTS_RECORD
    toggled = np.cumsum(transitions == _SWAPS) % 2 == 1
    sets_state = (transitions == _LEADS_OUT) | (transitions == _LEADS_IN)
    base_states = np.append(
        in_field, (transitions[sets_state] == _LEADS_IN) ^ toggled[sets_state]
    )
    return base_states[np.cumsum(sets_state)] ^ toggled


def _compose_split_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the first row of each split in a partition, with the composed transition of all its lines."""
    splits: dict[tuple[str, int], dict] = {}
    for batch in batches:
        file_ids = batch["file"].dictionary_encode().indices
        changes = np.diff(file_ids, prepend=-1, append=-1) | np.diff(
            batch["block"], prepend=-1, append=-1
        )
        for start, stop in pairwise(np.flatnonzero(changes).tolist()):
            first_row = batch[start : start + 1].to_pylist()[0]
            split = splits.setdefault(
                (first_row["file"], first_row["block"]), first_row | {"effect": _KEEPS}
            )
            transitions = batch["effect"][start:stop].to_numpy()
            split["effect"] = sum(
                bit
                for bit in (1, 2)
                if _scan_quote_states(transitions, bool(split["effect"] & bit))[-1]
            )
    if splits:
        yield pa.RecordBatch.from_pylist(list(splits.values()), batch.schema)


def _build_split_metadata(
    lines_df: DataFrame, infer_layout: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per split, numbered from 1, with its file's ``layout`` and its initial ``in_field`` state.

    Runs the same prefix scan as ``_scan_quote_states`` over each file's splits. The result has a broadcast hint so that
    joining it preserves line order. It is no larger than the list of splits that Spark holds in memory for any scan.
    """
    transitions_df = lines_df.withColumn("line", expr("if(block = 0, line, NULL)"))
    window = "OVER (PARTITION BY file ORDER BY block)"
    base_state = f"CASE effect WHEN {_LEADS_OUT} THEN swapped WHEN {_LEADS_IN} THEN NOT swapped END"
    splits_df = materialize(
        transitions_df.mapInArrow(_compose_split_transitions, transitions_df.schema)
        .withColumn("layout", infer_layout(col("line")))
        .withColumn("swapped", expr(f"count_if(effect = {_SWAPS}) {window} % 2 = 1"))
        .withColumn(
            "ends_in_field",
            expr(f"coalesce(last({base_state}, true) {window}, false) <> swapped"),
        )
        .selectExpr(
            "file",
            "block",
            "written_at",
            f"first(layout) {window} AS layout",
            "count(*) OVER (ORDER BY file, block) AS split",
            f"lag(ends_in_field, 1, false) {window} AS in_field",
        )
    )
    if (count := splits_df.count()) > _MOST_SPLITS:
        raise ValueError(
            f"The input has {count} splits; raise spark.sql.files.maxPartitionBytes or merge its files"
        )
    return broadcast(splits_df)


def _assemble_fragments(fragments_df: DataFrame, max_record_bytes: int) -> DataFrame:
    """Assemble fragments into records. Grouping and size validation use only fragment metadata, not the text."""
    metadata_df = materialize(
        fragments_df.selectExpr(
            "file", "split", "serial", "opens", "octet_length(piece) AS size"
        ).withColumn(
            "record",
            expr("count_if(opens) OVER (PARTITION BY file ORDER BY split, serial)"),
        )
    )
    sizes_df = metadata_df.groupBy("file", "record").agg(
        expr("sum(size + 1) - 1 AS size")
    )
    for file, _, size in (
        sizes_df.filter(col("size") > max_record_bytes)
        .orderBy("file", "record")
        .take(1)
    ):
        raise ValueError(
            f"{file} has a record of {size} bytes; look for a stray opening quote, or raise {MAX_RECORD_BYTES_SETTING}"
        )
    return (
        fragments_df.join(
            metadata_df.select("split", "serial", "record"), ["split", "serial"]
        )
        .groupBy("file", "record")
        .agg(
            expr("min(struct(split, serial, starts_file)) AS first"),
            expr(
                r"array_join(sort_array(collect_list(struct(split, serial, piece))).piece, '\n') AS text"
            ),
        )
        .select("first.*", "text")
    )


def _with_record_no(records_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Add a global ``record_no`` and source file metadata.

    ``serial`` values are consecutive within a split, so the window only has to process one row per split.
    """
    offsets_df = (
        records_df.groupBy("split")
        .agg(F.count("*").alias("records"), F.max("serial").alias("last"))
        .selectExpr("split", "sum(records) OVER (ORDER BY split) - last AS offset")
    )
    # Both tables are aggregated by split, which lets Catalyst eliminate either join when its columns are unused.
    files_df = splits_df.groupBy("split").agg(
        first("file").alias("file"), first("written_at").alias("written_at")
    )
    return (
        records_df.join(broadcast(offsets_df), "split", "left")
        .join(broadcast(files_df), "split", "left")
        .withColumn("record_no", expr("serial + offset"))
        .drop("split", "serial", "starts_file", "offset")
    )


@dataclass
class _SplitAssembler:
    """Assembles one split's lines into records, emitting incomplete or oversized records as fragments."""

    number: int
    longest: int
    starts_file: bool = False
    in_field: bool = False
    continues_record: bool = False
    waiting: pa.Array = field(default_factory=lambda: pa.array([], pa.string()))

    def take(
        self, lines: pa.Array, transitions: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        in_field = _scan_quote_states(transitions, self.in_field)
        starts_record = np.append(False, ~in_field) | np.append(
            transitions >= _ABORTS_RECORD, False
        )
        if starts_record[0] and not len(self.waiting):
            self.continues_record = False
        offsets = np.union1d(0, np.flatnonzero(starts_record) + len(self.waiting))
        lines = pa.concat_arrays([self.waiting, lines.cast(pa.string())])
        self.in_field, self.waiting = bool(in_field[-1]), lines[offsets[-1] :]
        if len(offsets) > 1:
            yield self._pieces(lines, offsets, ended=True)
        if self.waiting.nbytes > self.longest:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if len(self.waiting):
            yield self._pieces(
                self.waiting, np.array([0, len(self.waiting)]), ended=False
            )
            self.waiting = self.waiting[:0]

    def _pieces(
        self, lines: pa.Array, offsets: np.ndarray, ended: bool
    ) -> pa.RecordBatch:
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), lines), "\n"
        )
        is_first = np.arange(len(texts)) == 0
        starts_file = is_first & self.starts_file
        starts_record = ~(is_first & self.continues_record)
        self.starts_file, self.continues_record = False, not ended
        is_complete = (
            starts_record & ended & (pc.binary_length(texts).to_numpy() <= self.longest)
        )
        return pa.record_batch(
            {
                "split": np.full(len(texts), self.number),
                "starts_file": starts_file,
                "opens": starts_record,
                "text": pc.if_else(is_complete, texts, None),
                "piece": pc.if_else(is_complete, None, texts),
            }
        )


def _join_lines(
    batches: Iterator[pa.RecordBatch], max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    assembler = _SplitAssembler(0, max_record_bytes)
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch["split"], prepend=0, append=0))
        for start, stop in pairwise(boundaries.tolist()):
            split_id, is_first, in_field = (
                batch[name][start].as_py() for name in ("split", "is_first", "in_field")
            )
            if split_id != assembler.number:
                yield from assembler.flush()
                assembler = _SplitAssembler(
                    split_id,
                    max_record_bytes,
                    is_first,
                    in_field,
                    continues_record=in_field,
                )
            yield from assembler.take(
                batch["line"][start:stop], batch["effect"][start:stop].to_numpy()
            )
    yield from assembler.flush()
