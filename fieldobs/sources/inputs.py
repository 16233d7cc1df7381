"""Job input definitions. Each input yields the same rows from its raw source format and from Parquet."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from fieldobs.sources import filesystem, schemas
from fieldobs.sources.delimited import (
    column_names,
    read_delimited,
    read_header,
    stream_delimited,
)
from fieldobs.sources.geojson import read_boundaries
from fieldobs.sources.outputs import empty_dataframe
from fieldobs.sources.text_files import read_documents, read_lines
from fieldobs.sources.versioned import VersionedTable

RENAME_SETTING = "spark.fieldobs.rename"


@dataclass(frozen=True)
class Input:
    """An input dataset, read in its raw format unless the path or its files end in '.parquet'.

    The raw format is delimited text if ``separator`` is set. Otherwise, raw files are read with ``read_delivered``.
    """

    name: str
    schema: StructType
    delivered_suffix: str = ""
    read_delivered: Callable[[SparkSession, str], DataFrame] | None = None
    separator: str | None = None

    def is_parquet(self, spark: SparkSession, path: str) -> bool:
        return not (
            self.read_delivered or self.separator
        ) or filesystem.is_parquet_path(spark, path)

    def read(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] = (),
        renames: Sequence[str] = (),
    ) -> DataFrame:
        """Read ``columns`` (default: all), cast to their declared types. Raise an error listing any missing columns.

        Source columns are mapped using the 'old=new' pairs in ``renames`` and the comma-separated pairs in the
        spark.fieldobs.rename setting.
        """
        schema = (
            StructType([self.schema[name] for name in columns])
            if columns
            else self.schema
        )
        try:
            if self.is_parquet(spark, path):
                return _read_parquet(
                    spark, path, schema, column_mapping(spark, renames)
                )
            if self.separator:
                return read_delimited(
                    spark, path, schema, self.separator, column_mapping(spark, renames)
                )
            return self.read_delivered(spark, path).select(*schema.names)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise FileNotFoundError(
                    f"The input {self.name} was not found at {path}"
                ) from error
            raise

    def stream(
        self, spark: SparkSession, path: str, options: Mapping[str, int]
    ) -> DataFrame:
        """Stream incoming files with the given source ``options``, yielding the same rows as ``read``.

        All files must share one schema. It is inferred from the existing files, and missing columns raise an error
        that lists them. If there are no files yet, the declared schema is assumed, with its columns mapped back to
        their source names.
        """
        renames = column_mapping(spark)
        reader = spark.readStream.options(**options)
        source_names = {new: old for old, new in renames.items()}
        expected_schema = StructType(
            [
                StructField(source_names.get(c.name, c.name), c.dataType)
                for c in self.schema
            ]
        )
        # File streams require a directory or a glob, so a single file is passed as a glob that matches only that file.
        parent_dir, slash, name = path.rpartition("/")
        stream_path = (
            f"{parent_dir}{slash}{{{name}}}"
            if filesystem.is_file(spark, path)
            else path
        )
        if self.is_parquet(spark, path):
            if (file_schema := _infer_schema(spark, path)) is None:
                # Disable partition discovery so later subdirectories (e.g. batch=0) don't add a column mid-stream.
                file_schema = expected_schema
                reader = reader.option("recursiveFileLookup", True)
            return (
                reader.schema(file_schema)
                .parquet(stream_path)
                .selectExpr(*_declared(file_schema, path, self.schema, renames))
            )
        header = read_header(spark, path, self.separator) or expected_schema.names
        return stream_delimited(
            reader, stream_path, header, self.schema, self.separator, renames
        )

    def path_in(self, spark: SparkSession, data_dir: str) -> str:
        """Return this input's path under ``data_dir``, preferring Parquet and falling back to the raw format."""
        stem = f"{data_dir.rstrip('/')}/{self.name}"
        return (
            f"{stem}.parquet"
            if filesystem.exists(spark, f"{stem}.parquet")
            else stem + self.delivered_suffix
        )

    def check(self, spark: SparkSession, path: str) -> None:
        """Validate that the path exists and has every declared column, without scanning its rows."""
        if (
            self.separator
            and filesystem.exists(spark, path)
            and not self.is_parquet(spark, path)
        ):
            column_names(
                read_header(spark, path, self.separator),
                path,
                self.schema,
                column_mapping(spark),
            )
        else:
            self.read(spark, path)


def column_mapping(spark: SparkSession, renames: Sequence[str] = ()) -> dict[str, str]:
    pairs = [
        pair.split("=")
        for pair in (*spark.conf.get(RENAME_SETTING, "").split(","), *renames)
        if pair
    ]
    if any(len(pair) != 2 for pair in pairs):
        raise ValueError("A column is renamed by 'old=new'")
    return dict(pairs)


def _read_parquet(
    spark: SparkSession, path: str, schema: StructType, renames: Mapping[str, str]
) -> DataFrame:
    """Read a Parquet file, a Parquet directory, or the current version of a ``VersionedTable``."""
    stamp = filesystem.file_stamp(spark, path)
    if not stamp and (table := VersionedTable(spark, path, schema)).version:
        if not table.paths():
            return empty_dataframe(spark, schema)
        snapshot_df = spark.read.option("basePath", f"{table.root}/data").parquet(
            *table.paths()
        )
        return snapshot_df.selectExpr(
            *_declared(snapshot_df.schema, path, schema, renames)
        )
    file_schema = (
        _cached_file_schema(spark, path, stamp) if stamp else _infer_schema(spark, path)
    )
    if file_schema is None:
        return empty_dataframe(spark, schema)
    return (
        spark.read.schema(file_schema)
        .parquet(path)
        .selectExpr(*_declared(file_schema, path, schema, renames))
    )


def _declared(
    file_schema: StructType, path: str, schema: StructType, renames: Mapping[str, str]
) -> list[str]:
    """Build SQL expressions that rename and cast the source columns to match ``schema``."""
    source_names = {name: name for name in file_schema.names if name not in renames}
    source_names |= {
        new: old for old, new in renames.items() if old in file_schema.names
    }
    if missing := [name for name in schema.names if name not in source_names]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return [
        f"try_cast(`{source_names[c.name]}` AS {c.dataType.simpleString()}) AS `{c.name}`"
        for c in schema
    ]


def _infer_schema(spark: SparkSession, path: str) -> StructType | None:
    """Infer the Parquet schema, or return None for an empty directory. TIMESTAMP_NTZ values are to be read as UTC."""
    try:
        file_schema = spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise
    ntz_type = TimestampNTZType()
    return StructType(
        [
            StructField(c.name, schemas.TIMESTAMP) if c.dataType == ntz_type else c
            for c in file_schema
        ]
    )


@lru_cache(maxsize=64)
def _cached_file_schema(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> StructType | None:
    """Return the file's schema, cached until the file changes because inference triggers a Spark job."""
    return _infer_schema(spark, path)


def _delimited_input(
    name: str, schema: StructType, suffix: str, separator: str
) -> Input:
    return Input(name, schema, suffix, separator=separator)


RECORDINGS = _delimited_input("recordings", schemas.RECORDINGS, ".csv", ",")
IDENTIFICATIONS = _delimited_input(
    "identifications", schemas.IDENTIFICATIONS, ".csv", ","
)
SPECIES_LIST = _delimited_input("species_list", schemas.SPECIES_LIST, ".csv", ";")
APP_SPECIES = _delimited_input("app_species", schemas.APP_SPECIES, ".csv", ";")
ATLAS_SQUARES = _delimited_input("atlas_squares", schemas.ATLAS_SQUARES, ".csv", ";")
TAXONOMY = _delimited_input("taxonomy", schemas.TAXONOMY, ".tsv", "\t")
FINNISH_NAME_LINES = Input(
    "finnish_name_lines", schemas.LINES, ".tsv", partial(read_lines, line_break="\n")
)
UPLOAD_LINES = Input("upload_lines", schemas.LINES_OF_FILES, "", read_lines)
SQUARE_DOCUMENTS = Input("square_documents", schemas.DOCUMENTS, "", read_documents)
PREDICTION_DOCUMENTS = Input(
    "prediction_documents", schemas.DOCUMENTS, "", read_documents
)
BOUNDARIES = Input("boundaries", schemas.BOUNDARIES, ".geojson", read_boundaries)
OBSERVATIONS = Input("observations", schemas.OBSERVATIONS)
GRIDDED_OBSERVATIONS = Input("gridded_observations", schemas.GRIDDED_OBSERVATIONS)

INPUTS_BY_NAME = {
    source.name: source
    for source in (
        RECORDINGS,
        IDENTIFICATIONS,
        SPECIES_LIST,
        APP_SPECIES,
        ATLAS_SQUARES,
        TAXONOMY,
        FINNISH_NAME_LINES,
        UPLOAD_LINES,
        SQUARE_DOCUMENTS,
        PREDICTION_DOCUMENTS,
        BOUNDARIES,
        OBSERVATIONS,
        GRIDDED_OBSERVATIONS,
    )
}


def get_input(name: str) -> Input:
    if name not in INPUTS_BY_NAME:
        raise ValueError(
            f"There is no input {name}; the inputs are {', '.join(INPUTS_BY_NAME)}"
        )
    return INPUTS_BY_NAME[name]


def check_inputs(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Validate the inputs in a name-to-path mapping, and raise a single error listing all failures."""
    errors = []
    for name, path in paths.items():
        try:
            INPUTS_BY_NAME[name].check(spark, path)
        except (FileNotFoundError, ValueError, AnalysisException) as error:
            errors.append(str(error))
    if errors:
        raise ValueError("Unusable input: " + "; ".join(errors))
