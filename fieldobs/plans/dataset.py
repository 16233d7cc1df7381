"""Access to an input directory and the derived tables shared across queries."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fieldobs import rules
from fieldobs.operators import documents
from fieldobs.operators.activity import collect_species_per_recording
from fieldobs.operators.grid import with_grid_square
from fieldobs.operators.observations import (
    CLEANING_COLUMNS,
    filter_breeding_observations,
    build_observations,
    clean_observations,
)
from fieldobs.sources import filesystem, inputs
from fieldobs.sources.scratch import scratch_folder

OBSERVATION_INPUTS = ("recordings", "identifications", "species_list")
ATLAS_INPUTS = (
    "atlas_squares",
    "square_documents",
    "prediction_documents",
    "finnish_name_lines",
)


def read_clean(
    spark: SparkSession,
    observations_path: str,
    confidence: float = rules.CLEAN_CONFIDENCE,
    further: Sequence[str] = (),
) -> DataFrame:
    """The clean observations of a stored table, with the columns that make them so and any ``further`` ones."""
    observations_df = inputs.OBSERVATIONS.read(
        spark, observations_path, [*CLEANING_COLUMNS, *further]
    )
    return clean_observations(observations_df, confidence=confidence)


class Dataset:
    """The named inputs in ``folder``, stored as Parquet or in their source format.

    If the folder contains ``observations`` or ``gridded_observations``, analyses read those instead of the raw exports.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def paths(self, *names: str) -> dict[str, str]:
        """Return input paths by name, suitable for passing to a job as keyword arguments."""
        return {
            name: inputs.INPUTS_BY_NAME[name].path_in(self.spark, self.folder)
            for name in names
        }

    def tables(self, *names: str) -> list[DataFrame]:
        return [
            inputs.INPUTS_BY_NAME[name].read(self.spark, path)
            for name, path in self.paths(*names).items()
        ]

    def table(self, name: str) -> DataFrame:
        return self.tables(name)[0]

    def scratch(self, name: str) -> str:
        """Return a path in the shared scratch directory for one of this dataset's outputs."""
        return f"{self._scratch}/{name}"

    def observations(self) -> DataFrame:
        if self._holds("observations"):
            return self.table("observations")
        return build_observations(*self.tables(*OBSERVATION_INPUTS))

    def clean(self) -> DataFrame:
        return clean_observations(self.observations())

    def gridded(self) -> DataFrame:
        if self._holds("gridded_observations"):
            return self.table("gridded_observations")
        return with_grid_square(self.observations())

    def breeding(self) -> DataFrame:
        return filter_breeding_observations(self.gridded())

    def held_species(self) -> DataFrame:
        return collect_species_per_recording(
            *self.tables("identifications", "species_list")
        )

    def squares(self) -> DataFrame:
        return documents.get_valid_squares(
            documents.parse_square_documents(self.table("square_documents"))
        )

    def store_observations(self, columns: Sequence[str]) -> str:
        """Return the path of the observations table, first materializing ``columns`` if it doesn't exist."""
        return self._stored("observations", self.observations, columns)

    def store_gridded(self, columns: Sequence[str]) -> str:
        """Return the path of the gridded observations table, first materializing ``columns`` if it doesn't exist."""
        return self._stored("gridded_observations", self.gridded, columns)

    def _holds(self, name: str) -> bool:
        return filesystem.exists(self.spark, self.paths(name)[name])

    def _stored(
        self, name: str, build_table: Callable[[], DataFrame], columns: Sequence[str]
    ) -> str:
        if self._holds(name):
            return self.paths(name)[name]
        build_table().selectExpr(*columns).write.parquet(self.scratch(name))
        return self.scratch(name)

    @cached_property
    def _scratch(self) -> str:
        return scratch_folder(self.spark, "query")
