"""Resumable end-to-end pipeline from raw exports to statistics and atlas results."""

import json
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fieldobs.operators.scaling import run_concurrently
from fieldobs.plans.atlas import run_atlas_comparison
from fieldobs.plans.dataset import ATLAS_INPUTS, OBSERVATION_INPUTS, Dataset
from fieldobs.plans.density import run_hex_density
from fieldobs.plans.ingest import run_gridding, run_ingest
from fieldobs.plans.job import job
from fieldobs.plans.maps import run_map_export
from fieldobs.plans.statistics import run_monthly_profiles, run_species_counts
from fieldobs.sources import filesystem, inputs

_RECORD = pa.schema(
    {"stage": pa.string(), "row_count": pa.int64(), "finished_in_run": pa.int32()}
)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: its job, its inputs and the SQL expression that computes its output row count."""

    name: str
    run: Callable[..., DataFrame]
    reads: tuple[str, ...]
    row_count: str = "count(*)"


# Stages in execution order. Stages in the same wave are independent and can run concurrently.
WAVES = (
    (Stage("ingest_observations", run_ingest, OBSERVATION_INPUTS),),
    (Stage("assign_grid_squares", run_gridding, ("observations",)),),
    (
        Stage("species_counts", run_species_counts, ("observations",)),
        Stage("monthly_species_profile", run_monthly_profiles, ("observations",)),
        Stage(
            "species_map_export",
            run_map_export,
            ("observations",),
            row_count="coalesce(sum(points), 0)",
        ),
        Stage("hex_density", run_hex_density, ("observations", "boundaries")),
        Stage(
            "atlas_candidates",
            run_atlas_comparison,
            ("gridded_observations", *ATLAS_INPUTS),
        ),
    ),
)
STAGE_NAMES = [stage.name for wave in WAVES for stage in wave]


@job
def run_everything(
    spark: SparkSession,
    *,
    data_dir: str,
    output: str,
    stop_after: str = STAGE_NAMES[-1],
) -> DataFrame:
    """Run the pending stages from ``data_dir`` into ``output`` and return the completion records.

    Each stage writes a completion record to its output directory as its final step. A rerun skips stages that have
    one and repeats the others, regardless of any partial output. All inputs are validated before any stage starts.
    """
    if stop_after not in STAGE_NAMES:
        raise ValueError(
            f"There is no stage {stop_after}; the stages are {', '.join(STAGE_NAMES)}"
        )
    paths = Dataset(spark, data_dir).paths(
        *OBSERVATION_INPUTS, *ATLAS_INPUTS, "boundaries"
    )
    inputs.check_inputs(spark, paths)
    paths |= {
        "observations": f"{output}/ingest_observations",
        "gridded_observations": f"{output}/assign_grid_squares",
    }

    completion_records = _read_completion_records(spark, output)
    run_number = (
        max((record["finished_in_run"] for record in completion_records), default=0) + 1
    )

    def run_stage(stage: Stage) -> None:
        result_df = stage.run(
            spark,
            **{name: paths[name] for name in stage.reads},
            output=f"{output}/{stage.name}",
        )
        row_count = result_df.selectExpr(stage.row_count).first()[0]
        record = {
            "stage": stage.name,
            "row_count": row_count,
            "finished_in_run": run_number,
        }
        filesystem.publish_text(
            spark, _completion_record_path(output, stage.name), json.dumps(record)
        )

    pending_stages = set(STAGE_NAMES[: STAGE_NAMES.index(stop_after) + 1]) - {
        record["stage"] for record in completion_records
    }
    for wave in WAVES:
        run_concurrently(
            spark, run_stage, [stage for stage in wave if stage.name in pending_stages]
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(_read_completion_records(spark, output), _RECORD)
    )


def full_run_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline with a restart: build the observation tables, then resume to run the analyses."""
    output = Dataset(spark, data_dir).scratch("full_run")
    run_everything(
        spark, data_dir=data_dir, output=output, stop_after="assign_grid_squares"
    )
    return run_everything(spark, data_dir=data_dir, output=output)


def _completion_record_path(output: str, stage: str) -> str:
    return f"{output}/{stage}/{filesystem.COMPLETION_RECORD}"


def _read_completion_records(spark: SparkSession, output: str) -> list[dict]:
    paths = (_completion_record_path(output, stage) for stage in STAGE_NAMES)
    return [
        json.loads(filesystem.read_text(spark, path))
        for path in paths
        if filesystem.exists(spark, path)
    ]
