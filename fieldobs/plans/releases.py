"""Data publishing: numbered releases for a biodiversity data bank, and generalised grid cells for the public."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from fieldobs import rules
from fieldobs.functions.predicates import confidence_above, in_box
from fieldobs.functions.text import feedback_label
from fieldobs.operators.generalisation import generalise_to_cells
from fieldobs.operators.joins import balanced_join, prepare_lookup
from fieldobs.operators.observations import CLEANING_COLUMNS, filter_valid_dates
from fieldobs.operators.taxonomy import merge_species_list
from fieldobs.operators.uploads import (
    get_latest_recordings,
    get_latest_results,
    merge_recordings,
    parse_uploads,
)
from fieldobs.plans.dataset import OBSERVATION_INPUTS, Dataset, read_clean
from fieldobs.plans.job import job, log
from fieldobs.sources import inputs, scratch
from fieldobs.sources.outputs import empty_dataframe, write_parquet
from fieldobs.sources.schemas import DATE, DOUBLE, INT, TEXT, columns
from fieldobs.sources.versioned import VersionedTable

_VALUES = dict(
    rec_id=TEXT,
    user_anon=TEXT,
    date=DATE,
    lat=DOUBLE,
    lon=DOUBLE,
    accepted_species=TEXT,
    identifier=TEXT,
    prediction=DOUBLE,
)

_OF_SITE = ("user_anon", "date", "lat", "lon")


class ReleaseStore:
    """Versioned store of all releases. Each release's change set is a separate partition, ready for delivery."""

    def __init__(self, spark: SparkSession, root: str):
        schema = columns(
            result_id=TEXT, action=TEXT, **_VALUES, release=INT, changed=INT
        )
        self.table = VersionedTable(spark, root, schema, ["release", "changed"])

    def compared(self, release: int) -> DataFrame:
        """Return the diff with the previous release, marking results 'insert', 'update', 'delete' or 'unchanged'."""
        return self.table.read([(release, 0), (release, 1)]).drop("release", "changed")

    def rows(self, release: int) -> DataFrame:
        return self.compared(release).filter("action <> 'delete'").drop("action")

    def changes(self, release: int) -> DataFrame:
        return self.table.read([(release, 1)]).drop("release", "changed")

    def publish(self, release: int, rows: DataFrame) -> None:
        """Write a release and its change set atomically."""
        previous_df = self.rows(
            max(
                (batch for batch in self.table.batches if batch < release),
                default=release - 1,
            )
        )
        new_df, old_df = (
            df.select("result_id", struct(*_VALUES)) for df in (rows, previous_df)
        )
        action_expr = """CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'
                         WHEN new <=> old THEN 'unchanged' ELSE 'update' END AS action"""
        diff_df = (
            new_df.toDF("result_id", "new")
            .join(old_df.toDF("result_id", "old"), "result_id", "full")
            .selectExpr("result_id", action_expr, "coalesce(new, old) AS values")
            .selectExpr(
                "*",
                "values.*",
                f"{release} AS release",
                "int(action <> 'unchanged') AS changed",
            )
        )
        self.table.append(diff_df, batch=release, direct=True)


@job
def run_release(
    spark: SparkSession,
    *,
    recordings: str,
    identifications: str,
    species_list: str,
    taxonomy: str,
    store: str,
    release: int,
    upload_lines: str | None = None,
    app_species: str | None = None,
    received_before: str | None = None,
) -> DataFrame:
    """Publish a numbered release of the latest high-confidence results, excluding those a listener marked wrong.

    Any uploads are merged into the recordings, and any new app names into the species list. If ``received_before``
    (a UTC date) is set, only rows received before it are included. A published release is never modified; an
    interrupted one is rebuilt.
    """

    def read_input(source: inputs.Input, path: str | None) -> DataFrame:
        df = source.read(spark, path) if path else empty_dataframe(spark, source.schema)
        if received_before and "received_at" in df.columns:
            return df.filter(
                f"received_at < TIMESTAMP '{date.fromisoformat(received_before)}T00:00:00Z'"
            )
        return df

    release_store = ReleaseStore(spark, store)
    if not release_store.table.has_batch(release):
        valid_uploads_df = parse_uploads(
            read_input(inputs.UPLOAD_LINES, upload_lines)
        ).filter("problem IS NULL")
        exported_df = get_latest_recordings(
            read_input(inputs.RECORDINGS, recordings), _OF_SITE
        )
        merged_df = merge_recordings(
            exported_df, get_latest_recordings(valid_uploads_df, _OF_SITE), _OF_SITE
        )
        valid_recordings_df = filter_valid_dates(
            merged_df.filter("user_anon IS NOT NULL").filter(in_box())
        )
        list_df = read_input(inputs.SPECIES_LIST, species_list)
        names_df = read_input(inputs.APP_SPECIES, app_species)
        species_df = merge_species_list(
            list_df, names_df, read_input(inputs.TAXONOMY, taxonomy)
        )
        identifications_df = read_input(inputs.IDENTIFICATIONS, identifications)
        results_df = (
            get_latest_results(identifications_df)
            .filter(
                confidence_above(rules.CLEAN_CONFIDENCE)
                & ~feedback_label().eqNullSafe(0)
            )
            .join(
                prepare_lookup(species_df.filter("identifier IS NOT NULL")), "species"
            )
            .select(
                "result_id", "rec_id", "accepted_species", "identifier", "prediction"
            )
        )
        sites_df = scratch.store(valid_recordings_df.select("rec_id", *_OF_SITE))
        release_store.publish(
            release,
            balanced_join(results_df, sites_df, "rec_id", keys_from=identifications_df),
        )
    log.info(
        "The changes of release %d are in %s",
        release,
        release_store.table.paths([(release, 1)]) or "no folder",
    )
    return release_store.compared(release)


@job
def run_generalisation(
    spark: SparkSession,
    *,
    observations: str,
    output: str,
    withheld: str,
    fewest_users: int = rules.PUBLIC_CELL_MIN_USERS,
    cell_km: Sequence[int] = rules.PUBLIC_CELL_SIZES,
) -> DataFrame:
    """Publish occurrences per species and year in the finest grid cells with enough distinct users.

    The output contains no user IDs, recording IDs or exact coordinates. Withheld counts can be small enough to
    re-identify a user, so they are written to a separate directory. Returns the union of both tables.
    """
    longer_path, shorter_path = sorted(
        (f"{path.rstrip('/')}/" for path in (output, withheld)), key=len, reverse=True
    )
    if longer_path.startswith(shorter_path):
        raise ValueError("The withheld counts must be kept apart from the public table")
    df = generalise_to_cells(
        read_clean(spark, observations, further=["date"]), cell_km, fewest_users
    )
    public_df = write_parquet(df.filter("cell_km IS NOT NULL"), output)
    withheld_df = write_parquet(
        df.filter("cell_km IS NULL").drop("cell_km", "n", "e"), withheld
    )
    return public_df.unionByName(withheld_df, allowMissingColumns=True)


def generalised_public_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly counts per species in the finest cells with at least three users, plus the withheld counts."""
    dataset = Dataset(spark, data_dir)
    observations_path = dataset.store_observations([*CLEANING_COLUMNS, "date"])
    return run_generalisation(
        spark,
        observations=observations_path,
        output=dataset.scratch("public"),
        withheld=dataset.scratch("withheld"),
    )


def data_bank_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current data bank release, diffed against the release of 15 May 2025."""
    dataset = Dataset(spark, data_dir)
    paths = {
        **dataset.paths(*OBSERVATION_INPUTS, "taxonomy"),
        "store": dataset.scratch("releases"),
    }
    run_release(spark, **paths, release=1, received_before="2025-05-15")
    return run_release(
        spark, **paths, **dataset.paths("upload_lines", "app_species"), release=2
    )
