"""Jobs that resolve species names and keep the species list in sync with the taxonomy."""

from pyspark.sql import DataFrame, SparkSession

from fieldobs.operators import taxonomy as names
from fieldobs.plans.dataset import Dataset
from fieldobs.plans.job import job, log
from fieldobs.sources import inputs, schemas
from fieldobs.sources.delimited import write_delimited
from fieldobs.sources.versioned import VersionedList

_MERGED_LIST = schemas.columns(schemas.SPECIES_LIST, action=schemas.TEXT)


@job
def run_name_resolution(
    spark: SparkSession, *, app_species: str, taxonomy: str, output: str
) -> DataFrame:
    """Match the app's names to the taxonomy, and write the resulting species list as semicolon-delimited CSV."""
    df = names.resolve_names(
        inputs.APP_SPECIES.read(spark, app_species),
        inputs.TAXONOMY.read(spark, taxonomy),
    )
    return write_delimited(df, output, df.columns, separator=";")


@job
def run_species_list_merge(
    spark: SparkSession,
    *,
    species_list: str,
    app_species: str,
    taxonomy: str,
    store: str
) -> DataFrame:
    """Upsert the app's names into the stored species list, initialising it from ``species_list`` on the first run.

    The previous version stays current until the merged list is fully written.
    """
    table = VersionedList(spark, store, _MERGED_LIST)
    previous_df = (
        table.read() if table.version else inputs.SPECIES_LIST.read(spark, species_list)
    )
    app_species_df = inputs.APP_SPECIES.read(spark, app_species)
    table.replace(
        names.merge_species_list(
            previous_df, app_species_df, inputs.TAXONOMY.read(spark, taxonomy)
        )
    )
    log.info("The current species list is %s", *table.paths())
    return table.read()


def resolve_species_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the app's names to accepted names and identifiers in the taxonomy, by exact match or synonym."""
    data = Dataset(spark, data_dir)
    return run_name_resolution(
        spark,
        **data.paths("app_species", "taxonomy"),
        output=data.scratch("species_list.csv")
    )


def upsert_species_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the app's names into the species list, marking each entry 'inserted', 'updated' or 'kept'."""
    data = Dataset(spark, data_dir)
    paths = data.paths("species_list", "app_species", "taxonomy")
    return run_species_list_merge(
        spark, **paths, store=data.scratch("species_list")
    ).drop("count", "breedingtime")


def unlisted_species_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identified names with no mapping in the species list, with their counts and a suggested match."""
    return names.find_unlisted_names(
        *Dataset(spark, data_dir).tables("identifications", "species_list", "taxonomy")
    )


def taxonomy_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find species list entries that the current taxonomy would change, and count the affected identifications."""
    return names.compute_revision_impact(
        *Dataset(spark, data_dir).tables("species_list", "taxonomy", "identifications")
    )


def ambiguous_synonym_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find synonym matches that depend on taxonomy row order or match only a substring of a longer name."""
    return names.find_ambiguous_matches(
        *Dataset(spark, data_dir).tables("app_species", "taxonomy")
    )


def synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all taxonomy names into connected components of synonyms."""
    return names.group_synonyms(
        *Dataset(spark, data_dir).tables("taxonomy", "identifications")
    )
