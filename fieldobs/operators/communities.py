"""Species co-occurrence within recordings and grid squares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fieldobs.operators.atlas import SQUARE_KEYS
from fieldobs.sources.scratch import materialize


def compute_cooccurrence(recording_species: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and ``lift`` for each pair of species detected in the same recording.

    Map-side aggregation means only the pair counts are shuffled or stored, and their size is bounded by the
    species list. Null acts as a wildcard in that table: (null, species) counts that species'
    recordings, and (null, null) counts all recordings.
    """
    pair_counts = materialize(
        recording_species.selectExpr("array_prepend(held, NULL) AS held")
        .selectExpr("held", "posexplode(held) AS (place, species_a)")
        .selectExpr(
            "species_a", "explode(slice(held, place + 1, size(held))) AS species_b"
        )
        .groupBy("species_a", "species_b")
        .agg(count("*").alias("together"))
    )
    marginal_counts = pair_counts.filter("species_a IS NULL").select(
        "species_b", "together"
    )
    return (
        pair_counts.filter("species_a < species_b")
        .join(marginal_counts.toDF("species_a", "recordings_a"), "species_a")
        .join(marginal_counts.toDF("species_b", "recordings_b"), "species_b")
        .withColumn(
            "total",
            marginal_counts.filter("species_b IS NULL").agg(F.sum("together")).scalar(),
        )
        .selectExpr(
            "species_a",
            "species_b",
            "together",
            "recordings_a",
            "recordings_b",
            "double(together) * total / (double(recordings_a) * recordings_b) AS lift",
        )
    )


def count_by_square_and_species(gridded: DataFrame) -> DataFrame:
    """Count observations per square and species, adding a zero-based ``species_no`` (least widespread first)."""
    counts = materialize(gridded.groupBy(*SQUARE_KEYS, "accepted_species").count())
    species_index = (
        counts.groupBy("accepted_species")
        .count()
        .agg(
            expr("sort_array(collect_list(struct(count, accepted_species))) AS species")
        )
        .selectExpr(
            "posexplode(species.accepted_species) AS (species_no, accepted_species)"
        )
    )
    return counts.join(species_index, "accepted_species")
