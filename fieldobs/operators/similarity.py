"""Approximate nearest-neighbor search over the squares' species sets, scoring a fixed number of pairs per square.

In each band, the first MinHash assigns squares to buckets and the others sort each bucket so that similar
squares are adjacent. Each square is compared only with the next few, which bounds the work even in large
buckets. Similarity scores are exact, and their sum is typically above 95% of the optimum.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from fieldobs.operators.atlas import SQUARE_KEYS
from fieldobs.operators.communities import count_by_square_and_species
from fieldobs.operators.joins import broadcast_if_small
from fieldobs.operators.ordering import top_n_per_group
from fieldobs.operators.scaling import over_all_cores
from fieldobs.sources.scratch import materialize

BANDS = 32

_HASHES_PER_BAND = 6
_PAIR_KEYS = ["n", "e", "other_n", "other_e"]


def find_most_similar_squares(
    gridded: DataFrame, top_n: int = 5, *, min_species: int = 5, bands: int = BANDS
) -> DataFrame:
    """Return each square's approximate ``top_n`` Jaccard neighbors, or all that share a species with it if fewer do."""
    species_sets = materialize(
        count_by_square_and_species(gridded)
        .groupBy(*SQUARE_KEYS)
        .agg(expr("sort_array(collect_list(species_no)) AS species"))
        .filter(f"size(species) >= {min_species}")
    )
    candidates = materialize(generate_candidate_pairs(species_sets, top_n, bands))
    scored = _score_pairs(
        _canonicalize_pairs(
            candidates.union(_generate_fallback_pairs(species_sets, candidates, top_n))
        ),
        broadcast_if_small(species_sets),
    )
    top_matches = top_n_per_group(
        scored, SQUARE_KEYS, [desc("jaccard"), "other_n", "other_e"], top_n
    )
    return top_matches.select("n", "e", "rank", "other_n", "other_e", "jaccard")


def generate_candidate_pairs(
    species_sets: DataFrame, reach: int, bands: int = BANDS
) -> DataFrame:
    """Return pairs of squares at most ``reach`` positions apart in any sorted bucket. Each pair shares a species."""
    minhash_exprs = (
        f"array_min(transform(species, one -> xxhash64(band, {hash_index}, one))) AS hash_{hash_index}"
        for hash_index in range(_HASHES_PER_BAND)
    )
    sort_keys = ", ".join(
        f"hash_{hash_index}" for hash_index in range(1, _HASHES_PER_BAND)
    )
    bucket_window = (
        f"OVER (PARTITION BY band, hash_0 ORDER BY {sort_keys}, xxhash64(band, n, e))"
    )
    lead_exprs = ", ".join(
        f"lead(struct(n, e), {offset}) {bucket_window}"
        for offset in range(1, reach + 1)
    )
    return _canonicalize_pairs(
        over_all_cores(species_sets, *SQUARE_KEYS)
        .selectExpr("*", f"explode(sequence(1, {bands})) AS band")
        .selectExpr(*SQUARE_KEYS, "band", *minhash_exprs)
        .selectExpr(*SQUARE_KEYS, f"array({lead_exprs}) AS following")
        .selectExpr(*SQUARE_KEYS, "inline(following) AS (other_n, other_e)")
        .filter("other_n IS NOT NULL")
    )


def _generate_fallback_pairs(
    species_sets: DataFrame, pairs: DataFrame, top_n: int
) -> DataFrame:
    """Pair squares that have fewer than ``top_n`` candidates with the lowest-richness squares for each of their species."""
    candidate_counts = (
        pairs.select(*SQUARE_KEYS)
        .union(pairs.select("other_n", "other_e"))
        .groupBy(*SQUARE_KEYS)
        .count()
    )
    square_species = species_sets.selectExpr(
        *SQUARE_KEYS, "size(species) AS size", "explode(species) AS shared"
    )
    lowest_richness = top_n_per_group(
        square_species, ["shared"], ["size", *SQUARE_KEYS], top_n + 1
    )
    under_matched = square_species.join(
        candidate_counts.filter(f"count >= {top_n}"), SQUARE_KEYS, "left_anti"
    )
    return under_matched.join(
        lowest_richness.selectExpr("shared", "n AS other_n", "e AS other_e"), "shared"
    ).select(*_PAIR_KEYS)


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    left_key = "struct(n, e)"
    right_key = "struct(other_n AS n, other_e AS e)"
    return (
        pairs.filter(f"{left_key} <> {right_key}")
        .selectExpr(
            f"least({left_key}, {right_key}) AS a",
            f"greatest({left_key}, {right_key}) AS b",
        )
        .selectExpr("a.n", "a.e", "b.n AS other_n", "b.e AS other_e")
        .transform(over_all_cores, *_PAIR_KEYS)
        .distinct()
    )


def _score_pairs(pairs: DataFrame, species_sets: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity once per pair and emit a row for each direction."""
    return (
        pairs.join(species_sets, SQUARE_KEYS)
        .join(
            species_sets.selectExpr(
                "n AS other_n", "e AS other_e", "species AS other_species"
            ),
            ["other_n", "other_e"],
        )
        .withColumn("common", expr("size(array_intersect(species, other_species))"))
        .selectExpr(
            "common / (size(species) + size(other_species) - common) AS jaccard",
            """inline(array(struct(n, e, other_n, other_e),
                            struct(other_n AS n, other_e AS e, n AS other_n, e AS other_e)))""",
        )
    )
