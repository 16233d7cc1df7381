"""Tests for physical plan optimisations that matter only at scale."""

import re

from pyspark.sql import DataFrame

from fieldobs.operators.sampling import draw_stratified_sample
from fieldobs.operators.statistics import count_per_species, rank_species_and_users
from fieldobs.plans.dataset import Dataset
from tests.building import settings


def executed_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_allows_predicate_pushdown_and_column_pruning(spark, sample_data):
    plan = executed_plan(count_per_species(Dataset(spark, sample_data).clean()))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "rec_id:string,species:string,prediction:double",
        "rec_id:string,user_anon:string,lat:double,lon:double",
        "species:string,accepted_species:string",
    }
    assert (
        "GreaterThan(prediction,0.9)" in plan
        and "LessThanOrEqual(lat,70.095071)" in plan
    )
    assert "LeftOuter" not in plan


def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_data):
    dataset = Dataset(spark, sample_data)
    for ranked_df in (
        rank_species_and_users(dataset.clean()),
        draw_stratified_sample(*dataset.tables("identifications", "species_list")),
    ):
        assert re.search(r"WindowGroupLimit .*Partial", executed_plan(ranked_df))
