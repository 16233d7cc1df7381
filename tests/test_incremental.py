"""Tests for the shuffle cost of an incremental batch load."""

from fieldobs.operators import joins
from fieldobs.plans.incremental import ObservationStore
from fieldobs.sources import buckets, outputs, versioned
from fieldobs.sources.outputs import replacing
from tests.building import make_dataframe, settings
from tests.comparing import sorted_rows
from tests.measuring import NO_BROADCASTS, shuffled_rows


def test_batch_too_large_to_broadcast_does_not_shuffle_previous_batches(
    spark, tmp_path, monkeypatch
):
    def load_batch(batch_id: int, rec_ids: range) -> None:
        rows = [{"rec_id": f"r{rec_id}"} for rec_id in rec_ids]
        export_dfs = make_dataframe(spark, "recordings", rows), make_dataframe(
            spark, "identifications", rows
        )
        store.load(batch_id, *export_dfs, make_dataframe(spark, "species_list", [{}]))

    store = ObservationStore(spark, str(tmp_path), buckets=2)
    written_dfs = []
    load_batch(1, range(2000))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(buckets, "_GATHERED_BYTES", 0, raising=False)
    for module in (outputs, versioned):
        monkeypatch.setattr(
            module,
            "replacing",
            lambda df, path: written_dfs.append(df) or replacing(df, path),
        )
    with settings(spark, NO_BROADCASTS):
        load_batch(2, range(1999, 2019))
        *archive_shuffle_rows, observation_shuffle_rows = map(
            shuffled_rows, written_dfs
        )
    assert 0 < observation_shuffle_rows < 400
    assert archive_shuffle_rows == [0, 0]
    assert sorted_rows(store.summary()) == [(2024, 6, 2022, 0, 2)]
