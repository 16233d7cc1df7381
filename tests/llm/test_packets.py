"""Test that routing delivers each value exactly once and that packets stay large at any group count."""

import numpy as np
import pyarrow as pa
import pytest

from fieldobs.llm.packets import Route, band_width, unpack
from fieldobs.llm.workers import configure_text_session
from tests.comparing import sorted_rows


def modulo_route(groups, band):
    return Route(
        {"values": np.int64}, lambda columns: columns["values"] % groups, groups, band
    )


@pytest.mark.parametrize(
    ("band", "count"),
    [(1, 5000), (5, 5000), (5, 0)],
    ids=["direct", "pooled", "nothing"],
)
def test_routes_each_value_to_its_group_exactly_once(spark, band, count):
    configure_text_session(spark)
    route = modulo_route(23, band)

    def pack_batches(batches):
        return (route.pack({"values": batch["id"].to_numpy()}) for batch in batches)

    def unpack_group(packets):
        values = np.sort(unpack(packets, route.dtypes)["values"])
        return pa.table(
            {"address": packets["address"][:1], "values": [str(values.tolist())]}
        )

    packed = spark.range(0, count, numPartitions=7).mapInArrow(
        pack_batches, route.schema
    )
    unpacked = route.grouped(packed).applyInArrow(
        unpack_group, "address int, values string"
    )
    assert sorted_rows(unpacked) == [
        (group, str(list(range(group, count, 23)))) for group in range(min(count, 23))
    ]


@pytest.mark.parametrize("groups", [100, 8000, 250_000, 25_000_000])
def test_average_packet_size_stays_large_at_any_group_count(groups):
    values = np.random.default_rng(0).integers(0, 2**62, 300_000)
    assert (
        len(modulo_route(groups, band_width(groups)).pack({"values": values}))
        < len(values) / 36
    )
