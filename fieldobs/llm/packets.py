"""Group integer columns by shuffling compressed arrays, one **packet** per address, instead of one row per value.

A map task holds on the order of a hundred thousand values at a time, so with very many groups its packets would shrink
to single values. In that case they are first addressed to a **band** of adjacent groups, where packets from many tasks
are merged and repacked. The fan-out of each of the two shuffles is about the square root of the number of groups.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, spark_partition_id

from fieldobs.llm.arrays import iter_groups
from fieldobs.llm.workers import group_round_robin

Columns = Mapping[str, np.ndarray]

# Above this many groups, the overhead of small packets exceeds the cost of a second shuffle.
_MOST_ADDRESSES = 2**13


def band_width(num_groups: int) -> int:
    """Return the number of groups that should share an address in the first shuffle."""
    return 1 if num_groups <= _MOST_ADDRESSES else math.isqrt(num_groups)


@dataclass(frozen=True)
class Route:
    """Routes columns with the given ``dtypes`` to a group id below ``groups``, determined only by their values."""

    dtypes: Mapping[str, type]
    group_of: Callable[[Columns], np.ndarray]
    groups: int
    band: int

    @property
    def schema(self) -> str:
        return ", ".join(["address int", *(f"{name} binary" for name in self.dtypes)])

    def pack(self, columns: Columns) -> pa.RecordBatch:
        """Pack a map task's columns into packets, each addressed to the first group of a band."""
        return self._packets(self.group_of(columns) // self.band * self.band, columns)

    def grouped(self, packets_df: DataFrame) -> GroupedData:
        """Group the packets from all map tasks by destination group."""
        if self.band > 1:
            # Salt each band with one key per group in it, so each key gets about one group's worth of data.
            salted_df = packets_df.repartition(
                col("address") + spark_partition_id() % self.band
            )
            packets_df = salted_df.sortWithinPartitions("address").mapInArrow(
                self._repacked, self.schema
            )
        return group_round_robin(packets_df, "address", self.groups)

    def _repacked(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = unpack(batch, self.dtypes)
            yield self._packets(self.group_of(columns), columns)

    def _packets(self, addresses: np.ndarray, columns: Columns) -> pa.RecordBatch:
        rows_by_address = dict(iter_groups(addresses))
        packets = {"address": pa.array(list(rows_by_address), pa.int32())}
        for name in self.dtypes:
            packets[name] = pa.array(
                [_compress(columns[name][rows]) for rows in rows_by_address.values()],
                pa.binary(),
            )
        return pa.record_batch(packets)


def unpack(packets: pa.Table | pa.RecordBatch, dtypes: Mapping[str, type]) -> Columns:
    """Decompress one or more packets and concatenate their values by column."""
    return {
        name: _decompress(packets[name].to_pylist(), dtype)
        for name, dtype in dtypes.items()
    }


def _compress(values: np.ndarray) -> bytes:
    """Split integers into byte planes and compress them, so bytes shared across values take almost no space."""
    planes = values.view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(planes).to_bytes(4) + pa.compress(planes, "zstd", asbytes=True)


def _decompress(parts: list[bytes], dtype: type) -> np.ndarray:
    decompressed = (
        pa.decompress(part[4:], int.from_bytes(part[:4]), "zstd") for part in parts
    )
    planes = [
        np.frombuffer(part, np.uint8).reshape(dtype().itemsize, -1)
        for part in decompressed
    ]
    return np.ascontiguousarray(np.concatenate(planes, axis=1).T).view(dtype).ravel()
