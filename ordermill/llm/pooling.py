"""Corpus-wide sums by key, joined back to the corpus chunks that contain each key.

Equivalent to a ``groupBy(key).sum()`` followed by a join back to its input, optimized for steps with about one key
per word of the corpus. Each chunk pre-aggregates its keys, so even the hottest key is shuffled only once per chunk.
Keys are shuffled as one array per shard rather than one row each, and the sums are returned in the same order
without their keys. Bucketed chunks are not shuffled for the join; only the sums are.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from ordermill.functions.columns import union_all
from ordermill.llm.arrays import lengths_to_offsets, run_bounds
from ordermill.llm.corpus import store, store_in_buckets
from ordermill.llm.draws import derive_keys

Arrays = Mapping[str, np.ndarray]

PACKED = "layout string, packed binary"

# Nearly all counts are small, so each is stored in one byte. 255 is a sentinel: read the next value from "large".
_AMOUNTS = "struct<small: binary, large: binary>"
_LARGE = 255
_OFFERS = f"chunk long, shard long, keys binary, amounts {_AMOUNTS}"
_REPLIES = f"chunk long, shard long, sums {_AMOUNTS}, leads binary"


def pack(**arrays: np.ndarray) -> pa.RecordBatch:
    """Serialize a chunk into one compressed row. Arrays are byte-shuffled first, as high bytes are mostly zero."""
    layout = [(name, values.dtype.str, len(values)) for name, values in arrays.items()]
    planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
        for values in arrays.values()
    )
    packed = pa.compress(
        b"".join(plane.tobytes() for plane in planes), "zstd", asbytes=True
    )
    return pa.record_batch({"layout": [json.dumps(layout)], "packed": [packed]})


def _unpack(row: pa.Table | pa.RecordBatch) -> Arrays:
    layout = [
        (name, np.dtype(dtype), length)
        for name, dtype, length in json.loads(row["layout"][0].as_py())
    ]
    ends = np.cumsum([dtype.itemsize * length for _, dtype, length in layout])
    planes = np.frombuffer(
        pa.decompress(row["packed"][0].as_buffer(), ends[-1], "zstd"), np.uint8
    )
    return {
        name: np.ascontiguousarray(plane.reshape(dtype.itemsize, length).T)
        .view(dtype)
        .ravel()
        for (name, dtype, length), plane in zip(layout, np.split(planes, ends[:-1]))
    }


class PooledTotals(NamedTuple):
    """Global sums for each key of a chunk, and whether this chunk is the key's single designated owner.

    ``leads`` holds the ownership flags, or None if that column was dropped from the totals.
    """

    sums: np.ndarray
    leads: np.ndarray | None


# Must be called with the keys that the chunk emitted, in the same order.
TotalsLookup = Callable[[np.ndarray], PooledTotals]


def _as_bytes(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode each consecutive slice of ``values`` as one binary value, which Spark shuffles as opaque bytes."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _from_bytes(blobs: pa.ChunkedArray, kind: type) -> np.ndarray:
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(blobs)], blobs.combine_chunks()), b""
    )
    return np.frombuffer(joined[0].as_buffer(), kind)


def _compress_counts(amounts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    values = amounts.ravel()
    lengths = lengths * amounts.shape[1]
    large_idx = np.flatnonzero(values >= _LARGE)
    small = values.astype(np.uint8)
    small[large_idx] = _LARGE
    fields = _as_bytes(small, lengths), _as_bytes(
        values[large_idx],
        np.diff(np.searchsorted(large_idx, lengths_to_offsets(lengths))),
    )
    return pa.StructArray.from_arrays(fields, ["small", "large"])


def _decompress_counts(compressed: pa.ChunkedArray) -> np.ndarray:
    small = _from_bytes(pc.struct_field(compressed, "small"), np.uint8)
    values = small.astype(np.int64)
    values[small == _LARGE] = _from_bytes(
        pc.struct_field(compressed, "large"), np.int64
    )
    return values


def _shard_of(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return (keys.astype(np.uint32) % np.uint32(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )


def _partition_by_shard(
    chunk: int, keys: np.ndarray, amounts: np.ndarray, num_shards: int
) -> pa.Table:
    shard_ids = _shard_of(keys, num_shards)
    order = np.argsort(shard_ids, kind="stable")
    bounds = run_bounds(shard_ids[order])
    return pa.table(
        {
            "chunk": np.full(len(bounds) - 1, chunk),
            "shard": shard_ids[order[bounds[:-1]]].astype(np.int64),
            "keys": _as_bytes(keys[order], np.diff(bounds)),
            "amounts": _compress_counts(
                amounts.take(order, axis=0).astype(np.int64, copy=False),
                np.diff(bounds),
            ),
        }
    )


def _aggregate_shard(partials: pa.Table, width: int) -> pa.Table:
    # The first chunk containing a key owns it. Each shard orders the chunks differently to balance ownership.
    partials = partials.take(
        np.argsort(
            derive_keys(
                partials["chunk"].to_numpy().view(np.uint64),
                partials["shard"][0].as_py(),
            )
        )
    )
    lengths = pc.binary_length(partials["keys"]).to_numpy() // 8
    codes, unique_keys = pd.factorize(_from_bytes(partials["keys"], np.int64))
    amount_codes = codes[
        np.repeat(
            pc.binary_length(pc.struct_field(partials["amounts"], "small")).to_numpy()
            > 0,
            lengths,
        )
    ]
    sums = np.zeros((len(unique_keys), width), np.int64)
    for column_sums, amounts in zip(
        sums.T, _decompress_counts(partials["amounts"]).reshape(-1, width).T
    ):
        np.add.at(column_sums, amount_codes, amounts)
    is_owner = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    totals = partials.select(["chunk", "shard"]).append_column(
        "sums", _compress_counts(sums.take(codes, axis=0), lengths)
    )
    return totals.append_column("leads", _as_bytes(is_owner, lengths))


def pool(partials: DataFrame, width: int, purpose: str) -> DataFrame:
    """Sum ``partials`` by key. Each key has ``width`` non-negative amounts, or none if it is only being looked up."""
    return store(
        partials.groupBy("shard").applyInArrow(
            lambda shard: _aggregate_shard(shard, width), _REPLIES
        ),
        purpose,
    )


def _make_totals_lookup(
    chunk_totals: pa.Table, index: int, num_shards: int
) -> TotalsLookup:
    def lookup_totals(keys: np.ndarray) -> PooledTotals:
        totals = chunk_totals.filter(pc.equal(chunk_totals["reply"], index)).sort_by(
            "shard"
        )
        positions = np.empty(len(keys), np.int32)
        positions[np.argsort(_shard_of(keys, num_shards), kind="stable")] = np.arange(
            len(keys), dtype=np.int32
        )
        sums = _decompress_counts(totals["sums"]).reshape(len(keys), -1)
        is_owner = (
            _from_bytes(totals["leads"], bool)[positions]
            if "leads" in totals.column_names
            else None
        )
        return PooledTotals(sums.take(positions, axis=0), is_owner)

    return lookup_totals


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class Chunks:
    """A materialized table with one row of packed arrays per bounded-size chunk of a corpus."""

    rows: DataFrame
    shards: int

    @classmethod
    def of(cls, packed: DataFrame, purpose: str, bucketed: bool = False) -> Chunks:
        """Assign ids to rows from :func:`pack` and store them. A shard gets about half as many keys as a chunk has.

        Unless ``bucketed`` is set, the chunks are shuffled every time they are joined with totals.
        """
        rows = packed.withColumn("chunk", monotonically_increasing_id())
        rows = (
            store_in_buckets(rows, purpose, "chunk", _shuffle_partitions(rows))
            if bucketed
            else store(rows, purpose)
        )
        return cls(rows, max(2 * rows.count(), 1))

    def apply(
        self, func: Callable[..., pa.Table], schema: str, totals: Sequence[DataFrame]
    ) -> DataFrame:
        """Return the rows of ``func(arrays, *lookups)`` for every chunk, with one lookup per entry of ``totals``."""
        return self._apply(lambda _, *args: func(*args), schema, totals)

    def derive(
        self, func: Callable[..., Arrays], totals: Sequence[DataFrame], purpose: str
    ) -> Chunks:
        """Map ``func(arrays, *lookups)`` to new bucketed chunks, sharded so they can be aggregated with these."""

        def repack(chunk: int, *args: Arrays | TotalsLookup) -> pa.Table:
            return pa.table(pack(**func(*args))).append_column("chunk", [[~chunk]])

        rows = self._apply(repack, f"{PACKED}, chunk long", totals)
        # Even an empty bucket costs a task, so use fewer buckets for a small corpus.
        num_buckets = min(_shuffle_partitions(rows), self.shards)
        return Chunks(
            store_in_buckets(rows, purpose, "chunk", num_buckets), self.shards
        )

    def offer(
        self,
        func: Callable[..., tuple[np.ndarray, np.ndarray]],
        totals: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Build the partial aggregates for :func:`pool`.

        ``func(arrays, *lookups)`` must return at least one key, and a row of amounts for each key.
        """
        num_shards = self.shards
        return self._apply(
            lambda chunk, *args: _partition_by_shard(chunk, *func(*args), num_shards),
            _OFFERS,
            totals,
        )

    def _apply(
        self, func: Callable[..., pa.Table], schema: str, totals: Sequence[DataFrame]
    ) -> DataFrame:
        num_shards, num_lookups = self.shards, len(totals)

        def apply_to_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, chunk in enumerate(batch["chunk"].to_pylist()):
                    yield from func(chunk, _unpack(batch.slice(index, 1))).to_batches()

        def apply_with_totals(row: pa.Table, chunk_totals: pa.Table) -> pa.Table:
            lookups = (
                _make_totals_lookup(chunk_totals, index, num_shards)
                for index in range(num_lookups)
            )
            return func(row["chunk"][0].as_py(), _unpack(row), *lookups)

        if not totals:
            return self.rows.mapInArrow(apply_to_batches, schema)
        all_totals = union_all(
            df.withColumn("reply", lit(index)) for index, df in enumerate(totals)
        )
        return (
            self.rows.groupBy("chunk")
            .cogroup(all_totals.groupBy("chunk"))
            .applyInArrow(apply_with_totals, schema)
        )
