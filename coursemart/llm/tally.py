"""Corpus-wide counts of keys that occur about once per word, such as shingles and n-grams.

Exploding such keys into rows would take many times the size of the corpus. Instead, the texts are partitioned into
blocks of a few megabytes, and the keys are counted and joined back to every occurrence in three steps:

1. Each block pre-aggregates its keys and sends them, sorted and compressed, to the shards that own their hash ranges.
2. Each shard aggregates its requests into its part of the count table, and responds to each block with its key totals.
3. Each block is cogrouped with its responses, which gives the total for every key of every text.

The number of blocks and shards scales with the corpus, but their size does not. A hot key is sent only once per block.
When there are so many shards that a block would send only a few keys to each, intermediate relays merge the keys of
many blocks and forward them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemart.llm.arrays import (
    ROW_BYTES,
    counts_to_offsets,
    find_run_offsets,
    split_batches,
    stable_argsort,
)

BLOCK_BYTES = 4 << 20
SHARD_KEYS = 3 << 19
# A block or relay sends to at most 2 ** FAN_OUT_BITS receivers, which leaves a few hundred keys per packed row.
FAN_OUT_BITS = 12

REQUESTS_SCHEMA = "block long, shard long, keys array<binary>, counts binary"
_REQUESTS_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "shard": pa.int64(),
        "keys": pa.list_(pa.binary()),
        "counts": pa.binary(),
    }
)
_RESPONSES_SCHEMA = "block long, shard long, counts binary"
_MAX_CACHED_DIGESTS = 1 << 18
_BUNDLES_PER_BLOCK = 8


def _row_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES


def corpus_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(_row_bytes())).first()[0] or 0


def partition_into_blocks(
    df: DataFrame, n_bytes: int, *partition_cols: str
) -> DataFrame:
    """Partition rows totalling `n_bytes` of text into blocks, hashing `partition_cols` so retries are deterministic."""
    n_blocks = max(
        math.ceil(n_bytes / BLOCK_BYTES),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.withColumn(
        "block", F.pmod(F.xxhash64(*partition_cols), F.lit(n_blocks))
    ).repartition("block")


def partition_documents(docs: DataFrame) -> tuple[DataFrame, int]:
    """Partition rows with `doc_id` and `text` into blocks, preserving duplicates. Return the blocks and total bytes.

    Identical rows hash to the same block. If the duplicates of any row would overflow a block, rows are counted first,
    at the cost of a shuffle. Duplicates are then split into salted bundles, each of which is shuffled as a single row.
    """
    row_counts = docs.groupBy(
        F.xxhash64("doc_id", "text"), _row_bytes().alias("bytes")
    ).count()
    sizes = row_counts.selectExpr(
        "sum(bytes * count)", "max(bytes * (count - 1))"
    ).first()
    n_bytes, max_duplicate_bytes = (size or 0 for size in sizes)
    if max_duplicate_bytes <= BLOCK_BYTES:
        return partition_into_blocks(docs, n_bytes, "doc_id", "text"), n_bytes
    rows_per_bundle = F.ceil(BLOCK_BYTES / _BUNDLES_PER_BLOCK / _row_bytes())
    bundles = docs.groupBy(docs.columns).count()
    bundles = bundles.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "count", rows_per_bundle))
    )
    duplicate_index = F.explode(
        F.sequence("first", F.least(F.col("first") + rows_per_bundle - 1, "count"))
    )
    blocks = partition_into_blocks(
        bundles, n_bytes, "doc_id", "text", "first"
    ).withColumn("repeat", duplicate_index)
    return blocks.select(*docs.columns, "block"), n_bytes


def partition_distinct_texts(texts: DataFrame, n_bytes: int) -> DataFrame:
    """Partition (`digest`, `text`) rows into blocks, one row per digest. Tasks deduplicate locally before the shuffle."""

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in split_batches(batches, BLOCK_BYTES):
            unseen = {
                digest: index
                for index, digest in enumerate(batch["digest"].to_numpy(False))
                if digest not in seen
            }
            if len(seen) > _MAX_CACHED_DIGESTS:
                seen.clear()
            seen.update(unseen)
            yield batch.take(np.fromiter(unseen.values(), np.int64))

    blocks = partition_into_blocks(
        texts.mapInArrow(deduplicate_partition, texts.schema), n_bytes, "digest"
    )
    # Spark sorts by these columns, which is fastest when the first column alone determines the order.
    return blocks.dropDuplicates(["digest", "block"])


def _pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers one byte plane at a time, so that small values take very little space."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = np.ascontiguousarray(
        values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    )
    stream = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    blocks = (
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    )
    return b"".join([bytes([width]), *blocks, stream.flush()])


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for position, plane in enumerate(planes):
        values[:, position] = plane
    return values.view("<u8").ravel()


@dataclass(frozen=True)
class SortedKeys:
    """Keys grouped by value: `order` is their stable argsort, and `bounds` holds the offsets of runs of equal keys.

    Keys wider than 64 bits are split across several arrays.
    """

    distinct: Sequence[np.ndarray]
    order: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(*keys: np.ndarray) -> SortedKeys:
        order, first = stable_argsort(keys[-1])
        for part in reversed(keys[:-1]):
            permutation, first = stable_argsort(part[order])
            order = order[permutation]
        sorted_parts = [first, *(part[order] for part in keys[1:])]
        offsets = find_run_offsets(*sorted_parts)
        return SortedKeys([part[offsets[:-1]] for part in sorted_parts], order, offsets)

    def counts(self, weights: np.ndarray | None = None) -> np.ndarray:
        return np.diff(
            self.bounds
            if weights is None
            else counts_to_offsets(weights[self.order])[self.bounds]
        )

    def per_occurrence(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per distinct key to one value per occurrence, in input order."""
        expanded = np.empty(len(self.order), values.dtype)
        expanded[self.order] = np.repeat(values, np.diff(self.bounds))
        return expanded

    def numbers(self) -> np.ndarray:
        """Return each key's index into the distinct keys, in input order."""
        return self.per_occurrence(np.arange(len(self.bounds) - 1, dtype=np.int32))


@dataclass(frozen=True)
class CountTable:
    """The layout of a count table: keys are below 2 ** `key_bits`, and their top `shard_bits` identify the shard.

    Each `hop` routes on `FAN_OUT_BITS` more of these bits. In its rows, `block` is the sender and `shard` the key range.
    """

    key_bits: int
    shard_bits: int
    hop: int = 1

    @staticmethod
    def sized_for(n_keys: float, spare_bits: int) -> CountTable:
        """Size a table for about `n_keys` keys, with a collision rate of 1 in 2 ** `spare_bits` at any scale."""
        shard_bits = int(n_keys // SHARD_KEYS).bit_length()
        return CountTable(
            min(max(int(n_keys).bit_length() + spare_bits, shard_bits + 1), 64),
            shard_bits,
        )

    def keys_of(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> (64 - self.key_bits)

    def requests(
        self,
        block: pa.Table,
        keys: SortedKeys,
        weights: np.ndarray | None = None,
        note: np.ndarray | None = None,
    ) -> pa.Table:
        """Build the shard requests for `block`. Integer metadata in `note` is returned unchanged with the responses."""
        return self._send(block["block"][0].as_py(), keys, keys.counts(weights), note)

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return a response for each request, with the totals of its keys across all requests."""
        if self._routed_bits == self.shard_bits:
            return requests.groupBy("shard").applyInArrow(
                lambda group: self.answer(group), _RESPONSES_SCHEMA
            )
        next_hop = replace(self, hop=self.hop + 1)

        def forward_requests(group: pa.Table) -> pa.Table:
            keys, counts, _ = self._merged(group)
            return next_hop._send(group["relay"][0].as_py(), keys, counts)

        # Senders with adjacent ids share one relay per key range. The relay id is the sender id with its low bits
        # replaced by the range id.
        sender_prefix = F.shiftleft(
            F.shiftright("block", self._routed_bits), self._routed_bits
        )
        relay_id = F.col("shard") + F.when(
            F.col("shard") >= 0, sender_prefix
        ).otherwise(0)
        relay_requests = (
            requests.withColumn("relay", relay_id).repartition("relay").groupBy("relay")
        )
        relay_responses = next_hop.answers(
            relay_requests.applyInArrow(forward_requests, REQUESTS_SCHEMA)
        ).groupBy("block")
        return relay_requests.cogroup(relay_responses).applyInArrow(
            lambda group, responses: self.answer(group, unpack_totals(responses)),
            _RESPONSES_SCHEMA,
        )

    def answer(self, requests: pa.Table, totals: np.ndarray | None = None) -> pa.Table:
        """Build the responses to one receiver's requests. Shards compute the `totals`; relays must pass them in."""
        if requests["keys"].null_count:
            return requests.select(["block", "shard", "counts"])
        keys, counts, sizes = self._merged(requests)
        responses = np.split(
            keys.per_occurrence(counts if totals is None else totals),
            counts_to_offsets(sizes)[1:-1],
        )
        return requests.select(["block", "shard"]).append_column(
            "counts", pa.array(map(_pack, responses), pa.binary())
        )

    @property
    def _routed_bits(self) -> int:
        return min(self.hop * FAN_OUT_BITS, self.shard_bits)

    def _merged(self, requests: pa.Table) -> tuple[SortedKeys, np.ndarray, list[int]]:
        """Merge one receiver's requests. Return the keys, their summed counts, and the number of keys per request."""
        if requests["keys"].null_count:
            return SortedKeys.of(np.zeros(0, np.uint64)), np.zeros(0, np.int64), []
        range_start = np.uint64(
            requests["shard"][0].as_py() << (self.key_bits - self._routed_bits)
        )
        parts = (
            [range_start + np.cumsum(_unpack(deltas)), *map(_unpack, rest)]
            for deltas, *rest in requests["keys"].to_pylist()
        )
        keys = SortedKeys.of(*map(np.concatenate, zip(*parts, strict=True)))
        counts = [
            _unpack(packed).view(np.int64) for packed in requests["counts"].to_pylist()
        ]
        return keys, keys.counts(np.concatenate(counts)), list(map(len, counts))

    def _send(
        self,
        sender_id: int,
        keys: SortedKeys,
        counts: np.ndarray,
        note: np.ndarray | None = None,
    ) -> pa.Table:
        first, *rest = keys.distinct
        shard_shift = self.key_bits - self._routed_bits
        offsets = find_run_offsets(first >> shard_shift)
        shards = first[offsets[:-1]] >> shard_shift
        deltas = np.diff(first, prepend=np.uint64(0))
        deltas[offsets[:-1]] = first[offsets[:-1]] - (shards << shard_shift)
        rows = [
            {
                "block": sender_id,
                "shard": shard,
                "keys": [_pack(values[shard_slice]) for values in (deltas, *rest)],
                "counts": _pack(counts[shard_slice]),
            }
            for shard, shard_slice in zip(
                shards.tolist(), map(slice, offsets, offsets[1:]), strict=True
            )
        ]
        if note is not None:
            rows.append(
                {
                    "block": sender_id,
                    "shard": -1 - sender_id,
                    "keys": None,
                    "counts": _pack(note),
                }
            )
        return pa.Table.from_pylist(rows, _REQUESTS_ARROW_SCHEMA)


def unpack_totals(responses: pa.Table) -> np.ndarray:
    """Return the corpus-wide count of each distinct key that a block requested, in key order."""
    responses = responses.filter(pc.greater_equal(responses["shard"], 0)).sort_by(
        "shard"
    )
    return np.concatenate(
        [np.zeros(0, np.uint64), *map(_unpack, responses["counts"].to_pylist())]
    ).view(np.int64)


def unpack_block_metadata(responses: pa.Table) -> np.ndarray:
    return _unpack(
        responses["counts"].filter(pc.less(responses["shard"], 0))[0].as_py()
    ).view(np.int64)


def ask(blocks: DataFrame, build_requests: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Build the count requests for every block."""
    return blocks.groupBy("block").applyInArrow(
        lambda block: build_requests(block), REQUESTS_SCHEMA
    )


def map_blocks_with_responses(
    blocks: DataFrame,
    responses: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each block and its responses."""
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, block_responses: func(block, block_responses), schema
    )
