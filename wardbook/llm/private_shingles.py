"""Count each shingle set's private shingles: those that occur in no other document in the corpus.

This is the only step of the Jaccard join that shuffles every shingle, so shingles are packed into binary blocks.
Each batch of texts emits one block per bucket, containing deduplicated shingles truncated to 32 bits and the
batch-local index of each shingle's owner. Each bucket computes partial counts per owner. These are summed by
batch, and the batch's fingerprint lookup (the ``roster`` column) maps the indices back to sets.

Duplicates in different batches and 32-bit hash collisions make shingles appear shared. This can only undercount,
which causes extra comparisons but never misses a matching pair.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardbook.llm.arrays import Ragged, split_batches, find_run_starts
from wardbook.llm.shingles import compute_fingerprints, build_shingle_sets
from wardbook.operators.joins import get_shuffle_partitions

SHINGLES_PER_BUCKET = 3 << 20

_SHARED = -1
_SHINGLE_BLOCKS_SCHEMA = (
    "bucket int, batch long, roster binary, holders binary, shingles binary"
)
_PARTIAL_COUNTS_SCHEMA = "batch long, roster binary, holders binary, counts binary"


def count_private_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return a lower bound on the ``private`` shingle count per ``owner``, omitting zero counts.

    ``owner`` is the low half of the shingle set's fingerprint.
    """
    num_partitions = get_shuffle_partitions(texts)
    num_buckets = num_partitions * max(
        math.ceil(total_shingles / SHINGLES_PER_BUCKET / num_partitions), 1
    )

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _bucket_shingles(build_shingle_sets(batch["text"], width), num_buckets)
            for batch in split_batches(batches)
        )

    blocks_df = (
        texts.select("text")
        .mapInArrow(to_blocks, _SHINGLE_BLOCKS_SCHEMA)
        .repartitionById(num_partitions, "bucket")
    )
    partial_counts_df = blocks_df.groupBy("bucket").applyInArrow(
        _count_private_in_bucket, _PARTIAL_COUNTS_SCHEMA
    )
    return partial_counts_df.groupBy("batch").applyInArrow(
        _sum_partial_counts, "owner long, private long"
    )


def _bucket_shingles(
    shingle_sets: list[np.ndarray], num_buckets: int
) -> pa.RecordBatch:
    """Split a batch into one block per bucket. The batch id is a content hash, so it is stable across task retries."""
    fingerprints, set_indices = np.unique(
        compute_fingerprints(shingle_sets)[:, 0], return_inverse=True
    )
    batch_id = int(compute_fingerprints([fingerprints])[0, 0])
    ragged_sets = Ragged.of_rows(shingle_sets)
    shingles, owners = _resolve_shingle_owners(
        [(ragged_sets.values, np.repeat(set_indices, ragged_sets.lengths))]
    )
    bucket_ids = (shingles >> 32) % num_buckets
    # Sort by owner within each bucket to improve compression.
    order = np.argsort(bucket_ids * (len(fingerprints) + 1) + owners)
    starts = find_run_starts(bucket_ids[order])
    # Only one block needs the fingerprint lookup; choose it by batch id to avoid bucket skew.
    lookups = [
        fingerprints.tobytes() if block == batch_id % len(starts) else None
        for block in range(len(starts))
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int32),
            "batch": np.full(len(starts), batch_id),
            "roster": pa.array(lookups, pa.binary()),
            "holders": _pack_blocks(owners[order], starts),
            "shingles": _pack_blocks(shingles[order], starts),
        }
    )


def _count_private_in_bucket(
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count private shingles per owner in one bucket, emitting one row per input block.

    Owner indices are batch-local, so they are prefixed with the block index to make them unique.
    """
    block_metadata, shingle_owners, num_blocks = [], [], 0
    for batch in blocks:
        owners, shingles = (
            _unpack_blocks(batch[name]) for name in ("holders", "shingles")
        )
        block_indices = np.repeat(num_blocks + np.arange(len(batch)), owners.lengths)
        shingle_owners.append((shingles.values, block_indices << 32 | owners.values))
        block_metadata.append(
            batch.select(["batch", "roster"]).take(np.arange(len(batch)))
        )
        num_blocks += len(batch)
        if (
            sum(len(shingles) for shingles, _ in shingle_owners)
            > 2 * SHINGLES_PER_BUCKET
        ):
            shingle_owners = [_resolve_shingle_owners(shingle_owners)]
    _, owners = _resolve_shingle_owners(shingle_owners)
    owners, counts = np.unique(owners[owners != _SHARED], return_counts=True)
    starts = np.searchsorted(owners >> 32, np.arange(num_blocks))
    result = pa.concat_batches(block_metadata).append_column(
        "holders", _pack_blocks(owners, starts)
    )
    yield result.append_column("counts", _pack_blocks(counts, starts))


def _sum_partial_counts(answers: pa.Table) -> pa.Table:
    fingerprints = Ragged.of_bytes(
        answers["roster"].combine_chunks().drop_null()[:1]
    ).values.view(np.int64)
    owners, counts = (
        _unpack_blocks(answers[name].combine_chunks()).values
        for name in ("holders", "counts")
    )
    totals = np.bincount(owners, counts, len(fingerprints))[: len(fingerprints)].astype(
        np.int64
    )
    return pa.table({"owner": fingerprints[totals > 0], "private": totals[totals > 0]})


def _resolve_shingle_owners(
    shingle_owners: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate shingles, returning each with its sole owner, or ``_SHARED`` if it has several."""
    shingles, owners = map(np.concatenate, zip(*shingle_owners, strict=True))
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    starts = find_run_starts(shingles)
    shared_indices = np.flatnonzero(
        (shingles[1:] == shingles[:-1]) & (owners[1:] != owners[:-1])
    )
    resolved_owners = owners[starts]
    resolved_owners[np.searchsorted(starts, shared_indices, "right") - 1] = _SHARED
    return shingles[starts], resolved_owners


def _pack_blocks(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack the low 32 bits of ``values`` into binary blocks, split at the offsets in ``starts``."""
    return (
        Ragged(values.astype(np.int32), np.append(starts, len(values)))
        .to_binary()
        .cast(pa.binary())
    )


def _unpack_blocks(blocks: pa.Array) -> Ragged:
    return Ragged.of_bytes(blocks).view(np.int32)
