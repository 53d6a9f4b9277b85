"""Pack documents into training sequences with balanced compute cost.

With attention restricted to each piece, a piece of n tokens has a linear cost for the dense layers plus a
quadratic cost for attention. Equal-length sequences can therefore differ in cost, and a training step waits for
the slowest. To balance them, pieces are assigned longest first to the lowest-cost sequence with enough capacity.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.arrays import Ragged, split_batches
from wardbook.llm.repeats import HotKeys
from wardbook.llm.tables import id_as_long, integer_divide, stored, sanitize_text
from wardbook.llm.tokenizing import DocumentEncoder, make_encoder_factory
from wardbook.llm.word_cache import MAX_CACHED_WORDS
from wardbook.operators.joins import get_shuffle_partitions

# Per layer, a model of width d performs about 24 n d² operations in dense layers and 4 n² d in attention.
MODEL_WIDTH = 1024
ATTENTION_WEIGHT = 1 / (6 * MODEL_WIDTH)
POOL_BYTES = 2 << 20

_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, cost double"


class Piece(NamedTuple):
    sequence: int
    offset: int
    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    attention_weight: float = ATTENTION_WEIGHT,
    pool_bytes: int = POOL_BYTES,
    cached_words: int = MAX_CACHED_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Split the documents' token ids into pieces and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: its document's ``doc_id`` and ``doc_tokens``, its ``start`` and ``length`` in that
    document, its ``ids`` as little-endian unsigned 32-bit integers, its ``sequence_id`` and ``offset`` (both
    contiguous from 0), and its ``cost``, which is ``length + attention_weight * length²``.

    Documents are hash-partitioned into pools of about ``pool_bytes`` of text, which also mixes the sources; a row
    with too many duplicates for one task is spread across all tasks. Each pool is packed independently and needs
    less than one sequence of padding. The result does not depend on the input partitioning or on
    ``cached_words``, which trades worker memory for speed.

    A null or empty text encodes to just ``end_id``, and a long one fills whole sequences first. Null ids are
    preserved, duplicate rows are each packed, and ties are broken by hash. Empty input returns no rows. Other
    columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    get_encoder = make_encoder_factory(
        docs.sparkSession, tokenizer_file, end_id, cached_words
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_sequence_id = 0
        for doc_ids, tokens in _iter_tokenized_pools(
            batches, get_encoder(), most_tokens=2 * pool_bytes
        ):
            sizes = np.fromiter(map(len, tokens), np.int64)
            pieces = sorted(place_pieces(sizes.tolist(), capacity, attention_weight))
            sequence, offset, doc_index, start, length = np.array(pieces, np.int64).T
            ids = Ragged.of_rows(
                [
                    tokens[piece.document][piece.start :][: piece.length]
                    for piece in pieces
                ],
                "<u4",
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()).take(doc_index),
                    "start": start,
                    "length": length,
                    "ids": ids.to_binary().cast(pa.binary()),
                    "doc_tokens": sizes[doc_index],
                    "sequence_id": base_sequence_id + sequence,
                    "offset": offset,
                    "cost": piece_cost(length.astype(float), attention_weight),
                }
            )
            base_sequence_id += pieces[-1].sequence + 1

    texts = docs.select(
        id_as_long(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    keyed = texts.withColumn("key", F.xxhash64("id", "text"))
    hot_keys = HotKeys.measure(
        stored(
            keyed.select("key", (F.octet_length("text").cast("long") + 1).alias("size"))
        )
    )
    num_pools = max(math.ceil(hot_keys.total / pool_bytes), 1)
    num_partitions = min(num_pools, get_shuffle_partitions(docs))
    pooled = _assign_pools(keyed, hot_keys, num_pools, num_partitions)
    partitioned = pooled.repartitionById(
        num_partitions,
        integer_divide(F.col("pool") * num_partitions, num_pools).cast("int"),
    )
    packed = partitioned.sortWithinPartitions("pool", "key").mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )
    return _assign_global_sequence_ids(
        stored(packed.withColumn("task", F.spark_partition_id()))
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` padded with ``pad_id``, piece ``lengths`` and total ``cost``."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        ),
        F.sum("cost").alias("cost"),
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(concatenated, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        F.col("pieces.length").alias("lengths"),
        "cost",
    )


def piece_cost(length, attention_weight: float):
    return length + attention_weight * length * length


def place_pieces(
    sizes: Sequence[int], capacity: int, attention_weight: float
) -> Iterator[Piece]:
    """Pack documents of the given sizes into the minimum number of sequences.

    Assign the longest pending piece to the lowest-cost sequence it fits in. If it fits in none, split it to fill
    the sequence with the most free space and requeue the remainder. Piece lengths never increase, so a sequence
    that fits the current piece fits any later one, and two heaps are enough for both lookups.
    """
    pending = [(-size, doc_index, 0) for doc_index, size in enumerate(sizes)]
    heapq.heapify(pending)
    space_heap = [
        (-capacity, 0.0, sequence) for sequence in range(-(-sum(sizes) // capacity))
    ]
    cost_heap: list[tuple[float, int, int]] = []
    while pending:
        neg_size, doc_index, start = heapq.heappop(pending)
        while space_heap and space_heap[0][0] <= neg_size:
            neg_free_space, cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, sequence, neg_free_space))
        if cost_heap:
            cost, sequence, neg_free_space = heapq.heappop(cost_heap)
        else:
            neg_free_space, cost, sequence = heapq.heappop(space_heap)
        size, free_space = -neg_size, -neg_free_space
        length = min(size, free_space)
        yield Piece(sequence, capacity - free_space, doc_index, start, length)
        if size > length:
            heapq.heappush(pending, (length - size, doc_index, start + length))
        if free_space > length:
            heapq.heappush(
                space_heap,
                (
                    length - free_space,
                    cost + piece_cost(length, attention_weight),
                    sequence,
                ),
            )


def _assign_pools(
    keyed: DataFrame, hot_keys: HotKeys, num_pools: int, num_partitions: int
) -> DataFrame:
    """Assign each row a ``pool`` by key. Hot-key rows are counted, then regenerated evenly across partitions."""
    pooled = keyed.withColumn("pool", F.pmod("key", F.lit(num_pools)))
    if hot_keys.keys.isEmpty():
        return pooled
    hot_counts = (
        hot_keys.among(keyed)
        .groupBy(*keyed.columns)
        .agg((F.count("*") - 1).alias("last"))
    )
    per_partition = hot_counts.withColumn(
        "task",
        F.explode(F.sequence(F.lit(0), F.least("last", F.lit(num_partitions - 1)))),
    )
    copy_index = F.explode(F.sequence("task", "last", F.lit(num_partitions)))
    copies = per_partition.repartitionById(
        num_partitions, F.col("task").cast("int")
    ).withColumn("copy", copy_index)
    first_pool = integer_divide(
        F.col("task") * num_pools + num_partitions - 1, num_partitions
    )
    return hot_keys.removed_from(pooled).unionByName(
        copies.select(*keyed.columns, first_pool.alias("pool"))
    )


def _iter_tokenized_pools(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, most_tokens: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Yield each pool's document ids and token ids. A pool oversized by duplicate rows is yielded in chunks."""
    current_pool = None
    token_count = 0
    doc_ids = []
    tokens = []
    for batch in split_batches(batches):
        encoded = encoder.encode(batch["text"]).rows()
        for pool, doc_id, ids in zip(
            batch["pool"].to_pylist(), batch["id"].to_pylist(), encoded, strict=True
        ):
            if tokens and (pool != current_pool or token_count >= most_tokens):
                yield doc_ids, tokens
                token_count, doc_ids, tokens = 0, [], []
            current_pool = pool
            token_count = token_count + len(ids)
            doc_ids.append(doc_id)
            tokens.append(ids)
    if tokens:
        yield doc_ids, tokens


def _assign_global_sequence_ids(pieces: DataFrame) -> DataFrame:
    """Offset each ``task``'s sequence ids by the number of sequences in all preceding tasks."""
    counts = pieces.groupBy("task").agg((F.max("sequence_id") + 1).alias("sequences"))
    # The unpartitioned window processes only one row per task.
    task_offset = F.sum("sequences").over(Window.orderBy("task")) - F.col("sequences")
    with_offsets = pieces.join(
        F.broadcast(counts.select("task", task_offset.alias("before"))), "task"
    )
    return with_offsets.withColumn(
        "sequence_id", F.col("before") + F.col("sequence_id")
    ).drop("task", "before")
