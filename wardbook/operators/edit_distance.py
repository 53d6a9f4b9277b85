"""Edit-distance similarity join that avoids comparing all pairs of strings.

Split a string into chunks and select any ``max_edits + 2`` of them. Each edit changes at most one chunk, so by the
pigeonhole principle a match contains two selected chunks intact, each shifted by at most ``max_edits`` positions.
For each left string, the chunks that are rarest on the right are selected, which avoids words common to all strings.
It is then compared only with right strings that contain two of them. A single short chunk is common among similar
strings, whereas a pair is selective. The filter has no false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.joins import attach, get_shuffle_partitions, tiled_join
from wardbook.storage.scratch import materialize

_CHUNK_KEY = ["width", "start", "chunk"]

# Regardless of its length, a string has fewer than twice this many chunks at its narrowest width.
_CHUNKS_PER_TEXT = 16


def edit_distance_join(
    left: DataFrame, right: DataFrame, blocking_cols: Sequence[str], max_edits: int
) -> DataFrame:
    """Fuzzy join on ``text``, returning the distinct ``left_text``, ``right_text`` and ``distance`` per block."""
    distance = F.levenshtein("left_text", "right_text", max_edits)
    scored_df = find_candidate_pairs(left, right, blocking_cols, max_edits).withColumn(
        "distance", distance
    )
    return scored_df.where("distance >= 0").distinct()


def find_candidate_pairs(
    left: DataFrame, right: DataFrame, blocking_cols: Sequence[str], max_edits: int
) -> DataFrame:
    """Return candidate string pairs to verify, once for each pair of selected chunks that they share."""
    left, right = (_build_text_signatures(df, blocking_cols) for df in (left, right))
    join_keys = [*blocking_cols, *_CHUNK_KEY]
    right_chunks = materialize(_extract_chunks(right, max_edits, slack=max_edits))
    chunk_frequencies = right_chunks.groupBy(*join_keys).agg(
        F.count("*").alias("holders")
    )
    left_chunks = attach(
        _extract_chunks(left, max_edits, slack=0), chunk_frequencies, join_keys, "left"
    ).fillna(0, "holders")
    left_selected = materialize(
        _select_rarest_chunks(left_chunks, left.columns, max_edits + 2)
    )
    matched_chunks = attach(
        right_chunks,
        left_selected.select(*blocking_cols, F.inline("chunks"))
        .select(join_keys)
        .distinct(),
        join_keys,
    )
    right_matched = materialize(
        matched_chunks.groupBy(right.columns).agg(
            F.collect_list(F.struct(*_CHUNK_KEY)).alias("chunks")
        )
    )

    def hash_chunk_pairs(df: DataFrame, side: str) -> DataFrame:
        exploded_df = df.withColumn("one", F.explode("chunks")).withColumn(
            "other", F.explode("chunks")
        )
        chunk_pairs = exploded_df.where(
            "one.width = other.width AND one.start < other.start"
        ).select(
            *left.columns,
            F.xxhash64("one.start", "one.chunk", "other.start", "other.chunk").alias(
                "couple"
            ),
        )
        return chunk_pairs.withColumnsRenamed(
            {name: f"{side}_{name}" for name in ("text", "letters", "pairs")}
        )

    # An edit replaces at most one character and two bigrams, so this cheap filter prunes most candidates.
    signature_filter = (
        f"bit_count(left_letters ^ right_letters) <= {2 * max_edits} "
        f"AND bit_count(left_pairs ^ right_pairs) <= {4 * max_edits}"
    )
    candidates = tiled_join(
        hash_chunk_pairs(left_selected, "left"),
        hash_chunk_pairs(right_matched, "right"),
        [*blocking_cols, "couple"],
    )
    return candidates.where(signature_filter).select(
        *blocking_cols, "left_text", "right_text"
    )


def _build_text_signatures(df: DataFrame, blocking_cols: Sequence[str]) -> DataFrame:
    """Deduplicate strings per block and add XOR bit signatures of characters (``letters``) and bigrams (``pairs``)."""

    def build_ngram_signature(n: int) -> Column:
        toggle_bit = (
            f"(bits, place) -> bits ^ shiftleft(1L, hash(substr(text, place, {n})))"
        )
        return F.expr(f"aggregate(sequence(1, length(text) + 1), 0L, {toggle_bit})")

    # An explicit partition count stops AQE from coalescing partitions that are about to be exploded into chunks.
    distinct_df = (
        df.select(*blocking_cols, "text")
        .dropna()
        .distinct()
        .repartition(get_shuffle_partitions(df), *blocking_cols, "text")
    )
    return distinct_df.withColumns(
        {"letters": build_ngram_signature(1), "pairs": build_ngram_signature(2)}
    )


def _select_rarest_chunks(
    chunks_df: DataFrame, text_cols: Sequence[str], num_chunks: int
) -> DataFrame:
    """Select each string's ``num_chunks`` rarest same-width ``chunks`` by ``holders``, then drop unmatched ones."""

    def select_for_width(width: Column) -> Column:
        selected = F.slice(
            F.filter("chunks", lambda chunk: chunk["width"] == width), 1, num_chunks
        )
        cost = F.aggregate(
            selected, F.lit(0).cast("long"), lambda acc, chunk: acc + chunk["holders"]
        )
        return F.when(
            F.size(selected) == num_chunks,
            F.struct(cost.alias("cost"), selected.alias("picked")),
        )

    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("holders", *_CHUNK_KEY))
    ).alias("chunks")
    rarest_chunks = F.array_min(
        F.transform(F.array_distinct("chunks.width"), select_for_width)
    )["picked"]
    matched_chunks = F.filter(rarest_chunks, lambda chunk: chunk["holders"] > 0).alias(
        "chunks"
    )
    return (
        chunks_df.groupBy(*text_cols)
        .agg(sorted_chunks)
        .select(*text_cols, matched_chunks)
    )


def _extract_chunks(df: DataFrame, max_edits: int, slack: int) -> DataFrame:
    """Extract the substrings that begin within ``slack`` positions of each chunk's ``start``.

    Chunks use a base width and twice that width, for all lengths within ``slack`` of the string's length.
    """
    # A common suffix does not affect edit distance and ensures that even the shortest string has enough chunks.
    padded = F.concat("text", F.lit(" " * 2 * (max_edits + 2)))
    chunks_per_text = max(_CHUNKS_PER_TEXT, max_edits + 2)

    def compute_base_width(length: Column) -> Column:
        return F.pow(
            2, F.floor(F.log2(F.greatest(length / chunks_per_text, F.lit(2))))
        ).cast("int")

    widths = [
        compute_base_width(F.length("text") + delta) * factor
        for delta in {-slack, slack}
        for factor in (1, 2)
    ]
    start, width = F.col("start"), F.col("width")
    last_start = F.greatest(F.length(padded) + slack - width + 1, F.lit(1))
    substrings = [
        F.substr(padded, F.greatest(start + shift, F.lit(1)), width)
        for shift in range(-slack, slack + 1)
    ]
    return (
        df.withColumn("width", F.explode(F.array_distinct(F.array(widths))))
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start, width)))
        .withColumn("chunk", F.explode(F.array_distinct(F.array(substrings))))
    )
