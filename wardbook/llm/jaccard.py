"""Exact Jaccard self-join on word n-grams, using a token-group matrix (Li, Yu and Koudas, 2021).

Similar documents are assigned to groups of bounded size, and each group stores the union of its members' shingles;
these unions are the rows of a sparse group-by-shingle matrix. A document's overlap with the union is an upper bound
on its overlap with any member, so members are compared only with documents whose bound is high enough.

1. Deduplicate documents with identical shingle sets into one node.
2. Prune nodes using the coarsest bound, against the union of all other sets. Most have too many private shingles.
3. Group the remaining nodes by a representative shingle and compare the members within each group.
4. A large cluster of near duplicates spans many groups. Replicate one central node, the hub, into each of them.
   The nodes connected to it form a family, whose groups are known to be connected and need no mutual comparison.
5. Count the groups per shingle in the matrix. Families become candidate pairs only if they share one of their
   rarest shingles, so a passage quoted by a third of the corpus generates no candidates.
6. For each candidate pair of groups, bound each member against the other union and compare those that qualify.

Grouping only affects performance. The result is exact, up to 64-bit hash collisions. Counts are pre-aggregated
before each shuffle and materialized before they are joined back, so that adaptive execution can split a hot key.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.arrays import Ragged, split_batches, coalesce_to_batches
from wardbook.llm.duplicates import LINKS_SCHEMA, build_nodes, row_key, with_components
from wardbook.llm.grouping import MAX_GROUP_MEMBERS, SKETCH_SIZE, group_similar
from wardbook.llm.private_shingles import count_private_shingles
from wardbook.llm.shingles import compute_fingerprints, build_shingle_sets
from wardbook.llm.tables import id_as_long, stored, sanitize_text, row_as_struct
from wardbook.llm.token_groups import TOKEN_GROUP_TYPE, TokenGroup
from wardbook.operators.joins import tiled_join

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

_FLAT_KEY_COLUMNS = ["key_id", "key_hash"]


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    max_group_members: int = MAX_GROUP_MEMBERS,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Return one row per document with its ``doc_id``, shingle set size ``n_shingles`` and ``component_id``.

    Two documents are linked if their Jaccard similarity is at least ``min_similarity``, using integer arithmetic.
    Each connected component is labelled with its smallest id. See ``build_shingle_sets`` for how sets are built.
    ``count_links`` adds ``n_links``, which requires comparing all groups of a near-duplicate cluster.

    A text that is null or has no words has an empty set and no links. Duplicate rows are separate documents
    linked to each other. A null id stays null and labels a component only if all of that component's ids are null.
    Empty input returns no rows. Other columns are ignored.
    """
    texts = docs.select(
        _document_key(id_column, text_column), sanitize_text(text_column).alias("text")
    )
    labelled = _label_components(
        texts, shingle_words, min_similarity, max_group_members, count_links
    )
    return labelled.selectExpr(
        "key.id AS doc_id",
        "n_shingles",
        "leader.id AS component_id",
        *["n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    max_group_members: int = MAX_GROUP_MEMBERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id (nulls last), unchanged, from each of the ``jaccard_components``.

    Rows with the same id and text are deduplicated. Texts without words have no links, so they are kept.
    """
    texts = docs.select(
        _document_key(id_column, text_column), sanitize_text(text_column).alias("text")
    )
    labelled = _label_components(
        texts, shingle_words, min_similarity, max_group_members, count_links=False
    )
    duplicate_keys = labelled.where(F.col("key") != F.col("leader")).select(
        *_flatten_key(F.col("key"))
    )
    keyed = docs.select(
        row_as_struct(docs), *_flatten_key(_document_key(id_column, text_column))
    )
    return (
        keyed.dropDuplicates(_FLAT_KEY_COLUMNS)
        .join(stored(duplicate_keys.distinct()), _FLAT_KEY_COLUMNS, "left_anti")
        .select("row.*")
    )


def _document_key(id_column: str, text_column: str) -> Column:
    return row_key(id_as_long(id_column), sanitize_text(text_column)).alias("key")


def _flatten_key(key: Column) -> list[Column]:
    """Flatten a row key into two non-null join key columns."""
    return [F.zeroifnull(key["id"]).alias("key_id"), key["hash"].alias("key_hash")]


def _label_components(
    texts: DataFrame,
    shingle_words: int,
    min_similarity: float,
    max_group_members: int,
    count_links: bool,
) -> DataFrame:
    if shingle_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "A shingle needs at least one word, and min_similarity must be above 0 and at most 1."
        )
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    members = stored(_summarize_shingle_sets(texts, shingle_words))
    nodes = build_nodes(
        members,
        n_shingles=F.first("n_shingles"),
        sketch=F.first("sketch"),
        bytes=F.max("bytes"),
    )

    candidate_nodes = stored(
        _filter_candidate_nodes(texts, nodes, shingle_words, threshold)
    )
    grouped_nodes = group_similar(
        candidate_nodes, max_group_members, with_hubs=not count_links
    )
    groups = stored(_build_token_groups(texts, grouped_nodes, shingle_words, threshold))
    candidate_groups = stored(_find_cross_family_candidates(groups, threshold))
    links = _find_links_within_groups(groups, threshold).union(
        _find_links_between_groups(candidate_groups, threshold)
    )
    return with_components(members.drop("sketch", "bytes"), nodes, links)


def _summarize_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each shingle set's size, ``fingerprint`` (null if empty) and ``sketch`` of its smallest hashes."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], shingle_words)
            sizes = np.fromiter(map(len, shingle_sets), np.int64)
            hash_parts = list(compute_fingerprints(shingle_sets).T.copy())
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "bytes": Ragged.of_bytes(batch["text"]).lengths,
                    "n_shingles": sizes,
                    "fingerprint": pa.StructArray.from_arrays(
                        hash_parts, ["low", "high"], mask=pa.array(sizes == 0)
                    ),
                    "sketch": Ragged.of_rows(
                        [shingles[:SKETCH_SIZE] for shingles in shingle_sets]
                    ).to_lists(),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, bytes long, n_shingles long, fingerprint struct<low: long, high: long>, sketch array<long>"
    return texts.mapInArrow(summarize, schema)


def _filter_candidate_nodes(
    texts: DataFrame, nodes: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Keep nodes whose overlap with the union of all other sets is large enough to allow a link."""
    total_shingles = nodes.agg(F.sum("n_shingles")).first()[0] or 0
    private_counts = count_private_shingles(texts, shingle_words, total_shingles)
    with_counts = nodes.join(
        private_counts, F.col("fingerprint.low") == F.col("owner"), "left"
    ).fillna(0, "private")
    shared_count = F.col("n_shingles") - F.col("private")
    return with_counts.where(
        shared_count * threshold.denominator
        >= F.col("n_shingles") * threshold.numerator
    )


def _build_token_groups(
    texts: DataFrame, grouped_nodes: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each ``group`` with its ``family`` and ``members``, a ``TokenGroup`` built from one text per node.

    Members unreachable from the hub are split into a separate group. Such groups, and groups without a hub,
    each form their own family.
    """

    def build_group(
        group_id: int, hub: int | None, member_rows: pa.StructArray
    ) -> Iterator[pa.Table]:
        nodes, copies, member_texts = member_rows.flatten()
        group = TokenGroup.of_sets(
            nodes.to_numpy(),
            copies.to_numpy(),
            build_shingle_sets(member_texts, shingle_words),
        )
        subgroups = [(group_id, group_id, group)]
        if hub is not None:
            reachable = group.reached_from(hub, threshold)
            subgroups = [
                (group_id, hub, group.only(reachable)),
                (~group_id, ~group_id, group.only(~reachable)),
            ]
        for subgroup_id, family, members in subgroups:
            if len(members.nodes):
                yield pa.table(
                    {
                        "group": [subgroup_id],
                        "family": [family],
                        "members": members.to_cell(),
                    }
                )

    def build_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        return coalesce_to_batches(
            table
            for group_id, hub, members in rows
            for table in build_group(group_id.as_py(), hub.as_py(), members.values)
        )

    assignments = grouped_nodes.select(
        *_flatten_key(F.col("key")), "group", "hub", "node", "copies"
    )
    # A shuffle hash join built on the few candidate keys avoids sorting all texts.
    node_texts = texts.select(*_flatten_key(F.col("key")), "text").join(
        assignments.hint("shuffle_hash"), _FLAT_KEY_COLUMNS
    )
    group_members = node_texts.groupBy("group", "hub").agg(
        F.collect_set(F.struct("node", "copies", "text")).alias("listed")
    )
    return group_members.mapInArrow(
        build_groups, f"group long, family long, members {TOKEN_GROUP_TYPE}"
    )


def _find_cross_family_candidates(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each group's ``members`` that overlap other families enough to allow a link, with their ``probes``.

    ``smallest`` is their minimum set size, and ``largest_partner`` is the maximum set size any of them could match.
    """

    def prune_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for family, cell, shared in zip(
                batch["family"], batch["members"], batch["shared"], strict=True
            ):
                group = TokenGroup.of_cell(cell)
                group_counts = np.zeros(len(group.union), np.int64)
                group_counts[shared.values.field("column").to_numpy()] = (
                    shared.values.field("holders").to_numpy()
                )
                pruned = group.qualifying(group_counts > 0, threshold)
                if len(pruned.nodes):
                    probes = Ragged.of_rows(
                        [pruned.probes(group_counts[group_counts > 0], threshold)]
                    ).to_lists()
                    bounds = {
                        "smallest": [pruned.sizes.min()],
                        "largest_partner": [pruned.largest_partner(threshold)],
                    }
                    yield pa.table(
                        {
                            "family": [family.as_py()],
                            "members": pruned.to_cell(),
                            "probes": probes,
                            **bounds,
                        }
                    )

    matrix = groups.select(
        "group", "family", F.posexplode("members.union").alias("column", "shingle")
    )
    shingle_stats = matrix.groupBy("shingle").agg(
        F.expr("count(*) AS holders"), F.expr("min(family) < max(family) AS contested")
    )
    entries = matrix.join(stored(shingle_stats.where("contested")), "shingle")
    shared_shingles = entries.groupBy("group").agg(
        F.collect_list(F.struct("column", "holders")).alias("shared")
    )
    schema = f"family long, members {TOKEN_GROUP_TYPE}, probes array<long>, smallest long, largest_partner long"
    return groups.join(shared_shingles, "group").mapInArrow(
        lambda batches: coalesce_to_batches(prune_groups(batches)), schema
    )


def _find_links_within_groups(groups: DataFrame, threshold: Fraction) -> DataFrame:
    def compare_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = (cell for batch in batches for cell in batch["members"])
        return coalesce_to_batches(
            TokenGroup.of_cell(cell).links_within(threshold) for cell in cells
        )

    return groups.where(F.size("members.nodes") > 1).mapInArrow(
        compare_members, LINKS_SCHEMA
    )


def _find_links_between_groups(
    candidate_groups: DataFrame, threshold: Fraction
) -> DataFrame:
    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = (
            pair
            for batch in batches
            for pair in zip(batch["left_members"], batch["right_members"], strict=True)
        )
        return coalesce_to_batches(
            TokenGroup.of_cell(a).links_with(TokenGroup.of_cell(b), threshold)
            for a, b in cells
        )

    def alias_columns(side: str, *columns: str) -> list[Column]:
        return [
            F.col("family").alias(side),
            *[F.col(column).alias(f"{side}_{column}") for column in columns],
        ]

    per_family = candidate_groups.withColumn("shingle", F.explode("probes")).groupBy(
        "shingle", "family"
    )
    probes = stored(
        per_family.agg(
            F.min("smallest").alias("size"), F.max("largest_partner").alias("limit")
        )
    )
    left, right = (
        probes.select("shingle", *alias_columns(side, "size", "limit"))
        for side in ("left", "right")
    )
    pair_filter = (
        "left < right AND left_size <= right_limit AND right_size <= left_limit"
    )
    pairs = (
        tiled_join(left, right, ["shingle"])
        .where(pair_filter)
        .select("left", "right")
        .distinct()
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            candidate_groups.select(*alias_columns(side, "members")), side
        )
    # Rebalance to remove skew: the join puts all candidate pairs of a group in the same partition.
    return pairs.hint("rebalance", "left", "right").mapInArrow(
        compare_groups, LINKS_SCHEMA
    )
