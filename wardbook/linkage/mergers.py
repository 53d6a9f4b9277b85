"""Record linkage between 2011 and 2026 hospitals to detect ID changes, mergers and splits.

There are no labels for these links, but most hospitals keep their ID. They provide positive examples (the same
hospital fifteen years apart) and negative examples (two different nearby hospitals). A model trained on these
pairs then scores the pairs that involve a closed or newly opened ID.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import sum_columns, mean_ignore_nulls
from wardbook.functions.cells import number, padded_id, phone_digits, slug
from wardbook.jobs.publishing import publish_tables
from wardbook.measures import ERA_MEASURE_PAIRS
from wardbook.operators.columns import union_all, with_optional_columns
from wardbook.operators.dedupe import keep_first
from wardbook.operators.joins import lookup_join
from wardbook.operators.logistic import (
    adjust_for_base_rates,
    cross_fit,
    assign_fold,
    evaluate_held_out,
    with_probability,
)
from wardbook.operators.ordering import OrderedGroups
from wardbook.operators.reshape import melt
from wardbook.plans.hospitals import (
    select_best_contact_records,
    build_directory_records,
)
from wardbook.plans.star import DerivedStarSchema
from wardbook.registry import job
from wardbook.session import map_concurrently
from wardbook.sources.archive import Archive
from wardbook.sources.extracts import Extracts
from wardbook.sources.layouts import ARCHIVE, DIRECTORY, OUTCOMES, TOPICS
from wardbook.storage.scratch import materialize

MODEL = "models/succession"
MODEL_QUALITY = "models/succession_quality"
SUCCESSIONS = "hospital_successions"


def _build_linkage_records(contacts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Normalize one era's hospital records to the fields that are comparable across eras."""
    return contacts.join(outcomes, "facility_id", "left").select(
        "facility_id",
        slug("hospital_name").alias("name"),
        *[slug(name).alias(name) for name in ("address", "city", "state")],
        padded_id(slug("zip_code"), width=5).alias("zip_code"),
        phone_digits("phone_number").alias("phone"),
        mean_ignore_nulls(
            [F.asinh(f"cases_{condition}") for condition in ERA_MEASURE_PAIRS]
        ).alias("size"),
        *[
            F.asinh(f"rate_{condition}").alias(condition)
            for condition in ERA_MEASURE_PAIRS
        ],
    )


def _build_records_2011(extracts: Extracts) -> DataFrame:
    columns = {}
    for condition in ERA_MEASURE_PAIRS:
        columns |= {
            f"rate_{condition}": f"mortality_{condition}",
            f"cases_{condition}": f"patients_{condition}",
        }
    rows = with_optional_columns(extracts[OUTCOMES].keyed_rows, columns.values())
    outcomes = rows.select(
        "facility_id",
        "row_no",
        *[number(raw).alias(name) for name, raw in columns.items()],
    )
    return _build_linkage_records(
        build_directory_records(extracts[DIRECTORY]),
        keep_first(outcomes, ["facility_id"], "row_no"),
    )


def _build_records_2026(extracts: Extracts) -> DataFrame:
    columns = {}
    for condition, (_, measure_id) in ERA_MEASURE_PAIRS.items():
        columns |= {
            f"rate_{condition}": measure_id,
            f"cases_{condition}": f"{measure_id}__DENOMINATOR",
        }
    return _build_linkage_records(
        select_best_contact_records(extracts.each(TOPICS)),
        DerivedStarSchema(extracts).profiles(columns),
    )


def _flag_ids_in_both_eras(records: DataFrame, other_era: DataFrame) -> DataFrame:
    """Add an ``in_both_eras`` flag that is true if the facility ID also appears in ``other_era``."""
    other_ids = other_era.select("facility_id", F.lit(True).alias("in_both_eras"))
    return materialize(records.join(other_ids, "facility_id", "left").fillna(False))


def _generate_candidate_pairs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pair each record with its nearest other-era neighbours in each block, sorted by size and outcomes.

    If a blocking key matches a single hospital in one era, as after a merger or before a split, that hospital is
    paired with all of the block's records from the other era. If it matches several in both, such as the units of
    one site, each is paired with its likeliest matches. The pair count is therefore linear in the number of
    hospitals rather than quadratic in city size. Closed and newly opened IDs are also blocked separately, so that
    neighbours that kept their ID do not mask a successor.
    """

    def blocking_key(key_type: str, *parts: Column | str) -> Column:
        return F.concat(
            F.lit(key_type), *[piece for part in parts for piece in (F.lit(" "), part)]
        )

    field_keys = F.array(
        blocking_key("phone", "phone"),
        blocking_key("zip", "state", "zip_code"),
        blocking_key("site", "zip_code", "address"),
        blocking_key("street", "state", "city", "address"),
        blocking_key("name", "state", "name"),
        blocking_key("local name", "state", "city", "name"),
    )
    word_keys = F.transform(
        F.split("name", "_"), lambda word: blocking_key("word", "state", "city", word)
    )
    records = union_all(
        [
            old.withColumnRenamed("facility_id", "old_id"),
            new.withColumnRenamed("facility_id", "new_id"),
        ]
    )
    scopes = F.when(F.col("in_both_eras"), F.lit(["all"])).otherwise(
        F.lit(["all", "changed"])
    )
    mean_rate = mean_ignore_nulls([F.col(condition) for condition in ERA_MEASURE_PAIRS])
    sort_key = F.struct(
        "size",
        mean_rate.alias("results"),
        F.coalesce("old_id", "new_id").alias("id"),
        "old_id",
        "new_id",
    )
    block_members = materialize(
        records.withColumn(
            "clue",
            F.explode(F.array_union(field_keys, F.coalesce(word_keys, F.array()))),
        )
        .where("clue IS NOT NULL")
        .select(sort_key.alias("place"), "clue", F.explode(scopes).alias("circle"))
    )
    sort_key_by_era = {
        era: F.when(F.col(f"place.{era}_id").isNotNull(), F.col("place"))
        for era in ("old", "new")
    }
    with_neighbours = (
        OrderedGroups.of(block_members, ["clue", "circle"], ["place"])
        .around(sort_key_by_era)
        .rows
    )
    pair_columns = [
        ("place", "new_before"),
        ("place", "new_after"),
        ("old_before", "place"),
        ("old_after", "place"),
    ]
    pairs = [
        (F.col(f"{old_column}.old_id"), F.col(f"{new_column}.new_id"))
        for old_column, new_column in pair_columns
    ]
    return materialize(
        melt(with_neighbours, [], ["old_id", "new_id"], pairs).dropna().distinct()
    )


def _comparison_features() -> dict[str, Column]:
    """Return similarity features in [-1, 1] for a pair's ``old`` and ``new`` records; 0 if either value is null."""

    def abs_diff(name: str) -> Column:
        return F.abs(F.col(f"old.{name}") - F.col(f"new.{name}"))

    def numeric_similarity(difference: Column, scale: float) -> Column:
        return 1 / (1 + difference / scale)

    def levenshtein_similarity(old: Column, new: Column) -> Column:
        return 1 - F.levenshtein(old, new) / F.greatest(F.length(old), F.length(new))

    old_words = F.split("old.name", "_")
    new_words = F.split("new.name", "_")
    shared_words = F.array_intersect(old_words, new_words)
    all_words = F.array_union(old_words, new_words)
    similarities = {
        "name_spelling": levenshtein_similarity(F.col("old.name"), F.col("new.name")),
        "name_words": F.array_size(shared_words) / F.array_size(all_words),
        "first_word": levenshtein_similarity(old_words[0], new_words[0]),
        **{
            f"same_{name}": (F.col(f"old.{name}") == F.col(f"new.{name}")).cast(
                "double"
            )
            for name in ("address", "city", "zip_code", "phone")
        },
        "similar_size": numeric_similarity(abs_diff("size"), scale=0.5),
        "similar_results": numeric_similarity(
            mean_ignore_nulls([abs_diff(condition) for condition in ERA_MEASURE_PAIRS]),
            scale=0.2,
        ),
    }
    return {
        name: F.zeroifnull(2 * similarity - 1)
        for name, similarity in similarities.items()
    }


def _compare_pairs(pairs: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Add comparison features and a fold to each ID pair, plus a ``label`` if both IDs exist in both eras."""
    label = F.when(
        F.col("old_lives_on") & F.col("new_existed"),
        (F.col("old_id") == F.col("new_id")).cast("int"),
    )
    old_lookup = old.selectExpr(
        "facility_id AS old_id", "struct(*) AS old", "in_both_eras AS old_lives_on"
    )
    new_lookup = new.selectExpr(
        "facility_id AS new_id", "struct(*) AS new", "in_both_eras AS new_existed"
    )
    joined = lookup_join(
        lookup_join(pairs, old_lookup, ["old_id"]), new_lookup, ["new_id"]
    )
    return joined.withColumns(
        {**_comparison_features(), "label": label, "fold": assign_fold("old_id")}
    ).drop("old", "new")


def _build_training_examples(
    labelled: DataFrame, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Augment the labelled pairs with two cases that are rare among them but common when an ID changes.

    A new ID often comes with a relocation, so each pair is repeated with a mismatched address and phone. Most
    hospitals that open in a city are unrelated to one that closed there, so unrelated pairs are added with their
    city and ZIP code marked as matching.
    """
    in_both_eras = old.where("in_both_eras")
    buckets = in_both_eras.groupBy(
        F.pmod(F.hash("facility_id"), F.lit(in_both_eras.count() // 2 + 1))
    )
    random_pairs = buckets.agg(
        F.min("facility_id").alias("old_id"), F.max("facility_id").alias("new_id")
    )
    negatives = _compare_pairs(
        random_pairs.where("old_id != new_id").select("old_id", "new_id"), old, new
    )
    relocated = labelled.withColumns(
        dict.fromkeys(["same_address", "same_phone"], F.lit(-1.0))
    )
    hard_negatives = negatives.withColumns(
        dict.fromkeys(["same_city", "same_zip_code"], F.lit(1.0))
    )
    return union_all([labelled, relocated, hard_negatives])


def _drop_dominated_links(links: DataFrame) -> DataFrame:
    """Drop links where both IDs have a more similar match, such as links between different units of one site."""
    links = links.withColumn(
        "likeness", sum_columns(map(F.col, _comparison_features()))
    )
    best_scores = [
        links.groupBy(id_column).agg(F.max("likeness").alias(f"closest_to_{id_column}"))
        for id_column in ("old_id", "new_id")
    ]
    joined = links.join(best_scores[0], "old_id").join(best_scores[1], "new_id")
    return materialize(
        joined.where("likeness IN (closest_to_old_id, closest_to_new_id)")
    )


def _with_relation(links: DataFrame) -> DataFrame:
    """Add a ``relation`` based on link cardinality. An ID present in both eras also counts as its own successor."""
    successor_counts = links.groupBy("old_id").agg(F.count("*").alias("heirs"))
    predecessor_counts = links.groupBy("new_id").agg(F.count("*").alias("forebears"))
    is_split = (F.col("heirs") > 1) | F.col("old_lives_on")
    is_merger = (F.col("forebears") > 1) | F.col("new_existed")
    relation = (
        F.when(is_split & is_merger, "regrouped_into")
        .when(is_split, "split_into")
        .when(is_merger, "merged_into")
    )
    return (
        links.join(successor_counts, "old_id")
        .join(predecessor_counts, "new_id")
        .withColumn("relation", relation.otherwise("became"))
    )


def _with_period(links: DataFrame, archive: Archive) -> DataFrame:
    """Add a ``period`` based on whether the archive still lists the closed ID or already lists the new one."""
    archived_ids = archive.records.select("facility_id").distinct()
    for side in ("old", "new"):
        listed_flags = archived_ids.selectExpr(
            f"facility_id AS {side}_id", f"true AS {side}_listed"
        )
        links = links.join(listed_flags, f"{side}_id", "left")
    old_still_listed = F.col("old_listed").isNotNull() & ~F.col("old_lives_on")
    new_already_listed = F.col("new_listed").isNotNull() & ~F.col("new_existed")
    return links.withColumn(
        "period",
        F.when(new_already_listed & ~old_still_listed, "2011-2022").when(
            old_still_listed & ~new_already_listed, "2022-2026"
        ),
    )


@job
def resolve_hospital_mergers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_probability: float = 0.5,
) -> DataFrame:
    """Write the likely successions between different IDs, with their ``relation``, ``probability`` and ``period``.

    Also writes the model and its held-out metrics, evaluated on the hospitals that kept their ID.
    """
    extracts = Extracts.in_folder(spark, data_dir)
    old, new = map_concurrently(
        spark,
        lambda build_records: materialize(build_records(extracts)),
        [_build_records_2011, _build_records_2026],
    )
    old, new = _flag_ids_in_both_eras(old, new), _flag_ids_in_both_eras(new, old)
    pairs = materialize(_compare_pairs(_generate_candidate_pairs(old, new), old, new))
    examples = materialize(
        _build_training_examples(pairs.where("label IS NOT NULL"), old, new)
    )
    models = cross_fit(examples, list(_comparison_features()))
    scored = with_probability(pairs, models, "probability")

    # Correct for prior shift: most training examples match, but few pairs of a closed hospital and an open neighbour do.
    training_base_rate = examples.selectExpr(
        "(count_if(label = 1) + 1) / (count(*) + 2)"
    ).first()[0]
    group_columns = ["old_lives_on", "new_existed"]
    adjusted = adjust_for_base_rates(
        scored.where("label IS NULL"), "probability", group_columns, training_base_rate
    )
    links = _drop_dominated_links(
        materialize(adjusted.where(F.col("probability") > min_probability))
    )
    successions = _with_period(
        _with_relation(links), Archive(extracts[ARCHIVE])
    ).selectExpr(
        "old_id AS old_facility_id",
        "new_id AS new_facility_id",
        "relation",
        "probability",
        "period",
    )
    tables = {
        SUCCESSIONS: successions,
        MODEL: models,
        MODEL_QUALITY: evaluate_held_out(scored, "probability"),
    }
    return publish_tables(spark, out_dir, tables)[0]
