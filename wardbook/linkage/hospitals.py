"""Link related facility ids and find replacements for closed hospitals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.cells import phone_digits, slug
from wardbook.operators.components import connected_components
from wardbook.operators.edit_distance import edit_distance_join
from wardbook.operators.geo import find_nearest_locations
from wardbook.operators.joins import attach, tiled_join
from wardbook.plans.star import StarSource, open_star
from wardbook.registry import job
from wardbook.sources.archive import Archive
from wardbook.storage.scratch import materialize


@job
def link_renumbered_hospitals(
    spark: SparkSession, source: StarSource, *, max_edits: int = 3
) -> DataFrame:
    """Match closed hospitals to newly opened ones in the same city by the edit distance between their names."""
    hospitals = open_star(spark, source).hospitals.where("in_2011_data != in_2026_data")
    text_cols = {
        "state": "state",
        "city": "city",
        "text": "hospital_name",
        "address": "address",
    }
    normalized = materialize(
        hospitals.select(
            "facility_id",
            "in_2026_data",
            *[slug(col).alias(name) for name, col in text_cols.items()]
        )
    )
    old = normalized.where("in_2026_data = 0")
    new = normalized.where("in_2026_data = 1")
    block_key = ["state", "city"]
    matches = edit_distance_join(old, new, block_key, max_edits)
    closed = old.selectExpr(
        *block_key,
        "text AS left_text",
        "facility_id AS old_facility_id",
        "address AS old_address"
    )
    opened = new.selectExpr(
        *block_key,
        "text AS right_text",
        "facility_id AS new_facility_id",
        "address AS new_address"
    )
    pairs = tiled_join(
        materialize(closed.join(matches, [*block_key, "left_text"])),
        opened,
        [*block_key, "right_text"],
    )
    return pairs.selectExpr(
        "old_facility_id",
        "new_facility_id",
        "distance AS name_distance",
        "coalesce(old_address = new_address, false) AS same_address",
    )


@job
def facility_identity_clusters(spark: SparkSession, source: StarSource) -> DataFrame:
    """Cluster facility ids that are linked, directly or transitively, by a shared phone number or address."""
    address_key = F.concat(slug("address"), F.lit(" "), slug("zip_code"))
    match_keys = F.array(phone_digits("phone_number"), address_key).alias("ties")
    hospitals = materialize(
        open_star(spark, source).hospitals.select("facility_id", match_keys)
    )
    exploded = hospitals.select(
        F.col("facility_id").alias("a"), F.explode("ties").alias("tie")
    ).dropna()
    # Link each facility only to the lowest id with the same match key, so the edge count stays linear.
    shared_keys = (
        exploded.groupBy("tie")
        .agg(F.min("a").alias("b"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    members = connected_components(attach(exploded, shared_keys, ["tie"]))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    linked = attach(members, clusters, ["component"]).withColumnRenamed(
        "node", "facility_id"
    )
    return hospitals.join(linked, "facility_id", "left").selectExpr(
        "facility_id",
        "coalesce(cluster_id, facility_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


@job
def nearest_open_hospital(
    spark: SparkSession,
    data_dir: str,
    *,
    source: StarSource | None = None,
    max_km: float = 100.0
) -> DataFrame:
    """Find the nearest open hospital for each one closed by 2026, or null if none is within ``max_km``.

    Coordinates come from the archive in ``data_dir``, and the hospitals from ``source`` if it is given.
    """
    coordinates = (
        Archive.in_folder(spark, data_dir)
        .attributes.select("facility_id", "lat", "lon")
        .dropna()
    )
    hospitals = open_star(spark, source or data_dir).hospital_ids
    locations = materialize(
        hospitals.join(coordinates, "facility_id").withColumnRenamed(
            "facility_id", "id"
        )
    )
    closed = locations.where("in_2026_data = 0")
    nearest = find_nearest_locations(
        closed, locations.where("in_2026_data = 1"), 1, max_km
    )
    return closed.join(nearest, "id", "left").selectExpr(
        "id AS facility_id",
        "neighbor AS nearest_facility_id",
        "distance AS distance_km",
    )
