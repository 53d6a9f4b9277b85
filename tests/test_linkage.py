"""Record linkage detects synthetic hospital successions and renamed measures."""

import random

import pytest

from tests.comparing import collect_sorted_rows
from tests.samples import download, make_directory_row, make_score_row
from wardbook import measures
from wardbook.linkage.hospitals import (
    facility_identity_clusters,
    link_renumbered_hospitals,
)
from wardbook.linkage.measures import CROSSWALK, map_measures_across_releases
from wardbook.linkage.mergers import MODEL_QUALITY, resolve_hospital_mergers
from wardbook.storage.warehouse import Warehouse


def make_hospital(index: int) -> dict:
    """Build a synthetic hospital. Each even index shares its city and ZIP code with the next index."""
    rng = random.Random(index)
    return {
        "name": "".join(rng.choices("BCDFGHKLMNPRSTAEIOU", k=9)) + " HOSPITAL",
        "address": f"{index} Elm St",
        "city": f"Town {index // 2}",
        "zip_code": str(10_000 + index // 2),
        "phone": f"555010{index:04d}",
        "cases": str(rng.randrange(20, 2000)),
        "rate": str(rng.randrange(8, 20)),
    }


def in_2011(facility_id: str, site: dict) -> dict:
    details = {
        "hospital_name": site["name"],
        "address_1": site["address"],
        "phone_number": site["phone"],
    }
    outcomes = {
        "patients_heart_attack": site["cases"],
        "mortality_heart_attack": site["rate"],
    }
    return make_directory_row(facility_id, state="AA", **site, **details, **outcomes)


def in_2026(facility_id: str, site: dict) -> dict:
    details = {
        "facility_name": site["name"],
        "city_town": site["city"],
        "telephone_number": site["phone"],
    }
    return make_score_row(
        facility_id,
        "MORT_30_AMI",
        site["rate"],
        state="AA",
        denominator=site["cases"],
        **site,
        **details,
    )


def test_detects_and_classifies_synthetic_successions(spark, tables, out_dir):
    sites = [make_hospital(index) for index in range(210)]
    rows_2011 = [in_2011(str(n), sites[n]) for n in range(200)]
    # Every fourth hospital takes its neighbour's phone number in 2026, which provides negative examples.
    rows_2026 = [
        in_2026(
            str(n), sites[n] | ({"phone": sites[n + 1]["phone"]} if n % 4 == 0 else {})
        )
        for n in range(200)
    ]
    rows_2011 += [
        in_2011("moved1", sites[200]),
        in_2011("parent", sites[202]),
        in_2011("closed", sites[204]),
    ]
    rows_2011 += [in_2011("annexe", sites[7] | {"name": sites[7]["name"] + " EAST"})]
    rows_2026 += [
        in_2026("moved2", sites[200] | {"address": "9 Oak St"}),
        in_2026("opened", sites[205]),
    ]
    rows_2026 += [
        in_2026(f"child{n}", sites[202] | {"name": f"{sites[202]['name']} {n}"})
        for n in (1, 2)
    ]
    units = [sites[208] | {"cases": cases} for cases in ("30", "1900")]
    rows_2011 += [
        in_2011(f"unit_{n}", unit) for n, unit in zip("ab", units, strict=True)
    ]
    rows_2026 += [
        in_2026(f"unit_{n}", unit) for n, unit in zip("dc", units, strict=True)
    ]
    archive = [
        {"topic": "HAIs", "hospital": f"Name ({facility_id})"}
        for facility_id in ("moved2", "parent")
    ]
    input_dir = tables(
        directory_2011=rows_2011,
        outcomes_2011=rows_2011,
        complications_2026=rows_2026,
        archive_2022=archive,
    )

    assert collect_sorted_rows(
        resolve_hospital_mergers(spark, input_dir, out_dir).drop("probability")
    ) == [
        ("annexe", "000007", "merged_into", None),
        ("moved1", "moved2", "became", "2011-2022"),
        ("parent", "child1", "split_into", "2022-2026"),
        ("parent", "child2", "split_into", "2022-2026"),
        ("unit_a", "unit_d", "became", None),
        ("unit_b", "unit_c", "became", None),
    ]


def test_succession_model_scores_well_on_holdout_and_covers_rule_based_links(
    spark, data_dir, out_dir
):
    pair_columns = ("old_facility_id", "new_facility_id")
    model_links = set(
        collect_sorted_rows(
            resolve_hospital_mergers(spark, data_dir, out_dir), *pair_columns
        )
    )
    rule_links = set(
        collect_sorted_rows(link_renumbered_hospitals(spark, data_dir), *pair_columns)
    )
    metrics = Warehouse(spark, out_dir).read(MODEL_QUALITY).first()
    assert min(metrics.precision, metrics.recall, metrics.area_under_roc) > 0.97
    assert len(model_links & rule_links) > 0.95 * len(rule_links)


def test_widely_shared_phone_number_forms_one_cluster(spark, tables):
    input_dir = tables(
        directory_2011=[
            make_directory_row(str(n), phone_number="5550100001" if n % 2 else "1" * 10)
            for n in range(20_000)
        ]
    )
    clusters = (
        facility_identity_clusters(spark, input_dir)
        .where("cluster_size > 1")
        .groupBy("cluster_id", "cluster_size")
    )
    assert collect_sorted_rows(clusters.count()) == [("000001", 10_000, 10_000)]


def test_renamed_measures_with_dissimilar_codes_are_matched_by_values(
    spark, tables, out_dir
):
    rng = random.Random(0)
    scores = {(n, code): rng.uniform(0, 3) for n in range(100) for code in "ABC"}
    code_mapping = {"A": "Z_9", "B": "Y_4"}
    records = [
        f"{n},{code_mapping[code]},{score + rng.gauss(0, 0.2)}"
        for (n, code), score in scores.items()
        if code in code_mapping
    ]
    unrelated_records = [f"{n},X_1,{rng.uniform(0, 3)}" for n in range(100)]
    input_dir = tables(
        infections_2026=[
            make_score_row(str(n), code, score) for (n, code), score in scores.items()
        ],
        extract_files=[
            download(
                1,
                "\n".join(
                    ["Facility ID,Measure ID,Score", *records, *unrelated_records]
                ),
            )
        ],
    )
    map_measures_across_releases(spark, input_dir, out_dir)
    assert collect_sorted_rows(
        Warehouse(spark, out_dir).read(CROSSWALK).drop("link_score")
    ) == [
        ("2026", f"HAIS__{old}", "downloads", f"HAIS__{new}", 100)
        for old, new in code_mapping.items()
    ]
