"""Tests for the shuffle volume of measure and hospital linkage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows, count_shuffled_rows
from wardbook.linkage.measures import RELEASES, count_release_patterns
from wardbook.operators.ordering import OrderedGroups


def test_shared_hospitals_are_counted_without_shuffling_every_value(spark):
    grid_df = spark.range(80_000).selectExpr(
        "id DIV 400 AS facility_id", "id DIV 4 % 100 AS chain", "int(id % 4) AS n"
    )
    values_df = grid_df.where("(facility_id + chain) % (n + 2) > 0").withColumn(
        "release", F.lit(list(RELEASES))[F.col("n")]
    )
    expected = Counter(
        (chain, sum(1 << n for n in range(4) if (hospital + chain) % (n + 2)))
        for hospital in range(200)
        for chain in range(100)
    )
    assert collect_sorted_rows(count_release_patterns(values_df)) == sorted(
        (*k, n) for k, n in expected.items() if k[1].bit_count() > 1
    )
    assert (
        count_shuffled_rows(spark, lambda: count_release_patterns(values_df).collect())
        < 10_000
    )


@pytest.mark.usefixtures("many_partitions")
def test_previous_and_next_non_null_values_of_two_columns_need_one_shuffle(spark):
    groups = OrderedGroups.of(
        spark.range(3000).selectExpr("id", "id DIV 2000 AS lot"), ["lot"], ["id"]
    )
    neighbours_df = groups.around(
        {
            f"every_{step}": F.when(F.col("id") % step == 0, F.col("id"))
            for step in (7, 900)
        }
    ).rows

    def get_neighbour_in_group(row_id: int, neighbour_id: int) -> int | None:
        return (
            neighbour_id
            if neighbour_id < 3000 and neighbour_id // 2000 == row_id // 2000
            else None
        )

    for step in (7, 900):
        assert collect_sorted_rows(
            neighbours_df, "id", f"every_{step}_before", f"every_{step}_after"
        ) == [
            (
                n,
                get_neighbour_in_group(n, (n - 1) // step * step),
                get_neighbour_in_group(n, (n // step + 1) * step),
            )
            for n in range(3000)
        ]
    assert count_shuffled_rows(spark, neighbours_df.collect) < 3500
