"""Tests for temporary disk usage during a load, such as staging and shuffle files."""

import re
from pathlib import Path

from tests.comparing import collect_sorted_rows
from wardbook.session import eager_shuffle_cleanup
from wardbook.sources.csv_files import read_csv_text
from wardbook.storage.scratch import materialize, get_shared_folder
from wardbook.storage.warehouse import COMPRESSED_CSV_OPTIONS, Warehouse


def test_export_is_plain_text_and_staged_copy_is_compressed(spark, out_dir):
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_dirs = set(scratch_dir.iterdir())
    warehouse = Warehouse(spark, out_dir)
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "id", "'COMPLICATIONS_AND_DEATHS__MORT_30_AMI' AS measure"
    )
    warehouse.export("facts", df, "csv")
    warehouse.publish()
    text = Path(out_dir, "facts", "part-000000.csv").read_text()
    assert text.startswith("id,measure\n0,COMPLICATIONS") and text.count("\n") == 20_001
    staged_files = [
        path
        for folder in set(scratch_dir.iterdir()) - existing_dirs
        for path in folder.rglob("part-*")
    ]
    assert 0 < sum(path.stat().st_size for path in staged_files) < len(text) / 5


def test_shuffle_files_are_cleaned_up_after_action(spark):
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    next_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId() + 1
    with eager_shuffle_cleanup(spark):
        materialized_df = materialize(spark.range(1000).repartition(4))
    assert tracker.getNumAvailableOutputs(next_shuffle_id) == 0
    assert materialized_df.count() == 1000


def test_reads_compressed_csv_extracts(spark, tmp_path):
    rows = [("007", 1), ('a,"b"\r\nc', 2), ("z\r", 3), (None, 4)]
    path = str(tmp_path / "extract.csv")
    spark.createDataFrame(rows, "text string, row_no long").coalesce(2).write.options(
        **COMPRESSED_CSV_OPTIONS
    ).csv(path)
    assert set(collect_sorted_rows(read_csv_text(spark, path))) == set(rows)
