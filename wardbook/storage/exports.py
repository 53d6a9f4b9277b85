"""Sync the latest export of a table to a folder at a fixed path.

Spark's overwrite mode deletes the target folder and all its contents before the new write is known to
succeed. Instead, exports are staged first, then tasks overwrite files with fixed names. No files are deleted.
CSV is staged compressed, so that only one uncompressed copy is on disk.
"""

import re
import shutil
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from wardbook.operators.columns import create_local_df
from wardbook.storage import files

FileCopy = tuple[str, str]


def plan_copies(
    spark: SparkSession,
    staging_dir: str,
    target_dir: str,
    suffix: str,
    stage_empty: Callable[[], str],
) -> list[FileCopy]:
    """Return (source, target) URI pairs. Stale files from a larger, earlier export get a zero-row source."""

    def list_part_files(folder: str) -> list[str]:
        folder_uri = files.to_uri(spark, folder)
        return [
            files.join(folder_uri, name)
            for name in files.list_files(spark, folder)
            if name.startswith("part-")
        ]

    sources, target_uri = list_part_files(staging_dir), files.to_uri(spark, target_dir)
    names = [f"part-{index:06d}.{suffix}" for index in range(len(sources))]
    existing_names = {
        name
        for name in files.list_files(spark, target_dir)
        if re.fullmatch(rf"part-[0-9]{{6,}}\.{suffix}", name)
    }
    if stale_names := sorted(existing_names - set(names)):
        sources, names = (
            sources + list_part_files(stage_empty()) * len(stale_names),
            names + stale_names,
        )
    return [
        (source, files.join(target_uri, name))
        for source, name in zip(sources, names, strict=True)
    ]


def copy_files(spark: SparkSession, copies: Sequence[FileCopy]) -> None:
    """Copy files between URIs on the executors, decompressing ``.gz`` files. Task retries are idempotent."""

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri_pair in batch.to_pylist():
                (source_fs, source), (target_fs, target) = (
                    FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
                    for uri in uri_pair.values()
                )
                target_fs.create_dir(target.rpartition("/")[0])
                with source_fs.open_input_stream(
                    source
                ) as reader, target_fs.open_output_stream(target) as writer:
                    shutil.copyfileobj(reader, writer)
            yield batch

    if copies:
        num_partitions = min(len(copies), spark.sparkContext.defaultParallelism)
        copies_df = create_local_df(
            spark, copies, "source string, target string"
        ).repartition(num_partitions, "target")
        copies_df.mapInArrow(copy_partition, copies_df.schema).write.format(
            "noop"
        ).mode("append").save()
