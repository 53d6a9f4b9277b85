"""A file-based warehouse with atomic multi-table commits.

Plain Parquet has no transactions, so tables are never rewritten in place. Every write goes to a new folder,
and a small versioned manifest, the *release*, lists the folders that make up each table::

    _releases/00000002.json
    hospitals/00000001-5f0c.../
    hospital_measures/00000002-9a41.../

Jobs follow the write-audit-publish pattern. A job that fails or is stopped before publishing leaves only
unreferenced folders. A table can have named partitions (*parts*) that are read and replaced independently.
An upsert writes only the changed rows, as a delta *layer* that supersedes earlier rows with the same keys.
Run only one writer per warehouse at a time; readers need no coordination.
"""

import json
import re
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.operators.columns import create_empty_df, union_all
from wardbook.operators.joins import bloom_anti_join
from wardbook.storage import files
from wardbook.storage.exports import FileCopy, copy_files, plan_copies
from wardbook.storage.scratch import create_scratch_folder

# Tombstone column: marks a change record as a delete of its key.
DELETED = "deleted"
# To limit the layer count, layers are compacted until each has this many times the rows of all later ones.
LAYER_GROWTH_FACTOR = 4
# Maximum number of changed keys that Spark can broadcast directly, without a Bloom filter.
SMALL_CHANGESET_ROWS = 20_000

_RELEASES_DIR = "_releases"
_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"
_DATA_FOLDER_PATTERN = re.compile("[0-9]{8}-[0-9a-f]{12}")

# These options round-trip all non-empty strings and all doubles exactly.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}
COMPRESSED_CSV_OPTIONS = {
    **CSV_OPTIONS,
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
}
_STAGING_OPTIONS = {**_FORMAT_OPTIONS, "csv": COMPRESSED_CSV_OPTIONS}


class Warehouse:
    """A snapshot of the latest release when opened, plus this instance's unpublished writes.

    Without a ``root``, the warehouse uses a new scratch folder that is deleted when the application exits.
    ``notes`` holds lightweight metadata about the tables and is published with them.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else create_scratch_folder(spark)
        self.release = self._latest_release()
        manifest = (
            json.loads(files.read_text(spark, self._manifest(self.release)))
            if self.release
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict = manifest.get("notes", {})
        self._exports: list[FileCopy] = []
        self._changing = threading.Lock()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, name: str) -> dict[str, str]:
        """Map each partition of a table to its folder. Partitions of the n-th delta layer are keyed ``<part>+<n>``."""
        paths = dict(self._entry(name)["parts"])
        for layer_number, layer in enumerate(self._layers(name), 1):
            paths |= {
                f"{part}+{layer_number}": path for part, path in layer["parts"].items()
            }
        return {part: files.join(self.root, path) for part, path in paths.items()}

    def read(
        self,
        name: str,
        partitions: Collection[str] | None = None,
        *,
        traced: bool = False,
    ) -> DataFrame:
        """Read a table or selected partitions, skipping missing ones. ``traced`` keeps extra delta layer columns."""
        base_df = self._load(self._entry(name), partitions)
        layers = [
            layer
            for layer in self._layers(name)
            if (traced or not layer["folded"])
            and (partitions is None or layer["parts"].keys() & set(partitions))
        ]
        if not layers:
            return base_df
        merged_df = self._overlaid(
            base_df.withColumn(DELETED, F.lit(False)),
            layers,
            self._entry(name)["key"],
            partitions,
        )
        active_df = merged_df.where(~F.col(DELETED)).drop(DELETED)
        return active_df if traced else active_df.select(base_df.columns)

    def key_values(self, name: str, column: str) -> DataFrame:
        """Return the values of a key column, possibly with duplicates. Avoids a join if there are no deletes."""
        entry = self._entry(name)
        layers = [layer for layer in self._layers(name) if not layer["folded"]]
        if column not in entry.get("key", ()) or any(
            layer.get("removes", True) for layer in layers
        ):
            return self.read(name).select(column)
        return union_all(
            self._load(metadata).select(column) for metadata in (entry, *layers)
        )

    def changes(self, name: str) -> DataFrame | None:
        """Return the latest change per key since the last overwrite, including deletes, or None if there are none."""
        layers = self._layers(name)
        return (
            self._overlaid(self._load(layers[0]), layers[1:], self._entry(name)["key"])
            if layers
            else None
        )

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an entire table and read it back."""
        self._tables[name] = _build_table_metadata(
            df, {_DEFAULT_PARTITION: self._write(name, df)}
        )
        return self.read(name)

    def export(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Stage a table for external tools. Publishing overwrites the export at the fixed path ``<root>/<name>``."""

        def stage(export_df: DataFrame) -> str:
            staging_dir = files.join(create_scratch_folder(self.spark), "rows")
            export_df.write.save(
                staging_dir, file_format, **_STAGING_OPTIONS[file_format]
            )
            return staging_dir

        target_dir = files.join(self.root, name)
        empty_df = create_empty_df(self.spark, df.schema)
        self._exports.extend(
            plan_copies(
                self.spark, stage(df), target_dir, file_format, lambda: stage(empty_df)
            )
        )
        self._tables[name] = _build_table_metadata(
            df, {_DEFAULT_PARTITION: name}, file_format
        )

    def put_part(
        self, name: str, partition: str, df: DataFrame, replacing: Collection[str] = ()
    ) -> DataFrame:
        """Add or overwrite one partition, drop the partitions in ``replacing``, and read the new partition back."""
        folder = self._write(name, df)
        with self._changing:
            entry = self._tables.get(name, {"parts": {}})
            retained_partitions = {
                part: path
                for part, path in entry["parts"].items()
                if part not in replacing
            }
            self._tables[name] = entry | _build_table_metadata(
                df, {**retained_partitions, partition: folder}
            )
        return self.read(name, [partition])

    def upsert(
        self,
        name: str,
        changes_df: DataFrame,
        key_columns: Sequence[str],
        partition_expr: Column | None = None,
    ) -> DataFrame:
        """Upsert rows by non-null key, delete those flagged ``deleted``, and return the written changes.

        Only the changes are written, plus an occasional compaction with earlier layers of similar size. Changes
        may have more columns than the table. Partitioned tables require ``partition_expr``.
        """
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, F.lit(False))

        def write_layer(df: DataFrame) -> dict:
            observation = Observation()
            observed_df = df.observe(
                observation,
                F.count("*").alias("rows"),
                F.count_if(~F.col(DELETED)).alias("standing"),
            )
            layer = _build_table_metadata(
                df,
                self._write_parts(
                    name,
                    observed_df,
                    (
                        F.lit(_DEFAULT_PARTITION)
                        if partition_expr is None
                        else partition_expr
                    ),
                ),
            )
            counts = observation.get
            return layer | {
                "rows": counts["rows"],
                "removes": counts["standing"] < counts["rows"],
                "folded": False,
            }

        new_layer = write_layer(changes_df)
        entry = self._tables.setdefault(
            name, _build_table_metadata(changes_df.drop(DELETED), {})
        )
        if new_layer["rows"]:
            retained_layers = list(self._layers(name))
            to_compact = [new_layer]
            while retained_layers and retained_layers[-1][
                "rows"
            ] < LAYER_GROWTH_FACTOR * sum(layer["rows"] for layer in to_compact):
                to_compact.insert(0, retained_layers.pop())
            top_layer = (
                write_layer(
                    self._overlaid(
                        self._load(to_compact[0]), to_compact[1:], key_columns
                    )
                )
                if len(to_compact) > 1
                else new_layer
            )
            entry.update(key=list(key_columns), layers=[*retained_layers, top_layer])
        return self._load(new_layer)

    def fold(self, name: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Compact delta layers into the affected base partitions, so that reads need no join."""
        entry = self._entry(name)
        for partition in {
            part
            for layer in self._layers(name)
            if not layer["folded"]
            for part in layer["parts"]
        }:
            folder = self._write(
                name,
                transform(
                    self.read(
                        name, None if partition == _DEFAULT_PARTITION else [partition]
                    )
                ),
            )
            entry["parts"] = {
                **({} if partition == _DEFAULT_PARTITION else entry["parts"]),
                partition: folder,
            }
        for layer in self._layers(name):
            layer["folded"] = True

    def rename(self, name: str, new_name: str) -> None:
        """Rename a table without moving its files, replacing any existing table called ``new_name``."""
        self._tables[new_name] = self._tables.pop(name)

    def withdraw(self, *names: str) -> None:
        """Drop tables from the next release."""
        for name in names:
            self._tables.pop(name, None)

    def start_over(self) -> None:
        """Clear all tables and notes, so that the next release contains only subsequent writes."""
        self._tables, self.notes = {}, {}

    def publish(self) -> None:
        """Commit all writes atomically, then refresh the exports. Fails if another job has published concurrently."""
        manifest = json.dumps(
            {"tables": self._tables, "notes": self.notes}, sort_keys=True
        )
        if not files.create_text(
            self.spark, self._manifest(self.release + 1), manifest
        ):
            raise FileExistsError(
                f"Another job has published to {self.root} in the meantime; run this one again."
            )
        self.release += 1
        copy_files(self.spark, self._exports)
        self._exports = []

    def unused_folders(self, parent_dir: str | None = None) -> list[str]:
        """Return the data folders that no current table references."""
        referenced = [
            folder for name in self.names for folder in self.folders(name).values()
        ]
        unused = []
        for name in files.list_folders(self.spark, parent_dir or self.root):
            path = files.join(parent_dir or self.root, name)
            if _DATA_FOLDER_PATTERN.fullmatch(name):
                unused += (
                    []
                    if any(folder.startswith(path) for folder in referenced)
                    else [path]
                )
            elif not name.startswith("_"):
                unused += self.unused_folders(path)
        return unused

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise LookupError(f"The warehouse at {self.root} has no table {name!r}.")
        return self._tables[name]

    def _layers(self, name: str) -> list[dict]:
        return self._entry(name).get("layers", [])

    def _load(
        self, metadata: dict, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        folders = metadata["parts"]
        file_format = metadata["format"]
        paths = [
            files.join(self.root, folders[part])
            for part in (folders if partitions is None else partitions)
            if part in folders
        ]
        schema = StructType.fromJson(metadata["schema"])
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(
            paths, file_format, schema, **_FORMAT_OPTIONS[file_format]
        )

    def _overlaid(
        self,
        base_df: DataFrame,
        layers: Sequence[dict],
        key_columns: Sequence[str],
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Merge delta layers onto ``base_df``, keeping the latest row per key. Most retained rows avoid a shuffle."""
        dfs = [base_df, *[self._load(layer, partitions) for layer in layers]]

        def drop_superseded_rows(index: int) -> DataFrame:
            df = dfs[index]
            changed_keys_df = union_all(
                later_df.select(*key_columns) for later_df in dfs[index + 1 :]
            )
            change_count = sum(layer["rows"] for layer in layers[index:])
            if (
                change_count <= SMALL_CHANGESET_ROWS
                or changed_keys_df.dtypes != df.select(*key_columns).dtypes
            ):
                return df.join(changed_keys_df, list(key_columns), "left_anti")
            return bloom_anti_join(df, changed_keys_df, change_count)

        return union_all([*map(drop_superseded_rows, range(len(layers))), dfs[-1]])

    def _write(self, name: str, df: DataFrame, *partition_columns: str) -> str:
        folder = files.join(name, f"{self.release + 1:08d}-{uuid.uuid4().hex[:12]}")
        df.write.parquet(
            files.join(self.root, folder), partitionBy=list(partition_columns)
        )
        return folder

    def _write_parts(
        self, name: str, df: DataFrame, partition_expr: Column
    ) -> dict[str, str]:
        folder = self._write(
            name, df.withColumn(_PARTITION_COLUMN, partition_expr), _PARTITION_COLUMN
        )
        subdirs = files.list_folders(self.spark, files.join(self.root, folder))
        return {
            subdir.partition("=")[2]: files.join(folder, subdir)
            for subdir in subdirs
            if "=" in subdir
        }

    def _manifest(self, release: int) -> str:
        return files.join(self.root, _RELEASES_DIR, f"{release:08d}.json")

    def _latest_release(self) -> int:
        """Find the latest release by exponential search. Release numbers are contiguous, so no listing is needed."""
        latest, step = 0, 1
        while step:
            if files.exists(self.spark, self._manifest(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


def _build_table_metadata(
    df: DataFrame, partitions: dict[str, str], file_format: str = "parquet"
) -> dict:
    return {"format": file_format, "schema": df.schema.jsonValue(), "parts": partitions}
