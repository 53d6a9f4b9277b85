"""Read and write token ids as length-delimited, checksummed records, with an index for random access.

A folder contains record/index file pairs and ``manifest``, a Parquet table listing them. All numbers are
little-endian.

``<file>.records`` uses TFRecord framing. Each record consists of the payload length (8 bytes), a masked CRC-32C
of that length (4), the payload, and a masked CRC-32C of the payload (4). A payload consists of the document
id (8), a flag marking the id as non-null (1), the token id width (1), and the token ids, 2 or 4 bytes each.

``<file>.index`` stores two 8-byte integers per record: its byte offset and token offset within the file. A final
pair marks the end of the file.
"""

import re
import struct
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.arrays import (
    TEXT_BYTES,
    Ragged,
    split_batches,
    lengths_to_offsets,
    runs,
)
from wardbook.llm.checksums import Crc32c
from wardbook.llm.prefix_sums import PrefixSums
from wardbook.llm.tables import id_as_long, stored, sanitize_text
from wardbook.llm.tokenizing import make_encoder_factory
from wardbook.operators.joins import get_shuffle_partitions
from wardbook.storage import files

TARGET_FILE_BYTES = 256 << 20

_HEAD, _DOCUMENT, _TAIL = "<QI", "<q?B", "<I"
_HEAD_BYTES, _DOCUMENT_BYTES, _TAIL_BYTES = map(
    struct.calcsize, (_HEAD, _DOCUMENT, _TAIL)
)
_MANIFEST_SCHEMA = (
    "file string, records long, tokens long, records_before long, tokens_before long"
)


class CorruptRecordError(ValueError):
    """A record does not match its checksums, its index or the manifest."""


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    file_bytes: int = TARGET_FILE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write one record per document to a new ``folder`` in ascending id order, and return the manifest.

    Each task writes its id range to files of about ``file_bytes``, with names unique to the task attempt. The
    manifest is written last and lists only files from attempts that Spark accepted, so task failures and retries
    are safe. Executors must be able to access ``folder`` through ``pyarrow.fs``.

    Null or empty text is encoded as just ``end_id``. Null ids sort first and read back as null, ties on id are
    broken by a hash of the text, and duplicate rows each get a record. Empty input produces an empty manifest.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    uri = files.to_uri(spark, folder)
    get_encoder = make_encoder_factory(spark, tokenizer_file, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (batch["id"].to_pylist(), get_encoder().encode(batch["text"]))
            for batch in split_batches(batches)
        )
        checksums = Crc32c()
        for file_number, first_batch in enumerate(encoded):
            name = f"{TaskContext.get().partitionId():07d}-{file_number:05d}-{uuid.uuid4().hex}"
            num_records, num_tokens = RecordFile(uri, name, checksums).write(
                chain([first_batch], encoded), file_bytes
            )
            yield pa.record_batch(
                {"key": [name], "records": [num_records], "tokens": [num_tokens]}
            )

    texts_df = docs.select(
        id_as_long(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    # Rows with the same id and text can be in any order, so salt them with the input partition id to reduce skew.
    keyed_df = texts_df.withColumns(
        {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    ranged_df = keyed_df.repartitionByRange(
        get_shuffle_partitions(docs), "id", "tie", "origin"
    )
    files_df = stored(
        ranged_df.sortWithinPartitions("id", "tie").mapInArrow(
            write_partition, "key string, records long, tokens long"
        )
    )
    manifest_df = (
        PrefixSums.measure(files_df, "records", "tokens")
        .attach(files_df)
        .withColumnRenamed("key", "file")
    )
    manifest_df.hint("rebalance").write.parquet(files.join(folder, "manifest"))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the counts (``records``, ``tokens``) and offsets (``records_before``, ``tokens_before``) per ``file``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(files.join(folder, "manifest"))


def read_token_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records, returning the ``record`` number, ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the global token offset, and ``ids`` contains little-endian unsigned 32-bit integers. If
    ``shuffle_seed`` is set, each task reads its files in random order and uses the index to randomise the record
    order within each file. The read fails if a file is corrupt or truncated.
    """
    uri = files.to_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        checksums = Crc32c()
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            file = RecordFile(uri, entry["file"], checksums)
            index = file.index()
            if len(index) != entry["records"] + 1 or index[-1, 1] != entry["tokens"]:
                raise CorruptRecordError(
                    f"The index of {entry['file']} does not match the manifest."
                )
            order = np.arange(entry["records"])
            if shuffle_seed is not None:
                np.random.default_rng([shuffle_seed, entry["records_before"]]).shuffle(
                    order
                )
            for run in runs(np.cumsum(np.diff(index[:, 0])[order]) // TEXT_BYTES):
                record_numbers = order[run]
                doc_ids, token_ids = file.read(index, record_numbers)
                yield pa.record_batch(
                    {
                        "record": entry["records_before"] + record_numbers,
                        "doc_id": pa.array(doc_ids, pa.int64()),
                        "start": entry["tokens_before"] + index[record_numbers, 1],
                        "n_tokens": token_ids.lengths,
                        "ids": token_ids.to_binary().cast(pa.binary()),
                    }
                )

    manifest_df = read_manifest(spark, folder)
    sort_key = (
        F.col("records_before")
        if shuffle_seed is None
        else F.xxhash64(F.lit(shuffle_seed), "records_before")
    )
    ranged_df = manifest_df.repartitionByRange(
        get_shuffle_partitions(manifest_df), sort_key
    ).sortWithinPartitions(sort_key)
    return ranged_df.mapInArrow(
        read_partition,
        "record long, doc_id long, start long, n_tokens long, ids binary",
    )


class RecordFile:
    """Reader and writer for one record file and its index under the folder URI ``address``. Does not need Spark."""

    def __init__(self, address: str, name: str, checksums: Crc32c):
        self._file_system, self._folder = FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", address)
        )
        self._path = f"{self._folder}/{name}"
        self._checksums = checksums

    def write(
        self, batches: Iterator[tuple[Sequence[int | None], Ragged]], file_bytes: int
    ) -> tuple[int, int]:
        """Write batches of document and token ids until ``file_bytes`` is reached; return record and token counts."""
        self._file_system.create_dir(self._folder)
        record_sizes, token_counts = [], []
        with self._file_system.open_output_stream(f"{self._path}.records") as out:
            for doc_ids, token_ids in batches:
                records = self._frame(doc_ids, token_ids)
                out.write(b"".join(records))
                record_sizes.append(np.fromiter(map(len, records), np.int64))
                token_counts.append(token_ids.lengths)
                if out.tell() >= file_bytes:
                    break
        index = np.column_stack(
            [
                lengths_to_offsets(np.concatenate(counts))
                for counts in (record_sizes, token_counts)
            ]
        )
        with self._file_system.open_output_stream(f"{self._path}.index") as out:
            out.write(index.astype("<i8").tobytes())
        return len(index) - 1, int(index[-1, 1])

    def index(self) -> np.ndarray:
        """Read the byte and token offsets of each record and of the end of the file."""
        with self._file_system.open_input_file(f"{self._path}.index") as source:
            return np.frombuffer(source.read(), "<i8").reshape(-1, 2)

    def read(
        self, index: np.ndarray, record_numbers: np.ndarray
    ) -> tuple[list[int | None], Ragged]:
        """Return the document and token ids of the given records, fetching consecutive records in a single read."""
        records = []
        with self._file_system.open_input_file(f"{self._path}.records") as source:
            for run in runs(record_numbers - np.arange(len(record_numbers))):
                offsets = index[
                    record_numbers[run.start] : record_numbers[run.stop - 1] + 2, 0
                ]
                data = source.read_at(offsets[-1] - offsets[0], offsets[0])
                records.extend(Ragged(data, offsets - offsets[0]).rows())
        doc_ids, token_ids = self._unframe(records)
        if not np.array_equal(
            token_ids.lengths, index[record_numbers + 1, 1] - index[record_numbers, 1]
        ):
            raise CorruptRecordError(f"{self._path}.index does not match its records.")
        return doc_ids, token_ids

    def _seals(self, payloads: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Yield the TFRecord header and footer for each payload."""
        data = Ragged.of_bytes(pa.array(payloads, pa.large_binary()))
        lengths = Ragged(data.lengths.astype("<u8"), np.arange(len(payloads) + 1)).view(
            np.uint8
        )
        length_crcs, payload_crcs = (
            self._checksums.masked(field).tolist() for field in (lengths, data)
        )
        for payload, length_crc, payload_crc in zip(
            payloads, length_crcs, payload_crcs, strict=True
        ):
            yield struct.pack(_HEAD, len(payload), length_crc), struct.pack(
                _TAIL, payload_crc
            )

    def _frame(self, doc_ids: Sequence[int | None], token_ids: Ragged) -> list[bytes]:
        payloads = [
            struct.pack(_DOCUMENT, doc_id or 0, doc_id is not None, tokens.itemsize)
            + tokens.tobytes()
            for doc_id, tokens in zip(doc_ids, token_ids.rows(), strict=True)
        ]
        return [
            header + payload + footer
            for payload, (header, footer) in zip(
                payloads, self._seals(payloads), strict=True
            )
        ]

    def _unframe(self, records: list[bytes]) -> tuple[list[int | None], Ragged]:
        payloads = [record[_HEAD_BYTES:-_TAIL_BYTES] for record in records]
        framing = [(record[:_HEAD_BYTES], record[-_TAIL_BYTES:]) for record in records]
        if min(map(len, payloads)) < _DOCUMENT_BYTES or framing != list(
            self._seals(payloads)
        ):
            raise CorruptRecordError(
                f"{self._path}.records holds a record that does not match its checksums."
            )
        doc_ids, token_ids = [], []
        for payload in payloads:
            doc_id, has_id, width = struct.unpack_from(_DOCUMENT, payload)
            doc_ids.append(doc_id if has_id else None)
            token_ids.append(
                np.frombuffer(payload, f"<u{width}", offset=_DOCUMENT_BYTES)
            )
        return doc_ids, Ragged.of_rows(token_ids, "<u4")
