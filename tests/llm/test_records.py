"""Tests for token record round trips, shuffled reads and corruption detection, using synthetic corruption."""

import random
import shutil
import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_token_ids,
    with_clashing_columns,
)
from wardbook.llm.arrays import Ragged
from wardbook.llm.checksums import Crc32c
from wardbook.llm.queries import RECORD_VOCABULARY, token_records
from wardbook.llm.records import (
    CorruptRecordError,
    RecordFile,
    read_token_records,
    write_token_records,
)
from wardbook.llm.tokenizing import get_vocabulary_path


def masked_bit_by_bit(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    crc ^= 0xFFFFFFFF
    return (crc >> 15 | crc << 17) + 0xA282EAD8 & 0xFFFFFFFF


def write(docs_df, folder: Path, **options):
    return write_token_records(
        docs_df,
        str(folder),
        get_vocabulary_path(RECORD_VOCABULARY),
        end_id=1,
        **options,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("records") / "with space é"
    write(with_clashing_columns(documents(spark, make_edge_case_rows())), folder)
    return folder


def test_crc32c_matches_reference_across_input_lengths():
    payloads = [
        random.Random(length).randbytes(length)
        for length in [*range(4, 300), 1024, 5000]
    ]
    assert Crc32c().masked(Ragged.of_bytes(pa.array(payloads))).tolist() == list(
        map(masked_bit_by_bit, payloads)
    )
    assert Crc32c().of(Ragged.of_bytes(pa.array(["123456789"]))).tolist() == [
        0xE3069283
    ]


def test_records_round_trip_in_doc_id_order(spark, folder):
    doc_ids, texts = zip(*make_edge_case_rows(), strict=True)
    record_numbers, read_ids, starts, lengths, tokens = zip(
        *collect_sorted_rows(read_token_records(spark, str(folder))), strict=True
    )
    expected = [
        np.array(ids, "<u4").tobytes()
        for ids in reference_token_ids(RECORD_VOCABULARY, texts)
    ]
    assert Counter(zip(read_ids, tokens, strict=True)) == Counter(
        zip(doc_ids, expected, strict=True)
    )
    assert list(read_ids) == [
        None,
        None,
        *sorted(filter(lambda doc_id: doc_id is not None, doc_ids)),
    ]
    assert list(record_numbers) == list(range(len(texts))) and list(starts) == list(
        accumulate(lengths[:-1], initial=0)
    )


def test_record_file_can_be_parsed_using_only_length_prefixes(folder):
    path = sorted(folder.glob("*.records"))[1]
    data, offsets = path.read_bytes(), [0]
    while (offset := offsets[-1]) < len(data):
        length, length_checksum = struct.unpack_from("<QI", data, offset)
        assert length_checksum == masked_bit_by_bit(data[offset : offset + 8])
        assert struct.unpack_from("<I", data, offset + 12 + length) == (
            masked_bit_by_bit(data[offset + 12 :][:length]),
        )
        offsets.append(offset + 16 + length)
    assert np.fromfile(path.with_suffix(".index"), "<i8")[::2].tolist() == offsets


def test_shuffled_read_is_a_deterministic_permutation_per_seed(spark, folder):
    unshuffled, shuffled, same_seed, other_seed = (
        read_token_records(spark, str(folder), seed).collect()
        for seed in (None, 1, 1, 2)
    )
    assert (
        sorted(shuffled) == sorted(other_seed) == unshuffled and shuffled == same_seed
    )
    assert (
        len(
            {
                tuple(row.record for row in rows)
                for rows in (unshuffled, shuffled, other_seed)
            }
        )
        == 3
    )


def test_read_ignores_orphaned_files_and_rejects_truncated_index(
    spark, folder, tmp_path
):
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    (copy_dir / "0000001-00000-abandoned.records").write_bytes(b"half a record")
    assert read_token_records(spark, str(copy_dir)).count() == len(
        make_edge_case_rows()
    )
    index_path = next(copy_dir.glob("*.index"))
    index_path.write_bytes(index_path.read_bytes()[:-16])
    with pytest.raises(PythonException, match="does not match the manifest"):
        read_token_records(spark, str(copy_dir)).collect()


def test_detects_bit_flip_or_truncation_at_every_offset(tmp_path):
    record_file = RecordFile(tmp_path.as_uri(), "one", Crc32c())
    path = tmp_path / "one.records"
    record_file.write(
        iter(
            [
                (
                    [5, None],
                    Ragged.of_rows([np.arange(70_000, 70_003), np.arange(1)]).view(
                        "<u4"
                    ),
                )
            ]
        ),
        100,
    )
    original = path.read_bytes()
    assert record_file.read(record_file.index(), np.array([1, 0]))[0] == [None, 5]
    for offset in range(len(original)):
        for corrupted in (
            original[:offset],
            original[:offset] + bytes([original[offset] ^ 4]) + original[offset + 1 :],
        ):
            path.write_bytes(corrupted)
            with pytest.raises(CorruptRecordError):
                record_file.read(record_file.index(), np.arange(2))


def test_writer_rolls_over_to_new_file_at_size_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wardbook.llm.arrays.TEXT_BYTES", 20)
    manifest_df = write(
        documents(spark, [(n, "one two") for n in range(100)]),
        tmp_path / "records",
        file_bytes=100,
    )
    assert manifest_df.count() > 16
    records_df = read_token_records(spark, str(tmp_path / "records"))
    assert collect_sorted_rows(records_df, "record", "doc_id", "start") == [
        (n, n, 3 * n) for n in range(100)
    ]


def test_empty_table_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    assert write(documents(spark, []), tmp_path / "records").collect() == []
    assert read_token_records(spark, str(tmp_path / "records")).collect() == []
    with pytest.raises(FileExistsError):
        write(documents(spark, []), tmp_path / "records")


def test_sample_corpus_digests_match_reference(spark, tiny_dir):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            spark.read.parquet(f"{tiny_dir}/documents.parquet"), "doc_id", "text"
        ),
        strict=True,
    )
    tokens = reference_token_ids(RECORD_VOCABULARY, texts)
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in tokens]
    expected = zip(
        doc_ids,
        accumulate(map(len, tokens[:-1]), initial=0),
        map(len, tokens),
        checksums,
        strict=True,
    )
    assert collect_sorted_rows(token_records(spark, tiny_dir).drop("record")) == list(
        expected
    )
