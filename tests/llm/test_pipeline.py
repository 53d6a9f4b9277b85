"""End-to-end tests of the pipeline stages. The low-quality text, email address and card number are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_edge_case_rows, generate_text, with_clashing_columns
from wardbook.llm.queries import PACKING_VOCABULARY
from wardbook.llm.tables import stored
from wardbook.llm.tokenizing import get_vocabulary_path
from wardbook.operators.columns import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, corpus_dir, rows: list[tuple], labels: list[tuple]) -> str:
    document_rows = [
        (doc_id, text, lang, None, text and len(text) or None)
        for doc_id, text, lang in rows
    ]
    create_local_df(spark, document_rows, DOCUMENTS_SCHEMA).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_pipeline_filters_deduplicates_masks_and_packs_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = {
        n: generate_text(rng, rng.randint(150, 400), ("north", "south")[n % 2])
        for n in range(120)
    }
    low_quality_texts = {
        n: generate_text(rng, 100).upper().replace(" ", "!! ") for n in range(200, 240)
    }
    rows = [
        (n, text, ("north", "south")[n % 2])
        for n, text in {**clean_texts, **low_quality_texts}.items()
    ]
    pii_doc_prefix = generate_text(rng, 300)
    rows += [
        (300, generate_text(rng, 200, "east"), None),
        (301, clean_texts[0], None),
        (302, f"Th {clean_texts[2]}", "north"),
        (
            303,
            f"{pii_doc_prefix} write to kim@example.com or pay by 4111-1111-1111-1111",
            None,
        ),
    ]
    labels = [
        (n, int(n in clean_texts)) for n in [*clean_texts, *low_quality_texts] if n % 4
    ]
    pieces_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, labels))

    tokens_by_doc = defaultdict(list)
    for doc_id, _, token_bytes in collect_sorted_rows(
        pieces_df, "doc_id", "start", "ids"
    ):
        tokens_by_doc[doc_id] += np.frombuffer(token_bytes, "<u4").tolist()
    tokenizer = Tokenizer.from_file(get_vocabulary_path(PACKING_VOCABULARY))
    expected = {
        **clean_texts,
        303: f"{pii_doc_prefix} write to [EMAIL] or pay by [CARD]",
    }
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    "rows",
    [[], [(*row, None) for row in make_edge_case_rows()]],
    ids=["no rows", "odd rows"],
)
def test_drops_only_duplicates_without_quality_or_language_labels(
    spark, tmp_path, rows
):
    corpus_dir = write_corpus(spark, tmp_path, rows, [])
    docs = with_clashing_columns(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        input_dtypes = docs.dtypes
        docs = stored(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
    assert (
        docs.count()
        == pack(spark, docs, corpus_dir).where("start = 0").count()
        == len(set(rows))
    )
