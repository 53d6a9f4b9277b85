"""Test PII spans against reference regexes. All addresses and numbers are synthetic or published test values."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_query_plan,
    with_clashing_columns,
)
from wardbook.llm.pii import mask_documents, detect_pii_spans, redact_spans
from wardbook.llm.queries import personal_data


def digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(number: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(digits(match)) <= 19 and passes_luhn(digits(match)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def reference_redact(text: str | None, spans: list[tuple]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(
        spans, key=lambda span: (span[1], -span[2], span[0])
    ):
        parts += [text[cursor:start], f"[{kind.upper()}]"] if start >= cursor else []
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


def detect_and_redact(spark, texts: list[str | None]) -> list[tuple]:
    """Return the detected PII spans and redacted text for each input."""
    docs = with_clashing_columns(documents(spark, list(enumerate(texts)))).withColumn(
        "spans", detect_pii_spans(F.col("text"))
    )
    return [
        row[1:]
        for row in sorted(
            docs.select(
                "doc_id", "spans", redact_spans(F.col("text"), F.col("spans"))
            ).collect()
        )
    ]


def test_spans_and_redaction_match_reference_on_random_texts(spark):
    rng = random.Random(0)
    fragments = [
        *"a_.@-+ (\n)0129é\U0001f3e5٣",
        *[
            "a@b.c",
            "x.y@",
            "1.2.3.4",
            ".255",
            ".256",
            "0000000000007",
            "4111 1111 1111 1111",
            "+1 555 010 0199",
        ],
        *["order ", "word " * 60],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)],
    ]
    results = detect_and_redact(spark, texts)
    assert {span.kind for spans, _ in results for span in spans} >= set(REFERENCE_RULES)
    for text, (spans, masked) in zip(texts, results, strict=True):
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_RULES
        ] == reference_spans(text), text
        assert masked == reference_redact(text, spans), text


def test_additional_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "pay DE89370400440532013000.": "pay [IBAN].",
        "pay DE89370400440532013001.": None,
        "SSN: 078-05-1120": "SSN: [SSN]",
        "SSN: 666-05-1120": None,
        "part 078-05-1120": None,
        "routing 123456780": "routing [ROUTING]",
        "routing 123456781": None,
        "(555) 010-0199 is my Téléphone": "[TEL] is my Téléphone",
        "call about order 555-010-0199": None,
        "call " + "x " * 30 + "555-010-0199": None,
        "call +1 (555) 010-0199": "call [PHONE]",
    }
    assert [masked for _, masked in detect_and_redact(spark, list(cases))] == [
        masked or text for text, masked in cases.items()
    ]


def test_context_words_adjust_confidence_score(spark):
    results = detect_and_redact(
        spark, ["at 192.0.2.1", "host 192.0.2.1", "version 192.0.2.1"]
    )
    assert [spans[0].score for spans, _ in results] == [0.85, 1.0, 0.55]


def test_fully_scans_texts_with_long_runs_or_many_matches(spark):
    adversarial_texts = [
        "a" * 500_000,
        "7" * 500_000,
        "1-" * 200_000,
        "+1" + " " * 200_000,
        "1." * 200_000,
    ]
    results = detect_and_redact(
        spark,
        [
            *[f"{text} ; a@b.c" for text in adversarial_texts],
            "a@b" + ".c" * 100_000,
            "é a@b.c " * 20_000,
        ],
    )
    assert all(masked.endswith(" ; [EMAIL]") for _, masked in results[:-2])
    assert [masked for _, masked in results[-2:]] == ["[EMAIL]", "é [EMAIL] " * 20_000]


def test_masking_updates_only_text_and_n_chars(spark):
    docs = with_clashing_columns(
        documents(spark, [(1, "to a@b.c"), (2, "clean"), (None, None)])
    )
    masked_df = mask_documents(docs.withColumn("n_chars", F.lit(-1)))
    assert collect_sorted_rows(masked_df, "text", "n_chars") == [
        (None, -1),
        ("clean", -1),
        ("to [EMAIL]", 10),
    ]
    assert collect_sorted_rows(
        masked_df.drop("text", "n_chars")
    ) == collect_sorted_rows(docs.drop("text"))


def test_empty_input_returns_no_rows(spark):
    assert detect_and_redact(spark, []) == []


def test_sample_corpus_digests_match_reference_without_python_udfs_or_shuffle(
    spark, data_dir, capsys
):
    texts = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    pii_df = personal_data(spark, data_dir)
    for row in pii_df.collect():
        spans = reference_spans(texts.pop(row.doc_id))
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
    assert not texts and not re.search(
        "Python|Arrow|Exchange", get_query_plan(pii_df, capsys)
    )
