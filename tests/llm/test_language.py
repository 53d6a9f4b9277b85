"""Test language profiles and distances against a pure-Python reference, and check held-out accuracy."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_clashing_columns,
)
from wardbook.llm.language import (
    identify_languages,
    filter_by_language,
    fit_language_profiles,
    spelled,
)
from wardbook.llm.queries import predicted_languages
from wardbook.operators.columns import create_local_df

PROFILE_SIZE = 400


def most_frequent_ngrams(text: str, top_k: int) -> list[str]:
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    counts = Counter(
        f" {word} "[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) + 3 - n)
    )
    return sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :top_k
    ]


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = random.Random(0)
    labelled = [
        (generate_text(rng, 200, language), language)
        for language in list(SYLLABLES) * 5
    ]
    return [
        *labelled,
        labelled[0],
        ("unlabelled", None),
        ("unknown", "und"),
        (None, "north"),
        ("123", "digits"),
    ]


@pytest.fixture(scope="module")
def profiles(spark, examples):
    return fit_language_profiles(
        create_local_df(spark, examples, "text string, lang string").repartition(4),
        PROFILE_SIZE,
    )


def test_profiles_rank_ngrams_across_all_labelled_texts(examples, profiles):
    text_by_lang = {
        lang: " ".join(text for text, label in examples if text and label == lang)
        for lang in SYLLABLES
    }
    expected = {
        lang: most_frequent_ngrams(text, PROFILE_SIZE)
        for lang, text in text_by_lang.items()
    }
    assert {
        lang: list(map(spelled, ngrams)) for lang, ngrams in profiles.grams.items()
    } == expected


def test_predicts_language_with_smallest_out_of_place_distance(
    spark, profiles, monkeypatch
):
    monkeypatch.setattr("wardbook.llm.language._WINDOW_CHARACTERS", 1000)
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "ψψψ",
        *[
            generate_text(rng, num_words, lang)
            for lang in SYLLABLES
            for num_words in (1, 5, 100)
        ]
        * 2,
    ]
    texts.append(
        generate_text(rng, 2000, "north") + generate_text(rng, 20_000, "south")
    )
    ranks_by_lang = {
        lang: {spelled(ngram): rank for rank, ngram in enumerate(ngrams)}
        for lang, ngrams in profiles.grams.items()
    }

    def predict_language(text: str | None) -> tuple:
        if not (ngrams := most_frequent_ngrams(text or "", 300)):
            return "und", 0.0
        distance, lang = min(
            (
                sum(
                    abs(ranks[ngram] - doc_rank) if ngram in ranks else PROFILE_SIZE
                    for doc_rank, ngram in enumerate(ngrams)
                ),
                lang,
            )
            for lang, ranks in ranks_by_lang.items()
        )
        return lang, pytest.approx(1 - distance / (PROFILE_SIZE * len(ngrams)))

    predictions_df = identify_languages(
        with_clashing_columns(documents(spark, list(enumerate(texts)))), profiles
    )
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score") == [
        (n, *predict_language(text)) for n, text in enumerate(texts)
    ]
    assert predict_language(texts[-1])[0] == "south"


def test_drops_unknown_scripts_and_unselected_languages(spark, profiles):
    docs = with_clashing_columns(
        documents(
            spark, [(None, "thing"), (2, "ciónado"), (3, "ψψψ"), (4, "1 2"), (5, None)]
        )
    )
    assert collect_sorted_rows(
        filter_by_language(docs, profiles)
    ) == collect_sorted_rows(docs.where("text IN ('thing', 'ciónado')"))
    assert collect_sorted_rows(
        filter_by_language(docs, profiles, ["south"]), "doc_id"
    ) == [(2,)]


def test_language_is_undetermined_without_training_examples(spark, profiles):
    empty_profiles = fit_language_profiles(
        create_local_df(spark, [], "text string, lang string")
    )
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "word")]), empty_profiles)
    ) == [(1, "word", "und", 0.0)]
    assert identify_languages(documents(spark, []), profiles).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    predictions_df = predicted_languages(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    held_out_count, accuracy = (
        predictions_df.where("held_out")
        .agg(F.count("*"), F.avg(F.expr("int(lang = lang_pred)")))
        .first()
    )
    assert 150 < held_out_count < 250 and accuracy > 0.98
