"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardbook.llm.tokenizing import get_vocabulary_path
from wardbook.operators.columns import create_local_df

SYLLABLES = {
    "north": "th er on an ing sh wh ed ly st".split(),
    "south": "ción os as ll ado que mi ra ñ í".split(),
    "east": "ни ко ва ст ра ль го ды ще ю".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 345",
    "a  b   c\n\n\nd\r\ne \n f  g　 h ",
    "It's ΟΔΟΣ, İstanbul; é ́x 日本語 \U0001f3e5\0.",
    "before <|endoftext|> after\n <|endoftext|>",
]
# Intermediate and output column names used by the operators.
INTERNAL_COLUMN_NAMES = (
    "id key row rows hash tie size shard slot score found predicted lang_pred pool task partition first node group "
    "fingerprint component_id n_links kept key_id key_hash vector length block ids start"
).split()


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    def generate_word() -> str:
        punctuation = rng.choices(["", ",", ".", ".\n"], [20, 1, 2, 1])[0]
        return (
            "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) + punctuation
        )

    return " ".join(generate_word() for _ in range(num_words)).capitalize()


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def make_edge_case_rows(long_words: int = 30_000) -> list[tuple]:
    """Return rows covering normal and edge-case texts, a very long text, null and duplicate ids, and duplicate rows."""
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, rng.randint(1, 300)) for _ in range(60)],
        generate_text(rng, long_words),
    ]
    rows = [(7 * index - 20, text) for index, text in enumerate(texts)]
    return [
        *rows,
        rows[12],
        rows[12],
        (rows[13][0], "another text"),
        (None, "no id"),
        (None, None),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*INTERNAL_COLUMN_NAMES, "a.b"], F.lit("extra"))
    )


def reference_token_ids(
    vocabulary: str, texts: list[str | None], end_id: int = 1
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(vocabulary))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
