"""From raw documents to packed training sequences: filter, deduplicate, mask personal data, pack.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
Every stage except the last preserves its input schema. Usage:

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.jaccard import drop_near_duplicates
from wardbook.llm.language import filter_by_language, fit_language_profiles
from wardbook.llm.packing import pack_documents
from wardbook.llm.pii import mask_documents
from wardbook.llm.quality import fit_quality_model, filter_by_quality
from wardbook.llm.queries import END_ID, PACKING_VOCABULARY, SEQUENCE_TOKENS
from wardbook.llm.tables import stored
from wardbook.llm.tokenizing import get_vocabulary_path
from wardbook.session import setting, start_spark
from wardbook.sources.tables import read_table

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20
# Each batch of shingles sends a block to every bucket, so these batches are larger.
SHINGLE_BATCH_BYTES = 7 << 19
WORD_CACHE_SIZE = 100_000


def set_arrow_batch_size(spark: SparkSession, max_bytes: int = BATCH_BYTES) -> None:
    """Limit the size of Arrow batches sent to Python. This is session-wide and affects DataFrames evaluated later.

    Each batch is buffered several times off-heap, and executors shared by all stages retain their largest buffers.
    """
    spark.conf.set(ARROW_BATCH_BYTES_CONF, max_bytes)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string. If there are no labels to train on, all documents are kept.
    """
    set_arrow_batch_size(spark)
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return filter_by_quality(docs, model) if model.examples else docs


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match any language profile fitted using the ``lang`` column as labels.

    Texts that are null, contain no letters or match no profile are dropped; a null ``lang`` alone does not drop
    a row. If no profile can be fitted, all documents are kept.
    """
    set_arrow_batch_size(spark)
    profiles = fit_language_profiles(docs)
    return filter_by_language(docs, profiles) if profiles.grams else docs


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingles, Jaccard similarity >= 0.8), keeping the smallest id per cluster.

    One copy of each duplicate row is kept. Texts without words are also kept.
    """
    set_arrow_batch_size(spark, SHINGLE_BATCH_BYTES)
    return drop_near_duplicates(docs, shingle_words=5, min_similarity=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. All rows are kept, including those with null text."""
    return mask_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training sequence pieces from ``pack_documents`` with a CRC32 checksum of their token ids."""
    set_arrow_batch_size(spark)
    vocabulary_path = get_vocabulary_path(PACKING_VOCABULARY)
    # Earlier stages have grown the executor heaps, leaving less memory for the Python workers' caches.
    pieces_df = pack_documents(
        docs, vocabulary_path, END_ID, SEQUENCE_TOKENS, cached_words=WORD_CACHE_SIZE
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared Parquet files.

    The stages change the session's Arrow batch size; the original value is restored afterwards.
    """
    docs = read_table(spark, sf_dir, "documents")
    with setting(spark, ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES)):
        for _, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="a folder with the tables documents and labels")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(start_spark(), arguments.corpus).write.parquet(arguments.output)
