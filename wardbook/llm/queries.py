"""Queries that run each operator over the full tables in a corpus folder, with checksums to verify the output.

The folder contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality) and ``embeddings`` (vec_id,
embedding). Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the folder in ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.embedding_dedup import embedding_components
from wardbook.llm.jaccard import jaccard_components
from wardbook.llm.language import identify_languages, fit_language_profiles
from wardbook.llm.packing import pack_documents
from wardbook.llm.pieces import encode_pieces
from wardbook.llm.pii import detect_pii_spans
from wardbook.llm.quality import fit_quality_model, score_quality
from wardbook.llm.records import read_token_records, write_token_records
from wardbook.llm.sharding import assign_shards
from wardbook.llm.tokenizing import get_vocabulary_path
from wardbook.llm.top_k import top_inner_products
from wardbook.llm.vectors import quantize
from wardbook.sources.tables import read_table
from wardbook.storage import files
from wardbook.storage.scratch import create_scratch_folder

END_ID = 1
SEQUENCE_TOKENS = 2048
PACKING_VOCABULARY = "byte_bpe_50k.json"
RECORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links (cosine similarity >= 0.9), connected component and keep flag."""
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token records, then read back each record's position, length and checksum."""
    folder = out_dir or files.join(create_scratch_folder(spark), "records")
    vocabulary_path = get_vocabulary_path(RECORD_VOCABULARY, tokenizer_dir)
    write_token_records(
        _read_documents(spark, data_dir), folder, vocabulary_path, END_ID
    )
    records_df = read_token_records(spark, folder)
    return records_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "record"
    )


def exact_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each id divisible by 50, return the top five other vectors by inner product after quantising to 1/256."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    vectors_df = vectors_df.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("embedding")
    )
    return top_inner_products(
        vectors_df.where(F.col("vec_id") % 50 == 0), vectors_df, k=5
    )


def cost_balanced_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return each chunk's position and token id checksum."""
    vocabulary_path = get_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    packed_df = pack_documents(
        _read_documents(spark, data_dir), vocabulary_path, END_ID, SEQUENCE_TOKENS
    )
    return packed_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size. Changing the shard count moves every boundary."""
    return assign_shards(_read_documents(spark, data_dir), shards=8).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained without the 20% marked ``held_out``."""
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", _in_fold(0, of=5)
    )
    profiles = fit_language_profiles(docs.where(~F.col("held_out")))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, with flags for reference library parity and round-trip decoding."""
    return encode_pieces(
        _read_documents(spark, data_dir),
        get_vocabulary_path(PIECE_MODEL, tokenizer_dir),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using a model trained without the 25% marked ``held_out``."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = fit_quality_model(
        docs.where(~held_out), read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_quality(docs, model, threshold=0.7).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII ``spans``, with counts and a digest for the kinds in ``BASE_PII_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    spans_df = _read_documents(spark, data_dir).select(
        "doc_id", detect_pii_spans(F.col("text")).alias("found")
    )
    return spans_df.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ],
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with four-word shingle Jaccard similarity >= 0.85."""
    return jaccard_components(
        _read_documents(spark, data_dir), shingle_words=4, min_similarity=0.85
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Null ids match every fold, so they are never used for training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(True))
