"""The corpus operators applied to the tables of a folder, with their production settings.

Each function takes (spark, data_dir), reads its whole table as
``<data_dir>/<table>.parquet`` and returns its whole result. Tokenizer files come from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.llm.bpe import decode, encode
from martloom.llm.collocations import collocations
from martloom.llm.exact_dedup import exact_duplicates
from martloom.llm.importance import resample
from martloom.llm.jaccard_join import similar_documents
from martloom.llm.language_id import identify_language, train_language_model
from martloom.llm.licences import find_licences
from martloom.llm.packing import pack_documents
from martloom.llm.prefix_counts import prefix_token_counts
from martloom.llm.quality import score_quality, train_quality_model
from martloom.llm.simhash import near_duplicates
from martloom.llm.tables import read_table
from martloom.llm.vector_search import search
from martloom.llm.warc import read_archives, record_key, write_archives
from martloom.operators.ids import shared_dir


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every document, where texts are equal apart from ASCII case."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 3-word shingles, at most 2 of 64 bits apart."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_bits=2)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds a context of 2,048 tokens."""
    counts = prefix_token_counts(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of at most 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that learns from three of four folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~held_out("doc_id", 4, 2)))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, by a model that learns from two of three folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels").where(~held_out("doc_id", 3, 1)))
    return score_quality(docs, model).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and list the records found."""
    folder = f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}"
    chunks = read_archives(write_archives(read_table(spark, data_dir, "pages"), folder, "page_id", "url", "html"))
    return chunks.where("last").select(
        record_key("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        record_key("refers_to").cast("bigint").alias("refers_to"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; the number of its tokens and digests of ids and decoded text."""
    vocabulary = tokenizer_file("word_bpe_49k.json")
    tokens = decode(encode(read_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return tokens.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family and place."""
    return find_licences(read_table(spark, data_dir, "documents"))


def similar_document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document, where 90 % of two documents' 3-word shingles are the same."""
    return similar_documents(read_table(spark, data_dir, "documents"), shingle=3, percent=90)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the 5 % drawn by it."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), percent=5)


def typical_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return collocations(read_table(spark, data_dir, "documents"))
