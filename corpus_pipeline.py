"""From raw documents to packed training sequences.

Documents without a recognisable language go, then those of low quality, then exact and
near duplicates but one of each group; what is left is packed. Every stage is a function
of (spark, docs, data_dir) and works on all that the stage before it kept. run() writes
each stage's result to the shared scratch folder, and the next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.llm.exact_dedup import exact_duplicates
from martloom.llm.jobs import tokenizer_file
from martloom.llm.language_id import UNKNOWN, identify_language, train_language_model
from martloom.llm.packing import pack_documents
from martloom.llm.quality import score_quality, train_quality_model
from martloom.llm.simhash import near_duplicates
from martloom.llm.tables import read_table, saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language; NULL texts and texts without a letter go, also if no language could be learned."""
    found = identify_language(docs, train_language_model(docs), lang_name="_lang", score_name="_chance")
    return found.where(~F.col("_lang").eqNullSafe(UNKNOWN)).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely good than bad, by what the folder's labels call good."""
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model, score_name="_score").where("_score >= 0.5").select(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal texts, apart from ASCII case, the one with the largest id."""
    rows = _numbered(docs)
    return _without(rows, exact_duplicates(rows, id_col="_key").where(~F.col("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by similar fingerprints, the one with the smallest id."""
    rows = _numbered(docs)
    groups = near_duplicates(rows, id_col="_key", shingle=3, max_bits=2)
    return _without(rows, groups.where(F.col("_key") != F.col("component_id")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of at most 1,024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


def _numbered(docs: DataFrame) -> DataFrame:
    """docs with a key that orders rows by id and still tells rows without an id, or with a repeated one, apart.

    Row numbers depend on how files are split, so they are saved: whatever finds the rows
    to drop and whatever drops them must see the same numbers.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    return rows.withColumn("_key", F.struct("doc_id", "_row"))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    return rows.join(dropped.select("_key._row"), "_row", "left_anti").drop("_row", "_key")


STAGES = [
    ("language identification", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("exact deduplication", drop_exact_duplicates),
    ("near deduplication", drop_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), "documents")
    return saved(STAGES[-1][1](spark, docs, data_dir), "sequences")
