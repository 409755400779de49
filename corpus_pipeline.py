"""Make training sequences from raw documents: filter, deduplicate, mask, mix and pack.

``STAGES`` lists the steps in order.  Each takes (spark, docs, source folder) and returns
a DataFrame that is stored as Parquet and read again as the next one's ``docs``.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit import workspace
from tablekit.llm import curriculum_mix, ngram_join, outlier_rules, queries, residual_packing, surrogates
from tablekit.llm.corpus import read


def keep_sound_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    verdicts = outlier_rules.verdicts(docs, queries.base_failed())
    return docs.join(verdicts.filter("kept").select("doc_id").distinct(), "doc_id", "left_semi")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    first = ngram_join.link(docs).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def replace_private_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put surrogates in place of personal data and secrets."""
    replaced = surrogates.replace(docs, queries.surrogate_key(spark)).drop("n_entities")
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights, in training order.

    A document is repeated as often as the mix takes it, rounded: none is cut.
    """
    placed = curriculum_mix.assign(docs, queries.n_words("text"), queries.SCHEDULES)
    passes = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    turns = placed.select("doc_id", F.explode(F.slice("positions", F.lit(1), passes)).alias("_position"))
    return docs.join(turns, "doc_id").orderBy("_position", "doc_id").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of at most 2048 tokens."""
    parts = residual_packing.pieces(docs, queries.tokenizer_file(), end_id=0, capacity=2048)
    return residual_packing.pack(parts, capacity=2048)


STAGES = [
    ("quality rules", keep_sound_documents),
    ("n-gram Jaccard join", keep_one_of_each),
    ("PII", replace_private_data),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; return the packed sequences."""
    docs = read(spark, source_dir, "documents")
    for _, stage in STAGES:
        folder = workspace.fresh_folder(spark, "pipeline")
        stage(spark, docs, source_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
