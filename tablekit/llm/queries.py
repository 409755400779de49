"""The text operators applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit import workspace
from tablekit.llm import (
    curriculum_mix,
    fill_in_middle,
    ngram_join,
    outlier_rules,
    posting_lists,
    record_files,
    residual_packing,
    surrogates,
    toxicity_chain,
    url_rules,
)
from tablekit.llm.corpus import WORD, read

# Weights 5, 2 and 1 over the whole of training: the heavy sources fade, the light ones grow.
SCHEDULES = [[(0.0, 6.0), (1.0, 4.0)], [(0.0, 2.0), (1.0, 2.0)], [(0.0, 0.5), (1.0, 1.5)]]


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def n_words(text: str) -> Column:
    """Number of words in a text column; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all documents by source, each source up to three times, in training order."""
    return curriculum_mix.assign(read(spark, source_dir, "documents"), n_words("text"), SCHEDULES)


def base_failed() -> Column:
    """Under 50 words, or over half of them in repeated 3-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge the form of every document: fixed rules first, then outliers of its language and source."""
    judged = outlier_rules.verdicts(read(spark, source_dir, "documents"), base_failed())
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "distance")


def token_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all documents as framed token records, read the files back and digest them."""
    folder = workspace.fresh_folder(spark, "token-records")
    record_files.write(read(spark, source_dir, "documents"), folder, tokenizer_file(), end_id=2)
    return record_files.positions(spark, folder)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    parts = residual_packing.pieces(read(spark, source_dir, "documents"), tokenizer_file(), end_id=0, capacity=2048)
    return residual_packing.pack(parts, capacity=2048)


def surrogate_key(spark: SparkSession) -> str:
    """The secret behind the surrogates: from the session's settings, else a new one that nobody keeps."""
    return spark.conf.get("spark.tablekit.surrogateKey", None) or secrets.token_hex(32)


def private_data_replaced(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data and secrets."""
    replaced = surrogates.replace(read(spark, source_dir, "documents"), surrogate_key(spark))
    return replaced.select("doc_id", "text", "n_entities")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents by links between nearly equal sets of 5-word shingles."""
    return ngram_join.link(read(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    return posting_lists.search(read(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


# Words that tell which kind of toxicity a document labelled toxic holds.
INSULTS = {
    "mockery": ["stupid", "idiot", "moron", "clown"],
    "contempt": ["worthless", "pathetic", "loser"],
    "degradation": ["disgusting", "scum", "trash"],
}


def toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity categories of all documents, learnt from the labelled ones."""
    docs, labels = read(spark, source_dir, "documents"), read(spark, source_dir, "labels")
    toxic = F.col("toxic") == 1
    kinds = {kind: toxic & F.lower("text").rlike("|".join(found)) for kind, found in INSULTS.items()}
    return toxicity_chain.score(docs, labels.select("doc_id", "toxic"), kinds | {"any_toxicity": toxic})


# Rules for web addresses: whole domains, and parts of one site.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]

URL_VERDICTS_SQL = r"""
WITH rules(rule, verdict) AS (
  VALUES ('org/', 'allow'), ('example.org/es/', 'block'), ('example.org/en/1', 'block'), ('com/fr/', 'allow'), ('com/de/', 'block')
), addresses AS (
  SELECT page_id, row_number() OVER () AS n,
    coalesce(translate(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
    coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
  FROM pages
)
SELECT any_value(page_id) AS page_id, any_value(host) AS host, any_value(path) AS path,
  arg_max(rule, length(rule)) AS rule, coalesce(arg_max(verdict, length(rule)), 'allow') AS verdict
FROM addresses LEFT JOIN rules
  ON ends_with('.' || host, '.' || split_part(rule, '/', 1)) AND starts_with(path, substr(rule, instr(rule, '/')))
GROUP BY n
"""


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every web page by its address."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.judge(read(spark, source_dir, "pages").select("page_id", "url"), rules).drop("url")


def rearranged_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rearrange all documents for fill-in-the-middle training; return digests of the results and of what they restore to."""
    arranged = fill_in_middle.transform(read(spark, source_dir, "documents"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    return arranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
