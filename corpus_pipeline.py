"""From raw documents to token ids: five stages, each written as Parquet and read again.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the
folder of the tables, and works on all documents that the one before has kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.benchmarks import drop_contaminated
from feedlake.llm.bpe import encode_documents
from feedlake.llm.language import keep_identified, learn_prototypes
from feedlake.llm.lines import drop_similar_lines
from feedlake.llm.queries import TOKENIZER, read
from feedlake.llm.simhash import keep_one_of_each_group
from feedlake.session import new_run_folder

MIN_LANGUAGE_SCORE = 0.05  # clean texts of one or two words reach 0.1


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters or unlike every language that the documents name."""
    return keep_identified(docs, learn_prototypes(docs), MIN_LANGUAGE_SCORE)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines whose words are 80% the same as an earlier line's; ``n_chars`` follows."""
    kept = drop_similar_lines(docs, similarity=0.8)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each near-duplicate group."""
    return keep_one_of_each_group(docs, shingle_words=3, max_bits=2)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item, with up to a fifth of its words changed."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"), similarity=0.8)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, and the text that they decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near_duplicates", one_of_each),
    ("benchmarks", clean_of_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table of documents; returns what the last one wrote."""
    folder = new_run_folder(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
