"""The operators applied to a folder of tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import lines
from feedlake.llm.benchmarks import find_passages
from feedlake.llm.bpe import encode_documents
from feedlake.llm.byte_runs import cut_repeated_bytes
from feedlake.llm.language import identify, learn_prototypes
from feedlake.llm.quality_rules import judge_quality
from feedlake.llm.ranked_search import rank_documents
from feedlake.llm.simhash import near_duplicate_groups
from feedlake.llm.substrings import cut_repeats
from feedlake.llm.surrogates import replace_personal_data
from feedlake.llm.url_rules import ALLOW, BLOCK, judge_pages
from feedlake.llm.vector_codes import compress_vectors
from feedlake.llm.winnowing import fingerprint_edits
from feedlake.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
URL_RULES = (("org/", ALLOW), ("example.org/es/", BLOCK), ("example.org/en/1", BLOCK), ("com/fr/", ALLOW), ("com/de/", BLOCK))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from learning, to measure accuracy: a quarter, by its id's checksum."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name theirs."""
    docs = read(spark, folder, "documents")
    found = identify(docs, learn_prototypes(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = encode_documents(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def winnowed_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, and how near they stay to an edited version and to the next one."""
    found = fingerprint_edits(read(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: fingerprints of three-word shingles, two bits apart at most."""
    groups = near_duplicate_groups(read(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the host and path rules and by the pages it redirects to."""
    return judge_pages(read(spark, folder, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document without 20-word passages that occur earlier in the corpus."""
    cut = cut_repeats(read(spark, folder, "documents"), passage_words=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document without 50-byte strings that occur in an earlier one."""
    cut = cut_repeated_bytes(read(spark, folder, "documents"), length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines whose words are 80% the same as an earlier line's."""
    return lines.similar_lines(read(spark, folder, "documents"), similarity=0.8)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents contain, with up to a fifth of their words changed."""
    return find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"), similarity=0.8)


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with stand-ins for its personal data, drawn with the key in SURROGATE_KEY."""
    return replace_personal_data(read(spark, folder, "documents"), os.environ.get("SURROGATE_KEY", "not secret").encode())


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, by the terms that they share."""
    return rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=10)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document's words, symbols and repeats, and whether they are usual for its language and source."""
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judge_quality(read(spark, folder, "documents")).select(*columns)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-byte codes of all vectors, with their errors and those of their labels."""
    coded = compress_vectors(read(spark, folder, "embeddings"), parts=8, entries=16, rounds=6)
    return coded.select("vec_id", "code", "error", "label_error", "codebooks_sha256")
