"""Ready-made jobs over a folder of tables: each applies one operator to its whole table and returns compact, checkable rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.chat import conversation_digests, format_conversations
from tablewright.llm.collocations import collocations
from tablewright.llm.embeddings import near_duplicate_vectors
from tablewright.llm.jaccard import near_duplicates
from tablewright.llm.language import fit_languages, predict_languages
from tablewright.llm.licenses import scan_licenses
from tablewright.llm.packing import pack_documents
from tablewright.llm.personal import KINDS, fit_detector, personal_spans
from tablewright.llm.sharding import shuffle_into_shards
from tablewright.llm.spelling import count_words, group_spellings
from tablewright.llm.substrings import remove_repeats
from tablewright.llm.toxicity import fit_toxicity, score_toxicity
from tablewright.llm.winnowing import copied_passages, is_contaminated

TOXIC_FROM = 0.3  # scores from here on count as toxic
SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def word_tokenizer() -> str:
    """The word-level vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return scan_licenses(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is copied from benchmark items, and which items."""
    return copied_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training and read them back as digests."""
    return conversation_digests(format_conversations(turns), arranged=True)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document went in sequences of 2048 tokens."""
    pieces = pack_documents(_table(spark, folder, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts by kind, and all spans as ``kind:start:end``."""
    docs = _table(spark, folder, "documents")
    spans = personal_spans(docs, fit_detector(docs))
    strict = F.filter("spans", lambda s: s["strict"])

    def joined(column: Column) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return spans.select("doc_id", *map(count, KINDS[:4]), F.sha2(joined(strict).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with a cosine of at least 0.9."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document by a model that has not seen a quarter of the labels."""
    docs = _table(spark, folder, "documents")
    model = fit_toxicity(docs, _table(spark, folder, "labels").filter(~held_out(F.col("doc_id"))))
    return (score_toxicity(docs.select("doc_id", "text"), model, score_col="score")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of five-word runs have a Jaccard similarity of at least 0.8."""
    return near_duplicates(_table(spark, folder, "documents")).drop("mark")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document by a model that has not seen a quarter of the documents."""
    docs = _table(spark, folder, "documents")
    model = fit_languages(docs.filter(~held_out(F.col("doc_id"))))
    return predict_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def shard_slots(spark: SparkSession, folder: str) -> DataFrame:
    """A uniformly random place for each document in shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(rows, SHARDS).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def spelling_groups(docs: DataFrame) -> DataFrame:
    """The usual form of each longer word that documents use at least twice."""
    return group_spellings(count_words(docs).filter("n > 1"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document are passages of 35 words or more that also stand elsewhere, and a digest of the rest."""
    return remove_repeats(_table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases per language that hold together best."""
    return collocations(_table(spark, folder, "documents"))
