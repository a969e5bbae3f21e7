"""Each corpus operator over a whole table of a data folder, with its results as digests.

Every function takes the session and a folder of Parquet tables and returns one row per
document, piece, page or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (
    byte_repeats, chat, decontaminate, exact, hard_negatives, language, lexical_search, packing, personal_data, sharding,
    simhash, warc, word_repeats)
from kestrel.session import fresh_path, job
from kestrel.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
SHARDS = 40


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@job
def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, by SimHash fingerprints."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return simhash.near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


@job
def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of every tokenised document lies in the training sequences."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    pieces = packing.pack_documents(docs, tokenizer_path or default_tokenizer())
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


@job
def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; the quarter of the ids that is held out of
    training measures how well it is told."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    counts = language.fit_languages(docs.where("not held_out"))
    return language.with_language(docs, counts, keep=["doc_id", "held_out"])


@job
def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with row counts per shard at most one apart."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"]).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.with_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What a reader finds in formatted conversations: their turns and the text to learn."""
    formatted = chat.format_conversations(turns)
    found = formatted.select("conv_id", "formatted", chat.parsed(F.col("formatted")).alias("turns"), F.transform(
        "loss_spans", lambda s: chat.unescaped(F.substr("formatted", s["start"] + F.lit(1), s["length"]))).alias("loss"))
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("loss", "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


@job
def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and report the records read back."""
    folder = fresh_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


@job
def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items concerned."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    marked = decontaminate.with_benchmark_hits(docs, read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    items = F.col("hits.items")
    return marked.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("hits.n_hit") > 0).alias("contaminated"))


@job
def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return exact.exact_duplicate_groups(docs).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


@job
def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the long byte strings that the corpus repeats."""
    return byte_repeats.repeated_byte_digests(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


@job
def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without long word sequences of earlier ones."""
    return word_repeats.repeated_word_digests(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


@job
def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return lexical_search.rank_documents(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def _written(spans) -> F.Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


@job
def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, and how much of each kind patterns find."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = personal_data.with_personal_data(docs, personal_data.fit_personal_data(docs), keep=["doc_id"])
    patterns = F.filter("personal", lambda s: s["pattern"])
    kinds = F.transform(patterns, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(patterns), 256).alias("base_sha256"),
                        _written(F.col("personal")).alias("spans"))


@job
def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector.  Every seventh vector gets the next label, as
    wrong labels are what such mining has to live with."""
    rows = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"])
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(rows.withColumn("label", label), lambda number: number % 100 == 0)
