"""The training-data operations applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from abodeflow.llm.alignment import TokenizerPair, align_tokenizers, byte_level_tokens
from abodeflow.llm.byte_bpe import load_ranks, round_trip_bpe
from abodeflow.llm.contamination import find_contamination
from abodeflow.llm.conversations import format_conversations
from abodeflow.llm.languages import identify_languages
from abodeflow.llm.mixing import mix_sources
from abodeflow.llm.pseudo_likelihood import score_documents
from abodeflow.llm.repeated_strings import remove_repeats
from abodeflow.llm.repetition import judge_repetition
from abodeflow.llm.sharding import assign_shards
from abodeflow.llm.simhash import near_duplicates
from abodeflow.llm.token_counts import count_tokens, learn_scores
from abodeflow.llm.whitening import whiten_embeddings
from abodeflow.sources.tables import read_table

SHARDS = 24


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_repetition(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_covered_words", "longest_repeat")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its strings of 200 bytes found elsewhere."""
    cut = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", digest(F.col("kept")).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model trained on all of them."""
    return score_documents(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark text found in every document."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        digest(F.array_join("item_ids", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    tokens = load_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = read_table(spark, data_dir, "documents").select("doc_id", round_trip_bpe(spark, F.col("text"), tokens).alias("t"))
    ids = F.col("t.ids")
    return encoded.select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"), digest(F.array_join(ids.cast("array<string>"), ",")).alias("ids_sha256"),
        digest(F.col("t.decoded")).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram tokens of every document, with probabilities learned from all of them."""
    tokens = load_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, data_dir, "documents")
    counted = docs.select("doc_id", count_tokens(spark, F.col("text"), tokens, learn_scores(docs, tokens)).alias("n"))
    return counted.select("doc_id", "n.*")


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation as one training text."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document; shards hold equal numbers of rows."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight strongest directions of all of them, at variance one."""
    return whiten_embeddings(read_table(spark, data_dir, "embeddings"), components=8)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document, repeats counted."""
    return mix_sources(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), most_copies=3)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary meet in every document."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        pair = TokenizerPair(byte_level_tokens(tokenizer_file("byte_bpe_50k.json")), file.read())
    return align_tokenizers(read_table(spark, data_dir, "documents"), pair)


def digest(value: Column) -> Column:
    return F.sha2(value, 256)
