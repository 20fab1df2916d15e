"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents that the one before it kept and is written as Parquet, so a
run can be looked into at any stage.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from abodeflow.llm.byte_bpe import load_ranks, round_trip_bpe
from abodeflow.llm.contamination import find_contamination
from abodeflow.llm.languages import UNDETERMINED, held_out, learn_languages, letters_of, predict_languages
from abodeflow.llm.queries import tokenizer_file
from abodeflow.llm.repeated_strings import remove_repeats
from abodeflow.llm.simhash import near_duplicates
from abodeflow.sources.tables import read_table
from abodeflow.sources.workspace import written


def row_key() -> Column:
    """Tells documents apart that share an id or have none, by a hash of 128 bits."""
    return F.md5(F.to_json(F.struct("doc_id", "text")).cast("binary"))


def has_letters(text: Column) -> Column:
    @F.arrow_udf("boolean")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([bool(letters_of(t.as_py())) for t in texts], type=pa.bool_())

    return found(text)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no recognisable language: null texts and texts without letters.
    Without labelled documents to learn from, every text with letters stays."""
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    if not model.languages:
        return docs.where(has_letters(F.col("text")))
    found = docs.withColumn("_language", predict_languages(F.col("text"), model))
    return found.where(F.col("_language.lang_pred") != UNDETERMINED).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group, once if its row
    is repeated.  Documents without an id stay, as no other can stand for them."""
    keyed = docs.withColumn("_row", row_key())
    named = keyed.where("doc_id is not null").select("_row", "doc_id", "text")
    groups = near_duplicates(named.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id").distinct()
    members = named.select("_row", "doc_id").distinct().join(groups, "_row")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row"))["_row"].alias("_first"))
    others = members.join(first, "component_id").where("_row <> _first").select("_row")
    same = Window.partitionBy("_row").orderBy("_row")
    return keyed.join(others, "_row", "left_anti").withColumn("_copy", F.row_number().over(same)).where("_copy = 1").select(*docs.columns)


def without_broken_characters(data: Column) -> Column:
    """Bytes as text, without what is left of characters that were cut through.  Characters
    U+FFFD of the text itself stay: they are set aside as a code that no text uses."""
    own, aside = F.lit("\ufffd"), F.lit("\ufdd0")
    return F.replace(F.replace(F.make_valid_utf8(F.replace(data.cast("string"), own, aside)), own, F.lit("")), aside, own)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes strings of 200 bytes found elsewhere, with characters that a cut splits.
    Documents of which no word is left go; ``n_chars`` follows the text."""
    text = without_broken_characters(F.col("kept"))
    cut = remove_repeats(docs).withColumn("text", F.when(F.col("n_removed") > 0, text).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.where("n_removed = 0 or text rlike '\\\\S'").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten words in a row of a benchmark item."""
    keyed = docs.withColumn("_row", row_key())
    found = find_contamination(keyed.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return keyed.join(found.where("n_hit > 0").select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``token_ids``, and ``decodes``: whether they decode to the text again."""
    tokens = load_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = docs.withColumn("_tokens", round_trip_bpe(spark, F.col("text"), tokens))
    return encoded.select(
        *docs.columns, F.col("_tokens.ids").alias("token_ids"),
        (F.col("_tokens.decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated strings", cut_repeated_strings),
    ("benchmark text", drop_benchmark_text),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus/" + name.replace(" ", "_"))
    return docs
