"""The corpus jobs wired to a folder of Parquet tables, with production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.bpe import encode, with_decoded
from linewise.llm.exact import exact_groups
from linewise.llm.hard_negatives import hard_negatives
from linewise.llm.language_model import document_likelihoods
from linewise.llm.neighbours import embedding_components
from linewise.llm.packing import pack, token_pieces
from linewise.llm.page_text import with_main_text
from linewise.llm.passages import remove_repeated_passages
from linewise.llm.quality import held_out, train_quality, with_quality
from linewise.llm.simhash import simhash_components
from linewise.llm.suffixes import remove_repeated_strings
from linewise.llm.vector_codes import compress
from linewise.sources.tables import read_table


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays, the newest one."""
    return exact_groups(read_table(spark, folder, "documents"), keep="largest")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate component."""
    return simhash_components(read_table(spark, folder, "documents"), shingle=3, radius=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 13-word passages of earlier ones."""
    return remove_repeated_passages(read_table(spark, folder, "documents"), size=13).select(
        "doc_id", F.col("n_symbols").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 100-byte strings seen earlier."""
    return remove_repeated_strings(read_table(spark, folder, "documents"), size=100).select(
        "doc_id", F.col("n_symbols").alias("n_bytes"), "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is never learnt from."""
    docs, out = read_table(spark, folder, "documents"), held_out(F.col("doc_id"), folds=4)
    model = train_quality(docs, read_table(spark, folder, "labels").where(~out))
    return with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where the ids of every document lie in 2048-token training sequences.

    ``tokenizers`` is the folder of vocabulary files, TOKENIZER_DIR by default.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(read_table(spark, folder, "documents"), vocabulary, 2048), 2048)


def byte_bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Ids of every document and the text decoded from them, as digests.

    ``tokenizers`` is the folder of vocabulary files, TOKENIZER_DIR by default.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return with_decoded(encode(read_table(spark, folder, "documents"), ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, by word counts and by the recurrent model."""
    return document_likelihoods(read_table(spark, folder, "documents"), folds=7, fold=2)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its links of cosine 0.9 or more and its component."""
    return embedding_components(read_table(spark, folder, "embeddings"), cosine=0.9)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return with_main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen bytes for every vector, with their error for it and for its label."""
    codes, books = compress(read_table(spark, folder, "embeddings"), parts=16, entries=64, rounds=2, keep=("label",))
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, codes["label"].eqNullSafe(labels["of"])).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh label is shifted, as noise that mining has to meet."""
    vectors = read_table(spark, folder, "embeddings").withColumn(
        "label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
