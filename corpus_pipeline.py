"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, documents, tables folder) and returns documents
with the columns they came with; the last returns where their ids are packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.exact import drop_exact_duplicates
from linewise.llm.packing import pack, token_pieces
from linewise.llm.quality import held_out, train_quality, with_quality
from linewise.llm.simhash import simhash_components
from linewise.llm.suffixes import remove_repeated_strings
from linewise.session import fresh_dir
from linewise.sources.tables import read_table


def unused(docs: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``docs`` has."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model scores below 0.7 go."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"), folds=4))
    score = unused(docs, "quality")
    return with_quality(docs, train_quality(docs, labels), score).where(F.col(score) >= 0.7).drop(score)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text stays, the newest."""
    return drop_exact_duplicates(docs, keep="largest")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays, the oldest.

    Ids may be null or repeated, so a row is known by its id and its text.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha"))
    name = unused(docs, "row")
    keyed = docs.withColumn(name, row)
    heads = simhash_components(keyed.select(F.col(name).alias("doc_id"), "text"), shingle=3, radius=2).where("doc_id = component_id")
    return keyed.join(heads.select(F.col("doc_id").alias(name)), name, "left_semi").dropDuplicates([name]).select(*docs.columns)


def repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strings of 100 bytes or more that also stand earlier are cut out;
    n_chars, where there is one, follows the text."""
    @F.pandas_udf("string")
    def whole_characters(texts):  # without the halves that a cut between bytes leaves
        return texts.map(lambda text: text.decode(errors="ignore"))

    left = remove_repeated_strings(docs, size=100).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), whole_characters("kept").alias("_kept"))
    own = unused(docs, "own")
    keyed = docs.withColumn(own, F.xxhash64(F.coalesce("text", F.lit(""))))
    joined = keyed.join(left, keyed["doc_id"].eqNullSafe(left["_id"]) & (keyed[own] == left["_key"]))
    new = {"text": left["_kept"], "n_chars": F.length(left["_kept"]).cast(dict(docs.dtypes).get("n_chars", "long"))}
    return joined.select(*[new[c].alias(c) if c in new else docs[c] for c in docs.columns])


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's ids in sequences of 2048 tokens."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2048), 2048)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", exact_dedup),
    ("SimHash near-dedup", near_dedup),
    ("suffix-array dedup", repeated_text),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's output is
    written to the shared folder and read again by the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
