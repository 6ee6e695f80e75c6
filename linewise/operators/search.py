"""Search indexes over landed text lines, written once and read in part.

Both indexes are Parquet folders in buckets by a hash of what is looked up,
sorted within.  A lookup reads one bucket's folder, and there only the row
groups whose range holds the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.strings import ascii_lower, tokenize
from linewise.operators.text import grams
from linewise.sources.staging import computed_once
from linewise.sources.text import with_text

BUCKETS = 64
GRAM = 3
# A search deals the postings it reads over tasks of about this many, and the
# lines of each word over up to PARTS of them.
TASK_POSTINGS = 500_000
PARTS = 64


def _bucket(key: Column | str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _write(table: DataFrame, key: str, path: str, buckets: int) -> None:
    """Sorted by bucket and key over all tasks, so a frequent key spreads over several files."""
    (table.withColumn("bucket", _bucket(key, buckets)).repartitionByRange("bucket", *table.columns[:2])
     .sortWithinPartitions("bucket", *table.columns[:2]).write.partitionBy("bucket").parquet(path))


def word_index(text_lines: DataFrame) -> DataFrame:
    """(word, source_file, line_nos): the lines of each file that hold a word,
    ascending and each once."""
    text = with_text(text_lines)
    words = text.select("source_file", "line_no", F.explode(F.array_distinct(tokenize(F.col("text")))).alias("word"))
    return words.groupBy("word", "source_file").agg(F.sort_array(F.collect_set("line_no")).alias("line_nos"))


def write_word_index(text_lines: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Write :func:`word_index` for :func:`look_up_word`."""
    _write(word_index(text_lines), "word", path, buckets)


def read_word_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole written index (word, source_file, line_nos)."""
    schema = "word string, source_file string, line_nos array<int>, bucket int"
    return spark.read.schema(schema).parquet(path).drop("bucket")


def look_up_word(spark: SparkSession, path: str, word: str, buckets: int = BUCKETS) -> DataFrame:
    """The index rows of one word; other buckets are not read."""
    schema = "word string, source_file string, line_nos array<int>, bucket int"
    bucket = spark.range(1).select(_bucket(F.lit(word), buckets)).first()[0]
    return spark.read.schema(schema).parquet(path).where((F.col("bucket") == bucket) & (F.col("word") == word)).drop("bucket")


def _words_of_lines(text_lines: DataFrame) -> DataFrame:
    """(line_id, word, matches): the words of each row, A-Z in lower case, and
    how often it holds them.

    Equal words lie side by side in the sorted words of a row, so they are
    counted there and no task keeps a table of all words of its lines.
    """
    text = with_text(text_lines).select("line_id", "text")
    lines = computed_once(text, {"words": F.sort_array(tokenize(ascii_lower(F.col("text"))))}).where(F.size("words") > 0)
    lines = computed_once(lines, {"starts": F.filter(
        F.sequence(F.lit(0), F.size("words") - 1),
        lambda i: (i == 0) | (F.get("words", i) != F.get("words", i - 1)))})
    each = lines.select("line_id", "words", "starts", F.posexplode("starts").alias("n", "start"))
    end = F.coalesce(F.get("starts", F.col("n") + 1), F.size("words"))
    return each.select("line_id", F.get("words", F.col("start")).alias("word"), (end - F.col("start")).alias("matches"))


def write_pattern_index(text_lines: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """An index of the stored lines that finds any piece of a word.

    ``postings`` has for each word, A-Z in lower case, the lines that hold it
    and how often; ``grams`` has for each sequence of up to three characters
    the words that hold it, by their hash.
    """
    postings = _words_of_lines(text_lines).select(F.xxhash64("word").alias("key"), "line_id", "word", "matches")
    _write(postings, "key", f"{path}/postings", buckets)
    known = text_lines.sparkSession.read.parquet(f"{path}/postings").select("key", "word").distinct()
    _write(known.select(F.explode(grams(F.col("word"))).alias("gram"), "key"), "gram", f"{path}/grams", buckets)


def search_pattern_index(spark: SparkSession, path: str, terms: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(term_id, line_id, matches): the lines with words that hold a term.

    ``terms`` has ``term_id`` and ``term``, compared literally after folding
    A-Z.  A term's first characters lead to the words that may hold it, and
    only the buckets of those are read, in which the whole term is looked
    for.  The empty term leads to all words; a term with a separator to none.

    The lines of a frequent word are dealt over several tasks, and there are
    as many tasks as the postings read need, so that a task's memory does not
    grow with the corpus.
    """
    def within(name: str, schema: str, keys: DataFrame) -> DataFrame:
        # No more numbers than there are buckets come back.
        wanted = [row.bucket for row in keys.select("bucket").distinct().collect()]
        return spark.read.schema(schema).parquet(f"{path}/{name}").where(F.col("bucket").isin(wanted)).drop("bucket")

    folded = terms.select("term_id", ascii_lower(F.col("term")).alias("term")).withColumn("gram", F.substring("term", 1, GRAM))
    found = within("grams", "gram string, key long, bucket int", folded.select(_bucket("gram", buckets).alias("bucket")))
    candidates = folded.join(found, "gram").select("term_id", "term", "key")
    postings = within("postings", "key long, word string, line_id long, matches int, bucket int",
                      candidates.select(_bucket("key", buckets).alias("bucket")))
    tasks = 1 + postings.count() // TASK_POSTINGS
    parts = min(tasks, PARTS)
    dealt = postings.withColumn("part", F.pmod(F.xxhash64("line_id"), F.lit(parts)).cast("int"))
    wanted = candidates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    if tasks > 1:  # a stated number also keeps small shuffles from being merged into large tasks
        dealt = dealt.repartition(tasks, "key", "part")
    found = (dealt.join(wanted.hint("merge"), ["key", "part"]).where(F.col("word").contains(F.col("term")))
             .select("term_id", "line_id", "matches"))
    if tasks > 1:
        found = found.repartition(tasks, "term_id", "line_id")
    return found.groupBy("term_id", "line_id").agg(F.sum("matches").cast("int").alias("matches"))
