"""Quality rules: repetition within a document, and lines that a host repeats across documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelrefresh.llm.text import SPACE_CHARS, SPACES, ascii_lower, words
from modelrefresh.sources.store import materialize

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = "[#*$%&|<>]"
# A line is boilerplate of a host if this many of its documents have it. Shorter lines, such as common headings,
# also need over this share of its documents.
LINE_DOCUMENTS = 10
LONG_LINE_WORDS = 5
LINE_SHARE = 0.02
# A document is depleted if fewer words than MIN_WORDS or than this share are left.
SHARE_LEFT = 0.3
# A line that most documents share is looked up in so many slices.
LINE_SLICES = 16


def text_lines(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")


def line_key(host: Column, line: Column) -> Column:
    """A hash of the host and the line, without regard to case and the width of white space."""
    plain = F.regexp_replace(F.btrim(line, F.lit(SPACE_CHARS)), SPACES, " ")
    return F.xxhash64(host, ascii_lower(plain))


def with_repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a window of words that occurs twice or more.

    Reads the column ``words``. Each step is its own projection, so that the
    arrays it looks into are computed once per row.
    """
    last = F.size("words") - WINDOW_WORDS
    window = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW_WORDS)])
    hashed = df.withColumn("_windows", F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window)))
    # Most texts repeat no window; only the others are sorted.
    sorted_ = hashed.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    neighbour = lambda i: F.get("_sorted", i)["h"]
    found = sorted_.withColumn("_starts", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, i: F.coalesce(neighbour(i - 1) == x["h"], F.lit(False))
                 | F.coalesce(neighbour(i + 1) == x["h"], F.lit(False))), lambda x: x["i"])))
    # Overlapping windows count each word once.
    covered = F.transform("_starts", lambda p, j: F.least(
        F.lit(WINDOW_WORDS), F.coalesce(F.get("_starts", j + 1) - p, F.lit(WINDOW_WORDS))))
    return found.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0).cast("bigint"), lambda a, x: a + x), F.lit(0).cast("bigint"))
        ).drop("_windows", "_sorted", "_starts")


def document_measures(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """One row per document: its counts and the keys and sizes of its lines."""
    read = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    split = with_repeat_words(read.select("*", words(F.col("text")).alias("words")))
    split = split.select("*", F.array_join("words", "").alias("joined"), text_lines(F.col("text")).alias("lines"))
    return split.select(
        "doc_id", "host", F.xxhash64("text").alias("text_hash"),
        F.size("words").cast("long").alias("n_words"), F.length("joined").cast("long").alias("word_chars"),
        F.regexp_count("joined", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.transform("lines", lambda line: F.struct(
            line_key(F.col("host"), line).alias("key"), F.size(words(line)).alias("words"))).alias("lines"))


def frequent_lines(measures: DataFrame, line_share: float, line_documents: int) -> DataFrame:
    """Keys of the lines that too many of their host's documents have; copies of a text count once.

    Long lines have a fixed limit, so that other documents of the host never hide them.
    """
    hosts = (measures.groupBy(F.xxhash64("host").alias("host_key"))
             .agg(F.count_distinct("text_hash").alias("host_docs")))
    return (measures.select(F.xxhash64("host").alias("host_key"), "text_hash", F.explode("lines").alias("line"))
            .groupBy("host_key", F.col("line.key").alias("key"), F.col("line.words").alias("line_words"))
            .agg(F.count_distinct("text_hash").alias("line_docs"))
            .filter(F.col("line_docs") >= line_documents)
            .join(hosts, "host_key")
            .filter((F.col("line_words") >= LONG_LINE_WORDS) | (F.col("line_docs") > line_share * F.col("host_docs")))
            .select("key"))


def line_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
               line_share: float = LINE_SHARE, line_documents: int = LINE_DOCUMENTS,
               share_left: float = SHARE_LEFT) -> DataFrame:
    """Judge every document by its own repetition and by its host's repeated lines.

    A document fails the base rules with under 10 words, or when over 20 % of
    its words repeat in windows of five. Lines are hashed and counted per
    host; those above the limits are taken out, and a document is rejected
    when that leaves it depleted.

    Null and empty texts have no words and fail. A null host is a host of its
    own. Rows that repeat an id share the lines taken from them.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, removed_lines, words_left, kept``;
    ``removed_lines`` holds the keys of the lines to take out.
    """
    measures = materialize(document_measures(docs, id_col, text_col, host_col), "document-measures")
    slices = F.explode(F.sequence(F.lit(0), F.lit(LINE_SLICES - 1))).alias("slice")
    frequent = materialize(frequent_lines(measures, line_share, line_documents), "frequent-lines").select("key", slices)
    removed = (measures.select("doc_id", F.explode("lines").alias("line"))
               .select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(LINE_SLICES)).cast("int").alias("slice"),
                       "line.key", "line.words")
               .join(frequent, ["key", "slice"])
               .groupBy("doc_id").agg(F.sum("words").alias("words_removed"),
                                      F.collect_set("key").alias("removed_lines")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("words_removed", F.lit(0))
    depleted = F.col("words_removed").isNotNull() & ((left < MIN_WORDS) | (left < share_left * F.col("n_words")))
    return (measures.drop("lines", "host", "text_hash").join(removed, "doc_id", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), F.coalesce("removed_lines", F.array().cast("array<bigint>"))
                    .alias("removed_lines"), left.alias("words_left"), (~failed & ~depleted).alias("kept")))


def cleaned_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                      **limits) -> DataFrame:
    """The documents that pass the rules, without their host's repeated lines; all columns stay.

    Rows without an id are left out: their verdict can't be told from that of others.
    """
    verdicts = (line_rules(docs, id_col, text_col, host_col, **limits).filter("kept")
                .select(F.col("doc_id").alias(id_col), F.struct("removed_lines").alias("_rules"))
                .dropDuplicates([id_col]))
    kept_lines = F.filter(F.split(F.col(text_col), "\n"), lambda line: ~F.array_contains(
        F.col("_rules.removed_lines"), line_key(F.col(host_col), line)))
    text = F.when(F.size("_rules.removed_lines") > 0, F.array_join(kept_lines, "\n")).otherwise(F.col(text_col))
    return docs.join(verdicts, id_col).select(
        *[text.alias(c) if c == text_col else F.col(c) for c in docs.columns])
