"""Group the spelling variants of words by blocked Gram matrices of letter counts.

One inserted, deleted or replaced letter changes the counts of at most two
letters. Letters are dealt into four sets, so two near words have equal counts
in two of the sets at least: for every pair of sets, words with equal counts
form a block. Within a block, a NumPy product of the words' letter counts gives
all squared distances at once. Only pairs of at most two, of equal or adjacent
length, can be near, and their letters are compared in order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelrefresh.llm.text import ascii_lower, shuffle_partitions
from modelrefresh.session import ship_package
from modelrefresh.sources.store import materialize

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_CHARS = 6
MIN_COUNT = 5
# A word is a variant of a near one that occurs at least so many times as often.
RATIO = 5
# Words of a block that one product compares; larger blocks are cut into tiles.
TILE_WORDS = 2048
# Letters are counted by their code point modulo this; letters that share a count only let more pairs through.
COUNTS = 64
# Frequent letters first, dealt into the sets in turn.
DEALT = "esiarntolcdugmphbyfvkwzxjq"
SETS = 4
PAIRS = list(combinations(range(SETS), 2))
# Comparing padded words of up to this length at once; longer ones one by one.
WIDE = 64


def set_of_counts() -> np.ndarray:
    """For each count, the set of letters that it belongs to."""
    sets = np.arange(COUNTS) % SETS
    for i, letter in enumerate(DEALT):
        sets[ord(letter) % COUNTS] = i % SETS
    return sets


def letter_counts(words: list[str]) -> np.ndarray:
    """A row of letter counts for every word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4") % COUNTS
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(row * COUNTS + codes, minlength=len(words) * COUNTS).reshape(-1, COUNTS)


def one_edit(a: str, b: str) -> bool:
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def edits_apart(words: np.ndarray, length: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """:func:`one_edit` for many pairs of rows, where ``a`` is not the longer word of any."""
    width = int(length.max(initial=0))
    if width > WIDE:
        return np.array([one_edit(words[i], words[j]) for i, j in zip(a, b)], bool)
    left = words.astype(f"U{width + 1}").view("<u4").reshape(len(words), -1)
    right = left[np.arange(len(words))[:, None], np.arange(width + 1) - width - 1 + length[:, None]]
    # Letters before the first difference from the left, and from the right.
    first = (left[a] != left[b]).argmax(axis=1)
    last = (right[a] != right[b])[:, ::-1].argmax(axis=1)
    same = length[a] == length[b]
    return np.where(same, first + last + 1 == length[a], first + last >= length[a])


def near_rows(words: np.ndarray, counts: np.ndarray, tile: np.ndarray | None, pair: int) -> tuple[np.ndarray, np.ndarray]:
    """The near words of one block, as pairs of rows; each pair in the first block that has both only.

    Where two tiles of a block meet, ``tile`` tells them apart: their own pairs are found elsewhere.
    """
    length = counts.sum(axis=1)
    used = counts[:, counts.any(axis=0)].astype(np.float64)
    squares = (used * used).sum(axis=1)
    near = squares[:, None] + squares - 2 * (used @ used.T) <= 2
    if tile is not None:
        near &= tile[:, None] != tile
    a, b = np.nonzero(near)
    gap = length[b] - length[a]
    kept = (gap == 1) | ((gap == 0) & (a < b))
    a, b = a[kept], b[kept]
    if len(a):
        changed = np.zeros((len(a), SETS), bool)
        differs = counts[a] != counts[b]
        for s in range(SETS):
            changed[:, s] = differs[:, SET_OF == s].any(axis=1)
        open_ = np.stack([~changed[:, x] & ~changed[:, y] for x, y in PAIRS], axis=1)
        first = open_.argmax(axis=1) == pair
        a, b = a[first], b[first]
    if len(a):
        kept = edits_apart(words, length, a, b)
        a, b = a[kept], b[kept]
    return a, b


SET_OF = set_of_counts()


def near_in_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per block and word: how many near words it has, and the most frequent of them.

    Rows are sorted by block, then by falling frequency and the word itself, so
    the first near word is the best one.
    """
    rest = None
    for batch in chain(batches, [None]):
        rows = rest if batch is None else batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if rows is None or not len(rows):
            continue
        block = rows[["pair", "key", "low", "high"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]).any(axis=1)])
        # The last block may go on in the next batch.
        whole = len(rows) if batch is None else int(starts[-1])
        rest = rows.iloc[whole:]
        ends = np.append(starts[1:], len(rows))
        several = (ends - starts > 1) & (ends <= whole)
        if not several.any():
            continue
        words, tile = rows["word"].to_numpy(), rows["tile"].to_numpy()
        found = [[], []]
        for start, end in zip(starts[several], ends[several]):
            own = words[start:end]
            pair, _, low, high = block[start]
            a, b = near_rows(own, letter_counts(list(own)), tile[start:end] if low != high else None, int(pair))
            found[0] += [a + start, b + start]
            found[1] += [b + start, a + start]
        one, other = np.concatenate(found[0]), np.concatenate(found[1])
        n_near = np.bincount(one, minlength=len(rows))
        best = np.full(len(rows), len(rows))
        np.minimum.at(best, one, other)
        at = np.flatnonzero(n_near)
        yield pd.DataFrame({"word": words[at], "n_near": n_near[at], "near": words[best[at]],
                            "near_n": rows["n"].to_numpy()[best[at]]})


def block_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each word once per pair of letter sets, with a hash of its counts in them."""
    weights = np.random.default_rng(0).integers(1, 1 << 63, COUNTS, dtype=np.uint64)
    for batch in batches:
        if len(batch):
            counts = letter_counts(list(batch["word"])).astype(np.uint64)
            for i, pair in enumerate(PAIRS):
                key = (counts * np.where(np.isin(SET_OF, pair), weights, np.uint64(0))).sum(axis=1, dtype=np.uint64)
                yield batch.assign(pair=i, key=key.view(np.int64))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n``: the near words of each of the distinct ``words`` that has any.

    ``near`` is the near word with the greatest ``n``, the first in code-point order
    on a tie. A block of any size is cut into tiles that meet in pairs, so no task
    holds more than two tiles of it at a time.
    """
    ship_package(words.sparkSession)
    keyed = words.select("word", "n").mapInPandas(block_keys, "word string, n bigint, pair int, key bigint")
    crowded = (keyed.groupBy("pair", "key").count().filter(F.col("count") > TILE_WORDS)
               .select("pair", "key", F.ceil(F.col("count") / TILE_WORDS).cast("int").alias("tiles")))
    tiles = F.coalesce("tiles", F.lit(1))
    dealt = (keyed.join(materialize(crowded, "crowded-blocks"), ["pair", "key"], "left")
             .withColumn("tile", F.pmod(F.xxhash64("word"), tiles).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
             .select("pair", "key", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
                     "tile", "n", "word"))
    blocks = (dealt.repartition(shuffle_partitions(words), "pair", "key", "low", "high")
              .sortWithinPartitions("pair", "key", "low", "high", F.desc("n"), "word"))
    found = blocks.mapInPandas(near_in_blocks, "word string, n_near bigint, near string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("place"), "near", "near_n"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.near", "best.near_n"))


def words_of(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with a row for each run of letters, as ``word``, A-Z in lower case; none for null texts."""
    text = ascii_lower(F.col(text_col))
    return docs.drop("word").withColumn("word", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0)))).drop(text_col)


def variant_forms(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Each word's usual form, from a table with a row per occurrence of a ``word``.

    Words of at least ``min_chars`` letters that occur ``min_count`` times or more
    are near if one letter is inserted, deleted or replaced. A word's form is its
    most frequent near word, if that occurs at least ``ratio`` times as often;
    ties go to the first in code-point order. Forms have forms themselves; the
    last one is the ``root``, which names the group. Null words count for nothing,
    and an empty table gives none.

    Returns ``word, form, root, n, n_near, form_n``; ``form`` and ``form_n`` are null
    for words without one, which are their own root.
    """
    known = materialize(words.filter(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
                        .filter(F.col("n") >= min_count), "counted-words")
    follows = F.col("near_n") >= ratio * F.col("n")
    judged = materialize(known.join(near_words(known), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(follows, F.col("near")).alias("form"), F.when(follows, F.col("near_n")).alias("form_n")), "word-forms")
    roots = judged.filter("form is not null").select("word", F.col("form").alias("root"))
    # Every step multiplies the frequency, so a chain of forms is short; each pass doubles the steps taken.
    most = judged.agg(F.max("n")).first()[0] or 1
    longest = math.ceil(math.log(most, ratio)) if ratio > 1 else most
    for _ in range(max(longest, 1).bit_length()):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return (judged.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
