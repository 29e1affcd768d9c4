"""Near-duplicate documents by SimHash fingerprints and an index in Gray order."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelrefresh.llm.components import connected_components
from modelrefresh.llm.text import shuffle_partitions
from modelrefresh.session import ship_package
from modelrefresh.sources.store import materialize

HASH_SEED = 42
BLOCK_SHINGLES = 1 << 16
FAN_OUT = 4
# Codes below one upper node that a task compares; fuller nodes take another way.
NODE_CODES = 2048


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text: bit i is set if over half of its shingles' hashes set it.

    Shingles are runs of words, A-Z lower-cased and joined by one space; a
    shorter text is one shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[islice(words, i, None) for i in range(k)]))
    n, ones = len(words) - k + 1, np.zeros(64, np.int64)
    for start in range(0, n, BLOCK_SHINGLES):
        size = min(BLOCK_SHINGLES, n - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in islice(shingles, size)), "<u8", size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text_hash, code``: the fingerprints as signed 64-bit numbers."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        codes = np.array([fingerprint(bytes(t), shingle_words) for t in texts], np.uint64)
        return pd.Series(codes.view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                       simhash(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("code"))


def gray_rank(code: Column) -> Column:
    """The place of a code in Gray order, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def led_by(code: Column, leading: tuple[int, ...], segments: int) -> Column:
    """The code with its ``leading`` segments moved to the front; segments count from the highest bits."""
    bounds = [64 * i // segments for i in range(segments + 1)]
    moved, place = F.lit(0).cast("bigint"), 64
    for i in [*leading, *(i for i in range(segments) if i not in leading)]:
        width = bounds[i + 1] - bounds[i]
        place -= width
        bits = F.shiftrightunsigned(code, 64 - bounds[i + 1]).bitwiseAND(F.lit((1 << width) - 1).cast("bigint"))
        moved = moved.bitwiseOR(F.shiftleft(bits, place))
    return moved


def segments_for(n_codes: int, max_distance: int) -> int:
    """How many segments keep the upper nodes small: few make few orders, more make longer leading parts."""
    segments = max_distance + 1
    while leading_bits(segments, max_distance) < 32 and n_codes >> leading_bits(segments, max_distance) > NODE_CODES // 16:
        segments += 1
    return segments


def leading_bits(segments: int, max_distance: int) -> int:
    """Bits that every order of the index leads with, of which an upper node takes up to 32."""
    return min(32, 64 // segments * (segments - max_distance))


def tree_links(group: np.ndarray, code: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group whose codes differ in at most ``max_distance`` bits.

    Rows come in Gray order, so neighbours share most bits. Runs of
    neighbours form nodes that keep the bits all their codes share; nodes form
    upper nodes in the same way. The search starts with each group's top node
    against itself and goes down in pairs of nodes: their shared bits that
    differ are a lower bound of every distance below, and a pair above the
    limit is pruned with all codes under it.
    """
    levels = [(code, code, None)]  # bits set in all codes, bits set in any, first child of each node
    while True:
        place = np.arange(len(group)) - np.searchsorted(group, group)
        starts = np.flatnonzero(place % FAN_OUT == 0)
        if len(starts) == len(group):
            break
        every, some, _ = levels[-1]
        levels.append((np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts),
                       np.append(starts, len(group))))
        group = group[starts]
    a = b = np.arange(len(group))
    for (every, some, _), (_, _, children) in zip(levels[-2::-1], levels[:0:-1]):
        size_a, size_b = children[a + 1] - children[a], children[b + 1] - children[b]
        pair = np.repeat(np.arange(len(a)), size_a * size_b)
        nth = np.arange(len(pair)) - np.repeat(np.cumsum(size_a * size_b) - size_a * size_b, size_a * size_b)
        a, b = children[a[pair]] + nth // size_b[pair], children[b[pair]] + nth % size_b[pair]
        differing = np.bitwise_count((every[a] & ~some[b]) | (every[b] & ~some[a]))
        near = (a <= b) & (differing <= max_distance)
        a, b = a[near], b[near]
    return a[a < b], b[a < b]


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows, the first row that the links connect it to."""
    root = np.arange(n)
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        np.minimum.at(lower, b, root[a])
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def link_batches(batches: Iterator[pd.DataFrame], max_distance: int) -> Iterator[pd.DataFrame]:
    """Links within each upper node of a partition sorted by node and Gray rank, a few nodes at a time."""
    rest = None
    for batch in chain(batches, [None]):
        rows = rest if batch is None else batch if rest is None else pd.concat([rest, batch])
        if rows is None or not len(rows):
            continue
        group = rows["place"].to_numpy() * (1 << 32) + rows["upper"].to_numpy()
        # The last node may go on in the next batch.
        whole = len(rows) if batch is None else int(np.searchsorted(group, group[-1]))
        rest = rows.iloc[whole:]
        if whole:
            a, b = tree_links(group[:whole], rows["code"].to_numpy()[:whole].view(np.uint64), max_distance)
            root = spanning_links(a, b, whole)
            node, linked = rows["node"].to_numpy()[:whole], np.flatnonzero(root != np.arange(whole))
            yield pd.DataFrame({"a": node[root[linked]], "b": node[linked]})


def gray_orders(codes: DataFrame, max_distance: int, segments: int) -> DataFrame:
    """Every code's place in each Gray order of the index: ``code, node, place, rank, upper``.

    A rank refers to its code 64 times over, so it is taken of a finished column. With the moved
    segments written into it, plans and generated code would take much of the driver's memory.
    """
    orders = F.explode(F.array(*[
        F.struct(F.lit(i).cast("bigint").alias("place"), led_by(F.col("code"), leading, segments).alias("led"))
        for i, leading in enumerate(combinations(range(segments), segments - max_distance))])).alias("order")
    return (codes.select("code", "node", orders)
            .select("code", "node", "order.place", gray_rank(F.col("order.led")).alias("rank"))
            .withColumn("upper", F.shiftrightunsigned("rank", 64 - leading_bits(segments, max_distance))))


def near_links(codes: DataFrame, max_distance: int, segments: int | None = None) -> DataFrame:
    """Links ``a, b`` that connect all codes within ``max_distance`` bits of each other.

    ``codes`` has distinct ``code`` values, each with its ``node``. Of the
    ``segments`` of two codes that differ in d bits, all but d agree. So the index
    holds the codes in one Gray order for each choice of that many segments, led by
    them; they are the upper node, at which the accumulated difference is still
    zero, and the search goes down from there. Every pair is found below some
    upper node. The number of segments follows the number of codes, so that upper
    nodes stay small: with 3 segments they have 21 bits, with 4 they have 32.

    An upper node may still hold any number of codes. Those of overfull nodes are
    linked through the codes one bit from them instead: two codes within two
    bits share such a neighbour, and no neighbour has more than 65 codes.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("fingerprints link at 0, 1 or 2 differing bits")
    if not max_distance:  # the codes are distinct
        return codes.select(F.col("node").alias("a"), F.col("node").alias("b")).filter(F.lit(False))
    segments = segments or segments_for(codes.count(), max_distance)
    index = gray_orders(codes, max_distance, segments)
    overfull = materialize(index.groupBy("place", "upper").count().filter(F.col("count") > NODE_CODES)
                           .select("place", "upper"), "overfull-nodes")
    sorted_index = (index.join(overfull, ["place", "upper"], "left_anti")
                    .repartition(shuffle_partitions(codes), "place", "upper")
                    .sortWithinPartitions("place", "upper", F.shiftrightunsigned("rank", 1), "rank")
                    .select("place", "upper", "code", "node"))
    ship_package(codes.sparkSession)
    links = sorted_index.mapInPandas(lambda batches: link_batches(batches, max_distance), "a bigint, b bigint")

    crowded = index.join(overfull, ["place", "upper"], "left_semi").select("code", "node").distinct()
    own = F.struct(F.col("code").alias("at"), F.lit(0).alias("bits"))
    flipped = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.struct(
        F.col("code").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), i)).alias("at"),
        F.lit(1).alias("bits")))
    hub = F.min("node") if max_distance == 2 else F.min(F.when(F.col("bits") == 0, F.col("node")))
    around = (crowded.select("node", F.explode(F.concat(F.array(own), flipped)).alias("m"))
              .select("node", "m.*").groupBy("at").agg(hub.alias("a"), F.collect_list("node").alias("nodes"))
              .filter((F.size("nodes") > 1) & F.col("a").isNotNull())
              .select("a", F.explode("nodes").alias("b")).filter("a != b"))
    return links.unionByName(around.distinct())


def grouped_rows(docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text_hash, code, component_id`` of every row."""
    found = materialize(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    # Each fingerprint is one node, whatever ids its documents have.
    codes = materialize(found.groupBy("code").agg(F.min("doc_id").alias("first_id")).filter("first_id is not null")
                        .select("code", F.col("code").alias("node"), "first_id"), "fingerprint-nodes")
    groups = connected_components(near_links(codes, max_distance))
    # Groups list their members without the node that names them.
    members = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    smallest = codes.join(members, "node").groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = (codes.join(members.join(smallest, "component"), "node", "left")
             .select("code", F.coalesce("component_id", "first_id").alias("component_id")))
    return found.join(named, "code", "left").select("doc_id", "text_hash", "code", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to.

    Fingerprints that differ in at most ``max_distance`` bits link their
    documents, and linked documents form groups; ``component_id`` is the
    smallest id of the group. Null and empty texts have fingerprint 0 and are
    linked like any other. Rows without an id link nothing; rows that repeat an
    id each get their own fingerprint's group.

    Returns ``doc_id, fingerprint`` (16 hex digits) ``, component_id``.
    """
    return grouped_rows(docs, shingle_words, max_distance, id_col, text_col).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The documents without near-duplicates of one with a smaller id; all columns stay.

    A row is known by its id and text together, so where an id repeats with
    another text, that text is decided on its own. Rows without an id stay.
    """
    dropped = (grouped_rows(docs, shingle_words, max_distance, id_col, text_col).filter("doc_id != component_id")
               .select(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash")))
    same = (docs[id_col] == dropped["dropped_id"]) & (F.xxhash64(docs[text_col]) == dropped["dropped_hash"])
    return docs.join(dropped, same, "left_anti").select(*docs.columns)
