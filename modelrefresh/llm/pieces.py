"""Encode texts as SentencePiece ids and decode them, for models of merged pieces (BPE)."""

from __future__ import annotations

import heapq
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelrefresh.session import ship_package
from modelrefresh.sources.store import materialize

SPACE = "▁"
# No piece goes on after a word into white space, joins letters to other characters, or holds a
# line break or tab, so each match is encoded on its own: a run of letters or of other characters
# with the white space before it, or one such break. Raised digits go with the other characters.
UNIT = rf"{SPACE}*(?:[^\W\d_¹²³]+|(?:(?![{SPACE}\n\t])[\W\d_¹²³])+)|{SPACE}+|[\n\t]"
# The table of encoded frequent units is sent to every task; it has at most so many rows, each
# of a unit of at most so many characters.
TABLE_UNITS = 300_000
TABLE_CHARS = 60
COUNTED_UNITS = 200_000
# Units cut in a task are remembered up to this number.
REMEMBERED_UNITS = 50_000
QUEUED_CHARS = 100


@dataclass(frozen=True)
class PieceModel:
    """The pieces of a model with their ids, and the rank at which each multi-character one is merged."""

    pieces: list[str]
    ids: dict[str, int]
    ranks: dict[str, float]
    byte_ids: list[int]

    def spell(self, piece: str) -> list[int]:
        """The id of a piece, or those of its bytes if the model lacks it."""
        found = self.ids.get(piece)
        return [found] if found is not None else [self.byte_ids[b] for b in piece.encode()]

    def spellings(self) -> list[bytes]:
        """The bytes that each id stands for."""
        found = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for b, i in enumerate(self.byte_ids):
            found[i] = bytes([b])
        return found


def load_model(path: str) -> PieceModel:
    """Read a model file with merged pieces and byte fallback that leaves texts as they are."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    plain = [i for i in range(len(pieces)) if not (
        model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranks = {pieces[i]: -model.get_score(i) for i in plain if len(pieces[i]) > 1}
    if any(len(re.findall(UNIT, p)) > 1 for p in ranks):
        raise ValueError("the model has pieces that cross units")
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if byte_ids != list(range(byte_ids[0], byte_ids[0] + 256)):
        raise ValueError("the model has no byte fallback")
    return PieceModel(pieces, {pieces[i]: i for i in plain}, ranks, byte_ids)


def count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each unit occurs, summed up in the task before anything is shuffled.

    Arrow alone keeps pandas out of the workers, which stay to encode: it would take 40 MB in each.
    """
    split, counts = re.compile(UNIT).findall, Counter()

    def summed() -> pa.RecordBatch:
        rows = pa.record_batch({"unit": pa.array(counts, pa.string()), "count": pa.array(counts.values(), pa.int64())})
        counts.clear()
        return rows

    for batch in batches:
        for text in batch["text"]:
            counts.update(split(SPACE + text.as_py().replace(" ", SPACE)))
            if len(counts) > COUNTED_UNITS:
                yield summed()
    if counts:
        yield summed()


def frequent_units(docs: DataFrame, most: int = TABLE_UNITS) -> DataFrame:
    """The most frequent distinct units of all texts, at most ``most``: those above one count."""
    ship_package(docs.sparkSession)
    counts = materialize(docs.select("text").mapInArrow(count_units, "unit string, count bigint")
                         .groupBy("unit").agg(F.sum("count").alias("count"))
                         .filter((F.col("count") > 1) & (F.length("unit") <= TABLE_CHARS)), "unit-counts")
    # Going down the counts, of which there are at most 65,536, shows where the table is full.
    size, least = 0, None
    per_count = counts.groupBy(F.least("count", F.lit(1 << 16)).alias("count")).agg(F.count("*").alias("units"))
    for row in per_count.orderBy(F.desc("count")).collect():
        size += row.units
        if size > most:
            break
        least = row["count"]
    return counts.filter(F.col("count") >= least).select("unit") if least else counts.limit(0).select("unit")


def segment_units(units: DataFrame, model: PieceModel) -> DataFrame:
    """Cut distinct ``unit`` values into ``pieces`` on a lattice of all pieces they contain.

    Every substring up to the longest piece is looked up in the piece table;
    the matches are the edges of the unit's lattice. A fold over the edges
    then merges neighbouring pieces, best rank first and leftmost on ties,
    until none fit. Cuts are the bits of a number.
    """
    spark = units.sparkSession
    longest = max(map(len, model.ranks), default=2)
    # An Arrow table reaches the executors without starting further Python workers there.
    table = spark.createDataFrame(pa.table({"piece": pa.array(model.ranks, pa.string()), "rank": pa.array(model.ranks.values(), pa.float64())}))
    n = F.length("unit")
    starts = units.select("unit", F.explode(F.sequence(F.lit(0), n - 1)).alias("start"))
    spans = (starts.filter(n - F.col("start") >= 2)
             .select("unit", "start", F.explode(F.sequence(F.lit(2), F.least(F.lit(longest), n - F.col("start"))))
                     .alias("size")))
    edges = (spans.withColumn("piece", F.substring("unit", F.col("start") + 1, F.col("size")))
             .join(F.broadcast(table), "piece")
             .select("unit", F.struct(
                 "rank", "start",
                 F.expr("shiftleft(shiftleft(1L, size - 1) - 1, start + 1)").alias("inside"),
                 F.expr("shiftleft(1L, start) | shiftleft(1L, start + size)").alias("ends")).alias("edge")))
    lattice = edges.groupBy("unit").agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    full = units.join(lattice, "unit", "left").withColumn("all_cuts", F.expr("shiftleft(1L, length(unit) + 1) - 1"))

    def merge(cuts: Column, _: Column) -> Column:
        fits = F.filter("edges", lambda e: (cuts.bitwiseAND(e["ends"]) == e["ends"])
                        & (F.bit_count(cuts.bitwiseAND(e["inside"])) == 1))
        return cuts.bitwiseAND(F.bitwise_not(F.coalesce(F.get(fits, F.lit(0))["inside"], F.lit(0).cast("bigint"))))

    def cut_places(cuts: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), n), lambda i: F.getbit(cuts, i) == 1)

    places = full.select("unit", F.when(F.col("edges").isNull(), F.sequence(F.lit(0), n)).otherwise(
        F.aggregate(F.sequence(F.lit(1), n), F.col("all_cuts"), merge, cut_places)).alias("places"))
    return places.select("unit", F.transform(
        F.slice("places", F.lit(1), F.size("places") - 1),
        lambda p, i: F.substring(F.col("unit"), p + 1, F.get("places", i + 1) - p)).alias("pieces"))


def merge_unit(unit: str, ranks: dict[str, float]) -> list[str]:
    """The same merges for one unit."""
    if len(unit) > QUEUED_CHARS:
        return merge_long_unit(unit, ranks)
    parts, none = list(unit), float("inf")
    pairs = [ranks.get(a + b, none) for a, b in zip(unit, unit[1:])]
    while pairs and (best := min(pairs)) < none:
        i = pairs.index(best)
        parts[i] += parts.pop(i + 1)
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
    return parts


def merge_long_unit(unit: str, ranks: dict[str, float]) -> list[str]:
    """The same merges in little more than linear time, with a queue of neighbouring pairs."""
    parts = list(unit)
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    queue = [(ranks[p], i, len(p)) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in ranks]
    heapq.heapify(queue)
    while queue:
        _, i, size = heapq.heappop(queue)
        j = after[i]
        if not parts[i] or j >= len(parts) or len(parts[i]) + len(parts[j]) != size:
            continue
        parts[i] += parts[j]
        parts[j] = ""
        after[i] = after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right < len(parts) and (p := parts[left] + parts[right]) in ranks:
                heapq.heappush(queue, (ranks[p], left, len(p)))
    return [p for p in parts if p]


def pack_ids(pieces: list[str], model: PieceModel) -> bytes:
    """The ids of a unit's pieces as 32-bit numbers."""
    return array("i", [i for p in pieces for i in model.spell(p)]).tobytes()


class UnitIds(dict):
    """The packed ids of every unit; a unit that the table lacks is cut when asked for.

    On its way to the tasks the table is two Arrow columns, ``unit`` and ``ids``.
    """

    def __init__(self, table: pa.Table, model: PieceModel) -> None:
        self.table, self.model, self.room = table, model, REMEMBERED_UNITS

    def __reduce__(self) -> tuple:
        return unpack_units, (self.table, self.model)

    def __missing__(self, unit: str) -> bytes:
        found = pack_ids(merge_unit(unit, self.model.ranks), self.model)
        if self.room and len(unit) <= TABLE_CHARS:
            self.room -= 1
            self[unit] = found
        return found


def unpack_units(table: pa.Table, model: PieceModel) -> UnitIds:
    units = UnitIds(table.slice(0, 0), model)
    for batch in table.to_batches(max_chunksize=10_000):
        units.update(zip(batch["unit"].to_pylist(), batch["ids"].to_pylist()))
    return units


def pack_units(cut: pa.Table, model: PieceModel) -> pa.Table:
    """Replace the ``pieces`` of each unit by its packed ``ids``."""
    packed = [pa.array([pack_ids(p, model) for p in batch["pieces"].to_pylist()], pa.binary())
              for batch in cut.to_batches(max_chunksize=10_000)]
    return pa.table({"unit": cut["unit"], "ids": pa.chunked_array(packed, pa.binary())})


def encode_documents(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text",
                     table_units: int = TABLE_UNITS) -> DataFrame:
    """The piece ids of every text: ``doc_id, ids, n_ids``, as the model's own encoder gives them.

    The frequent units of the corpus are cut once, by a relational lattice,
    and sent to all tasks as a table of bounded size. Tasks look units up in
    it and cut the rest, which each occur in few texts, by the same merges.

    Null and empty texts have no ids. Characters without a piece are spelled
    in bytes. Repeated rows are encoded alike.
    """
    spark = docs.sparkSession
    ship_package(spark)
    read = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    cut = segment_units(frequent_units(read, table_units), model)
    shared = spark.sparkContext.broadcast(UnitIds(pack_units(cut.toArrow(), model), model))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids_of, split = shared.value.__getitem__, re.compile(UNIT).findall

        # Arrow takes the packed numbers as they are; no id becomes a Python object, and none is held twice.
        packed, ends = bytearray(), [0]
        for scalar in texts:
            if text := scalar.as_py():
                packed += b"".join(map(ids_of, split(SPACE + text.replace(" ", SPACE))))
            ends.append(len(packed) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(packed, np.int32)))

    return read.select("doc_id", encode("text").alias("ids")).withColumn("n_ids", F.size("ids"))


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add the ``text`` that the ``ids`` spell; null ids give a null text.

    It equals the encoded text, but for the character U+2581, which pieces use
    for a space.
    """
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(model.spellings())

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        spelling = shared.value.__getitem__

        def text(found: pa.Array | None) -> str | None:
            if found is None:
                return None
            return b"".join(map(spelling, found.to_numpy().tolist())).decode("utf-8", "replace")[1:]
        return pa.array((text(row.values) for row in ids), pa.string())

    return encoded.withColumn("text", decode("ids"))
