"""Best-fit packing of documents into training sequences by a grouping genetic algorithm.

Pieces of equal length can stand for each other, so a packing is a set of bin patterns
(the lengths in a bin) with a number of copies each, and the lengths' counts over the
whole corpus are the problem: at most ``capacity`` numbers, however many documents there
are. A population of such packings evolves on each of several islands, one Spark task
each: crossover injects well-filled bins of one parent whole into the other, removes the
bins that would then hold documents twice, and best-fits the displaced documents. The
islands' best packings migrate between epochs. The documents are then dealt to the
slots of the best packing by their rank within their length.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martloom.llm.tables import saved
from martloom.llm.token_ids import text_encoder

#: The lengths in a bin, longest first, and how many bins hold exactly these.
Packing = dict[tuple[int, ...], int]


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """(id_col, piece, start, length, ids_crc32[, ids]): every document's tokens and end_id, cut to the capacity.

    Only documents longer than the capacity are cut; all their pieces but the first are
    full. ids holds little-endian unsigned 32-bit numbers, ids_crc32 is their checksum.
    A NULL text counts as empty and leaves one piece that holds end_id alone.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_json)
        for batch in (b.slice(i, 400) for b in batches for i in range(0, b.num_rows, 400)):
            rows, ids = [], []
            for row, tokens in enumerate(encoder.encode([text or "" for text in batch.column(1).to_pylist()])):
                tokens += end
                total = len(tokens) // 4
                start, stop = 0, (total - 1) % capacity + 1
                for piece in range(-(-total // capacity)):
                    part = tokens[4 * start : 4 * stop]
                    rows.append((row, piece, start, stop - start, zlib.crc32(part)))
                    if with_ids:
                        ids.append(part)
                    start, stop = stop, stop + capacity
            taken, piece, *numbers = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            columns = [batch.column(0).take(pa.array(taken)), pa.array(piece.astype(np.int32)), *map(pa.array, numbers)]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(ids, pa.binary())] * with_ids,
                [id_col, "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids,
            )

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def best_fit(packing: Packing, loose: Counter, capacity: int, rng: random.Random | None = None) -> Packing:
    """packing with the loose lengths put in, longest first, each where it leaves the least room.

    Equal bins are filled together. With rng, some lengths are passed over at first, which
    gives another packing of about the same quality.
    """
    packing, loose = Counter(packing), Counter({n: c for n, c in loose.items() if c > 0})
    rooms: dict[int, list] = {}
    for bin_ in packing:
        if room := capacity - sum(bin_):
            rooms.setdefault(room, []).append(bin_)
    for length in sorted(loose, reverse=True):
        for room in sorted(r for r in rooms if r >= length):
            while loose[length] and rooms[room]:
                bin_ = rooms[room].pop()
                moved = min(packing[bin_], loose[length])
                packing[bin_] -= moved
                loose[length] -= moved
                if packing[bin_]:
                    rooms[room].append(bin_)
                fuller = tuple(sorted((*bin_, length), reverse=True))
                packing[fuller] += moved
                if room > length and packing[fuller] == moved:
                    rooms.setdefault(room - length, []).append(fuller)
    lengths = sorted(n for n, c in loose.items() if c)
    while lengths:
        at = len(lengths) - 1
        if rng and rng.random() < 0.3:
            at = rng.randrange(len(lengths))
        bin_, room = [], capacity
        while at >= 0:
            length = lengths[at]
            if loose[length] > bin_.count(length):
                bin_.append(length)
                room -= length
                at = bisect_right(lengths, room) - 1
                if rng and at > 0 and rng.random() < 0.1:
                    at -= 1
            else:
                at -= 1
        uses = Counter(bin_)
        copies = min(loose[n] // uses[n] for n in uses)
        packing[tuple(sorted(bin_, reverse=True))] += copies
        for n in uses:
            loose[n] -= copies * uses[n]
            if not loose[n]:
                lengths.remove(n)
    return {bin_: copies for bin_, copies in packing.items() if copies}


def cost(packing: Packing, capacity: int) -> tuple[int, float]:
    """Fewer bins are better, then bins of which some are full and others have room."""
    return sum(packing.values()), -sum(copies * (sum(bin_) / capacity) ** 2 for bin_, copies in packing.items())


def crossover(mother: Packing, father: Packing, lengths: Counter, capacity: int, rng: random.Random) -> Packing:
    """mother with a share of father's well-filled bins injected whole."""
    left, child = Counter(lengths), Counter()

    def take(bin_: tuple[int, ...], copies: int) -> None:
        uses = Counter(bin_)
        if (copies := min(copies, *(left[n] // uses[n] for n in uses))) > 0:
            child[bin_] += copies
            for n in uses:
                left[n] -= copies * uses[n]

    filled = sorted(father, key=lambda bin_: (capacity - sum(bin_), rng.random()))
    for bin_ in filled[: max(1, len(filled) // 2)]:
        if rng.random() < 0.5:
            take(bin_, father[bin_])
    for bin_ in sorted(mother, key=lambda bin_: (capacity - sum(bin_), rng.random())):
        if capacity - sum(bin_) <= capacity // 64 or rng.random() < 0.7:  # others are opened again
            take(bin_, mother[bin_])
    return best_fit(child, left, capacity, rng)


def evolve(population: list[Packing], lengths: Counter, capacity: int, generations: int, rng: random.Random) -> list[Packing]:
    """The population after some generations, best first; it stops at a packing that can't be better."""
    least = -(-sum(n * c for n, c in lengths.items()) // capacity)
    ranked = sorted(population, key=lambda p: cost(p, capacity))
    for _ in range(generations):
        if sum(ranked[0].values()) <= least:
            break
        parents = [min(rng.sample(range(len(ranked)), 2)) for _ in range(len(ranked))]
        children = [crossover(ranked[a], ranked[b], lengths, capacity, rng) for a, b in zip(parents, parents[1:], strict=False)]
        ranked = sorted(ranked + children, key=lambda p: cost(p, capacity))[: len(population)]
    return ranked


def packed_lengths(
    spark: SparkSession, lengths: Counter, capacity: int, islands: int = 6, epochs: int = 3, generations: int = 6, population: int = 8
) -> Packing:
    """The best packing found for so many pieces of each length. Its result depends on the arguments alone."""
    if not lengths:
        return {}
    least = -(-sum(n * c for n, c in lengths.items()) // capacity)

    def run(task: tuple[int, int, list[Packing]]) -> tuple[int, list[Packing]]:
        island, epoch, elite = task
        rng = random.Random(1000 * epoch + island)
        fresh = [best_fit({}, lengths, capacity, rng) for _ in range(population - len(elite))]
        return island, evolve(elite + fresh, lengths, capacity, generations, rng)[:2]

    elites = {island: [best_fit({}, lengths, capacity)] for island in range(islands)}
    for epoch in range(epochs):
        best = min((packing for elite in elites.values() for packing in elite), key=lambda p: cost(p, capacity))
        if sum(best.values()) <= least:
            return best
        tasks = [(island, epoch, elites[island] + elites[(island + 1) % islands][:1]) for island in range(islands)]
        elites = dict(spark.sparkContext.parallelize(tasks, islands).map(run).collect())
    return min((packing for elite in elites.values() for packing in elite), key=lambda p: cost(p, capacity))


def pack(pieces: DataFrame, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """pieces with sequence_id and offset: where each lies, gapless from 0, in as few sequences as found.

    pieces needs id_col, piece, start, length (1 to capacity) and ids_crc32; it should be a
    saved table, since it is read more than once. Only the count of each length reaches
    the driver.
    """
    counts = Counter({row.length: row["count"] for row in pieces.groupBy("length").count().collect()})
    packing = packed_lengths(pieces.sparkSession, counts, capacity)
    slots, first_id = [], 0
    taken: Counter = Counter()
    for bin_, copies in packing.items():
        offset = 0
        for length in bin_:
            slots.append((length, taken[length], first_id, offset))
            taken[length] += copies
            offset += length
        first_id += copies
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)
    starts = (table[:, 0] << 44) + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            slot = table[np.searchsorted(starts, (length << 44) + rank, side="right") - 1]
            ids = [slot[:, 2] + rank - slot[:, 1], slot[:, 3]]
            kept = [i for i, name in enumerate(batch.schema.names) if name != "rank"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in kept] + [pa.array(x) for x in ids],
                [batch.schema.names[i] for i in kept] + ["sequence_id", "offset"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return _ranked(pieces, id_col).mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")


def _ranked(pieces: DataFrame, id_col: str) -> DataFrame:
    """pieces with rank: a number from 0 within their length. A common length is numbered in many parts."""
    parts = max(int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")), pieces.count() // 1_000_000)
    split = pieces.withColumn("part", F.pmod(F.xxhash64(id_col, "piece"), F.lit(parts)).cast("int"))
    sizes = split.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy(id_col, "piece", "start", "ids_crc32")
    numbered = split.withColumn("within", F.row_number().over(within))
    return numbered.join(sizes, ["length", "part"]).select(
        *pieces.columns, (F.col("before") + F.col("within") - 1).alias("rank")
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """Pack every document of docs into sequences of at most capacity tokens; one row per piece.

    Columns: those of token_pieces, sequence_id and offset. NULL and empty texts are
    packed as the end token alone. Repeated rows are packed each. Other columns of docs
    are not read. An empty table gives an empty result.
    """
    return pack(saved(token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col, with_ids), "pieces"), capacity, id_col)
