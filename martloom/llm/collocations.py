"""Phrases whose words occur together more often than their parts suggest, by language.

Every task counts its phrases in a trie over word numbers: the first word leads to a hash
container of phrases, and a container that grows too large bursts into containers by the
second word. When the trie holds its limit of entries, whole
subtrees are written out as sorted runs, one for each prefix partition, so that a run
repeats few words and compresses well. Runs of a partition are merged by adding up equal
phrases, and only phrases that are frequent enough leave it. The rest is a few joins of
frequent phrases.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from martloom.llm.tables import saved

#: A-Z in lower case, and a line end for everything that ends a piece of text.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
LONGEST = 3
#: Distinct entries and words that a task's tries hold together before it writes them out.
TRIE_ENTRIES = 500_000
#: A word number fills this many bits of an entry.
BITS = 21
#: Children of a trie node, and how many entries make a container burst into as many.
SLOTS, BURST = 64, 65_536
#: Words that are gathered before they enter the trie.
PENDING = 50_000
#: Over how many partitions the phrases that share their first words are dealt.
SPREAD = 16
#: Partitions for each part of the input.
PARTITIONS_PER_SPLIT = 16
SALTS = 32

RUN = "part int, lang string, phrases binary, counts binary"


class PhraseTrie:
    """Counts of all runs of up to three words; word number 0 stands for no word.

    An entry packs the numbers of a word and the next two. Nodes share out entries by
    their first word, then by their second.
    """

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {b"": 0}
        self.root: list[Counter | list] = [Counter() for _ in range(SLOTS)]
        self.pending: list[int] = []
        self.entries = 0

    def add(self, words: list[bytes]) -> None:
        """Take in one piece of text."""
        self.pending += self._numbered(words)
        self.pending += (0, 0)
        if len(self.pending) > PENDING:
            self.count()

    def add_part(self, words: list[bytes], starts: int) -> None:
        """Take in part of a long piece: the first starts words, with up to two more that the next part begins with."""
        self._count([*self._numbered(words), 0, 0], starts)

    def _numbered(self, words: list[bytes]) -> list[int]:
        numbers = self.numbers
        return [numbers.setdefault(w, len(numbers)) for w in words]

    @property
    def size(self) -> int:
        return self.entries + len(self.numbers)

    def count(self) -> None:
        """Enter every pending word, with the two after it."""
        self.pending, pending = [], self.pending
        self._count([*pending, 0, 0], len(pending))

    def _count(self, numbers: list[int], starts: int) -> None:
        ids = np.array(numbers, dtype=np.int64)
        entries = ids[:-2] << 2 * BITS | ids[1:-1] << BITS | ids[2:]
        self._enter(self.root, entries[:starts][ids[:starts] > 0], 2 * BITS)

    def _enter(self, node: list, entries: np.ndarray, shift: int) -> None:
        slot = (entries >> shift & (SLOTS - 1)).astype(np.uint8)
        order = np.argsort(slot, kind="stable")
        shares = np.split(entries[order], np.cumsum(np.bincount(slot, minlength=SLOTS))[:-1])
        for at, share in enumerate(shares):
            if type(node[at]) is list:
                self._enter(node[at], share, shift - BITS)
                continue
            box, before = node[at], len(node[at])
            box.update(share.tolist())
            self.entries += len(box) - before
            if len(box) > BURST and shift > BITS:
                node[at] = [Counter() for _ in range(SLOTS)]
                for entry, n in box.items():
                    node[at][entry >> BITS & (SLOTS - 1)][entry] = n

    def _leaves(self) -> tuple[np.ndarray, np.ndarray]:
        """All entries and their counts."""
        boxes = [box for child in self.root for box in (child if type(child) is list else [child])]
        return tuple(
            np.concatenate([np.fromiter(side(box), dtype=np.int64, count=len(box)) for box in boxes])
            for side in (Counter.keys, Counter.values)
        )

    def spill(self, parts: int) -> Iterator[tuple[int, bytes, bytes]]:
        """Write out all subtrees as (partition, phrases in order, their counts) and start anew."""
        self.count()
        if not self.entries:
            return
        ordered = sorted(self.numbers)  # the empty word stays first
        rank = np.empty(len(ordered), dtype=np.int64)
        rank[[self.numbers[w] for w in ordered]] = np.arange(len(ordered))
        hashes = np.fromiter(map(xxh32_intdigest, ordered), dtype=np.int64, count=len(ordered))
        text = pa.array(ordered, pa.large_binary())
        entries, counts = self._leaves()
        self.__init__()
        shifts = [2 * BITS, BITS, 0]
        entries = sum(rank[entries >> shift & ((1 << BITS) - 1)] << shift for shift in shifts)
        in_order = np.argsort(entries)
        entries, counts = entries[in_order], counts[in_order]
        names, totals, places = [], [], []
        for length in range(1, LONGEST + 1):
            prefix = entries >> shifts[length - 1]
            starts = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1]))
            total, prefix = np.add.reduceat(counts, starts), prefix[starts]
            whole = prefix & ((1 << BITS) - 1) > 0
            total, prefix = total[whole], prefix[whole]
            words = [prefix >> BITS * (length - 1 - i) & ((1 << BITS) - 1) for i in range(length)]
            place = hashes[words[0]]
            if length > 1:
                place = place * 31 + hashes[words[1]]
            if length > 2:
                place = place * 31 + hashes[words[2]] % SPREAD
            names.append(pc.binary_join_element_wise(*(text.take(pa.array(w)) for w in words), pa.scalar(b" ", pa.large_binary())))
            totals.append(total)
            places.append((place ^ place >> 17) % parts)
        place, total = np.concatenate(places), np.concatenate(totals)
        by_place = np.argsort(place, kind="stable")
        place, total = place[by_place], total[by_place]
        name = pa.concat_arrays(names).take(pa.array(by_place))
        starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        bounds = pa.array(np.append(starts, len(place)), pa.int64())
        lines = pc.binary_join(pa.LargeListArray.from_arrays(bounds, name), pa.scalar(b"\n", pa.large_binary()))
        packer = zstandard.ZstdCompressor(level=1)
        for at, run, n in zip(place[starts].tolist(), lines, np.split(total, starts[1:]), strict=True):
            yield at, packer.compress(run.as_py()), packer.compress(n.tobytes())


def phrase_counts(docs: DataFrame, text_col: str, lang_col: str, least_count: int) -> DataFrame:
    """(lang, phrase, n): every run of 1 to 3 words that occurs least_count times or more in its language.

    A row without a phrase holds part of the number of all words of the language.
    """
    parts = max(docs.rdd.getNumPartitions() * PARTITIONS_PER_SPLIT, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def written(lang: str, trie: PhraseTrie) -> Iterator[pa.RecordBatch]:
        for at, phrases, counts in trie.spill(parts):
            columns = [pa.array([at], pa.int32()), pa.array([lang]), pa.array([phrases]), pa.array([counts])]
            yield pa.RecordBatch.from_arrays(columns, ["part", "lang", "phrases", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: defaultdict[str, PhraseTrie] = defaultdict(PhraseTrie)
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                trie = tries[lang.as_py()]
                for piece in (text.as_py() or "").encode("utf-8", "surrogatepass").translate(FOLDED).split(b"\n"):
                    words = piece.split()
                    while len(words) > PENDING:
                        trie.add_part(words[: PENDING + 2], PENDING)
                        words = words[PENDING:]
                        if trie.size > TRIE_ENTRIES:
                            yield from written(lang.as_py(), trie)
                    trie.add(words)
                    if trie.size > TRIE_ENTRIES:
                        yield from written(lang.as_py(), trie)
                if sum(t.size for t in tries.values()) > TRIE_ENTRIES:
                    largest = max(tries, key=lambda name: tries[name].size)
                    yield from written(largest, tries[largest])
        for lang, trie in tries.items():
            yield from written(lang, trie)

    def merge(runs: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        phrases, counts = [], []
        for names, numbers in zip(runs.column("phrases"), runs.column("counts"), strict=True):
            phrases.append(pc.split_pattern(pa.array([unpack(names.as_py())], pa.large_string()), "\n").flatten())
            counts.append(np.frombuffer(unpack(numbers.as_py()), dtype=np.int64))
        whole = pa.table({"phrase": pa.chunked_array(phrases), "n": pa.array(np.concatenate(counts))})
        merged = whole.group_by("phrase").aggregate([("n", "sum")]).rename_columns(["phrase", "n"])
        words = pc.sum(merged.filter(pc.invert(pc.match_substring(merged["phrase"], " ")))["n"]).as_py() or 0
        often = merged.filter(pc.greater_equal(merged["n"], least_count))
        return pa.table(
            {
                "lang": pa.array([runs.column("lang")[0].as_py()] * (len(often) + 1)),
                "phrase": pa.array([None, *often["phrase"].to_pylist()], pa.string()),
                "n": pa.array([words, *often["n"].to_pylist()], pa.int64()),
            }
        )

    texts = docs.select(F.col(text_col), F.coalesce(F.col(lang_col), F.lit("und")))
    return texts.mapInArrow(count, RUN).groupBy("part", "lang").applyInArrow(merge, "lang string, phrase string, n bigint")


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    least_count: int = 10,
    cover_percent: int = 50,
    top: int = 2_000,
) -> DataFrame:
    """The top phrases of 2 or 3 words of each language, by how much more often they occur than chance has it.

    Texts are split at sentence marks and line ends, then at spaces and tabs, with A-Z in
    lower case. A phrase that occurs a times is cut into two parts that occur l and r
    times; its score is a * a / (l * r) in millionths, for the cut that makes it lowest. A
    phrase is left out if a longer one around it occurs cover_percent as often or more.
    Returns lang (``und`` for NULL), rank, phrase, a, l, r, n (all words of the language)
    and score. Ties go to the more frequent phrase, then to the lower one in byte order.
    NULL texts are empty, repeated rows count each time, an empty table gives an empty result.
    """
    counted = saved(phrase_counts(docs, text_col, lang_col, least_count), "phrases")
    words = counted.where("phrase is null").groupBy("lang").agg(F.sum("n").alias("n"))
    known = counted.where("phrase is not null").select("lang", "phrase", F.col("n").alias("a"))
    parts = F.split("phrase", " ")
    long = known.where(F.instr("phrase", " ") > 0).withColumn("size", F.size(parts))

    inner = F.explode(F.array(F.array_join(F.slice(parts, 1, 2), " "), F.array_join(F.slice(parts, 2, 2), " ")))
    around = long.where("size = 3").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    free = long.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < cover_percent * F.col("a"))
    )
    cuts = free.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice(parts, F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice(parts, F.col("k") + 1, F.col("size")), " ").alias("tail"),
    )
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("a").alias(name)), ["lang", part])
    scored = cuts.withColumn("score", _score()).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = scored.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    few = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*best))).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _score() -> Column:
    """a * a / (l * r) in millionths, rounded down, without overflow."""
    return F.expr("(cast(a as decimal(19)) * a * 1000000bd) div (cast(l as decimal(19)) * r)").cast("bigint")
