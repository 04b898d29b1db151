"""Mines phrases whose words occur together far more often than by chance.

The corpus is parsed into overlapping chunks first. A chunk starts at a word chosen by its hash and ends
with the few words behind the next such word, so equal passages fall into equal chunks wherever they
stand. Distinct chunks form a dictionary with their frequencies, and word sequences are counted inside
the dictionary, weighted by these. A sequence belongs to the chunk in whose own part it starts; the words
that a chunk shares with the next one only complete it, so nothing is counted twice.

Most sequences are rare. A first pass counts hashes of words and word pairs, in few bytes each, and keeps
a bitmap of those that reach the threshold. A second pass does the same for longer sequences made of them,
since the larger a corpus, the more of these are rare although their pairs are not. Only what the bitmap
holds is then counted as text, which is exact: a shared bit can let a rare sequence through, but never hide
a frequent one.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.llm.bytescan import LOWER, TextSlice, breaks, prefix_sums, range_hashes, slices, word_hashes, words
from spendlens.session import persist_table

#: One word in so many starts a new chunk.
CHUNK_WORDS = 16
#: The bitmap of frequent hashes has 2**BITMAP_BITS bits (16 MB).
BITMAP_BITS = 27
#: Sequences, and four times as many of the smaller hashes, that a task gathers before it adds up equal ones.
#: Spark adds up the rest, and can spill it; a task's own memory stays near 100 MB.
GATHERED = 1 << 19

_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_WORD = ~_BREAK & ~np.isin(np.arange(256), list(b" \t"))
_PLAIN = ~np.isin(np.arange(256), list(b" \n"))


def _parse(part: TextSlice, overlap: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """For each chunk: its text's index, its own words, and its words, ended by a space or, before a break, a line end."""
    data = LOWER[part.data]
    starts, ends, firsts = words(part, _WORD)
    n, size = len(starts), ends - starts
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64), []
    seen = np.concatenate([[0], np.cumsum(_BREAK[data])])
    broken = np.append(seen[starts[1:]] > seen[ends[:-1]], True)
    stops = np.cumsum(size + 1) - 1
    plain = np.empty(stops[-1] + 1, np.uint8)
    plain[stops] = np.where(broken, 10, 32)
    plain[np.arange(size.sum()) + np.repeat(np.arange(n), size)] = data[_WORD[data]]
    chosen = word_hashes(data, starts, ends) % np.uint64(CHUNK_WORDS) == 0
    chosen[firsts[:-1][np.diff(firsts) > 0]] = True
    heads = np.flatnonzero(chosen)
    text = np.searchsorted(firsts, heads, "right") - 1
    following = np.append(heads[1:], n)
    last = np.minimum(following + overlap, firsts[text + 1]) - 1
    plain = plain.tobytes()
    return text, following - heads, [plain[a:b] for a, b in zip((stops - size)[heads].tolist(), stops[last].tolist(), strict=True)]


def _dictionary(docs: DataFrame, longest: int) -> DataFrame:
    """The distinct chunks of each `lang`, with their own words and frequency."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                text, own, chunks = _parse(part, longest - 1)
                lang = batch.column("lang").take(pa.array(text + part.first))
                yield pa.RecordBatch.from_arrays([lang, pa.array(own), pa.array(chunks, pa.binary()).cast(pa.string())], ["lang", "own", "chunk"])

    parsed = docs.mapInArrow(parse, "lang string, own long, chunk string")
    return parsed.groupBy("lang", "own", "chunk").agg(F.count("*").alias("frequency"))


class _Sequences(NamedTuple):
    """The words of a slice of chunks, the weight of each, and for each length the words at which a counted sequence starts."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    weight: np.ndarray
    hashes: np.ndarray
    at: list[np.ndarray]


def _sequences(batch: pa.RecordBatch, part: TextSlice, longest: int) -> _Sequences:
    starts, ends, firsts = words(part, _PLAIN)
    counts = np.diff(firsts)
    row = np.repeat(np.arange(len(counts)), counts)
    column = lambda name: batch.column(name).to_numpy()[part.first : part.first + len(counts)][row]
    good = np.arange(len(starts)) - firsts[:-1][row] < column("own")
    joined = np.zeros(len(starts) + 1, bool)
    joined[: len(starts) - 1] = (part.data[ends[:-1]] == 32) & (row[1:] == row[:-1])
    at = []
    for k in range(longest):
        at.append(np.flatnonzero(good))
        good = good & joined[np.minimum(np.arange(len(starts)) + k, len(starts))]
    return _Sequences(starts, ends, row, column("frequency"), prefix_sums(word_hashes(part.data, starts, ends)), at)


def _holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cell = hashes >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[(cell >> np.uint64(3)).astype(np.int64)] >> (7 - (cell & np.uint64(7))).astype(np.uint8)) & 1 == 1


def _possible(s: _Sequences, bitmap: np.ndarray) -> list[np.ndarray]:
    """For each length, the words at which a sequence starts whose words and pairs are in the bitmap."""
    word, pair = (_holds(bitmap, range_hashes(s.hashes, at, at + k + 1)) for k, at in enumerate((np.arange(len(s.starts)), np.arange(len(s.starts) - 1))))
    return [first[word[first] if size == 1 else np.logical_and.reduce([pair[first + k] for k in range(size - 1)])] for size, first in enumerate(s.at, 1)]


def _frequent(chunks: DataFrame, sizes: range, least: int, buckets: int, known: Broadcast | None = None) -> np.ndarray:
    """Packed bitmap of the hashes of sequences of `sizes` words that occur at least `least` times (up to 255).

    With a bitmap of frequent words and pairs, `known`, only sequences made of these are counted.
    """
    shift = np.uint64(64 - (buckets.bit_length() - 1))

    def add_up(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        cut = breaks(hashes)[:-1]
        return hashes[cut], np.minimum(np.add.reduceat(counts, cut, dtype=np.int64), least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0

        def settle() -> Iterator[pa.RecordBatch]:
            if not held:
                return
            hashes, counts = add_up(*map(np.concatenate, zip(*waiting, strict=True)))
            bucket = hashes >> shift
            cut = breaks(bucket)
            low = (hashes >> (shift - np.uint64(32))).astype(np.uint32)
            blobs = [[x[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)] for x in (low, counts.astype(np.uint8))]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[cut[:-1]].astype(np.int64)), *map(pa.array, blobs)], ["bucket", "low", "counts"])

        for batch in batches:
            for part in slices(batch.column("chunk")):
                s = _sequences(batch, part, sizes[-1])
                starts = _possible(s, known.value) if known else s.at
                for size in sizes:
                    at = starts[size - 1]
                    waiting.append((range_hashes(s.hashes, at, at + size), np.minimum(s.weight[at], least).astype(np.uint8)))
                    held += len(at)
                if held > 4 * GATHERED:
                    yield from settle()
                    waiting, held = [], 0
        yield from settle()

    cells = (1 << BITMAP_BITS) // buckets

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, waiting = None, []

        def settle() -> Iterator[pa.RecordBatch]:
            if now is not None:
                low, counts = map(np.concatenate, zip(*waiting, strict=True))
                low, counts = add_up(low, counts)
                bits = np.zeros(cells, bool)
                bits[low[counts >= least] >> np.uint32(32 - (cells.bit_length() - 1))] = True
                yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([np.packbits(bits).tobytes()])], ["bucket", "bits"])

        for batch in batches:
            for bucket, low, counts in zip(*(batch.column(c) for c in ("bucket", "low", "counts")), strict=True):
                if bucket.as_py() != now:
                    yield from settle()
                    now, waiting = bucket.as_py(), []
                waiting.append((np.frombuffer(low.as_buffer(), np.uint32), np.frombuffer(counts.as_buffer(), np.uint8)))
        yield from settle()

    found = chunks.mapInArrow(count, "bucket long, low binary, counts binary").repartition("bucket").sortWithinPartitions("bucket")
    bitmap = np.zeros((buckets, cells // 8), np.uint8)
    for r in found.mapInArrow(merge, "bucket long, bits binary").collect():
        bitmap[r["bucket"]] = np.frombuffer(r["bits"], np.uint8)
    return bitmap.ravel()


_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int64()), ("n", pa.int64())])


def _added_up(found: Iterator[pa.Table], most: int) -> Iterator[pa.RecordBatch]:
    """Add up `n` of equal sequences, as far as that leaves about `most` of them; otherwise they are passed on.

    Arrow groups strings several times faster than the large strings that phrases are cut into.
    """
    waiting, held = [], 0

    def add_up() -> pa.Table:
        sums = pa.concat_tables(waiting).group_by(["lang", "phrase", "words"], use_threads=False).aggregate([("n", "sum")])
        return sums.rename_columns(["lang", "phrase", "words", "n"])

    for table in found:
        waiting.append(table.cast(_COUNTS))
        held += len(table)
        if held > most:
            waiting, held = [add_up()], 0
            if len(waiting[0]) > most:
                yield from waiting[0].to_batches()
                waiting = []
    if waiting:
        yield from add_up().to_batches()


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """`lang`, `phrase`, `words` and `n` of every sequence of up to `longest` words found at least `least` times.

    A row with an empty phrase has the number of all words of the language.
    """
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    chunks = persist_table(_dictionary(docs, longest), "chunks")
    total = chunks.agg(F.sum(F.octet_length("chunk"))).first()[0] or 0
    # A bucket holds the hashes of some 4 MB of text.
    buckets = 1 << int(np.clip(np.ceil(np.log2(max(total, 1) / (1 << 22))), 6, 20))
    share = docs.sparkSession.sparkContext.broadcast
    bitmap = share(_frequent(chunks, range(1, 3), min(least, 255), buckets))
    if longest > 2:
        pairs = bitmap
        bitmap = share(pairs.value | _frequent(chunks, range(3, longest + 1), min(least, 255), buckets, pairs))
        pairs.destroy()

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for part in slices(batch.column("chunk")):
                s = _sequences(batch, part, longest)
                lang = batch.column("lang").slice(part.first, len(part.offsets) - 1).dictionary_encode()
                for size, first in enumerate(_possible(s, bitmap.value), 1):
                    if size > 2:
                        first = first[_holds(bitmap.value, range_hashes(s.hashes, first, first + size))]
                    last = first + size - 1
                    length = s.ends[last] - s.starts[first]
                    offsets = np.concatenate([[0], np.cumsum(length)])
                    data = part.data[np.arange(offsets[-1]) + np.repeat(s.starts[first] - offsets[:-1], length)]
                    phrase = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
                    row = pa.array(s.row[first])
                    yield pa.table({"lang": pc.take(lang, row).cast(pa.string()), "phrase": phrase, "words": np.full(len(first), size), "n": s.weight[first]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _added_up(frequent(batches), GATHERED)

    counts = chunks.mapInArrow(count, "lang string, phrase string, words long, n long")
    counts = counts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("frequency")).alias("n"))
    return counts.union(totals.select("lang", F.lit(""), F.lit(0).cast("long"), "n"))


def _part(first: Column, size: Column) -> Column:
    """Some words of `phrase`, split into `_words`, joined again."""
    return F.array_join(F.slice("_words", first, size), " ")


def mine_collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The `top` phrases of each language by how tightly their words belong together.

    Takes `text` and `lang` (null: `und`); other columns are ignored. A-Z count as lower case. Phrases lie
    between stops (`.,;:!?` and line ends) and have 2 to `longest` words and at least `least` occurrences.
    Cut in two, a phrase found `a` times has parts found `l` and `r` times and scores a * a / (l * r), in
    millionths; its weakest cut counts. A phrase inside a longer one that makes up at least `covered_percent`
    of its occurrences is dropped. Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` (words of the language)
    and `score`. Null and empty texts have no words; repeated rows count each; no rows give no rows.
    """
    counts = persist_table(phrase_counts(docs, longest, least), "phrases")
    phrases = counts.where("words >= 2").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("_words"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "words", "a", "k", _part(F.lit(1), F.col("k")).alias("head"), _part(F.col("k") + 1, F.size("_words")).alias("tail"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
    wide = lambda c: F.col(c).cast("decimal(16,0)")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (wide("a") * wide("a")), wide("l") * wide("r"))
    weakest = cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("_cut"))

    inner = phrases.where("words > 2").select("lang", "_words", F.col("a").alias("longer"), F.explode(F.sequence(F.lit(2), F.col("words").cast("int") - 1)).alias("size"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.size("_words") - F.col("size") + 1)).alias("first"))
    inner = inner.select("lang", _part(F.col("first"), F.col("size")).alias("phrase"), "longer").groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = weakest.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))

    order = W.partitionBy("lang").orderBy(F.desc("_cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "_cut.l", "_cut.r", "n", F.col("_cut.score").cast("long").alias("score"))


def collocation_report(spark, base: str) -> DataFrame:
    """The 2,000 tightest phrases of two or three words in each language."""
    return mine_collocations(spark.read.parquet(f"{base}/documents.parquet"))
