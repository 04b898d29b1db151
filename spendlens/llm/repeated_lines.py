"""Removes lines that stand in many documents, such as menus, notices and licence text.

Lines are never joined with lines. The distinct ones are reduced to 128-bit hashes and indexed in shards,
each with a minimal perfect hash function: some three bits a line that number the shard's lines from 0 on
without storing them. Behind the numbers stand plain arrays with a fingerprint, the number of documents and
the document that keeps the line. Documents send the hashes of their lines to the shards, which look them
up in the arrays, and get back the lines to drop.

A line in a third of all documents would be asked for that often in one shard. Shards know how many
questions await them, so busy ones are copied and the documents are spread over the copies.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.bytescan import breaks, mix
from spendlens.llm.exact_copies import LOWER, UPPER
from spendlens.session import persist_table

#: Bytes of text whose lines share a shard, and questions that one copy of a shard answers.
SHARD_BYTES, COPY_QUESTIONS = 1 << 24, 1 << 18
#: The white space that is stripped from both ends of a line.
_SPACE = " \t\n\x0b\x0c\r"

#: Stands for a null doc_id; smaller than any other.
_NOBODY = -(2**63)


class PerfectHash(NamedTuple):
    """Numbers a fixed set of keys from 0 on, each a pair of 64-bit hashes.

    Every level is a bitmap. A key sets a bit of the first level where no other key of the set wants the
    same one; the rest try again on the next level. A key's number is the count of bits before its own.
    """

    levels: list[np.ndarray]

    @staticmethod
    def _cells(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(first ^ mix(second + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, first: np.ndarray, second: np.ndarray) -> "PerfectHash":
        """`first` and `second` must not repeat as pairs."""
        levels = []
        while len(first):
            size = 8 * (len(first) * 3 // 16 + 1)
            cell = cls._cells(first, second, len(levels), size)
            alone = np.bincount(cell, minlength=size) == 1
            levels.append(np.packbits(alone))
            first, second = first[~alone[cell]], second[~alone[cell]]
        return cls(levels)

    def number(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The keys' numbers; any number, or -1, for other keys."""
        numbers, rest, before = np.full(len(first), -1), np.arange(len(first)), 0
        for level, bits in enumerate(self.levels):
            cell = self._cells(first[rest], second[rest], level, 8 * len(bits))
            set_ = np.unpackbits(bits).astype(bool)
            hit = set_[cell]
            numbers[rest[hit]] = before + np.cumsum(set_)[cell[hit]] - 1
            before, rest = before + int(set_.sum()), rest[~hit]
        return numbers


class Shard(NamedTuple):
    """What the lines of one shard are looked up in."""

    keys: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def build(cls, first: np.ndarray, second: np.ndarray, counts: np.ndarray, keepers: np.ndarray) -> "Shard":
        keys = PerfectHash.build(first, second)
        order = np.argsort(keys.number(first, second))
        return cls(keys, (second[order] >> np.uint64(32)).astype(np.uint32), np.minimum(counts[order], 2**32 - 1).astype(np.uint32), keepers[order])

    def look_up(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many documents hold each line, 0 if unknown, and which one keeps it."""
        number = self.keys.number(first, second)
        if not len(self.counts):
            return np.zeros(len(first), np.int64), number
        known = (number >= 0) & (self.fingerprints[number] == (second >> np.uint64(32)).astype(np.uint32))
        return np.where(known, self.counts[number], 0), self.keepers[number]

    def pack(self) -> dict[str, object]:
        return {"levels": [x.tobytes() for x in self.keys.levels], "fingerprints": self.fingerprints.tobytes(),
                "counts": self.counts.tobytes(), "keepers": self.keepers.tobytes()}

    @classmethod
    def unpack(cls, row: dict) -> "Shard":
        read = lambda name, kind: np.frombuffer(row[name], kind)
        return cls(PerfectHash([np.frombuffer(x, np.uint8) for x in row["levels"]]), read("fingerprints", np.uint32), read("counts", np.uint32), read("keepers", np.int64))


_SHARD = "levels array<binary>, fingerprints binary, counts binary, keepers binary"


def _lines(docs: DataFrame, least_length: int) -> DataFrame:
    """`doc_id`, `id`, `hash`, and the place and hashes of every line long enough to count; `fresh` marks its first place in a text."""
    key = lambda line: F.translate(F.btrim(line, F.lit(_SPACE)), UPPER, LOWER)
    long_enough = lambda line, value: F.when(F.length(key(line)) >= least_length, value)
    lines = F.split("text", "\n", -1)
    docs = docs.select("doc_id", "id", "hash", F.transform(lines, lambda x: long_enough(x, F.xxhash64(key(x)))).alias("first"),
                       F.transform(lines, lambda x: long_enough(x, F.xxhash64(F.lit(1), key(x)))).alias("second"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("first").value_lengths().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first, second = (batch.column(c).flatten() for c in ("first", "second"))
            keep = np.flatnonzero(first.is_valid().to_numpy(zero_copy_only=False))
            row, place = row[keep], place[keep]
            first, second = (c.fill_null(0).to_numpy()[keep] for c in (first, second))
            order = np.lexsort((place, second, first, row))
            fresh = np.zeros(len(row), bool)
            fresh[order[breaks(row[order], first[order], second[order])[:-1]]] = True
            own = batch.select(["doc_id", "id", "hash"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*own.columns, *map(pa.array, (place, first, second, fresh))], ["doc_id", "id", "hash", "place", "first", "second", "fresh"])

    return docs.mapInArrow(spread, "doc_id long, id long, hash long, place long, first long, second long, fresh boolean")


def index_lines(lines: DataFrame, shards: int) -> DataFrame:
    """One packed Shard per row, with its number and the questions it will get."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, waiting = None, []

        def settle() -> Iterator[pa.RecordBatch]:
            if now is not None:
                first, second, counts, keepers = map(np.concatenate, zip(*waiting, strict=True))
                shard = Shard.build(first.view(np.uint64), second.view(np.uint64), counts, keepers)
                yield pa.RecordBatch.from_pylist([{"shard": now, "questions": int(counts.sum()), **shard.pack()}])

        for batch in batches:
            shard, *columns = (batch.column(c).to_numpy() for c in ("shard", "first", "second", "documents", "keeper"))
            cut = breaks(shard) if len(shard) else [0]
            for a, b in zip(cut[:-1], cut[1:], strict=True):
                if shard[a] != now:
                    yield from settle()
                    now, waiting = int(shard[a]), []
                waiting.append([c[a:b] for c in columns])
        yield from settle()

    per = lines.where("fresh").groupBy("first", "second").agg(F.count("*").alias("documents"), F.coalesce(F.max("doc_id"), F.lit(_NOBODY)).alias("keeper"))
    per = per.withColumn("shard", F.pmod("first", F.lit(shards))).repartition("shard").sortWithinPartitions("shard")
    return per.mapInArrow(build, f"shard long, questions long, {_SHARD}")


def drop_repeated_lines(docs: DataFrame, least_documents: int = 3, least_length: int = 20) -> DataFrame:
    """Drop the lines found in at least `least_documents` documents, except in the one with the largest doc_id.

    Takes `doc_id` (integer) and `text`; other columns are ignored. Lines end at \\n and are equal if they are
    so without ASCII white space at their ends and with A-Z lower-cased; those of fewer than `least_length`
    characters always stay. Returns `doc_id`, `n_lines`, `n_dropped` and `kept`, the other lines joined again.
    A null or empty text is one empty line. Each row is a document, also where rows repeat; rows that
    share the largest doc_id all keep the line, and a null doc_id does only where no other holds it.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumns({"id": F.coalesce("doc_id", F.lit(0)), "hash": F.xxhash64("doc_id", "text")})
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + total // SHARD_BYTES
    lines = persist_table(_lines(docs, least_length), "lines")
    index = persist_table(index_lines(lines, shards), "line-index")
    index = index.withColumn("copies", 1 + F.floor(F.col("questions") / COPY_QUESTIONS))

    def answer(questions: pa.Table, shard: pa.Table) -> pa.Table:
        first, second, doc = (questions[c].to_numpy() for c in ("first", "second", "doc"))
        counts, keeper = Shard.unpack(shard.to_pylist()[0]).look_up(first.view(np.uint64), second.view(np.uint64))
        return questions.select(["id", "hash", "place"]).filter(pa.array((counts >= least_documents) & (keeper != doc)))

    questions = lines.withColumn("shard", F.pmod("first", F.lit(shards))).join(index.select("shard", "copies"), "shard")
    questions = questions.select("shard", F.pmod(F.xxhash64("hash", "place"), "copies").alias("copy"), "id", "hash", "place", "first", "second",
                                 F.coalesce("doc_id", F.lit(_NOBODY)).alias("doc"))
    copied = index.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))).drop("questions", "copies")
    dropped = questions.groupBy("shard", "copy").cogroup(copied.groupBy("shard", "copy")).applyInArrow(answer, "id long, hash long, place long")
    dropped = dropped.groupBy("id", "hash").agg(F.collect_set("place").alias("places"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_lines, n_dropped, kept = [], [], []
            for text, places in zip(*(batch.column(c).to_pylist() for c in ("text", "places")), strict=True):
                n_lines.append(text.count("\n") + 1)
                n_dropped.append(len(places or ()))
                if places:
                    gone = set(places)
                    text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)
                kept.append(text)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.string())],
                                             ["doc_id", "n_lines", "n_dropped", "kept"])

    rows = docs.join(dropped, ["id", "hash"], "left").select("doc_id", "text", "places")
    return rows.mapInArrow(strip, "doc_id long, n_lines long, n_dropped long, kept string")


def repeated_line_report(spark, base: str) -> DataFrame:
    """For each document: its lines, those dropped because three or more documents have them, and a digest of the rest."""
    kept = drop_repeated_lines(spark.read.parquet(f"{base}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
