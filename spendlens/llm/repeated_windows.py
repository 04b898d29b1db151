"""Removes passages that repeat an earlier one, for windows of consecutive words.

A count-min sketch of short word runs comes first. A window occurs at most as often as any run of
words inside it, so the smallest of these estimates never falls below the window's true count, and
windows estimated unique are left out of the exact pass without losing a repeat. The exact pass
groups the remaining windows by their 96-bit hashes; each window keeps its earliest occurrence.

Windows travel in runs: neighbours that share their smallest word run (their anchor) form one row,
and equal windows always share it. Equal runs of one batch are merged before the shuffle, so a
passage that stands in a third of all documents reaches a task once per batch, not once per document.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm import sketch
from spendlens.llm.bytescan import (
    NOT_SPACE,
    TextSlice,
    breaks,
    covered,
    prefix_sums,
    range_hashes,
    run_hashes,
    slices,
    sliding_argmin,
    window_starts,
    word_hashes,
    words,
)

#: Words of the runs that the sketch counts, for windows at least so long.
RUN_WORDS = 6


class _Windows(NamedTuple):
    """Windows of a slice that may occur more than once: first word, text and smallest word run of each."""

    at: np.ndarray
    text: np.ndarray
    anchors: np.ndarray
    firsts: np.ndarray
    sums: np.ndarray


def _run_hashes(part: TextSlice, run: int) -> np.ndarray:
    starts, ends, firsts = words(part, NOT_SPACE)
    return run_hashes(prefix_sums(word_hashes(part.data, starts, ends)), run)[window_starts(firsts, run)]


def _windows(part: TextSlice, length: int, run: int, bitmap: np.ndarray, bits: int) -> _Windows:
    starts, ends, firsts = words(part, NOT_SPACE)
    sums = prefix_sums(word_hashes(part.data, starts, ends))
    runs = run_hashes(sums, run)
    unique = np.concatenate([[0], np.cumsum(~sketch.may_repeat(bitmap, runs, bits))])
    at = window_starts(firsts, length)
    at = at[unique[at + length - run + 1] == unique[at]]
    anchors = runs[sliding_argmin(runs, length - run + 1)[at]]
    return _Windows(at, np.searchsorted(firsts, at, "right") - 1, anchors, firsts, sums)


def remove_repeated_windows(docs: DataFrame, length: int = 20) -> DataFrame:
    """Drop every word covered by a window of `length` words that also starts earlier.

    Takes `doc_id` (integer) and `text`; other columns are ignored. Earlier means a smaller doc_id, or
    the same document and an earlier word. Returns `doc_id`, `n_words`, `n_removed` and `kept`, the
    other words joined by single spaces. Null and empty texts have no words, and texts shorter than a
    window lose none. Rows equal in doc_id and text count as one document and get equal results; rows
    that share only the doc_id are taken in an arbitrary but fixed order. No rows give no rows.
    """
    run = min(RUN_WORDS, length)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    bits = sketch.sketch_bits(docs, 6)
    bitmap = docs.sparkSession.sparkContext.broadcast(sketch.repeated_cells(docs.select("text"), sketch.of_texts(lambda part: _run_hashes(part, run)), bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("doc_id").fill_null(-(2**63)).to_numpy(), batch.column("row").to_numpy()
            found = []
            for part in slices(batch.column("text")):
                w = _windows(part, length, run, bitmap.value, bits)
                if not len(w.at):
                    continue
                starts, ends, _ = words(part, NOT_SPACE)
                hashes = range_hashes(w.sums, w.at, w.at + length)
                second = range_hashes(prefix_sums(word_hashes(part.data, starts, ends, 1)), w.at, w.at + length)
                cut = breaks(w.text, w.anchors, w.at - np.arange(len(w.at)))
                head = cut[:-1]
                text = w.text[head] + part.first
                content = range_hashes(prefix_sums(hashes), head, cut[1:])
                found.append((content, ids[text], rows[text], w.at[head] - w.firsts[w.text[head]], w.anchors[head], np.diff(cut), hashes, second))
            if not found:
                continue
            key, doc, row, first, anchor, size, hashes, second = map(np.concatenate, zip(*found, strict=True))
            offsets = np.concatenate([[0], np.cumsum(size)])
            order = np.lexsort((first, row, doc, key))
            keep = np.sort(order[breaks(key[order])[:-1]])
            picked = np.repeat(offsets[keep] - np.concatenate([[0], np.cumsum(size[keep])[:-1]]), size[keep]) + np.arange(size[keep].sum())
            lists = np.concatenate([[0], np.cumsum(size[keep])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor[keep].view(np.int64)), pa.array(doc[keep]), pa.array(row[keep]), pa.array(first[keep]),
                    pa.ListArray.from_arrays(pa.array(lists), pa.array(hashes[picked].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(lists), pa.array((second[picked] >> np.uint64(32)).astype(np.uint32).view(np.int32))),
                ],
                ["anchor", "doc", "row", "first", "hashes", "second"],
            )

    def earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            size = np.diff(batch.column("hashes").offsets.to_numpy())
            spread = [np.repeat(batch.column(c).to_numpy(), size) for c in ("doc", "row", "first")]
            spread[2] = spread[2] + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            found.append((*spread, batch.column("hashes").flatten().to_numpy(), batch.column("second").flatten().to_numpy()))
        if not found:
            return
        doc, row, first, hashes, second = map(np.concatenate, zip(*found, strict=True))
        order = np.lexsort((first, row, doc, second, hashes))
        keep = order[breaks(hashes[order], second[order])[:-1]]
        keep = keep[np.lexsort((first[keep], row[keep], doc[keep]))]
        row, first = row[keep], first[keep]
        cut = breaks(row, first - np.arange(len(first)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(row[cut[:-1]]), pa.array(first[cut[:-1]]), pa.array(first[cut[1:] - 1] + 1)], ["row", "first", "last"]
        )

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("stay")
            n_words, n_removed, kept = [], [], []
            for part in slices(batch.column("text")):
                w = _windows(part, length, run, bitmap.value, bits)
                n, total = len(part.offsets) - 1, int(w.firsts[-1])
                own = spans.slice(part.first, n)
                flat, base = own.flatten(), np.repeat(w.firsts[:-1], own.value_lengths().fill_null(0).to_numpy())
                first = covered(total, base + flat.field("first").to_numpy(), base + flat.field("last").to_numpy())
                again = w.at[~first[w.at]]
                gone = covered(total, again, again + length)
                data = part.data.tobytes()
                removed = np.add.reduceat(np.append(gone, False), w.firsts[:-1], dtype=np.int64) * (np.diff(w.firsts) > 0)
                for k in range(n):
                    text = data[part.offsets[k] : part.offsets[k + 1]].translate(_SPACES).split(b" ")
                    text = [x for x in text if x]
                    if removed[k]:
                        text = [text[i] for i in np.flatnonzero(~gone[w.firsts[k] : w.firsts[k + 1]])]
                    kept.append(b" ".join(text).decode())
                n_words.append(np.diff(w.firsts))
                n_removed.append(removed)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate([*n_words, []]).astype(np.int64)),
                 pa.array(np.concatenate([*n_removed, []]).astype(np.int64)), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    runs = docs.mapInArrow(candidates, "anchor long, doc long, row long, first long, hashes array<long>, second array<int>")
    stay = runs.repartition("anchor").mapInArrow(earliest, "row long, first long, last long")
    stay = stay.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("stay"))
    return (
        docs.join(stay, "row", "left").select("doc_id", "text", "stay")
        .mapInArrow(strip, "doc_id long, n_words long, n_removed long, kept string")
    )


#: Maps the white-space bytes to a space.
_SPACES = bytes(b if NOT_SPACE[b] else 32 for b in range(256))


def repeated_window_report(spark, base: str) -> DataFrame:
    """For each document: its words, those removed as repeats of earlier 20-word passages, and a digest of the rest."""
    kept = remove_repeated_windows(spark.read.parquet(f"{base}/documents.parquet"), 20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
