"""Removes strings of bytes that occur more than once anywhere in the corpus.

Repeats are found with a Burrows-Wheeler transform of many strings that is built column by column:
each round inserts one symbol of every string, from the right, and updates the sorted order of the
suffixes and the length of the prefix that each shares with its neighbour. The columns lie in a
temporary file that is read once, in order.

The strings are stretches of text around an anchor, the smallest hash in a window. Equal windows have
equal anchors at the same distance, so the strings are lined up by anchor, equal windows start in the
same column, and one order per column suffices: every symbol is inserted once, in linear time, where
a transform over whole documents would reread everything for each of its many thousand columns.
Anchors also deal the work out over tasks. A count-min sketch rules out windows that hold a unique
hash, and equal stretches of a batch are merged before the shuffle.
"""

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm import sketch
from spendlens.llm.bytescan import (
    BYTE_CODES,
    TextSlice,
    breaks,
    covered,
    prefix_sums,
    range_hashes,
    run_hashes,
    slices,
    sliding_argmin,
    window_starts,
)

#: The sketch counts hashes of so many bytes, and of those one in SAMPLE, chosen by their value.
RUN_BYTES, SAMPLE = 32, 16


def _sampled(part: TextSlice, run: int, sample: int) -> np.ndarray:
    hashes = run_hashes(prefix_sums(BYTE_CODES[0][part.data]), run)[window_starts(part.offsets, run)]
    return hashes[hashes % np.uint64(sample) == 0]


def _candidates(part: TextSlice, length: int, run: int, sample: int, bitmap: np.ndarray, bits: int):
    """Starts of windows that may occur more than once, their anchors, and all hashes and sums of the slice."""
    sums = prefix_sums(BYTE_CODES[0][part.data])
    hashes = run_hashes(sums, run)
    unique = np.zeros(len(hashes) + 1, np.int32)
    picked = np.flatnonzero(hashes % np.uint64(sample) == 0)
    unique[picked + 1] = ~sketch.may_repeat(bitmap, hashes[picked], bits)
    unique = np.cumsum(unique)
    at = window_starts(part.offsets, length)
    at = at[unique[at + length - run + 1] == unique[at]]
    return at, sliding_argmin(hashes, length - run + 1)[at], hashes, sums


def unique_windows(columns: np.ndarray, lows: np.ndarray, highs: np.ndarray, copied: np.ndarray, length: int):
    """Find windows that no other string has in the same column.

    `columns[c, i]` is the symbol of string i in column c, for lows[i] <= c < highs[i]. Returns the
    string and first column of each window of `length` symbols that neither another string has nor
    stands in a string marked as copied.
    """
    order, common = np.empty(0, np.int64), np.empty(0, np.int32)
    arriving = np.argsort(highs, kind="stable")
    arrivals = np.searchsorted(highs[arriving], np.arange(len(columns) + 2))
    found = []
    for c in range(len(columns) - 1, -1, -1):
        stay = np.flatnonzero(lows[order] <= c)
        if len(stay) < len(order):
            if len(stay):
                common = np.minimum.reduceat(common[: stay[-1] + 1], np.append(0, stay[:-1] + 1))
            order, common = order[stay], common[: len(stay)]
        new = arriving[arrivals[c + 1] : arrivals[c + 2]]
        if len(new):
            common = np.concatenate([np.zeros(len(new), np.int32), common])
            common[len(new) : len(new) + 1] = 0
            order = np.concatenate([new, order])
        if not len(order):
            continue
        symbols = columns[c][order]
        by_symbol = np.argsort(symbols, kind="stable")
        a, b = by_symbol[:-1], by_symbol[1:]
        shared = common[b] + 1
        apart = np.flatnonzero(b != a + 1)
        same = symbols[a] == symbols[b]
        apart = apart[same[apart]]
        if len(apart):
            ranges = np.stack([a[apart] + 1, b[apart] + 1], 1).ravel()
            shared[apart] = np.minimum.reduceat(np.append(common, 0), ranges)[::2] + 1
        order, common = order[by_symbol], np.append(np.int32(0), np.where(same, shared, 0)).astype(np.int32)
        alone = (common < length) & (np.append(common[1:], 0) < length) & (c + length <= highs[order]) & ~copied[order]
        if alone.any():
            found.append(np.stack([order[alone], np.full(alone.sum(), c)]))
    return np.concatenate(found, 1) if found else np.empty((2, 0), np.int64)


def _column_file(store, symbols: np.ndarray, sizes: np.ndarray, lows: np.ndarray, width: int) -> np.ndarray:
    """Write the strings to a file column by column."""
    columns = np.memmap(store, np.uint8, "w+", shape=(width, len(sizes)))
    ends = np.cumsum(sizes)
    for k in range(0, len(sizes), 4096):
        size = sizes[k : k + 4096]
        first = ends[k] - sizes[k]
        row = np.repeat(np.arange(len(size)), size)
        column = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - lows[k : k + 4096], size)
        block = np.zeros((len(size), width), np.uint8)
        block[row, column] = symbols[first : first + size.sum()]
        columns[:, k : k + 4096] = block.T
    return columns


def remove_repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Drop every byte covered by a string of `length` bytes that also starts anywhere else.

    Takes `doc_id` (integer) and `text`, read as UTF-8; other columns are ignored. "Anywhere else"
    includes the same document, at overlapping places too. Strings never cross documents. Returns
    `doc_id`, `n_bytes`, `spans` (maximal removed ranges, as byte offsets) and `kept`, the other bytes
    joined, which may cut a character. Null counts as empty, texts shorter than `length` stay whole, and
    repeated rows are documents of their own, so a repeated long text goes entirely.
    """
    run = min(RUN_BYTES, max(1, length // 4))
    sample = SAMPLE if length >= 200 else 1
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    bits = sketch.sketch_bits(docs, sample)
    counted = sketch.repeated_cells(docs.select("text"), sketch.of_texts(lambda part: _sampled(part, run, sample)), bits)
    bitmap = docs.sparkSession.sparkContext.broadcast(counted)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            seen: dict[int, int] = {}
            out: list[list] = [[], [], [], [], [], []]
            for part in slices(batch.column("text")):
                at, anchors, hashes, sums = _candidates(part, length, run, sample, bitmap.value, bits)
                if not len(at):
                    continue
                cut = breaks(anchors, at - np.arange(len(at)), np.searchsorted(part.offsets, at, "right"))
                starts, ends, anchors = at[cut[:-1]], at[cut[1:] - 1] + length, anchors[cut[:-1]]
                texts = np.searchsorted(part.offsets, starts, "right") - 1
                content = range_hashes(sums, starts, ends) ^ (anchors - starts).astype(np.uint64)
                data = part.data.tobytes()
                for key, anchor, text, start, end, place in zip(
                    content.tolist(), hashes[anchors].view(np.int64).tolist(), texts.tolist(), starts.tolist(), ends.tolist(),
                    (anchors - starts).tolist(), strict=True,
                ):
                    if key in seen:
                        out[4][seen[key]] = True
                        continue
                    seen[key] = len(out[0])
                    row = anchor, rows[part.first + text], start - part.offsets[text], place, False, data[start:end]
                    for column, value in zip(out, row, strict=True):
                        column.append(value)
            if out[0]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()), strict=True)],
                    ["anchor", "row", "first", "place", "copied", "bytes"],
                )

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch for batch in batches if batch.num_rows]
        if not found:
            return
        table = pa.Table.from_batches(found)
        wide = table["bytes"].cast(pa.large_binary())
        table = table.set_column(table.schema.get_field_index("bytes"), "bytes", wide).combine_chunks()
        strings = table["bytes"].chunk(0)
        offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset : strings.offset + len(strings) + 1]
        symbols = np.frombuffer(strings.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        sizes, place = np.diff(offsets), table["place"].to_numpy().astype(np.int64)
        lows = place.max() - place
        width = int((lows + sizes).max())
        with tempfile.TemporaryFile() as store:
            columns = _column_file(store, symbols, sizes, lows, width)
            which, column = unique_windows(columns, lows, lows + sizes, table["copied"].to_numpy(), length)
            del columns
        row, first = table["row"].to_numpy()[which], table["first"].to_numpy()[which] + column - lows[which]
        order = np.lexsort((first, row))
        row, first = row[order], first[order]
        if len(row):
            cut = breaks(row, first - np.arange(len(first)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[cut[:-1]]), pa.array(first[cut[:-1]]), pa.array(first[cut[1:] - 1] + 1)], ["row", "first", "last"]
            )

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_bytes, kept, counts, firsts, lasts = [], [], [], [], []
            for part in slices(batch.column("text")):
                at = _candidates(part, length, run, sample, bitmap.value, bits)[0]
                n, total = len(part.offsets) - 1, len(part.data)
                own = batch.column("alone").slice(part.first, n)
                flat, base = own.flatten(), np.repeat(part.offsets[:-1], own.value_lengths().fill_null(0).to_numpy())
                unique = covered(total, base + flat.field("first").to_numpy(), base + flat.field("last").to_numpy())
                at = at[~unique[at]]
                gone = covered(total, at, at + length)
                text = np.repeat(np.arange(n), np.diff(part.offsets))
                cut = breaks(gone, text) if total else np.zeros(1, np.int64)
                runs = np.flatnonzero(gone[cut[:-1]])
                start, end = cut[:-1][runs], cut[1:][runs]
                counts.append(np.bincount(text[start], minlength=n))
                firsts.append(start - part.offsets[text[start]])
                lasts.append(end - part.offsets[text[start]])
                n_bytes.append(np.diff(part.offsets))
                left = np.concatenate([[0], np.cumsum(~gone)])[part.offsets]
                data = part.data[~gone].tobytes()
                kept += [data[a:b] for a, b in zip(left[:-1].tolist(), left[1:].tolist(), strict=True)]
            if not n_bytes:
                continue
            counts, firsts, lasts, n_bytes = (np.concatenate(x) for x in (counts, firsts, lasts, n_bytes))
            spans = pa.StructArray.from_arrays([pa.array(firsts), pa.array(lasts)], ["first", "last"])
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_bytes), pa.ListArray.from_arrays(offsets, spans), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    found = docs.mapInArrow(stretches, "anchor long, row long, first long, place int, copied boolean, bytes binary")
    single = found.repartition("anchor").mapInArrow(alone, "row long, first long, last long")
    single = single.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("alone"))
    return (
        docs.join(single, "row", "left").select("doc_id", "text", "alone")
        .mapInArrow(strip, "doc_id long, n_bytes long, spans array<struct<first: long, last: long>>, kept binary")
    )


def repeated_span_report(spark, base: str) -> DataFrame:
    """For each document: its bytes, those removed as part of repeated 400-byte strings, and a digest of the rest."""
    out = remove_repeated_spans(spark.read.parquet(f"{base}/documents.parquet"), 400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["last"] - x["first"])
    return out.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
