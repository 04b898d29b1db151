"""Encodes texts as SentencePiece ids by sampling a segmentation, and decodes them again without loss.

All ways to cut a text into pieces form a lattice. A forward pass sums the probability of every path up
to each byte, and a backward pass samples one path from the end. The random numbers depend only on the
row's key and the place in its text, so that a run, a retry or another partitioning gives the same ids.

The lattice is built on bytes: spaces stand for SentencePiece's word marks, and every byte also has a
piece of its own, so any text can be written and comes back as it was. Texts are cut before spaces and
after line ends, which no piece crosses. Most chunks are short and are worked on side by side; those of
over CHUNK bytes, as in scripts without spaces, are walked one after the other, with sums in logarithms.
"""

import os
from bisect import bisect_right
from collections.abc import Iterator
from math import exp, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.bytescan import BASE, BYTE_CODES, TextSlice, breaks, mix, prefix_sums, range_hashes, slices

#: Bytes up to which the probability of any path fits a float.
CHUNK = 32
#: Probability of a byte's own piece; others follow Zipf's law by their rank, as the files hold ranks.
BYTE_WEIGHT = 1e-7


class Vocabulary(NamedTuple):
    """The bytes of each id, the id of each byte, and the other pieces by hash."""

    texts: list[bytes]
    of_byte: np.ndarray
    hashes: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model with byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts, of_byte, found = [], np.full(256, -1), {}
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k)
        if model.is_byte(k):
            texts.append(bytes([int(piece[3:5], 16)]))
            of_byte[texts[-1][0]] = k
        elif model.is_control(k) or model.is_unknown(k):
            texts.append(b"")
        else:
            texts.append(piece.replace("▁", " ").encode())
            found[texts[-1]] = k
    if (of_byte < 0).any():
        raise ValueError("the model has no byte fallback, so not every text could be encoded")
    data = np.frombuffer(b"".join(found), np.uint8)
    ends = np.cumsum([len(x) for x in found])
    starts = np.append(0, ends[:-1])
    hashes = range_hashes(prefix_sums(BYTE_CODES[0][data]), starts, ends)
    order = np.argsort(hashes)
    return Vocabulary(texts, of_byte, hashes[order], np.array(list(found.values()))[order], np.unique(ends - starts))


def _chunks(part: TextSlice) -> np.ndarray:
    """Starts of the chunks, and the end."""
    data = part.data
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == 32) & (data[:-1] != 32) | (data[:-1] == 10)
    cut[part.offsets] = True
    return np.flatnonzero(cut)


def _order(keys: np.ndarray) -> np.ndarray:
    """Stable order of small non-negative keys; numpy sorts plain numbers much faster than it finds an order."""
    bits = len(keys).bit_length()
    return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)


def _lattice(data: np.ndarray, sums: np.ndarray, start: np.ndarray, size: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, ...]:
    """The first node of each chunk; and of every piece that fits: tail and head node, id, weight, and the byte of its chunk where it ends."""
    base = np.cumsum(size + 1) - size - 1  # a node before each byte of a chunk, and one at its end
    byte = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    node, place, left = np.repeat(base, size) + byte, np.repeat(start, size) + byte, np.repeat(size, size) - byte
    edges = [(node, node + 1, words.of_byte[data[place]], np.full(len(node), BYTE_WEIGHT), byte + 1)]
    sieve = np.zeros(1 << 20, bool)
    sieve[(words.hashes >> np.uint64(44)).astype(np.int64)] = True
    for length in words.lengths.tolist():
        fits = np.flatnonzero(left >= length)
        hashes = range_hashes(sums, place[fits], place[fits] + length)
        maybe = np.flatnonzero(sieve[(hashes >> np.uint64(44)).astype(np.int64)])
        at = np.minimum(np.searchsorted(words.hashes, hashes[maybe]), len(words.hashes) - 1)
        right = words.hashes[at] == hashes[maybe]
        from_, ids = fits[maybe[right]], words.ids[at[right]]
        edges.append((node[from_], node[from_] + length, ids, 1 / (10.0 + ids), byte[from_] + length))
    return base, *map(np.concatenate, zip(*edges, strict=True))


def _draws(seed: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Random numbers from 0 to 1 for a step of each walk."""
    return (mix(seed + step + np.uint64(BASE)) >> np.uint64(11)).astype(np.float64) / 2**53


def _short_walks(data: np.ndarray, sums: np.ndarray, start: np.ndarray, size: np.ndarray, seed: np.ndarray, words: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Chunks of up to CHUNK bytes that have one more piece, and its id; from the last piece to the first."""
    _, first, chunk = np.unique(range_hashes(sums, start, start + size), return_index=True, return_inverse=True)
    size = size[first]
    base, tail, head, ids, weight, column = _lattice(data, sums, start[first], size, words)
    order = _order(column * (int(head.max()) + 1) + head)
    tail, head, ids, weight = tail[order], head[order], ids[order], weight[order]
    bounds = np.searchsorted(column[order], np.arange(1, CHUNK + 2))
    total = np.zeros(int((size + 1).sum()))
    total[base] = 1
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        weight[a:b] *= total[tail[a:b]]
        ends = breaks(head[a:b])[:-1] if b > a else np.empty(0, np.int64)
        if len(ends):
            total[head[a:b][ends]] = np.add.reduceat(weight[a:b], ends)
    order = _order(head)
    tail, head, ids, weight = tail[order], head[order], ids[order], weight[order] / total[head[order]]
    running = np.cumsum(weight)
    firsts = breaks(head)[:-1]
    running -= np.repeat(running[firsts] - weight[firsts], np.diff(np.append(firsts, len(head))))
    ladder = head + np.minimum(running, 1 - 1e-9)
    ladder[np.append(firsts[1:], len(head)) - 1] = head[np.append(firsts[1:], len(head)) - 1] + 1 - 1e-9

    # Equal chunks walk side by side, so that their searches stay in the same part of the lattice.
    at, alive, step = (base + size)[chunk], _order(chunk), 0
    while len(alive):
        edge = np.searchsorted(ladder, at[alive] + _draws(seed[alive], np.uint64(step)) * (1 - 2e-9))
        yield alive, ids[edge]
        at[alive] = tail[edge]
        alive = alive[at[alive] != base[chunk[alive]]]
        step += 1


def _long_walks(data: np.ndarray, sums: np.ndarray, start: np.ndarray, size: np.ndarray, seed: np.ndarray, words: Vocabulary) -> Iterator[list[int]]:
    """The ids of each chunk, whatever its length, from the last piece to the first."""
    base, tail, head, ids, weight, _ = _lattice(data, sums, start, size, words)
    order = _order(head)
    bounds = np.searchsorted(head[order], np.arange((size + 1).sum() + 1)).tolist()
    tail, ids, weight = tail[order].tolist(), ids[order].tolist(), np.log(weight[order]).tolist()
    total, ladder = [], [1.0] * len(tail)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a < 2:
            total.append(total[tail[a]] + weight[a] if b > a else 0.0)
            continue
        paths = [total[tail[e]] + weight[e] for e in range(a, b)]
        most, running = max(paths), 0.0
        for e, path in enumerate(paths, a):
            running += exp(path - most)
            ladder[e] = running
        total.append(most + log(running))
    step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    draws, drawn = _draws(np.repeat(seed, size), step.astype(np.uint64)).tolist(), 0
    for first, length in zip(base.tolist(), size.tolist(), strict=True):
        at, walk = first + length, []
        while at != first:
            a, last = bounds[at], bounds[at + 1] - 1
            edge = bisect_right(ladder, draws[drawn + len(walk)] * ladder[last], a, last)
            walk.append(ids[edge])
            at = tail[edge]
        drawn += length
        yield walk


def _sample(part: TextSlice, keys: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a slice in a row, and where each text's begin."""
    if not len(part.data):
        return np.empty(0, np.int32), np.zeros(len(part.offsets), np.int64)
    sums, cuts = prefix_sums(BYTE_CODES[0][part.data]), _chunks(part)
    start, size = cuts[:-1], np.diff(cuts)
    text = np.searchsorted(part.offsets, start, "right") - 1
    seed = mix(keys[text].view(np.uint64) ^ mix((start - part.offsets[text]).astype(np.uint64)))
    counts, steps = np.zeros(len(start), np.int64), []
    short, long = np.flatnonzero(size <= CHUNK), np.flatnonzero(size > CHUNK)
    if len(short):
        for who, chosen in _short_walks(part.data, sums, start[short], size[short], seed[short], words):
            steps.append((short[who], chosen))
            counts[short[who]] += 1
    walks = []
    if len(long):
        walks = [np.array(walk, np.int32) for walk in _long_walks(part.data, sums, start[long], size[long], seed[long], words)]
        counts[long] = [len(walk) for walk in walks]
    ends = np.cumsum(counts)
    out = np.empty(ends[-1], np.int32)
    for k, (who, chosen) in enumerate(steps):
        out[ends[who] - 1 - k] = chosen
    for end, walk in zip(ends[long].tolist(), walks, strict=True):
        out[end - len(walk) : end] = walk[::-1]
    return out, np.append(0, ends)[np.searchsorted(start, part.offsets)]


def _encoded(batches: Iterator[pa.RecordBatch], words: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("doc_id").fill_null(-1).to_numpy()
        for part in slices(batch.column("text")):
            own = batch.slice(part.first, len(part.offsets) - 1)
            ids, bounds = _sample(part, keys[part.first :][: own.num_rows], words)
            pieces = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("text"), pieces], ["doc_id", "text", "pieces"])


def _decoded(batches: Iterator[pa.RecordBatch], texts: list[bytes]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("pieces")
        decoded = [b"".join([texts[i] for i in lists[k].values.to_numpy()]).decode() for k in range(len(lists))]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.string())], ["doc_id", "text", "pieces", "decoded"])


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """`doc_id`, `text` and the sampled `pieces` (ids) of each text.

    Takes `doc_id` (integer, the row's key) and `text`; other columns are ignored. Null and empty texts have
    no pieces; rows with the same doc_id and text get the same ones, and a null doc_id is a key like others.
    """
    words = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _encoded(batches, words.value), "doc_id long, text string, pieces array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """`doc_id`, `text`, `pieces` and `decoded`, the text that the pieces spell."""
    texts = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(model_file).texts)
    return encoded.select("doc_id", "text", "pieces").mapInArrow(
        lambda batches: _decoded(batches, texts.value), "doc_id long, text string, pieces array<int>, decoded string"
    )


def piece_table(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """`doc_id`, `n_pieces`, `pieces` and whether they spell the text exactly; the model is by default the one in TOKENIZER_DIR.

    Texts are encoded and decoded a slice at a time in the same task, and only the ids leave it.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    words = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decoded(_encoded(batches, words.value), words.value.texts):
            lossless = pc.equal(batch.column("decoded"), batch.column("text").fill_null(""))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("pieces"), lossless], ["doc_id", "pieces", "lossless"])

    out = docs.select("doc_id", "text").mapInArrow(check, "doc_id long, pieces array<int>, lossless boolean")
    return out.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "lossless")


def piece_report(spark, base: str) -> DataFrame:
    """A sampled SentencePiece segmentation of every document."""
    return piece_table(spark.read.parquet(f"{base}/documents.parquet"))
