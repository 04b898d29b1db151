"""Groups documents whose sets of word shingles have a high Jaccard similarity.

Candidates come from prefix filtering under a global order of the shingles: two similar sets must share
a shingle among the first of each. The order puts common shingles last, by counts that a fixed-size table
estimates, and breaks ties by a hash. Pairs that meet must also have similar sizes, and parity sketches
that differ in few bits; the number of differing bits never exceeds the number of differing shingles,
so no similar pair is lost. What remains is verified on the texts.

Groups of copies never become all pairs. Documents with equal sets are one node. Each task keeps only a
spanning forest of its candidates, nearest pairs first. Where a tree edge fails verification, the documents
around it get finer parity sketches, which let few pairs pass in vain: a second forest joins what it can, and
then every candidate pair between parts that are still unconnected is tested.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm import sketch
from spendlens.llm.bytescan import (
    LOWER,
    NOT_SPACE,
    TextSlice,
    breaks,
    mix,
    prefix_sums,
    range_hashes,
    slices,
    word_hashes,
    words,
)
from spendlens.llm.components import Forest, components
from spendlens.session import persist_table

LEAST_PARITY_BITS = 256
#: How many times larger the parity sketches are that look again at documents around a failed pair.
FINER = 4
#: Shingles that share a counter, about, and the most counters (as a power of two) that tell common shingles from rare ones.
SHINGLES_PER_CELL, MOST_RARITY_BITS = 16, 22


def shingles(part: TextSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of each distinct shingle, sorted by both."""
    data = LOWER[part.data]
    starts, ends, firsts = words(part, NOT_SPACE)
    sums = prefix_sums(word_hashes(data, starts, ends))
    counts = np.diff(firsts)
    n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - firsts[:-1], n)
    hashes = range_hashes(sums, at, np.minimum(at + size, firsts[1:][text]))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    keep = breaks(text, hashes)[:-1]
    return text[keep], hashes[keep]


def _parity_bits(n: np.ndarray, finer: int = 1) -> np.ndarray:
    """A power of two of at least half the set's size, times `finer`, itself a power of two."""
    return finer * np.maximum(LEAST_PARITY_BITS, 1 << np.ceil(np.log2(np.maximum(n, 2) / 2)).astype(np.int64))


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _parity(text: np.ndarray, hashes: np.ndarray, n: np.ndarray, finer: int = 1) -> pa.Array:
    """For each text, the parity of the number of its shingles in each cell."""
    bits = _parity_bits(n, finer)
    cell = (mix(hashes) % bits[text].astype(np.uint64)).astype(np.int64) + (np.cumsum(bits) - bits)[text]
    parity = np.packbits((np.bincount(cell, minlength=bits.sum()) & 1).astype(bool), bitorder="little")
    return _binary(parity, bits // 8)


def _profiles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """For each text: set size and hash, prefix, parity sketch."""
    counters = min(sketch.sketch_bits(docs, 6 * SHINGLES_PER_CELL), MOST_RARITY_BITS)
    counts = sketch.frequencies(docs.select("text"), sketch.of_texts(lambda part: shingles(part, size)[1]), counters)
    rarity = docs.sparkSession.sparkContext.broadcast(np.log2(counts + 1).astype(np.uint8))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                text, hashes = shingles(part, size)
                count = len(part.offsets) - 1
                n = np.bincount(text, minlength=count)
                starts = np.cumsum(n) - n
                prefix = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
                common = rarity.value[sketch.cells(hashes, counters)]
                place = np.arange(len(text)) - starts[text]
                first = np.lexsort((mix(hashes), common, text))[place < prefix[text]]
                sums = [np.concatenate([[0], np.cumsum(mix(hashes ^ np.uint64(seed)))]).astype(np.uint64) for seed in (11, 12)]
                total = [(s[starts + n] - s[starts]).view(np.int64) for s in sums]
                tokens = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(prefix)]).astype(np.int32)), pa.array(hashes[first].view(np.int64)))
                own = batch.slice(part.first, count)
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("row"), pa.array(n), *map(pa.array, total), tokens, _parity(text, hashes, n)],
                    ["doc_id", "row", "n", "sum1", "sum2", "tokens", "parity"],
                )

    return docs.mapInArrow(profile, "doc_id long, row long, n long, sum1 long, sum2 long, tokens array<long>, parity binary")


def _tokens(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [batch.column("tokens").flatten().to_numpy().view(np.uint64)]


def _sized_tokens(batch: pa.RecordBatch, percent: int) -> list[np.ndarray]:
    """Two hashes for each prefix token, made of the token and a range of set sizes.

    Ranges overlap, so a token that two sets of similar size share has a hash in common; one that only sets
    of other sizes hold has none, and need not be compared.
    """
    tokens = batch.column("tokens")
    step = max(np.log(100 / percent), 1e-6) * (1 + 1e-9)
    size = (np.log(np.maximum(batch.column("n").to_numpy(), 1)) / step).astype(np.uint64)
    size = np.repeat(size, tokens.value_lengths().to_numpy())
    return [mix(_tokens(batch)[0] ^ mix(size + np.uint64(k))) for k in (0, 1)]


class _Nodes(NamedTuple):
    """The documents of a task; parity sketches by size, each folded to half its size too."""

    row: np.ndarray
    part: np.ndarray
    n: np.ndarray
    parity: dict[int, tuple[np.ndarray, np.ndarray]]


def _nodes(table: pa.Table, finer: int) -> _Nodes:
    n = table["n"].to_numpy()
    level, sketches = _parity_bits(n, finer), table["parity"].to_pylist()
    parity = {}
    for size in np.unique(np.concatenate([level, np.maximum(level // 2, finer * LEAST_PARITY_BITS)])).tolist():
        where, rows = np.full(len(n), -1), []
        for i in np.flatnonzero((level == size) | (level == 2 * size)).tolist():
            own = np.frombuffer(sketches[i], np.uint64)
            where[i] = len(rows)
            rows.append(own if level[i] == size else own[: size // 64] ^ own[size // 64 :])
        parity[size] = where, np.array(rows, np.uint64).reshape(len(rows), size // 64)
    return _Nodes(table["row"].to_numpy(), table["part"].to_numpy(), n, parity)


def _close(nodes: _Nodes, a: np.ndarray, b: np.ndarray, percent: int, finer: int) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs pass every filter, and in how many bits those differ."""
    small, large = np.minimum(nodes.n[a], nodes.n[b]), np.maximum(nodes.n[a], nodes.n[b])
    keep = np.flatnonzero((100 * small >= percent * large) & (nodes.part[a] != nodes.part[b]))
    apart, level = np.zeros(len(keep), np.int64), _parity_bits(small[keep], finer)
    for size in np.unique(level).tolist():
        where, rows = nodes.parity[size]
        at = np.flatnonzero(level == size)
        x, y = where[a[keep[at]]], where[b[keep[at]]]
        apart[at] = np.bitwise_count(rows[x] ^ rows[y]).sum(1)
    near = apart * (100 + percent) <= (small + large)[keep] * (100 - percent)
    return keep[near], apart[near]


def _pairs(keys: DataFrame, percent: int, every: bool, finer: int = 1) -> DataFrame:
    """Candidate pairs `a`, `b` of rows that share a token and lie in different parts: all, or a spanning forest of each task's."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch for batch in batches if batch.num_rows]
        if not found:
            return
        table = pa.Table.from_batches(found)
        token, row = table["token"].to_numpy(), table["row"].to_numpy()
        _, first, node = np.unique(row, return_index=True, return_inverse=True)
        nodes = _nodes(table.take(pa.array(first)), finer)
        del table, found
        order = np.lexsort((node, token))
        token, node = token[order], node[order]
        forest, kept, waiting = Forest(), [], []

        def settle():
            if not waiting:
                return
            a, b, apart = map(np.concatenate, zip(*waiting, strict=True))
            waiting.clear()
            nearest = np.lexsort((b, a, apart))
            a, b = a[nearest], b[nearest]
            fresh = breaks(a, b)[:-1]
            kept.extend((x, y) for x, y in zip(a[fresh].tolist(), b[fresh].tolist(), strict=True) if every or forest.join(x, y))

        at, lag, held = np.arange(len(token)), 1, 0
        while len(at := at[at + lag < len(token)]) and len(at := at[token[at] == token[at + lag]]):
            for k in range(0, len(at), 1 << 18):
                a, b = node[at[k : k + (1 << 18)]], node[at[k : k + (1 << 18)] + lag]
                keep, apart = _close(nodes, a, b, percent, finer)
                waiting.append((a[keep], b[keep], apart))
                held += len(keep)
            if held > 1 << 21:
                settle()
                held = 0
            lag += 1
        settle()
        a, b = np.array(kept, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(nodes.row[a]), pa.array(nodes.row[b])], ["a", "b"])

    pairs = keys.repartition("token").mapInArrow(match, "a long, b long")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _only(rows: DataFrame) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """A filter that leaves out most texts whose `row` is not in `rows`, before they are shuffled."""
    row_hashes = lambda batch: [np.repeat(mix(batch.column(0).to_numpy().view(np.uint64)), 2)]
    bits = int(np.clip(np.ceil(np.log2(8 * rows.count() + 1)), sketch.LEAST_BITS, sketch.MOST_BITS))
    bitmap = rows.sparkSession.sparkContext.broadcast(sketch.repeated_cells(rows, row_hashes, bits))

    return lambda batch: batch.filter(pa.array(sketch.may_repeat(bitmap.value, mix(batch.column("row").to_numpy().view(np.uint64)), bits)))


def _finer(nodes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """`nodes` with parity sketches that are FINER times larger, made anew from the texts.

    Texts are chosen and sketched by the same Python worker; a second one a task would hold as much memory again.
    """
    wanted = _only(nodes.select("row"))

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(wanted, batches):
            for part in slices(batch.column("text")):
                text, hashes = shingles(part, size)
                count = len(part.offsets) - 1
                parity = _parity(text, hashes, np.bincount(text, minlength=count), FINER)
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(part.first, count), parity], ["row", "parity"])

    made = docs.mapInArrow(sketches, "row long, parity binary")
    return nodes.drop("parity").join(made, "row").dropDuplicates(["row"])


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose exact similarity is high enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("texts")
            good = []
            for k in range(batch.num_rows):
                sides = {x["row"]: x["text"] for x in texts[k].as_py()}
                x, y = (shingles(next(slices(pa.array([t]), 1 << 40)), size)[1] for t in sides.values())
                shared = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("row"))
    wanted = _only(sides.select("row"))
    sides = sides.join(docs.mapInArrow(lambda batches: map(wanted, batches), "row long, text string"), "row")
    both = sides.groupBy("a", "b").agg(F.collect_list(F.struct("row", "text")).alias("texts"))
    return both.mapInArrow(verify, "a long, b long")


def row_key() -> Column:
    """A hash of `doc_id` and `text` that is never null; repeated rows share it."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def _groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """`doc_id`, `row` (its row_key), `n_shingles`, `component_id` and `root`, which tells groups apart even where ids are null or shared."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), row_key().alias("row"))
    profiles = persist_table(_profiles(docs, size, percent), "profiles")
    same = ["n", "sum1", "sum2"]
    sets = persist_table(profiles.where("n > 0").groupBy(same).agg(F.min("row").alias("row"), F.min("doc_id").alias("least")), "sets")
    nodes = profiles.select("row", "n", "tokens", "parity").join(sets.select("row"), "row", "left_semi").dropDuplicates(["row"])
    nodes = persist_table(nodes, "nodes")

    total = nodes.agg(F.sum(F.size("tokens"))).first()[0] or 1
    bits = int(np.clip(np.ceil(np.log2(4 * total)), sketch.LEAST_BITS, sketch.MOST_BITS))
    filters = []

    def shared(batch: pa.RecordBatch) -> np.ndarray:
        """Which prefix tokens another set may hold too, by every filter so far."""
        keep = np.ones(len(batch.column("tokens").flatten()), bool)
        for hashes_of, bitmap in filters:
            keep &= np.any([sketch.may_repeat(bitmap.value, x, bits) for x in hashes_of(batch)], 0)
        return keep

    # The second sketch counts only what passed the first, so few hashes share its cells by chance.
    for hashes_of in (_tokens, lambda batch: _sized_tokens(batch, percent)):
        passed = lambda batch, hashes_of=hashes_of: [x[shared(batch)] for x in hashes_of(batch)]
        counted = sketch.repeated_cells(nodes.select("n", "tokens"), passed, bits)
        filters.append((hashes_of, docs.sparkSession.sparkContext.broadcast(counted)))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            tokens = lists.flatten().to_numpy()
            keep = np.flatnonzero(shared(batch))
            of = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())[keep]
            for k in range(0, len(keep), 8192):
                rest = [batch.column(c).take(pa.array(of[k : k + 8192])) for c in ("row", "part", "n", "parity")]
                yield pa.RecordBatch.from_arrays([pa.array(tokens[keep[k : k + 8192]]), *rest], ["token", "row", "part", "n", "parity"])

    schema = "token long, row long, part long, n long, parity binary"
    texts = docs.select("row", "text")
    tree = persist_table(_pairs(nodes.withColumn("part", F.col("row")).mapInArrow(keys, schema), percent, False), "pairs")
    links = persist_table(_verified(tree, texts, size, percent), "links")
    if tree.count() > links.count():
        near, tested, fine = components(tree).toDF("row", "near"), tree, None
        for every in (False, True):
            part = sets.select("row").join(near, "row", "left").join(components(links).toDF("row", "part"), "row", "left")
            part = part.select("row", F.coalesce("near", "row").alias("near"), F.coalesce("part", "row").alias("part"))
            split = part.groupBy("near").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x <> y").select("near")
            torn = part.join(split, "near", "left_semi").select("row", "part")
            fine = fine or persist_table(_finer(nodes.join(torn.select("row"), "row", "left_semi"), texts, size), "nodes")
            found = _pairs(fine.join(torn, "row").mapInArrow(keys, schema), percent, every, FINER)
            found = persist_table(found.join(tested, ["a", "b"], "left_anti"), "pairs")
            tested = tested.union(found)
            links = links.union(persist_table(_verified(found, texts, size, percent), "links"))
    roots = components(links).toDF("row", "root")
    groups = sets.join(roots, "row", "left").withColumn("root", F.coalesce("root", "row"))
    least = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    named = groups.join(least, "root").select(*same, "component_id", "root")
    found = profiles.join(named, same, "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "row", F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce("root", "row").alias("root"))


def group_near_copies(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `percent` percent over shingles of `size` words.

    Takes `doc_id` (integer) and `text`; other columns are ignored. A-Z count as lower case, words end at
    ASCII white space, and a text with fewer words than a shingle is one shingle. Returns `doc_id`,
    `n_shingles` and `component_id`, the smallest doc_id that can be reached by links. Texts without words,
    null ones included, have no shingles and stand alone. Repeated rows are linked; a null doc_id never
    names a group unless no other id is there.
    """
    return _groups(docs, size, percent).select("doc_id", "n_shingles", "component_id")


def first_of_groups(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """The `row` (see row_key) of one document in each group of `group_near_copies`, one with the smallest doc_id."""
    first = _groups(docs, size, percent).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return first.groupBy("root").agg(F.min("row").alias("row")).select("row")


def near_copy_report(spark, base: str) -> DataFrame:
    """The group of near copies that each document belongs to, at 90 % of shared 3-word shingles."""
    return group_near_copies(spark.read.parquet(f"{base}/documents.parquet"), 3, 90)
