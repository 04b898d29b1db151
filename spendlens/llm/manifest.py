"""A manifest that proves what a dataset holds: hash trees over its rows, one per source, under one root.

Every 16 neighbours of a tree are hashed into a node above them, until one is left. The tree is kept as an
append log: nodes stand in the order in which they are completed, so a node follows everything below it. The
place of any node in that order has a closed form, made of the sizes of the complete subtrees before it,
and a proof finds its siblings by computing their places.

The log is cut into tiles of 4,096 neighbouring nodes and the levels above them. Tiles are aligned, so each
is built by one task without the others, and the roots of all tiles are the bottom of the next tier. A
source that holds a third of all rows is thus spread over many tasks. Proofs run from the top tier down:
a tile passes the siblings above it to the tiles below, and the lowest tiles answer for their rows.
"""

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.llm.exact_copies import LOWER, UPPER
from spendlens.session import persist_table

#: Nodes under one parent, and levels of a full tile.
ARITY, LEVELS = 16, 3
TILE = ARITY**LEVELS


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def position(leaves: int, level: int, index: int) -> int:
    """Place of a node in the completion order of a tree over so many leaves.

    The node is complete with the last leaf below it. Before that leaf stand all earlier leaves and the
    subtrees that they completed; after it, the levels up to the node.
    """
    last = min((index + 1) * ARITY**level, leaves) - 1
    return sum(last // ARITY**k for k in range(LEVELS + 1)) + level


def height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    top = 0
    while ARITY**top < leaves:
        top += 1
    return top


def complete(leaves: Sequence[str], levels: int) -> list[str]:
    """The log of a tile: every node is appended as soon as all below it are there."""
    log: list[str] = []
    open_: list[list[str]] = [[] for _ in range(levels + 1)]
    for i, leaf in enumerate(leaves, 1):
        log.append(leaf)
        open_[0].append(leaf)
        for level in range(levels):
            if i % ARITY ** (level + 1) and i < len(leaves):
                break
            log.append(digest("".join(open_[level])))
            open_[level] = []
            open_[level + 1].append(log[-1])
    return log


def siblings(log: Sequence[str], leaves: int, levels: int) -> Iterator[list[tuple[str, str]]]:
    """For each leaf of a tile, the digests left and right of its path on every level."""
    paths: dict[int, list[tuple[str, str]]] = {0: []}
    for level in reversed(range(levels)):
        below, count = {}, -(-leaves // ARITY**level)
        for parent, path in paths.items():
            run = range(parent * ARITY, min((parent + 1) * ARITY, count))
            nodes = [log[position(leaves, level, i)] for i in run]
            for k, i in enumerate(run):
                below[i] = [("".join(nodes[:k]), "".join(nodes[k + 1 :])), *path]
        paths = below
    return (paths[i] for i in range(leaves))


def fold(leaf: str, path: Sequence[tuple[str, str]]) -> str:
    """The root that a leaf and its siblings lead to."""
    for left, right in path:
        leaf = digest(left + leaf + right)
    return leaf


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `at`, the 0-based place of each row in its `tree`, and `size`, the rows of the tree.

    Rows are sorted over all tasks; the rows of a tree in earlier tasks are added from a small table.
    """
    sorted_ = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    sorted_ = persist_table(sorted_.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row")), "sorted")
    parts = sorted_.groupBy("tree", "task").agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    tree = W.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("task")) - F.col("rows") - F.col("first")
    parts = parts.select("tree", "task", before.alias("before"), F.sum("rows").over(tree).alias("size"))
    return sorted_.join(parts, ["tree", "task"]).withColumn("at", F.col("row") + F.col("before")).drop("task", "row", "before")


def _build(nodes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per tile of the numbered `nodes`: `tree`, `tile`, `size`, `log`, and `rows` with the columns to keep in order."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = []
            for leaves, size in zip(batch.column("leaves").to_pylist(), batch.column("size").to_pylist(), strict=True):
                logs.append(complete(leaves, height(size) if size <= TILE else LEVELS))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("tree", "tile", "size", "rows")), pa.array(logs, pa.list_(pa.string()))], ["tree", "tile", "size", "rows", "log"])

    row = F.struct("at", "digest", F.struct(*[F.col(c) for c in keep] or [F.col("at")]).alias("row"))
    tiles = nodes.groupBy("tree", "size", F.floor(F.col("at") / TILE).alias("tile")).agg(F.array_sort(F.collect_list(row)).alias("_rows"))
    tiles = tiles.select("tree", "tile", "size", F.col("_rows.row").alias("rows"), F.col("_rows.digest").alias("leaves"))
    schema = tiles.select("tree", "tile", "size", "rows").schema.add("log", T.ArrayType(T.StringType()))
    return persist_table(tiles.mapInArrow(build, schema), "tiles")


def _tiers(nodes: DataFrame, keep: Sequence[str] = ()) -> list[DataFrame]:
    """The tiles over the numbered `nodes`, then those over the roots of these, up to one tile per tree."""
    tiers = [_build(nodes, keep)]
    while tiers[-1].where(F.col("size") > TILE).limit(1).count():
        roots = tiers[-1].where(F.col("size") > TILE)
        roots = roots.select("tree", F.element_at("log", -1).alias("digest"), F.col("tile").alias("at"), F.ceil(F.col("size") / TILE).alias("size"))
        tiers.append(_build(roots))
    return tiers


def _roots(tiers: Sequence[DataFrame]) -> DataFrame:
    """`tree` and `root` of every tree; its only tile on the tier where it fits into one ends with the root."""
    found = [t.where(F.col("size") <= TILE).select("tree", F.element_at("log", -1).alias("root")) for t in tiers]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


_PATH = "array<struct<left: string, right: string>>"


def _below(tiles: DataFrame, above: DataFrame) -> DataFrame:
    """`tree`, `tile` and `path` for every leaf of `tiles`; `above` has the path of each tile."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = min(row["size"] - row["tile"] * TILE, TILE)
                upper = [(x["left"], x["right"]) for x in row["path"]]
                paths = [path + upper for path in siblings(row["log"], n, height(row["size"]) if row["size"] <= TILE else LEVELS)]
                paths = [[{"left": a, "right": b} for a, b in path] for path in paths]
                yield pa.RecordBatch.from_pydict({"tree": [row["tree"]] * n, "tile": range(row["tile"] * TILE, row["tile"] * TILE + n), "path": paths}, _PATHS)

    rows = tiles.join(above, ["tree", "tile"]).select("tree", "tile", "size", "log", "path")
    return rows.mapInArrow(descend, f"tree string, tile long, path {_PATH}")


_PATHS = pa.schema([("tree", pa.string()), ("tile", pa.int64()), ("path", pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))])


def _paths(tiers: Sequence[DataFrame], above: DataFrame) -> DataFrame:
    """The path of every tile of the lowest tier; `above` has the `path` over the root of each `tree`."""
    known = None
    for tiles in reversed(tiers):
        top = tiles.where(F.col("size") <= TILE).select("tree", "tile").join(above, "tree")
        paths = top if known is None else known.union(top)
        known = _below(tiles, paths) if tiles is not tiers[0] else paths
    return known


def leaf_digest(text: Column) -> Column:
    """The digest of a row with `text` in place of its own: each value with its length before it, `-` for null."""
    values = [F.col("doc_id").cast("string"), F.col("source"), F.col("lang"), F.col("n_chars").cast("string"), text]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*fields), 256)


def build_manifest(docs: DataFrame, altered: Column | None = None) -> DataFrame:
    """Hash all rows of `docs` into a manifest and prove each of them against its root.

    Takes `doc_id`, `source`, `lang`, `n_chars` and `text`, any of them null; other columns are ignored.
    Rows of a source are ordered by doc_id (null first), sources by name (null, a source of its own, first);
    rows that share a doc_id by their digest. `altered` is a text to check in place of the stored one, or
    null for rows that are as they were. Returns `doc_id`, `leaf`, `subroot` (of the source), `root`, `proof_sha256` (the
    digest of all siblings of the row's path), `folded_root` (what the checked row and these siblings lead
    to) and `verified`. No rows give no rows.
    """
    text = F.col("text") if altered is None else F.coalesce(altered, "text")
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = docs.select("doc_id", tree.alias("tree"), leaf_digest(F.col("text")).alias("digest"), leaf_digest(text).alias("now"))
    leaves = persist_table(leaves.withColumn("now", F.nullif("now", "digest")), "leaves")
    sources = _tiers(_numbered(leaves, ["doc_id", "digest"]), ["doc_id", "now"])
    subroots = persist_table(_roots(sources), "subroots")
    dataset = _tiers(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")), ["name"]), ["name"])
    root = _roots(dataset).select("root")

    empty = dataset[0].select("tree").distinct().withColumn("path", F.array().cast(_PATH))
    named = dataset[0].select("tree", "tile", F.posexplode("rows").alias("at", "row")).select("tree", (F.col("tile") * TILE + F.col("at")).alias("tile"), F.col("row.name").alias("name"))
    above = _below(dataset[0], _paths(dataset, empty)).join(named, ["tree", "tile"]).select(F.col("name").alias("tree"), "path")

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_pylist():
                upper, rows, size = [(x["left"], x["right"]) for x in tile["path"]], tile["rows"], tile["size"]
                found = []
                for k, path in enumerate(siblings(tile["log"], len(rows), height(size) if size <= TILE else LEVELS)):
                    path, leaf = path + upper, tile["log"][position(len(rows), 0, k)]
                    found.append((rows[k]["doc_id"], leaf, digest("".join(a + b for a, b in path)), fold(rows[k]["now"] or leaf, path)))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip([[tile["tree"]] * len(rows), *zip(*found)], _PROOFS.types, strict=True)], schema=_PROOFS)

    tiles = sources[0].join(_paths(sources, above), ["tree", "tile"]).select("tree", "tile", "size", "rows", "log", "path")
    proofs = tiles.mapInArrow(prove, "tree string, doc_id long, leaf string, proof_sha256 string, folded_root string")
    proofs = proofs.join(subroots.withColumnRenamed("root", "subroot"), "tree").crossJoin(F.broadcast(root))
    return proofs.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


_PROOFS = pa.schema([("tree", pa.string()), ("doc_id", pa.int64()), ("leaf", pa.string()), ("proof_sha256", pa.string()), ("folded_root", pa.string())])


def manifest_report(spark, base: str) -> DataFrame:
    """The proof of every document, with the texts of every fifth one lower-cased to see that this shows."""
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return build_manifest(spark.read.parquet(f"{base}/documents.parquet"), F.when(chosen, F.translate("text", UPPER, LOWER)))
