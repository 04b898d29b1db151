"""Finds benchmark questions and answers inside documents.

All windows of consecutive benchmark words go into one Aho-Corasick automaton, and each document is
scanned once after the same normalisation: A-Z lower-cased, words of ASCII letters, ASCII digits and
non-ASCII characters, everything else a separator. Matches are mapped back to the original text.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.llm.bytescan import ALPHANUMERIC, LOWER, breaks, covered, slices, words

#: Largest benchmark, in bytes of text, that is sent to the executors.
MOST_BENCHMARK_BYTES = 64 << 20
#: Separators become spaces and A-Z become a-z.
_NORMAL = bytes(int(LOWER[b]) if ALPHANUMERIC[b] else 32 for b in range(256))


def normalised_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[int, str], ...], length: int) -> ahocorasick.Automaton | None:
    """Words and item ids of each window, under the window with a space on either side, one character a byte."""
    windows: dict[str, tuple[int, set[int]]] = {}
    for item, text in items:
        found = normalised_words(text)
        size = min(length, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            key = b" " + b" ".join(found[i : i + size]) + b" "
            windows.setdefault(key.decode("latin-1"), (size, set()))[1].add(item)
    if not windows:
        return None
    automaton = ahocorasick.Automaton()
    for key, (size, ids) in windows.items():
        automaton.add_word(key, (size, tuple(ids)))
    automaton.make_automaton()
    return automaton


def find_benchmark(docs: DataFrame, benchmark: DataFrame, length: int = 10, keep: Sequence[str] = ()) -> DataFrame:
    """Mark the words of each document that stand in a window of `length` consecutive benchmark words.

    `docs` has `doc_id` (integer) and `text`, `benchmark` has `item_id` and `text`; other columns are
    ignored. An item with fewer words, but some, is one window; an item with none matches nothing.
    Returns `doc_id`, `n_words`, `n_hit`, `item_ids` (items with a window in the document, sorted as
    strings), `spans`, the maximal matched ranges as byte offsets in the original UTF-8, and the columns of
    `docs` that `keep` names. Null texts have no words. Each input row gives one row, repeated ones too. Items with a null id are left out.
    The benchmark is a stated set of queries: above MOST_BENCHMARK_BYTES a ValueError asks to pass it in
    parts.
    """
    benchmark = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    if (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) > MOST_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has over {MOST_BENCHMARK_BYTES} bytes of text; pass it in parts")
    items = docs.sparkSession.sparkContext.broadcast(tuple(sorted(map(tuple, benchmark.collect()))))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(items.value, length)
        for batch in batches:
            n_words, n_hit, ids, spans = [], [], [], []
            for part in slices(batch.column("text")):
                data = part.data.tobytes()
                for a, b in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist(), strict=True):
                    found = data[a:b].translate(_NORMAL).split()
                    text = (b" " + b" ".join(found) + b" ").decode("latin-1")
                    matches = list(automaton.iter(text)) if automaton and found else []
                    n_words.append(len(found))
                    ids.append(sorted({i for _, (_, of) in matches for i in of}, key=str))
                    hit = np.zeros(len(found), bool)
                    if matches:
                        spaces = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 32)
                        last = np.searchsorted(spaces, [end for end, _ in matches])
                        hit = covered(len(found), last - [size for _, (size, _) in matches], last)
                    n_hit.append(int(hit.sum()))
                    spans.append(_original_spans(data[a:b], hit) if matches else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                 pa.array(ids, pa.list_(pa.int64())), pa.array(spans, pa.list_(_SPAN)), *map(batch.column, keep)],
                ["doc_id", "n_words", "n_hit", "item_ids", "spans", *keep],
            )

    found = StructType.fromDDL("doc_id long, n_words long, n_hit long, item_ids array<long>, spans array<struct<first: long, last: long>>")
    schema = StructType([*found, *docs.select(*keep).schema])
    return docs.select("doc_id", "text", *(c for c in keep if c != "text")).mapInArrow(scan, schema)


_SPAN = pa.struct([("first", pa.int64()), ("last", pa.int64())])


def _original_spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Byte ranges of the stretches of hit words in the text as it was."""
    part = next(slices(pa.array([text.decode()])))
    starts, ends, _ = words(part, ALPHANUMERIC)
    cut = breaks(hit)
    return [{"first": int(starts[a]), "last": int(ends[b - 1])} for a, b in zip(cut[:-1], cut[1:], strict=True) if hit[a]]


def contamination_report(spark, base: str) -> DataFrame:
    """For each document: its words, those in 10-word benchmark windows, and the items they come from."""
    read = lambda table: spark.read.parquet(f"{base}/{table}.parquet")
    ids = F.array_join(F.transform("item_ids", lambda x: x.cast("string")), ",")
    return find_benchmark(read("documents"), read("benchmark"), 10).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
