"""Mixture-controlled packing of documents into fixed-length training windows.

Every source is a queue of tokens.  A source earns credit in proportion to its
target share and pays for its tokens one by one, so each window takes every
source's share of it, and only the fraction of a token that is left over is
carried on.  A source's part of a window is one run of its queue.  Where these
runs begin depends only on the sources' totals and has a closed form up to a
search for the time at which a window is full.  Credits thereby carry across
windows and across partitions, and no task needs to see more than its own documents.

Two passes over the text: the first encodes it and notes how many tokens of each
source every partition holds; the second reads the stored tokens and cuts them at
the windows' borders.  Token ids are never shuffled.

A mixture is given for a moderate number of sources, each of which has a queue of
its own.  Of the others, those beyond the ``MAX_QUEUES`` largest share queues by hash, in which each keeps its natural
share; no document is left out.

Defined results for odd input: a null or empty text is its end token alone; a
null source is a source of its own; repeated rows are packed each; an empty table
gives no pieces; other columns are ignored.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table
from roadpulse.sources.storage import cut_lineage

WINDOW_TOKENS = 1024
END_TOKEN = 0
MAX_QUEUES = 256

# The split pattern and the special token that belong to the byte-level BPE vocabulary.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

_CACHE_ENTRIES = 300_000
_SLICE_ROWS = 256
_SEARCHED_WINDOWS = 4096
# White space before a blank joins it, so such texts cannot be cut at every blank.
_WIDE_SPACE = re.compile(r"\s  |\s $")


class CachedEncoder:
    """Encodes text word by word, remembering the ids of words seen before.

    No token of the vocabulary spans a blank that follows a visible character,
    so a text is the sequence of its blank-led words.
    """

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens=SPECIAL_TOKENS)
        self._ids: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        if any(token in text for token in SPECIAL_TOKENS):
            ids = self._encoding.encode(text, allowed_special="all")
        else:
            ids = self._encoding.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if _WIDE_SPACE.search(text):
            return self._encode(text)
        known = self._ids
        if len(known) > _CACHE_ENTRIES:
            known.clear()
        first, *rest = text.split(" ")
        out = [self._encode(first)]
        for word in rest:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self._encode(" " + word)
            out.append(ids)
        return b"".join(out)


def largest_sources(docs: DataFrame, source_col: str = "source") -> list[str | None]:
    """The sources with most documents, at most ``MAX_QUEUES``."""
    sizes = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(F.count(F.lit(1)).alias("docs"))
    return [r.source for r in sizes.orderBy(F.desc("docs"), "source").limit(MAX_QUEUES).collect()]


def encode_documents(docs: DataFrame, ranks_path: str, own_queue: list[str | None], id_col: str = "doc_id",
                     text_col: str = "text", source_col: str = "source", end_token: int = END_TOKEN) -> DataFrame:
    """(part, doc_id, queue, before, doc_tokens, ids): encoded documents in queue order.

    ``part`` numbers the partition, ``before`` the tokens of the same queue that
    precede the document in it.  The table is written, so both stay as they are.
    """
    source = F.col(source_col).cast("string")
    ending = np.array([end_token], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachedEncoder(ranks_path)
        queues = {name: k for k, name in enumerate(own_queue)}
        served: dict[int, int] = {}
        for whole in batches:
            for at in range(0, whole.num_rows, _SLICE_ROWS):
                batch = whole.slice(at, _SLICE_ROWS)
                ids = [encoder(text.as_py() or "") + ending for text in batch.column(3)]
                queue = [queues.get(s.as_py(), len(own_queue) + h.as_py()) for s, h in zip(batch.column(2), batch.column(4))]
                before = []
                for q, x in zip(queue, ids):
                    before.append(served.get(q, 0))
                    served[q] = before[-1] + len(x) // 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(queue, pa.int32()), pa.array(before, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["part", "doc_id", "queue", "before", "doc_tokens", "ids"])

    rows = docs.select(F.spark_partition_id().alias("part"), F.col(id_col).cast("long").alias("doc_id"),
                       source.alias("source"), F.col(text_col).cast("string").alias("text"),
                       F.pmod(F.xxhash64(source), F.lit(MAX_QUEUES)).cast("int").alias("shared"))
    return cut_lineage(rows.mapInArrow(
        encode, "part int, doc_id long, queue int, before long, doc_tokens long, ids binary"))


def window_borders(windows: np.ndarray, held: np.ndarray, shares: np.ndarray, window: int) -> np.ndarray:
    """How many tokens of each queue lie before each of ``windows``; a row for each window.

    At time t a queue has been served t times its share, in whole tokens, until it
    is empty.  Of the tokens due at the very moment at which the windows before are
    full, those of lower queues come first.
    """
    out = [np.empty((0, len(held)), np.int64)]
    for at in range(0, len(windows), _SEARCHED_WINDOWS):
        target = np.minimum(windows[at:at + _SEARCHED_WINDOWS] * window, held.sum())

        def served(time: np.ndarray) -> np.ndarray:
            return np.minimum(np.floor(time.view(np.float64)[:, None] * shares), held).astype(np.int64)

        # Positive floating-point numbers are ordered like their bits, so halving ends at two neighbours.
        low = np.zeros(len(target), np.int64)
        high = np.full(len(target), 2 * (held / shares).max() + 1).view(np.int64)
        while (high - low > 1).any():
            middle = low + (high - low) // 2
            early = served(middle).sum(1) <= target
            low, high = np.where(early, middle, low), np.where(early, high, middle)
        before = served(low)
        due = served(high) - before
        left = (target - before.sum(1))[:, None]
        out.append(before + np.clip(left - np.cumsum(due, 1) + due, 0, due))
    return np.concatenate(out)


def pack(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
         shares: dict[str | None, float] | None = None, window: int = WINDOW_TOKENS,
         end_token: int = END_TOKEN) -> DataFrame:
    """Cut all documents into pieces and place each in a window of ``window`` tokens.

    Returns (doc_id, start, length, ids, doc_tokens, sequence_id, offset).
    ``shares`` gives the positive target weight of sources by name; a source
    that it leaves out is weighed by its tokens.  Without it every source keeps
    the share of all tokens that it has, so all queues end together.  Only the
    last window can have room left.
    """
    own_queue = list(dict.fromkeys([*(shares or {}), *largest_sources(docs, source_col)]))
    encoded = encode_documents(docs, ranks_path, own_queue, id_col, text_col, source_col, end_token)
    parts = encoded.groupBy("part", "queue").agg(F.sum("doc_tokens").alias("held"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = cut_lineage(parts.withColumn("earlier", F.coalesce(F.sum("held").over(earlier), F.lit(0))))
    totals = {r.queue: r.held for r in parts.groupBy("queue").agg(F.sum("held").alias("held")).collect()}
    names = sorted(totals)
    held = np.array([totals[q] for q in names], np.int64)
    wanted = {own_queue.index(name): weight for name, weight in (shares or {}).items()}
    wanted = {q: weight for q, weight in wanted.items() if q in totals}
    scale = held.sum() / sum(wanted.values()) if wanted else 1.0
    share = np.array([float(wanted[q] * scale if q in wanted else totals[q]) for q in names])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _SLICE_ROWS):
                batch = whole.slice(at, _SLICE_ROWS)
                yield _cut(batch, names, held, share, window)

    rows = encoded.join(parts.select("part", "queue", "earlier"), ["part", "queue"]).select(
        "doc_id", "queue", (F.col("earlier") + F.col("before")).alias("begin"), "doc_tokens", "ids")
    return rows.mapInArrow(place, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                                  "sequence_id long, offset long")


def _cut(batch: pa.RecordBatch, names: list[int], held: np.ndarray, share: np.ndarray, window: int) -> pa.RecordBatch:
    queue = np.searchsorted(names, batch.column(1).to_numpy())
    begin, tokens = batch.column(2).to_numpy(), batch.column(3).to_numpy()

    def place(token: np.ndarray) -> np.ndarray:
        """A token's place among all, give or take one token of each queue."""
        time = (token + 1) / share[queue]
        return sum(np.minimum(np.floor(time * s), h) for s, h in zip(share, held)).astype(np.int64)

    first = np.maximum(place(begin) - len(held) - 1, 0) // window
    last = np.minimum(place(begin + tokens - 1) + len(held) + 1, held.sum() - 1) // window
    count = last - first + 1
    row = np.repeat(np.arange(len(begin)), count)
    nth = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    windows = np.unique(np.concatenate((nth, nth + 1)))
    borders = window_borders(windows, held, share, window)
    here = np.searchsorted(windows, nth)
    # Rows of windows that do not follow each other give runs that nothing asks for.
    runs = np.diff(borders, axis=0)
    ahead = np.cumsum(runs, 1) - runs
    left = np.maximum(begin[row], borders[here, queue[row]])
    right = np.minimum((begin + tokens)[row], borders[here + 1, queue[row]])
    at = nth * window + ahead[here, queue[row]] + left - borders[here, queue[row]]
    row, left, right, at = (x[left < right] for x in (row, left, right, at))
    start = left - begin[row]
    ids = [x.as_py() for x in batch.column(4)]
    pieces = [ids[r][4 * a:4 * b] for r, a, b in zip(row.tolist(), start.tolist(), (right - begin[row]).tolist())]
    return pa.RecordBatch.from_arrays(
        [batch.column(0).take(pa.array(row)), pa.array(start), pa.array(right - left), pa.array(pieces, pa.binary()),
         pa.array(tokens[row]), pa.array(at // window), pa.array(at % window)],
        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def ranks_file(folder: str | None = None) -> str:
    """The vocabulary file in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their token ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed windows."""
    return piece_digests(pack(read_table(spark, folder, "documents"), ranks_file()))
