"""SimHash near-duplicate groups by a self-join of binary tries.

A document's fingerprint is the bitwise majority over the hashes of its word
shingles.  Fingerprints that differ in at most ``max_bits`` bits are linked, and
linked documents form one group.

Equal fingerprints are merged first, so a thousand copies cost one row.  The
join then walks a binary trie of the distinct fingerprints against itself: pairs
of trie nodes descend together, add up the bits on which they differ, and are
dropped once the sum exceeds ``max_bits``.  To spread this over many tasks the
64 bits are cut into ``max_bits + 1`` blocks; two close fingerprints agree on at
least one whole block, so there is one trie per block, rotated to begin with it,
and its subtries below that block are independent of each other.

Defined results for odd input: a null or empty text has fingerprint zero and is
linked like any other; repeated rows share their fingerprint; rows without a
document id are kept and never name a group unless all its ids are missing; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table
from roadpulse.operators.components import connected_components
from roadpulse.sources.storage import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
_HASH_BLOCK = 1 << 16


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one UTF-8 text: a bit is set if over half the shingle hashes set it."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for i in range(0, len(starts), _HASH_BLOCK):
        spans = zip(starts[i:i + _HASH_BLOCK].tolist(), ends[i:i + _HASH_BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) for every row; the fingerprint's 64 bits are held in a long."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(hash_batches, "doc_id long, fingerprint long")


def _block_sizes(blocks: int) -> list[int]:
    return [64 // blocks + (i < 64 % blocks) for i in range(blocks)]


def trie_pairs(values: np.ndarray, shared_bits: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i < j) of sorted distinct 64-bit values that share their first
    ``shared_bits`` bits and differ in at most ``max_bits`` others.

    A trie node is a range of the sorted array.  All live node pairs of one
    depth descend together; a node that meets itself yields three pairs of
    children, two different nodes yield four.
    """
    if len(values) < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    top = values >> np.uint64(64 - shared_bits) if shared_bits else np.zeros_like(values)
    lo = np.flatnonzero(np.concatenate(([True], top[1:] != top[:-1])))
    hi = np.concatenate((lo[1:], [len(values)]))
    lo, hi = lo[hi - lo > 1], hi[hi - lo > 1]
    a_lo, a_hi, b_lo, b_hi = lo, hi, lo, hi
    differ = np.zeros(len(lo), np.int64)
    found_i, found_j = [], []
    for depth in range(shared_bits, 64):
        if not len(a_lo):
            break
        # Two single leaves need no further descent: compare them at once.
        leaf = (a_hi - a_lo == 1) & (b_hi - b_lo == 1)
        i, j = a_lo[leaf], b_lo[leaf]
        near = (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= max_bits)
        found_i.append(i[near])
        found_j.append(j[near])
        a_lo, a_hi, b_lo, b_hi, differ = (x[~leaf] for x in (a_lo, a_hi, b_lo, b_hi, differ))
        bit = np.uint64(1) << np.uint64(63 - depth)
        ones = np.concatenate(([0], np.cumsum((values & bit) != 0)))
        a_mid = a_hi - (ones[a_hi] - ones[a_lo])
        b_mid = b_hi - (ones[b_hi] - ones[b_lo])
        same = a_lo == b_lo
        children = [(a_lo, a_mid, b_lo, b_mid, differ, None), (a_mid, a_hi, b_mid, b_hi, differ, None),
                    (a_lo, a_mid, b_mid, b_hi, differ + 1, None), (a_mid, a_hi, b_lo, b_mid, differ + 1, ~same)]
        kept = []
        for al, ah, bl, bh, d, only in children:
            live = (ah > al) & (bh > bl) & (d <= max_bits) & ~((al == bl) & (ah - al == 1))
            if only is not None:
                live &= only
            kept.append([x[live] for x in (al, ah, bl, bh, d)])
        a_lo, a_hi, b_lo, b_hi, differ = (np.concatenate(x) for x in zip(*kept))
    found_i.append(a_lo)
    found_j.append(b_lo)
    i, j = np.concatenate(found_i), np.concatenate(found_j)
    return np.minimum(i, j), np.maximum(i, j)


def close_pairs(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(src, dst) for all distinct fingerprints that differ in at most ``max_bits`` bits."""
    sizes = _block_sizes(max_bits + 1)
    starts = [sum(sizes[:i]) for i in range(len(sizes))]
    fp = F.col("fingerprint")
    tries = [F.struct(F.lit(i).alias("trie"),
                      (fp if not s else F.shiftleft(fp, s).bitwiseOR(F.shiftrightunsigned(fp, 64 - s)))
                      .alias("rotated")) for i, s in enumerate(starts)]
    block = F.expr("CASE trie " + " ".join(
        f"WHEN {i} THEN shiftrightunsigned(rotated, {64 - n})" for i, n in enumerate(sizes)) + " END")
    rows = (distinct.select(F.explode(F.array(*tries)).alias("t")).select("t.*")
            .repartition(F.col("trie"), block))

    def join_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)) for batch in batches]
        if not columns:
            return
        trie, rotated = (np.concatenate(x) for x in zip(*columns))
        for k, (start, size) in enumerate(zip(starts, sizes)):
            values = np.sort(rotated[trie == k])
            i, j = trie_pairs(values, size, max_bits)
            back = values if not start else (values >> np.uint64(start)) | (values << np.uint64(64 - start))
            back = back.view(np.int64)
            for at in range(0, len(i), _HASH_BLOCK):
                cut = slice(at, at + _HASH_BLOCK)
                yield pa.RecordBatch.from_arrays([pa.array(back[i[cut]]), pa.array(back[j[cut]])], ["src", "dst"])

    return rows.mapInArrow(join_tries, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id): the group's id is its smallest document id."""
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = cut_lineage(close_pairs(distinct, max_bits))
    linked = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node")))
    groups = connected_components(links, linked)
    named = (distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document; fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
