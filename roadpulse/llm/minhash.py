"""Near-duplicate groups by MinHash with sequential Bayesian verification.

A document is the set of its word shingles.  Documents whose sets have a Jaccard
similarity of at least ``similarity`` are linked, and linked documents form one group.

1. Equal sets are merged, so a thousand copies cost one row from here on.
2. Each set gets a MinHash signature.  Sets that agree on a whole band of it share a
   bucket and are candidates; a pair of just the wanted similarity shares none with a
   chance of 5 in 100,000.
3. Candidates compare their signatures batch by batch.  After each batch a pair is
   dropped if, given the agreements so far, the chance that it is similar enough is
   below ``miss_chance``; most pairs need one or two batches.
4. What is left is compared on the full sets, so every link is right.

Only small buckets are expanded into pairs.  In a large one, two random members are
compared with all others, which joins most of a group of near copies.  Where several
groups are left in it, the members outside the first one's group are held against the
whole bucket, block by block: a block's sets are sent to one task once, not once a pair,
and what belongs together by then is not compared any more.  No pair is left out.

Defined results for odd input: a text with fewer words than a shingle is one shingle, its
words; a null text or one without words has no shingle and is linked with nothing; rows
that repeat an id are linked through it; rows without an id are linked but never name a
group; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table
from roadpulse.operators.components import connected_components
from roadpulse.sources.storage import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
MISS_CHANCE = 1e-5

BANDS = 25
BAND_ROWS = 5
HASHES = BANDS * BAND_ROWS
BATCH_HASHES = 25
# Buckets of up to so many sets are expanded into pairs; in larger ones, so many members meet all others.
SMALL_BUCKET = 16
CENTRES = 2
# Shingles of the sets that one task holds at a time.
BLOCK_SHINGLES = 2_000_000

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, HASHES, dtype=np.uint32)
_MIX = _random.integers(0, 2**63, BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 1 << 13


def shingle_set(text: bytes | None, shingle_words: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a UTF-8 text's word shingles."""
    words = (text or b"").translate(_LOWER).split()
    if len(words) < shingle_words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))] if words else [], np.uint64)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(map(digest, words), np.uint64, len(words))
    count = len(words) - shingle_words + 1
    mixed = np.zeros(count, np.uint64)
    for i in range(shingle_words):
        mixed = (mixed ^ hashes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of every hash function over a set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for i in range(0, len(low), _BLOCK):
        np.minimum(least, (low[i:i + _BLOCK, None] * _FACTORS + _OFFSETS).min(axis=0), out=least)
    return least


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(a) for a in arrays]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _signer(shingle_words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), shingle_words) for t in batch.column(1)]
            least = np.array([signature(s) for s in sets], np.uint32).reshape(len(sets), BANDS, BAND_ROWS)
            keys = np.zeros((len(sets), BANDS), np.uint64)
            for i in range(BAND_ROWS):
                keys = (keys ^ least[:, :, i]) * _MIX[i]
                keys ^= keys >> np.uint64(31)
            keys += np.arange(BANDS, dtype=np.uint64)
            # The low bits suffice to tell two minima apart.
            short = least.reshape(len(sets), HASHES).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([s.tobytes() for s in short], pa.binary()), _lists(list(keys))],
                ["doc_id", "n_shingles", "set_hash", "signature", "buckets"])

    return sign


def _set_lister(shingle_words: int):
    def list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "n_shingles", "shingles"])

    return list_sets


def needed_agreements(similarity: float, miss_chance: float) -> list[int]:
    """After each batch, the fewest agreements at which a pair may still be similar enough.

    With every similarity equally likely beforehand, the chance that it is at least t
    after m agreements in n hashes is that of at most m successes in n + 1 trials at t.
    """
    needed = []
    for n in range(BATCH_HASHES, HASHES + 1, BATCH_HASHES):
        chance, m = 0.0, -1
        while chance < miss_chance:
            m += 1
            chance += math.comb(n + 1, m) * similarity**m * (1 - similarity)**(n + 1 - m)
        needed.append(m)
    return needed


def still_likely(a: np.ndarray, b: np.ndarray, needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Indices and agreements of the rows of two signature tables that pass every batch."""
    alive, agreed = np.arange(len(b)), np.zeros(len(b), np.int32)
    for i, least in enumerate(needed):
        part = slice(i * BATCH_HASHES, (i + 1) * BATCH_HASHES)
        left = a[alive, part] if len(a) > 1 else a[:, part]
        agreed[alive] += (left == b[alive, part]).sum(axis=1, dtype=np.int32)
        alive = alive[agreed[alive] >= least]
    return alive, agreed[alive]


def _signatures(values: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.uint16).reshape(-1, HASHES)


def _pruner(needed: list[int]):
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, agreed = still_likely(*(_signatures(batch.column(i).to_pylist()) for i in (2, 3)), needed)
            kept = pa.array(kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(kept), batch.column(1).take(kept), pa.array(agreed)], ["src", "dst", "agreed"])

    return prune


def _similar(shared: np.ndarray, size: int, sizes: np.ndarray, similarity: float) -> np.ndarray:
    return 100 * shared >= round(100 * similarity) * (size + sizes - shared)


def _confirmer(similarity: float):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the pairs whose full sets are similar enough."""
        for batch in batches:
            pairs = zip(*([np.frombuffer(s, np.uint64) for s in batch.column(i).to_pylist()] for i in (2, 3)))
            kept = [bool(_similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), similarity))
                    for a, b in pairs]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i).filter(pa.array(kept, pa.bool_())) for i in (0, 1)], ["src", "dst"])

    return confirm


def block_links(members: list[tuple], probes: list[tuple], needed: list[int],
                similarity: float) -> list[tuple[int, int]]:
    """Links that join the groups of a block; members and probes are (id, group, signature, shingles).

    A probe's shingles are marked once, which gives its overlap with all members.
    """
    signatures = _signatures([m[2] for m in members])
    sets = [np.frombuffer(m[3], np.uint64) for m in members]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    known, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(known), np.int32)
    ids, groups = np.array([m[0] for m in members]), np.array([m[1] for m in members])
    own = np.array([p[1] for p in probes])
    links = []
    for k, (probe, _, signature_, shingles) in enumerate(probes):
        apart = np.flatnonzero(groups != own[k])
        likely, _ = still_likely(_signatures([signature_]), signatures[apart], needed)
        apart = apart[likely]
        if not len(apart):
            continue
        mine = np.frombuffer(shingles, np.uint64)
        at = np.minimum(np.searchsorted(known, mine), len(known) - 1)
        at = at[known[at] == mine]
        marked[at] = 1
        shared = np.add.reduceat(marked[codes], starts)[apart]
        marked[at] = 0
        found = apart[_similar(shared, len(mine), sizes[apart], similarity)]
        for group, first in zip(*np.unique(groups[found], return_index=True)):
            links.append((probe, int(ids[found[first]])))
            groups[groups == group] = own[k]
            own[own == group] = own[k]
    return links


def _block_linker(needed: list[int], similarity: float):
    def link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, block in groupby(rows, key=lambda r: r[:3]):
            members, probes = [], []
            for row in block:
                (probes if row[3] else members).append(row[4:])
            links = block_links(members, probes, needed, similarity) if members and probes else []
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["src", "dst"])

    return link_blocks


def _with_groups(rows: DataFrame, groups: DataFrame | None, column: str, name: str) -> DataFrame:
    """Add the group of ``column``; a set without a link is its own."""
    if groups is None:
        return rows.withColumn(name, F.col(column))
    named = groups.select(F.col("node").alias(column), F.col("component").alias(name))
    return rows.join(named, column, "left").withColumn(name, F.coalesce(name, column))


def _apart(pairs: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The pairs whose ends are in different groups."""
    if groups is None:
        return pairs
    both = _with_groups(_with_groups(pairs, groups, "src", "_a"), groups, "dst", "_b")
    return both.where("_a != _b").drop("_a", "_b")


def _merged(groups: DataFrame | None, found: DataFrame) -> DataFrame | None:
    """The groups once more links are known."""
    if found.isEmpty():
        return groups
    links = found.select("src", "dst")
    if groups is not None:
        links = links.unionByName(groups.select(F.col("node").alias("src"), F.col("component").alias("dst")))
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node"))
    return cut_lineage(connected_components(links, nodes))


def _mixed_blocks(live: DataFrame, groups: DataFrame | None, sets: DataFrame) -> DataFrame:
    """The sets of every bucket with several groups, dealt into blocks of bounded size.

    Probes are the sets outside the group of the bucket's first member.  Slices of them
    meet every block of the bucket.
    """
    named = _with_groups(live, groups, "id", "component").join(sets.select("id", "n_shingles"), "id")
    first = named.groupBy("bucket").agg(F.min_by("component", "place").alias("main"), F.min("component").alias("_lo"),
                                        F.max("component").alias("_hi")).where("_lo != _hi").select("bucket", "main")
    rows = named.join(first, "bucket").withColumn("outside", F.col("component") != F.col("main"))
    weight = F.col("n_shingles")
    parts = rows.groupBy("bucket").agg(
        F.ceil(F.sum(weight) / BLOCK_SHINGLES).alias("blocks"),
        F.ceil(F.sum(F.when(F.col("outside"), weight)) / BLOCK_SHINGLES).alias("slices"))
    rows = rows.join(parts, "bucket").withColumn("draw", F.xxhash64("id"))

    def dealt(probe: bool) -> DataFrame:
        block, slice_ = F.pmod("draw", "blocks"), F.pmod("draw", "slices")
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks" if probe else "slices") - 1))
        return (rows.where("outside") if probe else rows).select(
            "bucket", (every if probe else block).alias("block"), (slice_ if probe else every).alias("slice"),
            F.lit(probe).alias("probe"), "id", "component")

    return (dealt(True).unionByName(dealt(False)).join(sets, "id")
            .select("bucket", "block", "slice", "probe", "id", "component", "signature", "shingles")
            .repartition("bucket", "block", "slice").sortWithinPartitions("bucket", "block", "slice"))


def linked_groups(classes: DataFrame, texts: DataFrame, shingle_words: int, similarity: float,
                  miss_chance: float) -> DataFrame | None:
    """(node, component) of the distinct sets that have a link; None if none has.

    ``classes`` holds (id, signature, buckets) and ``texts`` (id, text).
    """
    needed = needed_agreements(similarity, miss_chance)
    rows = classes.select("id", F.explode("buckets").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    # A set's place, drawn at random; the first ones of a bucket meet all others.  It is the same
    # in all buckets, so near copies that share many of them meet the same few sets in each.
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30) * F.col("size")
    live = cut_lineage(rows.join(sizes, "bucket").select(
        "bucket", "id", "size", place.alias("place"),
        F.when(F.col("size") <= SMALL_BUCKET, F.col("size")).otherwise(F.lit(CENTRES)).alias("centres")))
    wanted = live.select("id").distinct()
    signatures = classes.select("id", "signature").join(wanted, "id", "left_semi")
    sets = cut_lineage(texts.join(wanted, "id", "left_semi").select("id", F.col("text").cast("binary").alias("text"))
                       .mapInArrow(_set_lister(shingle_words), "id long, n_shingles long, shingles binary")
                       .join(signatures, "id"))

    centres = live.where(F.col("place") < F.col("centres")).select(
        "bucket", F.col("id").alias("centre"), F.col("place").alias("turn"))
    pairs = (live.join(centres, "bucket")
             .where((F.col("id") != F.col("centre"))
                    & ((F.col("place") >= F.col("centres")) | (F.col("id") > F.col("centre"))))
             .select(F.least("id", "centre").alias("src"), F.greatest("id", "centre").alias("dst")).distinct())
    a, b = sets.select(F.col("id").alias("src"), "*"), sets.select(F.col("id").alias("dst"), "*")
    likely = cut_lineage(pairs.join(a.select("src", F.col("signature").alias("_a")), "src")
                         .join(b.select("dst", F.col("signature").alias("_b")), "dst")
                         .select("src", "dst", "_a", "_b").mapInArrow(_pruner(needed), "src long, dst long, agreed int"))
    # The likeliest partner of each set first: it usually settles the others.
    ends = likely.select("src", "dst", "agreed", F.explode(F.array("src", "dst")).alias("end"))
    best = ends.groupBy("end").agg(F.max(F.struct("agreed", "src", "dst")).alias("b")).select(
        "b.src", "b.dst").distinct()
    groups = None
    for chosen in (best, likely.select("src", "dst").join(best, ["src", "dst"], "left_anti")):
        full = (_apart(chosen, groups).join(a.select("src", F.col("shingles").alias("_a")), "src")
                .join(b.select("dst", F.col("shingles").alias("_b")), "dst").select("src", "dst", "_a", "_b"))
        groups = _merged(groups, cut_lineage(full.mapInArrow(_confirmer(similarity), "src long, dst long")))

    blocks = _mixed_blocks(live.where(F.col("size") > F.col("centres")), groups, sets)
    return _merged(groups, cut_lineage(blocks.mapInArrow(_block_linker(needed, similarity), "src long, dst long")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY,
                          miss_chance: float = MISS_CHANCE) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): a group is named by its smallest id, whose document is kept."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = cut_lineage(texts.select("id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _signer(shingle_words),
        "doc_id long, n_shingles long, set_hash binary, signature binary, buckets array<long>"))
    full = prints.where("n_shingles > 0")
    classes = cut_lineage(full.where("doc_id IS NOT NULL").groupBy("set_hash").agg(
        F.min("doc_id").alias("id"), F.min_by(F.struct("signature", "buckets"), "doc_id").alias("_p"))
        .select("set_hash", "id", "_p.signature", "_p.buckets"))
    groups = linked_groups(classes, texts, shingle_words, similarity, miss_chance)
    named = _with_groups(classes.select("set_hash", "id"), groups, "id", "component_id").drop("id")
    grouped = full.select("doc_id", "n_shingles", "set_hash").join(named, "set_hash", "left").drop("set_hash")
    alone = prints.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their pairs of neighbouring words."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=2)
