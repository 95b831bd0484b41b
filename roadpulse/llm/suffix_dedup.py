"""Removal of repeated passages with suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier:
in a document with a smaller id, or further up in the same one.

Suffixes that share a long prefix must meet in one task.  For this every string
of ``length`` bytes is represented by an anchor, the 16 bytes within it that hash
lowest, so equal strings have equal anchors, and anchors that occur once need no
further work.  The surroundings of the others, wide enough to hold every string
that the anchor stands for, are brought together by anchor.  Surroundings that
are equal as a whole enter once, for their first occurrence; all strings in a
later occurrence are repeats.

A task then sorts the suffixes of its surroundings in two stages.  Suffixes
smaller than their successor are sorted directly.  All others follow from one
scan over the buckets of first bytes: the suffix before a sorted one belongs at
the next free place of its own bucket.  Common prefixes of neighbours give the
strings that occur more than once.

An anchor with more than ``CROWDED`` different surroundings would make one task's
sort too large.  The strings around it are dealt out one by one instead, by 128
bits of hash: equal strings still meet, but each task gets a share of the group.
Every task first settles the repeats within its own texts, so that even a string
found everywhere is sent on only once for each slice of text.

Defined results for odd input: a null text counts as empty; texts shorter than
``length`` stay whole; rows without an id are returned whole and match nothing;
repeated rows lose the same bytes, as neither is earlier; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table
from roadpulse.sources.storage import cut_lineage

LENGTH = 100
ANCHOR = 16
CROWDED = 4096
_SLICE_BYTES = 1 << 20
_SORT_BYTES = 1 << 17
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                               0x85EBCA77C2B2AE63, 0xFF51AFD7ED558CCD)]


def _slices(batches: Iterator[pa.RecordBatch], text_column: int) -> Iterator[pa.RecordBatch]:
    """The rows in runs of about ``_SLICE_BYTES`` of text."""
    for batch in batches:
        sizes = np.array([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column(text_column)])
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // _SLICE_BYTES)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a)


def _hashes(text: np.ndarray, widest: int) -> dict[int, np.ndarray]:
    """By width (powers of two up to ``widest``), the hash of the bytes that start at each position."""
    out = {1: (text.astype(np.uint64) + np.uint64(1)) * _MIX[0]}
    width = 1
    while 2 * width <= widest:
        h = out[width]
        out[2 * width] = h[:-width] * _MIX[width.bit_length() % 6] + (h[width:] ^ (h[width:] >> np.uint64(29)))
        if width != ANCHOR:
            del out[width]
        width *= 2
    return out


def _slide(values: np.ndarray, window: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``window`` values."""
    size, out = 1, values
    while 2 * size <= window:
        out = pick(out[:-size], out[size:])
        size *= 2
    return pick(out[:len(out) - (window - size)], out[window - size:]) if window > size else out


def anchors(text: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of a text's anchors, their hashes, and hashes of their surroundings; ``length`` is over 16."""
    if len(text) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    wide = 1 << (length.bit_length() - 1)
    h = _hashes(text, wide)
    short = h[ANCHOR]
    rank = ((short ^ (short >> np.uint64(31))) * _MIX[5] >> np.uint64(32)).astype(np.uint32)
    window = length - ANCHOR + 1
    lowest = _slide(rank, window, np.minimum)
    edge = np.zeros(window - 1, np.uint32)
    at = np.flatnonzero(_slide(np.concatenate((edge, lowest, edge)), window, np.maximum) == rank)
    begin, end = surroundings(at, len(text), length)
    around = np.zeros(len(at), np.uint64)
    for step in range(4):  # four wide pieces cover any surroundings
        around = (around ^ (around >> np.uint64(33))) * _MIX[step + 1] + h[wide][np.minimum(begin + step * wide, end - wide)]
    around += ((at - begin) * 65536 + end - at).astype(np.uint64) * _MIX[4]
    return at, short[at], around


def surroundings(at: np.ndarray, size: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the text that holds every string of ``length`` bytes around an anchor."""
    return np.maximum(at - (length - ANCHOR), 0), np.minimum(at + length, size)


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, in order of at least their first ``depth`` bytes.

    The text must end with a zero byte.
    """
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    run = np.concatenate((change, [n - 1]))
    rises = np.concatenate((text[change + 1] > text[change], [False]))
    smaller = np.repeat(rises, np.diff(np.concatenate(([-1], run))))
    first = _sort_directly(text, np.flatnonzero(smaller), depth)

    # Buckets of first bytes: the other suffixes come before the directly sorted ones.
    starts = np.searchsorted(text[first], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[0].append(np.array([n - 1]))
    out = []

    def induce(done: np.ndarray) -> list[np.ndarray]:
        """Send the predecessors of sorted suffixes to their buckets; return those of the current one."""
        before = done[done > 0] - 1
        before = before[~smaller[before]]
        letters = text[before]
        order = np.argsort(letters, kind="stable")
        before, letters = before[order], letters[order]
        cuts = np.flatnonzero(letters[1:] != letters[:-1]) + 1
        again = []
        for part in np.split(before, cuts) if len(before) else []:
            c = int(text[part[0]])
            (again if c == letter else waiting[c]).append(part)
        return again

    for letter in range(256):
        todo = waiting[letter]
        while todo:
            done = np.concatenate(todo)
            out.append(done)
            todo = induce(done)
        direct = first[starts[letter]:starts[letter + 1]]
        if len(direct):
            out.append(direct)
            induce(direct)
    return np.concatenate(out)


def _eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number, zero bytes behind the end."""
    wide = np.concatenate((text, np.zeros(8, np.uint8))).astype(np.uint64)
    for width in (1, 2, 4):
        wide = (wide[:-width] << np.uint64(8 * width)) | wide[width:]
    return wide[:len(text)]


def _sort_directly(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes, as strings of fixed width."""
    padded = np.concatenate((text, np.zeros(depth, np.uint8)))
    prefixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, depth)[suffixes])
    return suffixes[np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")]


def common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares its first ``length`` bytes with the one before it in ``order``."""
    words = np.concatenate((_eight_bytes(text), np.zeros(length, np.uint64)))
    same = np.ones(max(0, len(order) - 1), bool)
    a, b = order[:-1], order[1:]
    for at in [*range(0, length - 8, 8), length - 8]:
        still = np.flatnonzero(same)
        same[still] = words[a[still] + at] == words[b[still] + at]
    return np.concatenate(([False], same))[:len(order)]


def repeated_starts(texts: list[bytes], doc: np.ndarray, begin: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(doc, start) of the strings in these surroundings that also start earlier in them."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    text = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    first = np.cumsum(sizes + 1) - sizes - 1
    order = sort_suffixes(text, length)
    # Only suffixes that hold a whole string matter from here on; equal ones are neighbours.
    piece = np.repeat(np.arange(len(texts)), sizes + 1)[order]
    whole = order + length <= (first + sizes)[piece]
    piece, order = piece[whole], order[whole]
    group = np.cumsum(~common_prefixes(text, order, length))
    docs, starts = doc[piece], begin[piece] + order - first[piece]
    by_age = np.lexsort((starts, docs, group))
    group, docs, starts = group[by_age], docs[by_age], starts[by_age]
    head = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if len(group) else np.empty(0, np.int64)
    oldest = np.repeat(head, np.diff(np.concatenate((head, [len(group)]))))
    later = (docs != docs[oldest]) | (starts != starts[oldest])
    return docs[later], starts[later]


def _runs(doc: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge spans of equal length order that touch or overlap within a document."""
    order = np.lexsort((begin, doc))
    doc, begin, end = doc[order], begin[order], end[order]
    if not len(doc):
        return doc, begin, end
    # Spans of one document never reach into the next one's once documents are laid out apart.
    nth = np.cumsum(np.concatenate(([0], doc[1:] != doc[:-1])))
    apart = nth * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + apart)
    new = np.concatenate(([True], (begin + apart)[1:] > reach[:-1]))
    last = np.concatenate((np.flatnonzero(new)[1:] - 1, [len(doc) - 1]))
    return doc[new], begin[new], (reach - apart)[last]


def _by_document(doc: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    order = np.argsort(doc, kind="stable")
    cuts = np.flatnonzero(np.diff(doc[order])) + 1
    for part in np.split(order, cuts) if len(doc) else []:
        yield int(doc[part[0]]), [c[part].tobytes() for c in columns]


def _anchor_table(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """Packed anchors (bucket, keys, around, docs, at, sizes)."""
    names = ["bucket", "keys", "around", "docs", "at", "sizes"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 1):
            found = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = np.frombuffer(text.as_buffer(), np.uint8)
                at, key, around = anchors(raw, length)
                found.append((key, around, np.full(len(at), doc), at.astype(np.int32),
                              np.full(len(at), len(raw), np.int32)))
            key, around, docs, at, sizes = (np.concatenate(x) for x in zip(*found))
            bucket = (key % np.uint64(buckets)).astype(np.int64)
            rows = [(b, *parts) for b, parts in _by_document(bucket, key, around, docs, at, sizes)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(map(list, zip(*[(b, *p) for b, *p in rows])),
                                                    [pa.int32()] + [pa.binary()] * 5)], names)

    return texts.mapInArrow(find, "bucket int, " + ", ".join(f"{n} binary" for n in names[1:]))


def _arrays(batches: Iterator[pa.RecordBatch], kinds: list) -> list[np.ndarray]:
    """All packed columns of a partition, each as one array."""
    packed = [[] for _ in kinds]
    for batch in batches:
        for column, kind, parts in zip(batch.columns[1:], kinds, packed):
            parts.extend(np.frombuffer(x.as_buffer(), kind) for x in column)
    return [np.concatenate(parts) if parts else np.empty(0, kind) for parts, kind in zip(packed, kinds)]


def _repeats(packed: DataFrame, length: int, crowded: int, buckets: int) -> DataFrame:
    """(doc_id, begins, ends, wanted, keys, crowded): spans repeated as a whole, and anchors whose surroundings differ.

    Anchors with more than ``crowded`` different surroundings are listed apart from the wanted ones.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, around, doc, at, size = _arrays(batches, [np.uint64, np.uint64, np.int64, np.int32, np.int32])
        if not len(key):
            return
        order = np.lexsort((at, doc, around, key))
        key, around, doc, at, size = (x[order].astype(x.dtype) for x in (key, around, doc, at, size))
        at, size = at.astype(np.int64), size.astype(np.int64)
        new_key = np.concatenate(([True], key[1:] != key[:-1]))
        new_around = new_key | np.concatenate(([True], around[1:] != around[:-1]))
        head = np.flatnonzero(new_around)
        oldest = np.repeat(head, np.diff(np.concatenate((head, [len(key)]))))
        later = (doc != doc[oldest]) | (at != at[oldest])
        kinds = np.bincount(np.cumsum(new_key) - 1, weights=new_around)
        kinds = kinds[np.cumsum(new_key) - 1]
        differ, many = new_around & (kinds > 1) & (kinds <= crowded), new_around & (kinds > max(1, crowded))
        begin, end = surroundings(at[later], size[later], length)
        yield from _span_rows(_dealt([_runs(doc[later], begin, end), (doc[differ], at[differ], key[differ]),
                                      (doc[many], at[many])], buckets), ["bucket", *_columns(lists)])

    lists = [["begins", "ends"], ["wanted", "keys"], ["crowded"]]
    return _by_id(packed.repartition("bucket").mapInArrow(compare, _packed_schema("bucket", _columns(lists))), lists)


def _columns(lists: list[list[str]]) -> list[str]:
    """Column names of packed lists, each behind the documents that its entries belong to."""
    return [name for columns in lists for name in (f"docs_{columns[0]}", *columns)]


def _packed_schema(key: str, columns: list[str]) -> str:
    return ", ".join([f"{key} long", *[f"{c} binary" for c in columns]])


def _dealt(lists: list[tuple], buckets: int) -> list[tuple]:
    """One row per bucket of documents with its share of each list (documents, values, ...).

    A task meets most documents; a row for each of them would make as many rows as
    there are documents and tasks together.
    """
    shares = []
    for doc, *columns in lists:
        bucket = ((doc.astype(np.uint64) * _MIX[0]) >> np.uint64(32)) % np.uint64(buckets)
        shares.append(dict(_by_document(bucket.astype(np.int64), doc, *columns)))
    return [(b, *[part for columns, share in zip(lists, shares) for part in share.get(b, [b""] * len(columns))])
            for b in sorted(set().union(*shares))]


def _by_id(dealt: DataFrame, lists: list[list[str]]) -> DataFrame:
    """One row per document, with its entries of each list, from what the tasks dealt to its bucket."""
    names = [name for columns in lists for name in columns]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = iter(_arrays(batches, [np.int64] * len(_columns(lists))))
        found = [dict(_by_document(*[next(arrays) for _ in range(len(columns) + 1)])) for columns in lists]
        rows = [(d, *[part for columns, of in zip(lists, found) for part in of.get(d, [b""] * len(columns))])
                for d in sorted(set().union(*found))]
        yield from _span_rows(rows, ["doc_id", *names])

    return dealt.repartition("bucket").mapInArrow(collect, _packed_schema("doc_id", names))


def _span_rows(rows: list[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(rows), 5000):
        columns = list(zip(*rows[i:i + 5000]))
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64())] +
                                         [pa.array(c, pa.binary()) for c in columns[1:]], names)


def _joined(texts: DataFrame, lists: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Texts with their documents' packed lists, one array of packed parts per column."""
    each = lists.groupBy(F.col("doc_id").alias("_of")).agg(*[F.collect_list(c).alias(c) for c in columns])
    return texts.join(cut_lineage(each).hint("shuffle_hash"), F.col("doc_id") == F.col("_of"), how).drop("_of")


def _whole(parts: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(parts.as_py() or []), kind)


def _sorted_repeats(texts: DataFrame, wanted: DataFrame, length: int, buckets: int) -> DataFrame:
    """(doc_id, begins, ends) of the repeats that suffix arrays find around the wanted anchors."""

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 1):
            parts: dict[int, list[list]] = {}
            for doc, text, at, key in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                raw, at, key = text.as_py(), _whole(at, np.int64), _whole(key, np.uint64)
                begin, end = surroundings(at, len(raw), length)
                for k, a, b in zip(key.tolist(), begin.tolist(), end.tolist()):
                    lists = parts.setdefault(k % buckets, [[], [], [], []])
                    for column, value in zip(lists, (k, doc, a, raw[a:b])):
                        column.append(value)
            rows = [(bucket, np.array(k, np.uint64).tobytes(), np.array(d, np.int64).tobytes(),
                     np.array(a, np.int64).tobytes(), np.fromiter(map(len, t), np.int64, len(t)).tobytes(), b"".join(t))
                    for bucket, (k, d, a, t) in parts.items()]
            yield from _span_rows(rows, ["bucket", "keys", "docs", "begins", "sizes", "texts"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        key, doc, begin, size = _arrays(iter(batches), [np.uint64, np.int64, np.int64, np.int64])
        packed = b"".join(text.as_py() for batch in batches for text in batch.column(5))
        ends = np.cumsum(size)
        order = np.argsort(key, kind="stable")
        taken = size[order] + 1
        # One sort takes whole groups of equal anchors, about _SORT_BYTES at a time.
        new = np.concatenate(([True], key[order][1:] != key[order][:-1])) if len(key) else np.empty(0, bool)
        heads = np.flatnonzero(new)
        chunk = (np.cumsum(taken) - taken)[heads] // _SORT_BYTES
        cuts = heads[1:][np.diff(chunk) > 0]
        found = []
        for part in np.split(order, cuts) if len(order) else []:
            docs, starts = repeated_starts([packed[a:b] for a, b in zip((ends - size)[part].tolist(), ends[part].tolist())],
                                           doc[part], begin[part], length)
            found.append(_runs(docs, starts, starts + length))
        if found:
            spans = _runs(*[np.concatenate(x) for x in zip(*found)])
            yield from _span_rows(_dealt([spans], buckets), ["bucket", *_columns(lists)])

    asked = _joined(texts, wanted.where("octet_length(wanted) > 0"), ["wanted", "keys"], "inner")
    pieces = asked.mapInArrow(cut_out, "bucket long, keys binary, docs binary, begins binary, sizes binary, texts binary")
    lists = [["begins", "ends"]]
    return _by_id(pieces.repartition("bucket").mapInArrow(sort, _packed_schema("bucket", _columns(lists))), lists)


def _earliest(low: np.ndarray, high: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the first occurrence of each string, by both its hashes, and of all later ones."""
    order = np.lexsort((start, doc, high, low))
    low, high, doc, start = low[order], high[order], doc[order], start[order]
    new = np.concatenate(([True], (low[1:] != low[:-1]) | (high[1:] != high[:-1])))[:len(order)]
    head = np.flatnonzero(new)
    oldest = np.repeat(head, np.diff(np.concatenate((head, [len(order)]))))
    return order[new], order[(doc != doc[oldest]) | (start != start[oldest])]


def _crowded_repeats(texts: DataFrame, listed: DataFrame, length: int, buckets: int) -> DataFrame:
    """(doc_id, begins, ends) of the repeats around crowded anchors, whose strings are compared one by one."""
    wide = 1 << (length.bit_length() - 1)
    lists = [["begins", "ends"]]

    def spans(doc: np.ndarray, start: np.ndarray) -> list[tuple]:
        return [(-1, d, b"", b"", *x) for d, x in _by_document(*_runs(doc, start, start + length))]

    def rows_of(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(rows), 5000):
            columns = zip(*rows[i:i + 5000])
            kinds = [pa.int64()] * 2 + [pa.binary()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                             ["bucket", "doc_id", "low", "high", "begins", "ends"])

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 1):
            found = []
            for doc, text, at in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                raw, at = np.frombuffer(text.as_buffer(), np.uint8), _whole(at, np.int64)
                begin, end = surroundings(at, len(raw), length)
                inside = np.zeros(len(raw) + 1, np.int64)
                np.add.at(inside, begin, 1)
                np.add.at(inside, end - length + 1, -1)
                start = np.flatnonzero(np.cumsum(inside))
                hashes = _hashes(raw, wide)[wide]
                # Two overlapping pieces cover the string.
                found.append((hashes[start], hashes[start + length - wide], np.full(len(start), doc), start))
            low, high, doc, start = (np.concatenate(x) for x in zip(*found))
            first, later = _earliest(low, high, doc, start)
            yield from rows_of(spans(doc[later], start[later]))
            low, high, doc, start = (x[first] for x in (low, high, doc, start))
            bucket = ((low ^ (low >> np.uint64(32))) % np.uint64(buckets)).astype(np.int64)
            # A bucket's rows hold documents in ``begins`` and positions in ``ends``.
            yield from rows_of([(b, None, *x) for b, x in _by_document(bucket, low, high, doc, start)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high, doc, start = _arrays(batches, [np.uint64, np.uint64, np.int64, np.int64])
        _, later = _earliest(low, high, doc, start)
        spans = _runs(doc[later], start[later], start[later] + length)
        yield from _span_rows(_dealt([spans], buckets), ["bucket", *_columns(lists)])

    asked = _joined(texts, listed.where("octet_length(crowded) > 0"), ["crowded"], "inner")
    strings = cut_lineage(asked.mapInArrow(
        cut_out, "bucket long, doc_id long, low binary, high binary, begins binary, ends binary"))
    met = _by_id(strings.where("bucket >= 0").select("bucket", "low", "high", "begins", "ends").repartition("bucket")
                 .mapInArrow(compare, _packed_schema("bucket", _columns(lists))), lists)
    return strings.where("bucket < 0").select("doc_id", "begins", "ends").unionByName(met)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans): the UTF-8 bytes that stay, joined, and what was removed."""
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    named = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    whole = cut_lineage(_repeats(_anchor_table(named, length, buckets), length, crowded, buckets))
    spans = whole.where("octet_length(begins) > 0").select("doc_id", "begins", "ends").unionByName(
        cut_lineage(_sorted_repeats(named, whole, length, buckets)))
    if not whole.where("octet_length(crowded) > 0").isEmpty():
        spans = spans.unionByName(cut_lineage(_crowded_repeats(named, whole, length, buckets)))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 1):
            rows = []
            for text, begins, ends in zip(*batch.columns[1:]):
                raw, begins, ends = text.as_py(), _whole(begins, np.int64), _whole(ends, np.int64)
                _, begins, ends = _runs(np.zeros(len(begins), np.int64), begins, np.minimum(ends, len(raw)))
                edges = [0, *np.stack((begins, ends), 1).ravel().tolist(), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((kept, len(raw), len(raw) - len(kept), len(begins)))
            kept, size, gone, runs = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(size), pa.array(gone), pa.array(runs)],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return _joined(texts, spans, ["begins", "ends"], "left").mapInArrow(
        remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def run_passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated passages are removed."""
    kept = drop_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
