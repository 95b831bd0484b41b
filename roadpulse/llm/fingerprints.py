"""Document fingerprints: invertible Bloom lookup sketches of paragraphs.

A text is cut into paragraphs and these into sentences, so that an edit changes
few pieces.  The digest of each piece is folded by exclusive or into three cells
of a small table.  Subtracting two tables cancels all pieces that both texts
share.  What is left is peeled: a cell that holds a single digest, which its own
check bits reveal, gives it up, and removing it from its two other cells exposes
more.  If peeling gets stuck, the tables were too small for the difference: the
digests are then spread over as many tables as their number calls for, and any of
these that still fails is tried again at twice, eight and sixty-four times the
size, each time with cells chosen by a new hash.  Should all of these fail, the
digests are compared one by one.  The digests recovered give the likeness of the two texts: shared pieces
over all pieces.

Everything is a built-in DataFrame function.

Defined results for odd input: a null text counts as empty; two texts without
pieces are alike (1.0); a piece that repeats within a text counts once; rows with
equal ids follow in order of their text; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table
from roadpulse.operators.sequence import with_sequence
from roadpulse.sources.storage import cut_lineage

TABLE_WIDTH = 8
PIECES_PER_TABLE = 10
NEIGHBOUR_BLOCK = 500
_PIECE_END = r"(?<=[.!?])\\s+|\\n+"
_CHECK = 0xFFFFFF
_ROUNDS = 12


def piece_digests(text: str) -> Column:
    """The digests of the distinct pieces in column ``text``: 40 hash bits and 24 bits that check them."""
    key = f"(xxhash64(p) & ~{_CHECK}L)"
    return F.expr(f"array_distinct(transform(filter(split({text}, '{_PIECE_END}'), p -> p != ''), "
                  f"p -> {key} | (xxhash64({key}) & {_CHECK}L)))")


def _slot(digest: str, part: int | str, width: int, salt: int = 0) -> str:
    """SQL for a digest's cell within a part, from its own bits or, with a ``salt``, from a new hash."""
    if salt:
        return f"(shiftrightunsigned(xxhash64({digest}, {salt}), 20 * {part}) % {width})"
    return f"(shiftrightunsigned({digest}, 24 + 11 * {part}) % {width})"


def sketch_sql(digests: str, width: int, salt: int = 0) -> str:
    """SQL for the table of an array of digests: three parts of ``width`` cells."""
    parts = [f"transform(sequence(0, {width - 1}), j -> aggregate(filter({digests}, d -> {_slot('d', k, width, salt)} = j), "
             "0L, (x, d) -> x ^ d))" for k in range(3)]
    return f"concat({', '.join(parts)})"


def peeled_sql(cells: str, width: int, salt: int = 0) -> str:
    """SQL for the number of digests in a subtracted table, null if it can't be peeled to nothing."""
    single = (f"(c, j) -> c != 0 AND (c & {_CHECK}L) = (xxhash64(c & ~{_CHECK}L) & {_CHECK}L) AND "
              f"{_slot('c', f'CAST(j DIV {width} AS INT)', width, salt)} = j % {width}")
    parts = [f"transform(slice(s.cells, {k * width + 1}, {width}), (c, j) -> "
             f"aggregate(filter(s.free, d -> {_slot('d', k, width, salt)} = j), c, (x, d) -> x ^ d))" for k in range(3)]
    free = f"array_distinct(filter(t.cells, {single}))"
    step = (f"if(size(s.free) = 0, s, transform(array(named_struct('cells', concat({', '.join(parts)}), "
            f"'n', s.n + size(s.free))), t -> named_struct('cells', t.cells, 'free', {free}, 'n', t.n))[0])")
    start = (f"transform(array(named_struct('cells', {cells})), "
             f"t -> named_struct('cells', t.cells, 'free', {free}, 'n', 0))[0]")
    return (f"aggregate(sequence(1, {_ROUNDS}), {start}, (s, i) -> {step}, "
            f"s -> if(exists(s.cells, c -> c != 0), NULL, s.n))")


def _difference_sql(a: str, b: str, width: int, salt: int = 0) -> str:
    return peeled_sql(f"zip_with({a}, {b}, (x, y) -> x ^ y)", width, salt)


def likeness(a: str, b: str, sketch_a: str, sketch_b: str) -> Column:
    """Shared over all pieces of two texts, given the columns of their digests and of their sketches."""
    # Digests are dealt to groups first and then to the tables of a group, so a long text is not read for each table.
    groups = f"CAST(ceil(sqrt(greatest(1, (size({a}) + size({b})) / {PIECES_PER_TABLE}D))) AS INT)"
    table = "pmod(xxhash64(d), o.n * o.n)"

    def dealt(of: str, place: str) -> str:
        return f"array(named_struct('a', filter({of}.a, d -> {place}), 'b', filter({of}.b, d -> {place})))"

    tries = [_difference_sql(*[sketch_sql(x, TABLE_WIDTH * n, n) for x in ("h.a", "h.b")], TABLE_WIDTH * n, n)
             for n in (1, 2, 8, 64)]
    tries.append("size(array_except(h.a, h.b)) + size(array_except(h.b, h.a))")
    inner = (f"aggregate(sequence(0, o.n - 1), 0, (m, r) -> m + transform("
             f"{dealt('g', f'{table} % o.n = r')}, h -> coalesce({', '.join(tries)}))[0])")
    spread = (f"transform(array(named_struct('a', {a}, 'b', {b}, 'n', {groups})), o -> "
              f"aggregate(sequence(0, o.n - 1), 0, (n, q) -> n + transform("
              f"{dealt('o', f'{table} DIV o.n = q')}, g -> {inner})[0]))[0]")
    differ = f"coalesce({_difference_sql(sketch_a, sketch_b, TABLE_WIDTH)}, {spread})"
    both = f"(size({a}) + size({b}))"
    return F.expr(f"transform(array({differ}), n -> if({both} = 0, 1D, ({both} - n) / CAST({both} + n AS DOUBLE)))[0]")


def _edited(next_text: str) -> Column:
    """Column ``text`` with its last half replaced by the first characters of the next text."""
    half = "CAST(length(text) DIV 2 AS INT)"
    return F.expr(f"concat(substring(text, 1, length(text) - {half}), substring({next_text}, 1, {half}))")


def edited_digests(docs: DataFrame) -> DataFrame:
    """Digests of every text, of its edited version and of the next document.

    The next document is the one with the next higher id; after the last comes the first.
    Ids are cut into blocks, and a window within each block finds the next document.  What
    is written down are digests; only the texts at the ends of a block are kept, since the
    last document of a block takes the first one of the block that follows.
    """
    order = Window.partitionBy("block").orderBy("doc_id", "text")
    rows = (docs.withColumn("pieces", piece_digests("text"))
            .withColumn("block", F.floor(F.col("doc_id") / NEIGHBOUR_BLOCK))
            .withColumns({"follower": F.lead(F.struct("text", "pieces")).over(order), "nth": F.row_number().over(order)})
            .withColumn("is_last", F.col("follower").isNull())
            .withColumn("edited", F.when(~F.col("is_last"), _edited("follower.text"))))
    rows = cut_lineage(rows.select(
        "doc_id", "block", "nth", "is_last", F.length("text").cast("long").alias("n_chars"), "pieces",
        F.sha2("edited", 256).alias("edited_sha256"), piece_digests("edited").alias("edited_pieces"),
        F.col("follower.pieces").alias("next_pieces"),
        F.when((F.col("nth") == 1) | F.col("is_last"), F.col("text")).alias("text")))
    firsts = with_sequence(rows.where("nth = 1").select("block", F.struct("text", "pieces").alias("first")), ["block"],
                           start=0)
    count = firsts.count()
    before = firsts.select(F.pmod(F.col("seq") - 1, F.lit(max(1, count))).alias("seq"), "first")
    ends = cut_lineage(firsts.select("block", "seq").join(before, "seq").select(F.col("block").alias("b"), "first"))
    last = (rows.where("is_last").join(ends, F.col("block").eqNullSafe(F.col("b")))
            .withColumn("edited", _edited("first.text"))
            .withColumns({"edited_sha256": F.sha2("edited", 256), "edited_pieces": piece_digests("edited"),
                          "next_pieces": F.col("first.pieces")}))
    names = ["doc_id", "n_chars", "edited_sha256", "pieces", "edited_pieces", "next_pieces"]
    return rows.where("NOT is_last").select(*names).unionByName(last.select(*names))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version whose last half comes from the next document.

    Returns (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next).
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    digests = edited_digests(texts)
    names = ("pieces", "edited_pieces", "next_pieces")
    sketched = digests.withColumns({f"{c}_sketch": F.expr(sketch_sql(c, TABLE_WIDTH)) for c in names})

    def text_of(sketch: str) -> Column:
        return F.array_join(F.transform(sketch, lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")), "")

    return sketched.select(
        "doc_id", "n_chars", "edited_sha256", text_of("pieces_sketch").alias("fingerprint"),
        text_of("edited_pieces_sketch").alias("edited_fingerprint"),
        likeness("pieces", "edited_pieces", "pieces_sketch", "edited_pieces_sketch").alias("near_edited"),
        likeness("pieces", "next_pieces", "pieces_sketch", "next_pieces_sketch").alias("near_next"))


def run_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited version and with the next document."""
    return compare_with_edits(read_table(spark, folder, "documents"))
