"""Repair conversations to an optional system turn and alternating user and assistant turns.

Crawled dialogues have blank, repeated and cut-off turns, missing turns and wrong roles.
The repair with the least cost is found by parsing: keeping a turn is free, giving it
another role costs 2, deleting it 3 (blank and repeated turns must go), inserting an
empty turn 2, and a cut-off turn that stays 1 more.

The grammar is in Chomsky normal form.  Its symbols are the stretches between two
places of a legal conversation (at the start, after a system, user or assistant turn):
``from-to`` derives ``from-via via-to``, or one edited turn.  A cell of the chart holds,
for a span of turns and each symbol, the least (cost, audit), the audit being the edits'
initials.  Insertions are closed beforehand: what can be inserted between two places is
a cell of its own, added before every turn and at the end.  As a symbol derives every
stretch between its places, all ways to divide a span give the same cell; so spans
double in length from one level to the next, and the work grows with the number of
turns, not with its cube.

Spark sorts small rows without text by conversation and turn, over as many tasks as
needed.  Each task parses the spans it holds, and only conversations that cross from
one task to the next are put together afterwards.  The texts are sorted once more for
the digest of the repaired conversation, which can only be taken from start to end; they
are streamed, never held.

Defined results for odd input: a null role or text is one space; turns without a number
come first; turns that share a number are ordered by role and digest; any other role has
to be changed or its turn deleted; a conversation without turns costs nothing and
repairs to nothing; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.sources.storage import cut_lineage

RELABEL_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 2, 3, 2, 1

START, SYSTEM, USER, ASSISTANT = range(4)
# Where a turn of each role may stand: (place before it, place after it).
MOVES = {"s": ((START, SYSTEM),), "u": ((START, USER), (SYSTEM, USER), (ASSISTANT, USER)), "a": ((USER, ASSISTANT),)}
COMPLETE = (START, ASSISTANT)
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
_SPACES = " \t\n\x0b\x0c\r"

Cell = dict[tuple[int, int], tuple[int, str]]


def better(cell: Cell, symbol: tuple[int, int], cost: int, audit: str) -> None:
    """Keep the cheaper entry of a cell; of equal costs, the least audit."""
    old = cell.get(symbol)
    if old is None or (cost, audit) < old:
        cell[symbol] = (cost, audit)


def join_spans(left: Cell, right: Cell) -> Cell:
    """The cell of two adjacent spans."""
    out: Cell = {}
    for (start, via), (cost, audit) in left.items():
        for (start_2, end), (cost_2, audit_2) in right.items():
            if via == start_2:
                better(out, (start, end), cost + cost_2, audit + audit_2)
    return out


def _insertions() -> Cell:
    """The cheapest insertions between any two places, none included."""
    once = {move: (INSERT_COST, "I") for role in "ua" for move in MOVES[role]}
    cell: Cell = {(place, place): (0, "") for place in range(4)} | once
    for _ in range(2):
        for symbol, entry in join_spans(cell, cell).items():
            better(cell, symbol, *entry)
    return cell


INSERTIONS = _insertions()


@lru_cache(maxsize=None)
def turn_cell(role: str, fault: str) -> Cell:
    """The cell of one turn: its role's initial, and its fault ``-`` (none), ``c`` (cut off) or ``d`` (must go)."""
    cell: Cell = {(place, place): (DELETE_COST, "D") for place in range(4)}
    if fault != "d":
        extra = CUT_OFF_COST if fault == "c" else 0
        for move in MOVES.get(role, ()):
            better(cell, move, extra, "K")
        for move in MOVES["u"] + MOVES["a"]:
            better(cell, move, RELABEL_COST + extra, "R")
    return join_spans(INSERTIONS, cell)


def parse(turns: str) -> Cell:
    """The cell of a whole span, given two characters (role and fault) a turn."""
    cells = [turn_cell(turns[i], turns[i + 1]) for i in range(0, len(turns), 2)]
    while len(cells) > 1:
        odd = cells[-1:] if len(cells) % 2 else []
        cells = [join_spans(a, b) for a, b in zip(cells[::2], cells[1::2])] + odd
    return cells[0] if cells else {(place, place): (0, "") for place in range(4)}


@lru_cache(maxsize=1 << 14)
def _parse_short(turns: str) -> Cell:
    return parse(turns)


def cheapest(cell: Cell) -> tuple[int, str]:
    """(cost, audit) of the best repair of a parsed conversation."""
    closed = join_spans(cell, INSERTIONS)
    return min(closed[START, end] for end in COMPLETE if (START, end) in closed)


RESULT = [("gaps", "long"), ("blank", "long"), ("duplicate", "long"), ("truncated", "long"), ("illegal", "long"),
          ("cost", "long"), ("audit", "string")]
_RESULT_TYPE = ", ".join(f"{name} {kind}" for name, kind in RESULT)
_SPAN_TYPE = ("conv_id {id}, task int, open boolean, low long, high long, turns long, blank long, duplicate long, "
              "truncated long, illegal long, first string, last string, cell string, cost long, audit string")


def _span(rows: list[tuple]) -> dict:
    """Counts and cell of adjacent turns of one conversation.

    ``rows`` are (turn, initial, blank, cut off, first of its kind, copies) in order.
    """
    marks, numbers = [], [r[0] for r in rows if r[0] is not None]
    out = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    before = ""
    for _, initial, blank, cut_off, is_first, copies in rows:
        kept = int(is_first and not blank)
        out["blank"] += copies if blank else 0
        out["duplicate"] += 0 if blank else copies - kept
        out["truncated"] += kept and int(cut_off)
        out["illegal"] += int(bool(before) and before + initial not in LEGAL_NEIGHBOURS) + copies - 1
        marks.append((initial + ("c" if cut_off else "-")) * kept + (initial + "d") * (copies - kept))
        before = initial
    marks = "".join(marks)
    return out | {"low": numbers[0] if numbers else None, "high": numbers[-1] if numbers else None,
                  "turns": len(set(numbers)), "first": rows[0][1], "last": before,
                  "cell": _parse_short(marks) if len(marks) < 64 else parse(marks)}


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _span_parser(schema: pa.Schema):
    def parse_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ready, at_start = TaskContext.get().partitionId(), [], True
        held = None
        for conv_id, turns in groupby(_rows(batches), key=lambda r: r[0]):
            if held is not None:
                ready.append(held)
            held = _span([r[1:] for r in turns]) | {"conv_id": conv_id, "task": task, "open": at_start}
            held["cost"], held["audit"] = (None, None) if at_start else cheapest(held["cell"])
            held["cell"] = [[*symbol, *entry] for symbol, entry in held["cell"].items()]
            held["cell"] = json.dumps(held["cell"])
            at_start = False
            if len(ready) >= 4096:
                yield _batch(ready, schema)
                ready = []
        if held is not None:
            # The last conversation may go on in the next task.
            yield _batch([*ready, held | {"open": True}], schema)

    return parse_spans


def _join_open(schema: pa.Schema):
    def join_open(table: pa.Table) -> pa.Table:
        """One conversation from the spans that several tasks parsed."""
        spans = sorted(table.to_pylist(), key=lambda s: s["task"])
        whole = None
        for span in spans:
            span["cell"] = {(a, b): (cost, audit) for a, b, cost, audit in json.loads(span["cell"])}
            if whole is None:
                whole = span
                continue
            for count in ("blank", "duplicate", "truncated", "illegal"):
                whole[count] += span[count]
            whole["illegal"] += whole["last"] + span["first"] not in LEGAL_NEIGHBOURS
            whole["turns"] += span["turns"] - (span["low"] is not None and span["low"] == whole["high"])
            whole["low"] = span["low"] if whole["low"] is None else whole["low"]
            whole["high"] = span["high"] if span["high"] is not None else whole["high"]
            whole["last"], whole["cell"] = span["last"], join_spans(whole["cell"], span["cell"])
        whole["cost"], whole["audit"] = cheapest(whole["cell"])
        return pa.Table.from_pylist([whole | {"cell": None}], schema=schema)

    return join_open


def repaired_lines(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[str]:
    """Carry out an audit on (role, text) pairs: the repaired turns as ``role:text``."""
    place, edits = START, iter(audit)

    def added() -> str:
        return "assistant" if place == USER else "user"

    for edit in edits:
        if edit == "I":
            role, text = added(), ""
        else:
            role, text = next(turns)
            if edit == "D":
                continue
            if edit == "R":
                role = added()
        yield f"{role}:{text}"
        place = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]


def _digester(schema: pa.Schema):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each conversation's result comes first, then its turns in order."""
        ready = []
        for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
            result = next(rows)[3]
            sha, between = hashlib.sha256(), b""
            for line in repaired_lines(((role, text) for _, role, text, _ in rows), result["audit"]):
                sha.update(between + line.encode("utf-8", "surrogatepass"))
                between = b"\n"
            ready.append({"conv_id": conv_id, **result, "repaired_sha256": sha.hexdigest()})
            if len(ready) >= 4096:
                yield _batch(ready, schema)
                ready = []
        if ready:
            yield _batch(ready, schema)

    return digest


def _arrow(kind: T.DataType) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}.get(kind.simpleString(), pa.string())


def _schemas(text: str) -> tuple[str, pa.Schema]:
    parsed = T._parse_datatype_string(text)
    return text, pa.schema([(f.name, _arrow(f.dataType)) for f in parsed.fields])


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, its cheapest repair and the repaired text's SHA-256.

    ``turns`` has conv_id, turn, role and text.  ``conversations`` names further
    conversations by conv_id, which are reported even if they have no turn.

    Each turn's first fault counts: ``blank``, ``duplicate`` (an earlier turn has its role
    and text) or ``truncated`` (no end of sentence).  ``gaps`` are missing turn numbers,
    ``illegal`` pairs of neighbours whose roles must not follow each other.
    """
    core = F.rtrim("text", F.lit(_SPACES))
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")).withColumn(
        "digest", F.unhex(F.md5(F.concat(F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.lit(":"),
                                         F.length("role").cast("string"), F.lit(":"), "role", "text"))))
    order = ["conv_id", "turn", "role", "digest"]
    # Equal turns are counted, so a turn repeated without end is one row.
    kinds = cut_lineage(rows.groupBy(
        *order, (core == "").alias("blank"), (~F.right(core, F.lit(1)).isin(*".!?")).alias("cut_off"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("place", F.coalesce("turn", F.lit(-2**63).cast("long"))))
    firsts = kinds.groupBy("digest").agg(F.min("place").alias("place")).withColumn("is_first", F.lit(True))
    small = kinds.join(firsts, ["digest", "place"], "left").select(
        *order, F.left("role", F.lit(1)).alias("initial"), "blank", "cut_off",
        F.coalesce("is_first", F.lit(False)).alias("is_first"), "copies")
    small = cut_lineage(small.withColumn("initial", F.when(F.col("initial") == "", " ").otherwise(F.col("initial"))))

    conv_type = turns.schema["conv_id"].dataType.simpleString()
    span_type, span_schema = _schemas(_SPAN_TYPE.format(id=conv_type))
    spans = cut_lineage(small.repartitionByRange(*order).sortWithinPartitions(*order)
                        .select("conv_id", "turn", "initial", "blank", "cut_off", "is_first", "copies")
                        .mapInArrow(_span_parser(span_schema), span_type))
    # At most two spans a task are open.
    joined = spans.where("open").groupBy("conv_id").applyInArrow(_join_open(span_schema), span_type)
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0).cast("long")).alias("gaps")
    results = spans.where("NOT open").unionByName(joined).withColumn("gaps", gaps).select(
        "conv_id", F.struct(*[name for name, _ in RESULT]).alias("result"))
    if conversations is not None:
        nothing = F.struct(*[F.lit(0).cast("long").alias(n) for n, _ in RESULT[:-1]], F.lit("").alias("audit"))
        ids = conversations.select("conv_id").withColumn("result", F.lit(None).cast(f"struct<{_colons()}>"))
        results = (results.unionByName(ids).groupBy("conv_id").agg(F.max("result").alias("result"))
                   .withColumn("result", F.coalesce("result", nothing)))

    # A null result sorts after the one row that has it.
    told = results.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"),
                          F.lit(None).cast("string").alias("role"), F.lit(None).cast("binary").alias("digest"),
                          F.lit(None).cast("string").alias("text"), "result")
    said = rows.select("conv_id", F.lit(1).alias("kind"), "turn", "role", "digest", "text",
                       F.lit(None).cast(f"struct<{_colons()}>").alias("result"))
    out_type, out_schema = _schemas(f"conv_id {conv_type}, {_RESULT_TYPE}, repaired_sha256 string")
    return (told.unionByName(said).repartition("conv_id")
            .sortWithinPartitions("conv_id", "kind", "turn", "role", "digest")
            .select("conv_id", "role", "text", "result")
            .mapInArrow(_digester(out_schema), out_type))


def _colons() -> str:
    return ", ".join(f"{name}:{kind}" for name, kind in RESULT)
