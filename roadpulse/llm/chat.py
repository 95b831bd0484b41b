"""Chat formatting from every participant's perspective.

For each speaker of a dialogue the whole dialogue is rendered with that speaker
as the assistant and all others as users who carry their names.  Next to the text
stand the spans, in characters, that the assistant wrote; a trainer puts its loss
there and masks the rest.

A dialogue can be arbitrarily long.  Its turns are numbered by a distributed sort
and cut into parts of at most ``PART_TURNS``, each rendered by itself, so no task
gathers more than one part.

Defined results for odd input: system turns set the scene and are nobody's
perspective, so a dialogue of nothing else gives no row; a speaker without a name
is called ``unknown``; a null text is an empty turn; turns with equal numbers
follow in order of speaker and text; repeated rows are repeated turns; rows
without a dialogue id form one dialogue; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table
from roadpulse.operators.sequence import with_sequence

PART_TURNS = 256
SYSTEM = "system"
START, END = "<|im_start|>", "<|im_end|>\n"


def _header(speaker: Column, perspective: Column) -> Column:
    return (F.when(speaker == SYSTEM, F.lit(START + "system\n"))
            .when(speaker == perspective, F.lit(START + "assistant\n"))
            .otherwise(F.concat(F.lit(START + "user name="), speaker, F.lit("\n"))))


def _spans(turns: Column, perspective: Column) -> Column:
    """Start and end of the perspective's own texts, each with its end mark, within the rendered dialogue."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_header(turn["speaker"], perspective))
        end = begin + F.length(turn["text"]) + len(END)
        own = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["speaker"] == perspective, F.concat(state["spans"], own))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text", part_turns: int = PART_TURNS) -> DataFrame:
    """(conv_id, perspective, part, turns, text, assistant_spans), parts counted from 0."""
    said = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(speaker_col), F.lit("unknown")).alias("speaker"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = with_sequence(said, ["conv_id", "turn", "speaker", "text"], start=0)
    first = ordered.groupBy(F.col("conv_id").alias("c")).agg(F.min("seq").alias("first"))
    part = F.floor((F.col("seq") - F.col("first")) / part_turns).cast("int")
    parts = (ordered.join(first, F.col("conv_id").eqNullSafe(F.col("c"))).groupBy("conv_id", part.alias("part"))
             .agg(F.array_sort(F.collect_list(F.struct("seq", "speaker", "text"))).alias("said")))
    speakers = ordered.where(F.col("speaker") != SYSTEM).select(
        F.col("conv_id").alias("c"), F.col("speaker").alias("perspective")).distinct()
    each = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("c")))
    perspective = F.col("perspective")
    text = F.array_join(F.transform("said", lambda t: F.concat(_header(t["speaker"], perspective), t["text"],
                                                               F.lit(END))), "")
    return each.select("conv_id", "perspective", "part", F.size("said").alias("turns"), text.alias("text"),
                       _spans(F.col("said"), perspective).alias("assistant_spans"))


def run_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the perspective of each of its speakers."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))
