"""URL filter: rules first, then a character language-model ratio.

Rules decide the urls they fit.  Those urls also train two variable-order Markov
models, one of allowed and one of blocked urls: the probability of a character
mixes its frequencies after the last four, three, two, one and no characters,
each weighed by how often, and how predictably, that context was seen
(Witten-Bell smoothing).  Any other url is judged by the difference of its two
log-likelihoods per character.  The threshold is calibrated on decided urls that
were held out of training: the one that tells them apart best.

Counts of shorter contexts are sums over longer ones, so the urls are cut into
characters once and shrink to distinct n-grams before anything else happens.
Everything is a built-in DataFrame function.

Defined results for odd input: a null url, or one without ``://``, has an empty
host and path and is judged like any other text; repeated rows are judged alike;
without urls that rules decide both models are equal and all others are allowed;
an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table
from roadpulse.sources.storage import cut_lineage

# (verdict, host, start of the path)
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
CONTEXT = 4
HELD_OUT = 5
_CHAR = 4  # bytes of a character in UTF-32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of a url."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as struct (rule, verdict), or null."""
    longest_first = sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True)
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, h, p in longest_first]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _grams(text: Column) -> Column:
    """Every character of the text and its end mark, each behind its context."""
    padded = F.encode(F.concat(F.lit("\u0002" * CONTEXT), text, F.lit("\u0003")), "UTF-32")

    def cut(p: Column) -> Column:
        last = (F.octet_length(p) / _CHAR - CONTEXT - 1).cast("int")
        return F.transform(F.sequence(F.lit(0), last),
                           lambda i: F.substring(p, i * _CHAR + 1, F.lit((CONTEXT + 1) * _CHAR)))

    return F.transform(F.array(padded), cut)[0]


def log_ratios(grams: DataFrame) -> DataFrame:
    """(gram, ratio): log of P(character | context) if allowed over the same if blocked.

    ``grams`` has each n-gram once with its counts ``allow`` and ``block``, zero
    for those only seen in undecided urls.
    """
    orders = [grams]
    for _ in range(CONTEXT):
        shorter = F.expr(f"substring(gram, {_CHAR + 1})").alias("gram")
        orders.append(orders[-1].groupBy(shorter).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")))
    single = cut_lineage(orders.pop())
    totals = single.agg(F.count(F.lit(1)).alias("kinds"), F.sum("allow").alias("allow"),
                        F.sum("block").alias("block")).first()
    kinds = totals.kinds or 1
    known = single.select("gram", *[((F.col(c) + 1.0) / ((totals[c] or 0) + kinds)).alias(f"p_{c}")
                                    for c in ("allow", "block")])
    for counts in reversed(orders):
        context = F.expr(f"substring(gram, 1, octet_length(gram) - {_CHAR})")
        seen = counts.withColumns({"context": context, "shorter": F.expr(f"substring(gram, {_CHAR + 1})")})
        per_context = seen.groupBy("context").agg(
            *[F.sum(c).alias(f"all_{c}") for c in ("allow", "block")],
            *[F.count(F.when(F.col(c) > 0, 1)).alias(f"kinds_{c}") for c in ("allow", "block")])
        lower = known.withColumnRenamed("gram", "shorter")

        def mixed(c: str) -> Column:
            weight = F.greatest(F.col(f"kinds_{c}"), F.lit(1))
            return ((F.col(c) + weight * F.col(f"p_{c}")) / (F.col(f"all_{c}") + weight)).alias(f"p_{c}")

        known = cut_lineage(seen.join(per_context, "context").join(lower, "shorter")
                            .select("gram", mixed("allow"), mixed("block")))
    return known.select("gram", (F.log("p_allow") - F.log("p_block")).alias("ratio"))


def _best_threshold(scores: DataFrame) -> float:
    """The score that best separates held-out allowed from blocked urls, to a hundredth; 0 if one kind is missing."""
    step = F.greatest(F.lit(-1000), F.least(F.lit(1000), F.floor(F.col("score") * 100))).cast("int")
    bins = scores.groupBy(step.alias("step")).agg(F.count(F.when(F.col("verdict") == "allow", 1)).alias("allow"),
                                                  F.count(F.when(F.col("verdict") == "block", 1)).alias("block"))
    rows = sorted(bins.collect())  # at most 2001 rows
    allow, block = sum(r.allow for r in rows), sum(r.block for r in rows)
    if not allow or not block:
        return 0.0
    best, threshold, lost, caught = 0.0, 0.0, 0, 0
    for r in rows:
        right = 1 - lost / allow + caught / block
        if right > best:
            best, threshold = right, r.step / 100
        lost, caught = lost + r.allow, caught + r.block
    return threshold


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict, score); ``score`` is the length-normalised log-likelihood difference."""
    host, path = url_parts(F.col(url_col).cast("string"))
    split = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    decided = cut_lineage(split.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "fit.*"))
    address = F.concat("host", "path")
    held_out = F.pmod(F.xxhash64("host", "path"), F.lit(HELD_OUT)) == 0
    texts = cut_lineage(decided.groupBy("host", "path", "verdict").agg(F.count(F.lit(1)).alias("pages")))
    letters = texts.select(
        "host", "path", F.explode(_grams(address)).alias("gram"),
        *[F.when((F.col("verdict") == c) & ~held_out, F.col("pages")).otherwise(0).alias(c) for c in ("allow", "block")])
    ratios = log_ratios(cut_lineage(letters.groupBy("gram").agg(F.sum("allow").alias("allow"),
                                                                F.sum("block").alias("block"))))
    scores = cut_lineage(letters.join(ratios, "gram").groupBy("host", "path").agg(F.avg("ratio").alias("score")))
    sample = texts.where(F.col("verdict").isNotNull() & held_out).join(scores, ["host", "path"])
    threshold = _best_threshold(sample)
    judged = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return decided.join(scores, ["host", "path"]).select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), "score")


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the url of every page."""
    return filter_urls(read_table(spark, folder, "pages").select("page_id", "url"), RULES)
