"""Personal data: candidate spans, chosen by boosted trees.

Generators with high recall propose spans that may overlap: e-mail and IP
addresses, card and phone numbers, and long tokens that may be credentials.
Spans that pass their kind's own checks (octets up to 255, the Luhn sum, the
number of digits) are certain. Gradient-boosted trees learn from them, and
from candidates that fail, how personal data looks and stands in a text, and
add further candidates above a threshold calibrated for precision.

All of it is DataFrame expressions: texts are never handed to Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from saleslake.llm.storage import stored

#: Kinds with checks of their own, in the order in which spans with the same start are listed.
CHECKED = ("email", "ip", "card", "phone")
KINDS = CHECKED + ("secret",)

#: A match starts at the first character of a run or right after the last match, which keeps long runs linear.
_FROM = r"(?:(?<![{0}])|\G)"
#: What each generator proposes, with possessive repeats wherever nothing is given back.
CANDIDATES = {
    "email": _FROM.format("A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _FROM.format("0-9") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{16,}+",
    "wide_phone": r"(?<![0-9+(])\(?[0-9]{2,4}[)\x20.-][\x20().0-9-]{4,20}[0-9]",
}
#: What a credential is called in front of it.
NAMED = r"(?i)(pass(word|wd)?|secret|token|api_?key|access_?key)[\"']?\s*[=:]\s*[\"']?"
CONTEXT = 24
PRECISION = 0.99

FEATURES = ["length", "digits", "upper", "lower", "marks", "changes", "blank_before", "blank_after", "equals_before", "words_around"]


def _digits(c: str) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def luhn_valid(digits: str) -> Column:
    """Whether a string of digits passes the Luhn sum."""
    doubled = "transform(split(reverse({0}), ''), (d, i) -> if(i % 2 = 0, int(d), int(d) * 2 - if(int(d) > 4, 9, 0)))"
    return F.expr(f"aggregate({doubled.format(digits)}, 0, (a, x) -> a + x) % 10 = 0")


def _passes() -> Column:
    """The checks of each kind on columns ``kind``, ``value`` and ``plain`` (its digits)."""
    n = F.length("plain")
    octets = F.expr("forall(split(value, '[.]'), p -> length(trim(LEADING '0' FROM p)) <= 3 and int(right(p, 3)) <= 255)")
    return (
        F.when(F.col("kind") == "email", True).when(F.col("kind") == "ip", octets)
        .when(F.col("kind") == "card", n.between(12, 19) & F.when(n.between(12, 19), luhn_valid("plain")))
        .when(F.col("kind") == "phone", n.between(9, 15)).otherwise(False)
    )


def candidates(docs: DataFrame) -> DataFrame:
    """Proposed spans: doc_id, source, start, end (code points, end exclusive), value and the text around it."""
    texts = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]") | F.col("text").rlike(NAMED))
    found = [F.struct(
        F.lit(name).alias("source"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("values"),
        F.split("text", pattern, -1).alias("between")) for name, pattern in CANDIDATES.items()]
    each = texts.select(F.monotonically_increasing_id().alias("uid"), "doc_id", F.explode(F.array(*found)).alias("f")).where(F.size("f.values") > 0)
    # lengths between the matches add up to their places
    cut = "transform(f.values, (v, i) -> struct(v as value, char_length(f.between[i]) as gap, right(f.between[i], {0}) as before, left(f.between[i + 1], {0}) as after))"
    rows = each.select("uid", "doc_id", "f.source", F.posexplode(F.expr(cut.format(CONTEXT))).alias("i", "m")).select("uid", "doc_id", "source", "i", "m.*")
    size = F.char_length("value")
    end = F.sum(F.col("gap") + size).over(Window.partitionBy("uid", "source").orderBy("i").rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("end", end).select("doc_id", "source", (F.col("end") - size).alias("start"), "end", "value", "before", "after")


def _described(found: DataFrame) -> DataFrame:
    """Candidates with their kind, whether they pass its checks, and what the trees look at."""
    share = lambda chars: F.length(F.regexp_replace("value", f"[^{chars}]", "")) / F.length("value")
    kind = F.when(F.col("source") == "wide_phone", "phone").otherwise(F.col("source"))
    found = found.withColumns({"kind": kind, "plain": _digits("value")})
    return found.withColumns({
        "base": F.col("source").isin(*CHECKED) & F.coalesce(_passes(), F.lit(False)),
        "length": F.length("value").cast("double"), "digits": share("0-9"), "upper": share("A-Z"), "lower": share("a-z"),
        "marks": share(r"@.\x20()+_/-"),
        "changes": F.length(F.regexp_replace(F.regexp_replace("value", r"[0-9]+", "0"), "[^0]", "")).cast("double"),
        "blank_before": F.col("before").rlike(r"(^|\s)$").cast("double"), "blank_after": F.col("after").rlike(r"^(\s|$)").cast("double"),
        "equals_before": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double"),
        "words_around": F.length(F.regexp_replace(F.concat("before", "after"), r"[^\p{L}]", "")).cast("double"),
    })


def _label() -> Column:
    """1 and 0 where a candidate's nature is known: by its checks, or by what a credential is called; else null."""
    named = F.col("before").rlike(NAMED + "$")
    words = ~F.col("value").rlike("[0-9]")
    return (
        F.when(F.col("source").isin(*CHECKED), F.col("base").cast("double"))
        .when(F.col("kind") == "secret", F.when(named, 1.0).when(words, 0.0))
    )


def labelled_candidates(described: DataFrame) -> DataFrame:
    """Every candidate of known nature: label, features, whether the trees are fitted on it (else it calibrates them).

    Those that look the same to the trees are one row, with their number as ``weight``.
    """
    fits = F.pmod(F.xxhash64("value"), F.lit(3)) > 0
    labelled = described.select(_label().alias("label"), fits.alias("fits"), *FEATURES).where("label is not null")
    return labelled.groupBy("label", "fits", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def _chosen(described: DataFrame) -> DataFrame:
    """Added candidates: the trees' probability lies above the threshold and no certain span overlaps."""
    known = stored(labelled_candidates(described))
    if known.where("fits").select("label").distinct().count() < 2:
        return described.where("false")
    trees = GBTClassifier(labelCol="label", featuresCol="features", weightCol="weight", maxIter=8, maxDepth=3, stepSize=0.4, seed=3)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(known.where("fits"))
    scored = lambda df: model.transform(df).withColumn("chance", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")

    kept_out = scored(known.where("not fits")).groupBy(F.floor(F.col("chance") * 50).alias("step")).agg(
        F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all"))
    right = total = 0
    threshold = None
    for r in kept_out.orderBy(F.desc("step")).collect():  # at most 51 steps
        right, total = right + r["right"], total + r["all"]
        if right >= PRECISION * total:
            threshold = r["step"] / 50
    if threshold is None:
        return described.where("false")
    return scored(described.where("not base")).where(F.col("chance") >= max(0.5, threshold))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in whole texts: doc_id, kind, start, end (code points, end exclusive) and base.

    ``base`` marks the spans that pass their kind's checks; the others were
    added by the trees and overlap none of them. Null and empty texts have no
    spans; rows that repeat an id and a text give their spans once; other
    columns play no part.
    """
    described = stored(_described(candidates(docs)))
    columns = ["doc_id", "kind", "start", "end"]
    base = described.where("base").select(*columns, F.lit(True).alias("base"))
    # a credential pattern without any digit is an ordinary long word, unless it is called a credential
    known = F.col("before").rlike(NAMED + "$") & (F.col("source") == "secret")
    added = _chosen(described).where("plain != '' and source in ('secret', 'wide_phone')").unionByName(described.where(known), allowMissingColumns=True)
    added = added.select(*columns, F.lit(False).alias("base"))
    both = base.unionByName(added).distinct()
    before = Window.partitionBy("doc_id").orderBy("start", F.desc("base"), "end")
    last = F.max(F.when(F.col("base"), F.col("end"))).over(before.rowsBetween(Window.unboundedPreceding, -1))
    next_ = F.min(F.when(F.col("base"), F.col("start"))).over(before.rowsBetween(1, Window.unboundedFollowing))
    any_last = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    clear = (F.coalesce(last, F.lit(0)) <= F.col("start")) & (F.coalesce(next_, F.col("end")) >= F.col("end"))
    return both.withColumn("clear", clear & (F.coalesce(any_last, F.lit(0)) <= F.col("start"))).where("base or clear").drop("clear")


def _in_order(which: Column | None = None) -> Column:
    """Spans of a group as kind:start:end, by start and then kind."""
    place = reduce(lambda c, k: c.when(F.col("kind") == k, KINDS.index(k)), KINDS[1:], F.when(F.col("kind") == KINDS[0], 0))
    span = F.struct("start", place.alias("k"), "end", "kind")
    return F.sort_array(F.collect_list(span if which is None else F.when(which, span)))


def summarize_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """One row per document: counts of certain spans per kind, and all certain and all found spans as arrays."""
    per_doc = spans.groupBy("doc_id").agg(
        *[F.count(F.when(F.col("base") & (F.col("kind") == k), 1)).alias(f"n_{k}") for k in CHECKED],
        _in_order(F.col("base")).alias("base"), _in_order().alias("found"),
    ).withColumnRenamed("doc_id", "_id")
    joined = docs.select("doc_id").join(per_doc, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    return joined.fillna(0, [f"n_{k}" for k in CHECKED])


def redact(docs: DataFrame) -> DataFrame:
    """The documents with every span found replaced by its kind in capitals between angle brackets.

    All columns and rows stay; a column ``n_chars`` is brought up to date.
    Texts without a span are passed on untouched.
    """
    spans = stored(find_personal_data(docs))
    order = Window.partitionBy("doc_id").orderBy("start", F.desc("end"))
    reached = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # of overlapping spans the later one only covers what the earlier ones left
    cuts = spans.withColumn("from", reached).where("end > from").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "from", "end", "kind"))).alias("_cuts")).withColumnRenamed("doc_id", "_id")
    joined = docs.join(cuts, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    # four bytes per code point make every cut a plain offset
    wide = joined.withColumn("_wide", F.when(F.col("_cuts").isNotNull(), F.encode("text", "UTF-32")))
    piece = "decode(substring(_wide, int(4 * c.from + 1), int(4 * greatest(0, c.start - c.from))), 'UTF-32')"
    pieces = f"transform(_cuts, c -> concat({piece}, if(c.start >= c.from, concat('<', upper(c.kind), '>'), '')))"
    rest = "decode(substring(_wide, int(4 * element_at(_cuts, -1).end + 1)), 'UTF-32')"
    text = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(F.expr(f"concat(array_join({pieces}, ''), {rest})"))
    out = wide.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
