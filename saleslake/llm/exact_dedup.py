"""Exact duplicates by block naming.

Texts are equal when they are identical after all blanks, tabs and line breaks
(``[\\x20\\x09-\\x0D]``) are taken out. The remaining bytes are cut into blocks
of a fixed size. Distinct blocks are sorted and numbered, so each gets an
integer name; then adjacent names are paired and the pairs named the same way,
until every document has one name. Equal names at equal depth mean equal
texts, because every step gives one name to one content.

Blocks find each other through two 64-bit fingerprints; their full contents
are compared once, and should two contents ever share both fingerprints, the
naming starts again with other fingerprints. So texts of any length move
through the cluster at most once, copies are merged before they move, and a
text held by a third of all rows never meets in one task.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.storage import stored

BLOCK_BYTES = 16384


def without_blanks(text: str | Column) -> Column:
    """The text with every blank, tab and line break taken out; null becomes empty."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(c, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """One row per block; ``uid`` numbers the rows of ``docs``."""
    texts = docs.select(
        F.monotonically_increasing_id().alias("uid"), "doc_id",
        F.char_length(F.coalesce("text", F.lit(""))).alias("chars"),
        without_blanks("text").cast("binary").alias("bytes"),
    )
    last = f"greatest(0, (octet_length(bytes) - 1) div {block_bytes})"
    cut = f"transform(sequence(0, {last}), i -> substring(bytes, int(i * {block_bytes} + 1), {block_bytes}))"
    return texts.select(
        "uid", "doc_id", "chars", F.unhex(F.sha2("bytes", 256)).alias("sha"), F.expr(f"1 + {last}").alias("n"),
        F.posexplode(F.expr(cut)).alias("pos", "block"),
    )


def _fingerprinted(blocks: DataFrame, seed: int) -> DataFrame:
    return blocks.withColumns({"left": F.xxhash64(F.lit(2 * seed), "block"), "right": F.xxhash64(F.lit(2 * seed + 1), "block")})


def _contents_differ(blocks: DataFrame) -> bool:
    """Whether two different block contents share their fingerprints."""
    contents = blocks.select("left", "right", "block").distinct()
    shared = contents.groupBy("left", "right").agg(F.count(F.lit(1)).alias("k")).where("k > 1")
    return not shared.isEmpty()


def _named(rows: DataFrame) -> DataFrame:
    """``rows`` with the integer ``name`` of their (left, right): its place among the sorted distinct pairs."""
    pairs = rows.select("left", "right").distinct().orderBy("left", "right")
    names = stored(pairs.withColumn("name", F.monotonically_increasing_id()))
    return rows.join(names, ["left", "right"])


def text_identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: uid, doc_id, chars, sha (of the text without blanks), depth and name.

    Two documents have equal (depth, name) exactly when their texts are equal.
    """
    for seed in count():
        blocks = _fingerprinted(_blocks(docs, block_bytes), seed)
        if not _contents_differ(blocks):
            break
    rows = stored(blocks.withColumns({c: F.when(F.col("pos") == 0, F.col(c)) for c in ("doc_id", "sha", "chars")}).drop("block"))
    heads = rows.where("pos = 0").select("uid", "doc_id", "chars", "sha")
    longest = rows.agg(F.max("n")).first()[0] or 1
    rows, done = rows.select("uid", "pos", "n", "left", "right"), None
    for depth in range((longest - 1).bit_length() + 1):
        named = stored(_named(rows).select("uid", "pos", "n", "name"))
        ready = named.where("n = 1").select("uid", F.lit(depth).alias("depth"), "name")
        done = ready if done is None else done.unionByName(ready)
        rows = named.where("n > 1").groupBy("uid", F.expr("pos div 2").alias("pos"), F.expr("(n + 1) div 2").alias("n")).agg(
            F.max(F.expr("if(pos % 2 = 0, name, null)")).alias("left"),
            F.coalesce(F.max(F.expr("if(pos % 2 = 1, name, null)")), F.lit(-1)).alias("right"),
        )
    return heads.join(done, "uid")


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which documents repeat an earlier text, and which row of each group of equal texts stays.

    Returns one row per row of ``docs``: doc_id, keep_id, group_size, kept and
    text_sha256 (of the text without blanks, in UTF-8, lowercase hex). The
    longest original text stays, then the smallest doc_id. Null texts count as
    empty ones and so form one group; among rows that repeat an id and a text
    one stays; other columns play no part. An empty table gives an empty result.
    """
    named = stored(text_identities(docs, block_bytes))
    best = named.groupBy("depth", "name").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct((-F.col("chars")).alias("c"), F.col("doc_id").isNull().alias("i"), "doc_id", "uid")).alias("best"),
    )
    # dealt out anew, so that the join's sides are plain exchanges and a group of very many copies can be split
    return named.join(best.hint("rebalance"), ["depth", "name"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("uid") == F.col("best.uid")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents with one row left of each group of equal texts, all columns kept.

    Rows are told apart by doc_id here: rows without one, and rows that repeat
    one, stay or go together.
    """
    gone = exact_duplicates(docs, block_bytes).groupBy("doc_id").agg(F.max("kept").alias("kept")).where(~F.col("kept"))
    return docs.join(gone.select(F.col("doc_id").alias("_gone")), F.col("doc_id").eqNullSafe(F.col("_gone")), "left_anti")
