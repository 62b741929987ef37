"""The trie of conversations: every opening that conversations share, with what hangs below it.

A turn is known by a digest of its role and text. Eight turns of a
conversation are one row with eight columns, so that one ``ROLLUP`` over these
columns counts every opening of those turns at once. Longer conversations go on
in further rows, each keyed by the opening that its conversation had taken
before, so all rows are counted together, however long a conversation is.

Each opening belongs to the smallest conversation that starts with it. What a
conversation owns is the end of its own path, hence sums over a subtree are
sums over the conversations in it: a second ``ROLLUP`` adds them up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.storage import stored

#: Turns in one row.
WIDTH = 8
#: Rows of one conversation that a window may hold; sums over more are put together from parts.
SPAN = 4096
#: Neighbouring conversation ids that are written as one text before they are hashed.
ID_RANGE = 512

TURNS = [f"t{i}" for i in range(WIDTH)]


def number_turns(conversations: DataFrame) -> DataFrame:
    """Turns by number: conv_id, position (from 0) and turn_id (digest and UTF-8 bytes of the text).

    Turns are in order of ``turn`` (null first), ties in order of role and
    digest; repeated rows are turns of their own. A null role or text counts
    as empty. Rows without a conversation id are left out. The rows are sorted
    in ranges, so a very long conversation is spread over many tasks.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text).cast("binary"), 256), 1, 32))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"),
        F.struct(digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes")).alias("turn_id"))
    ordered = turns.orderBy("conv_id", F.asc_nulls_first("turn"), "role", "turn_id")
    # the number holds the range in its upper bits and the row within the range in the lower 33
    numbered = stored(ordered.select("conv_id", "turn_id", F.monotonically_increasing_id().alias("_row"))).withColumn(
        "_range", F.shiftright("_row", 33))
    parts = numbered.groupBy("conv_id", "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_turns"))
    earlier = Window.partitionBy("conv_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_turns").over(earlier), F.lit(0)))
    return numbered.join(parts, ["conv_id", "_range"]).select(
        "conv_id", (F.col("_row") - F.col("_first") + F.col("_before")).alias("position"), "turn_id")


def add_earlier(rows: DataFrame, at: str, columns: list[str], aggregate, combine) -> DataFrame:
    """Replace ``columns`` by their aggregate over the conversation's rows with a smaller ``at`` (zero if there are none).

    Rows are added up within spans of positions, then the spans, so no window
    holds a whole conversation.
    """
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    over = lambda c, w: F.coalesce(aggregate(c).over(w), F.lit(0).cast("long"))
    rows = rows.withColumn("_span", F.floor(F.col(at) / SPAN))
    near = rows.withColumns({c: over(c, before.partitionBy("conv_id", "_span").orderBy(at)) for c in columns})
    spans = rows.groupBy("conv_id", "_span").agg(*[aggregate(c).alias(c) for c in columns])
    far = spans.select("conv_id", "_span", *[over(c, before.partitionBy("conv_id").orderBy("_span")).alias(f"_far_{c}") for c in columns])
    far = far.where("_span > 0")  # nothing lies before the first one
    return near.join(far, ["conv_id", "_span"], "left").withColumns(
        {c: combine(F.col(c), F.coalesce(F.col(f"_far_{c}"), F.lit(0).cast("long"))) for c in columns}
    ).drop("_span", *[f"_far_{c}" for c in columns])


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _path() -> tuple[Column, Column]:
    """Two 64-bit values for the turns of a row; XOR joins them to those of the opening before it."""
    def lane(i: int, way: int) -> Column:
        at = F.col("block") * WIDTH + i
        digest = F.col(f"t{i}")["digest"]
        return F.when(F.col(f"t{i}").isNotNull(), F.xxhash64(at, digest) if way == 0 else F.xxhash64(digest, at)).otherwise(F.lit(0).cast("long"))

    return tuple(reduce(_xor, [lane(i, way) for i in range(WIDTH)]) for way in (0, 1))


def _rows_of_eight(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per conversation and eight turns: conv_id, turns (in all), block, key1 and key2 (the opening before), t0 to t7."""
    placed = turns.select("conv_id", F.floor(F.col("position") / WIDTH).alias("block"), F.struct("position", "turn_id").alias("turn"))
    first = ids.select("conv_id", F.lit(0).cast("long").alias("block"), F.lit(None).cast(placed.schema["turn"].dataType).alias("turn"))
    rows = placed.unionByName(first).groupBy("conv_id", "block").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    rows = rows.select("conv_id", "block", *[F.get("turns", F.lit(i))["turn_id"].alias(t) for i, t in enumerate(TURNS)])
    own1, own2 = _path()
    rows = stored(rows.withColumns({"key1": own1, "key2": own2}))
    lengths = ids.join(turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")), "conv_id", "left").select(
        "conv_id", F.coalesce("n", F.lit(0)).alias("turns"))
    return add_earlier(rows, "block", ["key1", "key2"], F.bit_xor, _xor).join(lengths, "conv_id")


def _openings(rows: DataFrame, measures: str) -> DataFrame:
    """Every opening of the conversations with the aggregates ``measures`` (SQL) over those that start with it."""
    counted = rows.sparkSession.sql(
        f"""SELECT block, key1, key2, {", ".join(TURNS)}, {WIDTH} - bit_count(grouping_id()) AS level, {measures}
            FROM {{rows}} GROUP BY block, key1, key2, ROLLUP({", ".join(TURNS)})""", rows=rows)
    # a row's shorter openings only: no turn of its own was left out, and the empty one stands once
    last = F.get(F.array(*TURNS), F.col("level") - 1)
    real = F.when(F.col("level") == 0, F.col("block") == 0).otherwise(last.isNotNull())
    return counted.where(real).withColumns({"last": last, "depth": F.col("block") * WIDTH + F.col("level")})


def _hash_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 over the id lists of each opening, which arrive in order; holds one batch at a time."""
    key, digest = None, None
    for pdf in batches:
        done = []
        for *new, ids in zip(pdf["key1"], pdf["key2"], pdf["depth"], pdf["ids"]):
            if new == key:
                digest.update(b"," + ids.encode())
                continue
            if key:
                done.append((*key, digest.hexdigest()))
            key, digest = new, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["key1", "key2", "depth", "ends_sha256"])
    if key:
        yield pd.DataFrame([(*key, digest.hexdigest())], columns=["key1", "key2", "depth", "ends_sha256"])


def _ends(rows: DataFrame) -> DataFrame:
    """Hash of the ids of the conversations that end at each opening, by its key."""
    last = rows.where(F.greatest(F.col("turns") - 1, F.lit(0)).between(F.col("block") * WIDTH, F.col("block") * WIDTH + WIDTH - 1))
    own1, own2 = _path()
    ends = last.select("conv_id", _xor(F.col("key1"), own1).alias("key1"), _xor(F.col("key2"), own2).alias("key2"), F.col("turns").alias("depth"))
    keys = ["key1", "key2", "depth"]
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    lists = ends.groupBy(*keys, F.floor(F.col("conv_id") / ID_RANGE).alias("id_range")).agg(ids.alias("ids"))
    return lists.repartition(*keys).sortWithinPartitions(*keys, "id_range").drop("id_range").mapInPandas(
        _hash_ids, "key1 long, key2 long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The openings of conversations given as :func:`number_turns` returns them.

    ``ids`` holds the conv_id of every conversation once, also of those
    without a turn. Returns one row per opening, from the empty one on: conv_id
    (the smallest conversation that starts with it), depth (its turns),
    parent_conv_id (conv_id of the opening one turn shorter; null for the empty
    one), n_convs (conversations that start with it), n_children (openings one
    turn longer), n_leaves (openings below or equal to it that nothing goes on
    from), saved_tokens (UTF-8 bytes of last turns that repeat, in it and
    below), ends_sha256 (hash of the comma-joined ids, ascending, of the
    conversations that end with it). No conversations give no rows.
    """
    rows = stored(_rows_of_eight(turns, ids))
    owned = _openings(rows, "min(conv_id) AS conv_id, count(*) AS n_convs, max(turns) AS longest").select(
        "conv_id", ((F.col("n_convs") - 1) * F.coalesce(F.col("last")["bytes"], F.lit(0))).alias("saved"),
        (F.col("longest") == F.col("depth")).cast("long").alias("leaf"))
    own = owned.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf"))
    rows_with_own = rows.join(own, "conv_id", "left")

    path1, path2 = _path()
    openings = _openings(rows_with_own, "min(conv_id) AS conv_id, count(*) AS n_convs, sum(saved) AS all_saved, sum(leaf) AS n_leaves").withColumns(
        {"key1": _xor(F.col("key1"), path1), "key2": _xor(F.col("key2"), path2)})
    at, digest = F.col("depth") - 1, F.col("last")["digest"]
    openings = stored(openings.select(
        "conv_id", "depth", "n_convs", "all_saved", F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"), "key1", "key2",
        _xor(F.col("key1"), F.xxhash64(at, digest)).alias("parent1"), _xor(F.col("key2"), F.xxhash64(digest, at)).alias("parent2"),
        ((F.col("n_convs") - 1) * F.coalesce(F.col("last")["bytes"], F.lit(0))).alias("earlier_saved"), F.lit(1).cast("long").alias("earlier")))
    # the sum over all conversations below holds what the owner saves on shorter openings too
    openings = stored(add_earlier(openings, "depth", ["earlier_saved", "earlier"], F.sum, lambda a, b: a + b))

    parents = openings.select(F.col("key1").alias("parent1"), F.col("key2").alias("parent2"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    starts = openings.where("earlier = 0 and depth > 0").join(parents.hint("rebalance"), ["parent1", "parent2", "depth"])
    others = openings.where("earlier > 0 or depth = 0").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    nodes = starts.unionByName(others)
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    return nodes.join(children, ["conv_id", "depth"], "left").join(_ends(rows), ["key1", "key2", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        (F.col("all_saved") - F.col("earlier_saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """:func:`prefix_trie` of a table of turns (conv_id, turn, role, text and any further columns)."""
    turns = number_turns(conversations)
    return prefix_trie(turns, turns.select("conv_id").distinct())
