"""Even shards that keep equal documents together, by balanced label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ebbtide.llm.numbering import numbered
from ebbtide.llm.storage import stored

#: Groups with more than this part of a shard are placed one by one; there are few of them.
LARGE_PART = 64


def _sizes(state: DataFrame, shards: int) -> DataFrame:
    """Documents in each shard, empty ones included."""
    every = state.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    return every.join(state.groupBy("shard").agg(F.count("*").alias("size")), "shard", "left").fillna(0, ["size"])


def _place_large(state: DataFrame, shards: int, quota: int) -> DataFrame:
    """Put each large group, the largest first, where most room is; what one shard can't hold goes on to the next."""
    groups = state.where("large").groupBy("link").count().orderBy(F.desc("count"), "link").collect()
    room, places = [quota] * shards, []
    for link, left in groups:
        low = 0
        while low < left and max(room):
            to = room.index(max(room))
            n = min(left - low, room[to])
            places.append((link, low, low + n, to))
            room[to] -= n
            low += n
    if not places:
        return state
    # At most LARGE_PART groups for each shard, however many rows there are.
    ranges = state.sparkSession.createDataFrame(places, "link long, low long, high long, to int")
    moved = (numbered(state.where("large").select("row", "link"), ["link"], "row").join(F.broadcast(ranges), "link")
             .where("rank >= low and rank < high").select("row", "to"))
    return state.join(moved, "row", "left").withColumn("shard", F.coalesce("to", "shard")).drop("to")


def _gather_small(state: DataFrame, shards: int, quota: int) -> DataFrame:
    """Move small groups until no more of them come together; ``linked`` stays for those that did.

    A group first asks for the shard that holds most of it, ties being drawn, and when refused for one drawn among
    those with room. Rows without a group and rows of scattered groups can leave, so they take no room.
    """
    scattered, turn = None, 0
    while True:
        votes = state.where("linked and not large").groupBy("link", "shard").agg(F.count("*").alias("n"))
        groups = votes.groupBy("link").agg(F.max(F.struct("n", F.xxhash64("link", "shard"), "shard"))["shard"].alias("goal"),
                                           (F.count("*") > 1).alias("apart"))
        marked = stored(state.join(groups, "link", "left").withColumn("apart", F.coalesce("apart", F.lit(False))))
        taken = {r["shard"]: r["count"] for r in marked.where("linked and not apart").groupBy("shard").count().collect()}
        room = [max(0, quota - taken.get(i, 0)) for i in range(shards)]
        left = marked.where("apart").count()
        if not left or not sum(room) or scattered is not None and left >= scattered:
            return marked.withColumn("linked", F.col("linked") & ~F.col("apart")).drop("goal", "apart")
        scattered = left
        if turn:
            ends = F.array(*[F.lit(sum(room[:i + 1])) for i in range(shards)])
            drawn = F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(sum(room)))
            marked = marked.withColumn("goal", F.size(F.filter(ends, lambda end: end <= drawn)))
        wishes = numbered(marked.where("apart").select("row", F.col("goal").alias("to")), ["to"], "row")
        granted = wishes.where(F.col("rank") < F.get(F.array(*map(F.lit, room)), F.col("to"))).select("row", "to")
        state = (marked.drop("goal", "apart").join(granted, "row", "left").withColumn("shard", F.coalesce("to", "shard")).drop("to"))
        turn += 1


def _even_out(state: DataFrame, shards: int, total: int) -> DataFrame:
    """Make sizes differ by one at most: shards with too many documents give some away, unlinked ones first."""
    quota = F.lit(total // shards) + (F.col("shard") < total % shards).cast("int")
    kinds = state.groupBy("shard").agg(F.count_if(~F.col("linked")).alias("free"))
    over = _sizes(state, shards).join(kinds, "shard", "left").fillna(0, ["free"]).withColumn("extra", F.col("size") - quota)
    ranked = numbered(state, ["shard", "linked"], "row").join(F.broadcast(over.select("shard", "free", "extra")), "shard")
    leaving = ranked.where("rank + if(linked, free, 0) < extra").select("row", F.lit(0).alias("all"))
    # A table of one row per shard: places that are still open, as ranges of one running number.
    ends = F.sum(-F.col("extra")).over(Window.orderBy("shard"))
    open_places = over.where("extra < 0").select(F.col("shard").alias("to"), (ends + F.col("extra")).alias("low"), ends.alias("high"))
    moved = numbered(leaving, ["all"], "row").join(F.broadcast(open_places), F.expr("rank >= low and rank < high")).select("row", "to")
    return state.join(moved, "row", "left").withColumn("shard", F.coalesce("to", "shard")).drop("to")


def balanced_shards(docs: DataFrame, shards: int = 24, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    Documents with equal texts are linked. Shards start even; large groups are placed first, then small ones move to the
    shard where most of the group is, or to one with room, until no more come together; at last documents without a
    group even out the sizes to differ by one at most. A group larger than a shard fills several. ``size`` is the text's
    UTF-8 length plus 8 bytes, ``slot`` numbers a shard's documents from 0 without gaps. A null text has no bytes and
    counts as equal to the empty text. Repeated rows are separate documents; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = stored(docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text, F.octet_length(text)).alias("link")).withColumn("row", F.monotonically_increasing_id()))
    total = rows.count()
    quota = total // shards
    groups = rows.groupBy("link").count().where("count > 1").select(
        "link", F.lit(True).alias("linked"), (F.col("count") > quota // LARGE_PART).alias("large"))
    start = numbered(rows.select("row", "link", F.lit(0).alias("all")), ["all"], "row").select(
        "row", "link", (F.col("rank") % shards).cast("int").alias("shard"))
    state = stored(start.join(groups, "link", "left").fillna(False, ["linked", "large"]))
    state = _gather_small(stored(_place_large(state, shards, quota)), shards, quota)
    state = stored(_even_out(state, shards, total))
    return numbered(rows.join(state.select("row", "shard"), "row"), ["shard"], "row", "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot")
