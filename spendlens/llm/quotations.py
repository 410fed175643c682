"""Rebuilding conversations from messages that quote each other.

Mail and forum archives keep replies as texts with ``>`` in front of quoted lines,
once for each level. Every line is split into its level and its words. Lines of
level 0 are the message's own, and quoting a message moves each of its lines one
level down. The parent is the earlier message that wrote most of the lines of level
1; among equals, the one that itself quoted most of the deeper lines; then the
latest. Following parents to the top gives the conversation, and the replies are
ordered by depth, then by time.

Texts repeat: threads are copied, and many messages share a greeting or a stock
reply. So the candidates are the latest earlier writers of each quoted line and of
the quoted lines as a whole, both with and without regard to what stood quoted
below them. A text that thousands wrote gives each reply one candidate, not thousands.
All rows are sorted by text and time across the tasks, so no text is tied to one task.
Normalised lines are compared by 64-bit hashes.

``messages`` has ``message_id``, ``sent_at`` (anything sortable) and ``text``. Of
repeated ids the earliest message counts; rows without an id are left out, since
nothing can refer to them. Null and empty texts quote nothing and start their own
conversation.
A message never replies to itself or to a later one; equal times go by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.session import staged

_MARKS = r"^(?:[\x20\t]*>)+"


def _lines(text: Column) -> Column:
    """Level, words and normalised form of each line."""

    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, _MARKS, 0)
        words = F.regexp_replace(line, _MARKS + r"[\x20\t]?", "")
        return F.struct(
            F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"),
            words.alias("words"),
            F.trim(F.regexp_replace(F.lower(words), r"\s+", " ")).alias("plain"),
        )

    return F.transform(F.split(F.coalesce(text.cast("string"), F.lit("")), r"\r?\n"), parse)


def _ordered_messages(messages: DataFrame) -> DataFrame:
    """One row for each id with its own text, its distinct hashed lines and ``place``, which grows with time."""
    own = F.filter("parsed", lambda line: line["level"] == 0)
    hashed = F.transform(
        F.filter("parsed", lambda line: line["plain"] != ""),
        lambda line: F.struct(line["level"].alias("level"), F.xxhash64(line["plain"]).alias("passage"), F.length(line["plain"]).alias("size")),
    )
    unique = (
        messages.where("message_id is not null")
        .select("message_id", "sent_at", _lines(F.col("text")).alias("parsed"))
        .select(
            "message_id",
            F.struct(
                "sent_at",
                F.trim(F.array_join(F.transform(own, lambda line: line["words"]), "\n")).alias("text"),
                F.array_distinct(hashed).alias("lines"),
            ).alias("message"),
        )
        .groupBy("message_id")
        .agg(F.min("message").alias("first"))
        .select("message_id", "first.*")
    )
    return staged(unique.orderBy("sent_at", "message_id").withColumn("place", F.monotonically_increasing_id()), "ordered-messages")


def _keys(level: int) -> Column:
    """Hashes of each line of a level and of all of them, alone and together with the level below."""

    def passages(of: int) -> Column:
        return F.array_sort(F.transform(F.filter("lines", lambda line: line["level"] == of), lambda line: line["passage"]))

    own, below = passages(level), passages(level + 1)
    whole = F.xxhash64(F.lit("whole"), own)
    alone = F.when(F.size(own) > 1, F.concat(own, F.array(whole))).otherwise(own)
    # A message without words of its own is known by what it quotes.
    units = F.when(F.size(own) == 0, F.array(whole)).otherwise(alone)
    return F.when(
        F.size(below) > 0, F.concat(alone, F.transform(units, lambda unit: F.xxhash64(F.lit("below"), unit, below)))
    ).otherwise(alone)


def _latest_writers(parsed: DataFrame) -> DataFrame:
    """``place`` of each quoting message with the latest earlier writer of each of its keys."""
    # Twice the place, and one more for writing: a message's own quotes come before what it writes.
    events = parsed.select((F.col("place") * 2).alias("at"), F.explode(_keys(1)).alias("key")).unionByName(
        parsed.select((F.col("place") * 2 + 1).alias("at"), F.explode(_keys(0)).alias("key"))
    )
    events = staged(events.repartitionByRange("key", "at").withColumn("part", F.spark_partition_id()), "passage-events")
    writes = F.col("at") % 2 == 1
    # The last writer before each part, for the key that the part before may have begun.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begun = (
        events.groupBy("part")
        .agg(F.min("key").alias("key"), F.max(F.when(writes, F.struct("key", "at"))).alias("last"))
        .select("part", "key", F.max("last").over(earlier).alias("last"))
        .where("last.key = key")
        .select("part", "key", F.col("last.at").alias("begun"))
    )
    before = Window.partitionBy("part", "key").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return (
        events.withColumn("writer", F.max(F.when(writes, F.col("at"))).over(before))
        .where(~writes)
        .join(F.broadcast(begun), ["part", "key"], "left")
        .select((F.col("at") / 2).cast("long").alias("place"), F.coalesce("writer", "begun").alias("writer"))
        .where("writer is not null")
        .select("place", F.expr("(writer - 1) div 2").alias("source"))
    )


def _nearest(candidates: DataFrame, parsed: DataFrame) -> DataFrame:
    """The best of several sources of each message, by comparing all their lines."""
    moved = F.transform(
        F.filter("lines", lambda line: line["level"] > 0),
        lambda line: F.struct((line["level"] - 1).alias("level"), line["passage"].alias("passage"), line["size"].alias("size")),
    )

    def total(is_counted) -> Column:
        return F.aggregate(F.filter("common", is_counted), F.lit(0).cast("long"), lambda n, line: n + line["size"])

    return (
        candidates.join(parsed.select("place", moved.alias("quoted")), "place")
        .select("place", "quoted", F.explode("sources").alias("source"))
        .join(parsed.select(F.col("place").alias("source"), "lines"), "source")
        .select("place", "source", F.array_intersect("quoted", "lines").alias("common"))
        .groupBy("place")
        .agg(F.max(F.struct(total(lambda line: line["level"] == 0), total(lambda line: line["level"] > 0), "source")).alias("best"))
        .select("place", "best.source")
    )


def linked_replies(messages: DataFrame) -> DataFrame:
    """``message_id``, ``sent_at`` and own text of each message, with the message it quotes."""
    parsed = _ordered_messages(messages)
    candidates = staged(_latest_writers(parsed).groupBy("place").agg(F.collect_set("source").alias("sources")), "quoted-sources")
    single = candidates.where(F.size("sources") == 1).select("place", F.col("sources")[0].alias("source"))
    parents = single.unionByName(_nearest(candidates.where(F.size("sources") > 1), parsed)).join(
        parsed.select(F.col("place").alias("source"), F.col("message_id").alias("parent_id")), "source"
    )
    return parsed.join(parents, "place", "left").select("message_id", "sent_at", "text", "parent_id")


def conversations(messages: DataFrame) -> DataFrame:
    """Each message without its quotes, its parent, conversation, depth and place in the reply order.

    ``conversation_id`` is the id of the first message. Chains of replies are
    followed with doubling steps, so a thread of a thousand replies takes ten, and
    only messages that have not reached their first message take part in a step.
    """
    replies = staged(linked_replies(messages), "replies")
    jumps = replies.select(
        "message_id",
        F.coalesce("parent_id", "message_id").alias("top"),
        F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("depth"),
        F.col("parent_id").isNotNull().alias("open"),
    )
    while True:
        jumps = staged(jumps, "reply-jumps")
        climbing = jumps.where("open")
        if climbing.isEmpty():
            break
        onward = jumps.select(
            F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"), F.col("open").alias("still")
        )
        climbed = climbing.join(onward, "top").select(
            "message_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), F.col("still").alias("open")
        )
        jumps = jumps.where("not open").unionByName(climbed)
    jumps = jumps.drop("open")
    placed = replies.join(jumps.withColumnRenamed("top", "conversation_id"), "message_id")
    levels = placed.groupBy("conversation_id", "depth").count()
    above = Window.partitionBy("conversation_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("conversation_id", "depth", F.coalesce(F.sum("count").over(above), F.lit(0)).alias("before"))
    same_level = Window.partitionBy("conversation_id", "depth").orderBy("sent_at", "message_id")
    return (
        placed.withColumn("number", F.row_number().over(same_level))
        .join(levels, ["conversation_id", "depth"])
        .select(
            "conversation_id",
            (F.col("before") + F.col("number") - 1).alias("position"),
            "message_id",
            "parent_id",
            "depth",
            "sent_at",
            "text",
        )
    )
