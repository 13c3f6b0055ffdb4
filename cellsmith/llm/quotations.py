"""Conversations rebuilt from messages that quote each other.

Lines that start with ``>`` are quotations, one level per sign. Quoted passages
are normalised and hashed, and joined to the message that wrote them first-hand:
the nearest earlier one with that passage. The message quoted most at the first
level is the one replied to, and replies form conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellsmith.sources.tables import stored

_MARKS = r"^((?:>[ \t]?)*)"
_INTRODUCTION = r"^On .{1,200} wrote:\s*$"
#: Messages of one passage are searched in ranges of so many ids, so that a text
#: posted millions of times is spread over many tasks.
ID_RANGE = 1 << 16


def own_text(text: Column) -> Column:
    """A message without its quotations and the lines that introduce them; null stays null."""
    kept = F.filter(F.split(text, "\n"), lambda line: ~line.startswith(">") & ~line.rlike(_INTRODUCTION))
    return F.trim(F.regexp_replace(F.array_join(kept, "\n"), r"\n{3,}", "\n\n"), F.lit(" \n\r\t"))


def passages(messages: DataFrame) -> DataFrame:
    """Passages of each message: message_id, level (0 for own words) and a hash of the words.

    A passage is a run of lines of one level without a blank line. Case and white
    space don't count.
    """
    lines = messages.select("message_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = lines.where(~F.col("line").rlike(_INTRODUCTION)).select(
        "message_id", "pos", F.length(F.regexp_replace(F.regexp_extract("line", _MARKS, 1), "[^>]", "")).alias("level"),
        F.trim(F.lower(F.regexp_replace(F.regexp_replace("line", _MARKS, ""), r"\s+", " "))).alias("words"))
    by = Window.partitionBy("message_id").orderBy("pos")
    parted = (F.col("words") == "") | (F.col("level") != F.lag("level", 1, -1).over(by))
    return (lines.withColumn("part", F.sum(parted.cast("int")).over(by)).where("words != ''")
            .groupBy("message_id", "level", "part")
            .agg(F.array_sort(F.collect_list(F.struct("pos", "words"))).alias("lines"))
            .select("message_id", "level", F.xxhash64(F.array_join("lines.words", " ")).alias("passage")))


def link_quotations(found: DataFrame) -> DataFrame:
    """Each quoted passage with ``source_id``, the nearest earlier message that wrote it itself.

    Passages that no earlier message wrote are left out. Looks in the message's own
    range of ids first, then at the last source of the ranges before.
    """
    part = F.floor(F.col("message_id") / ID_RANGE).alias("range")
    found = found.select("message_id", "level", "passage", part).distinct()
    source = F.when(F.col("level") == 0, F.col("message_id"))
    before = (Window.partitionBy("passage", "range").orderBy("message_id")
              .rangeBetween(Window.unboundedPreceding, -1))
    near = found.withColumn("near", F.max(source).over(before)).where("level > 0")
    ranges = found.groupBy("passage", "range").agg(F.max(source).alias("last"))
    earlier = Window.partitionBy("passage").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("passage", "range", F.max("last").over(earlier).alias("far"))
    return (near.join(ranges, ["passage", "range"])
            .select("message_id", "level", "passage", F.coalesce("near", "far").alias("source_id"))
            .where("source_id is not null"))


def conversations_from_quotes(messages: DataFrame, message_id: str = "message_id",
                              text: str = "text") -> DataFrame:
    """One row per message: message_id, conversation_id, parent_id, depth, text and n_quotes.

    Ids are whole numbers that rise with time; of rows that share one, the smallest
    text counts. ``conversation_id`` is the message that began the conversation and
    ``depth`` the number of replies since, so ordering by (conversation_id, depth,
    message_id) puts every reply behind what it answers. Messages that quote no
    known message begin their own. ``text`` is free of quotations; null stays null.
    """
    messages = (messages.where(F.col(message_id).isNotNull())
                .groupBy(F.col(message_id).cast("long").alias("message_id")).agg(F.min(text).alias("text")))
    links = link_quotations(stored(passages(messages), "passages"))
    quoted = links.groupBy("message_id").agg(F.count("*").alias("n_quotes"))
    parents = (links.where("level = 1").groupBy("message_id", "source_id").agg(F.count("*").alias("n"))
               .groupBy("message_id").agg(F.max(F.struct("n", "source_id")).source_id.alias("parent_id")))
    # every message points to an ancestor; each round doubles how far it looks
    tree = stored(messages.select("message_id").join(parents, "message_id", "left").select(
        "message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("root"),
        F.when(F.col("parent_id").isNull(), 0).otherwise(1).cast("long").alias("depth")), "replies")
    while True:
        above = tree.where("depth > 0").select(F.col("message_id").alias("root"), F.col("root").alias("higher"),
                                               F.col("depth").alias("more"))
        if tree.join(above, "root", "left_semi").isEmpty():
            break
        tree = stored(tree.join(above, "root", "left").select(
            "message_id", "parent_id", F.coalesce("higher", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "replies")
    return (messages.join(tree, "message_id").join(quoted, "message_id", "left")
            .select("message_id", F.col("root").alias("conversation_id"), "parent_id", "depth",
                    own_text(F.col("text")).alias("text"), F.coalesce("n_quotes", F.lit(0)).alias("n_quotes")))
