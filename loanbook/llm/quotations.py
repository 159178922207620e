"""Rebuild conversations from messages that quote each other.

Replies in mail and forums repeat earlier text behind ``>`` marks. A quoted
passage is looked up by its hash among the passages that messages wrote
themselves; the message it comes from is the one replied to. Only Spark SQL
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.session import save_step

MARKS = r"^(?:[ \t]*>)+"


def quote_level(line: Column) -> Column:
    """How many ``>`` marks a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[ \t]", ""))


def own_text(text: Column) -> Column:
    """A message without its quoted lines, the lines announcing a quotation, and outer white space."""
    replied = F.regexp_replace(text, r"(?m)^[^\n>]*\bwrote:[ \t]*\r?\n(?=[ \t]*>)", "")
    return F.trim(F.regexp_replace(replied, r"(?m)^[ \t]*>[^\n]*(?:\n|\z)", ""), F.lit(" \t\r\n"))


def passages(messages: DataFrame) -> DataFrame:
    """``id, run, level, hash, words``: every unbroken run of lines at one quote level.

    Blank lines end a passage. Passages are compared in lower case with white space
    collapsed, so quoting may wrap lines anew. ``run`` orders the passages of a message.
    """
    lines = messages.select("id", F.posexplode(F.split("text", r"\r?\n")).alias("at", "line")).select(
        "id", "at", quote_level(F.col("line")).alias("level"), F.trim(F.regexp_replace("line", MARKS, "")).alias("line"))
    order = Window.partitionBy("id").orderBy("at")
    starts = F.coalesce((F.lag("level").over(order) != F.col("level")) | (F.lag("line").over(order) == ""), F.lit(True))
    runs = (lines.withColumn("starts", starts).withColumn("run", F.sum(F.col("starts").cast("int")).over(order))
            .filter("line <> ''").groupBy("id", "run", "level")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "line"))), lambda x: x["line"]), " ").alias("passage")))
    normal = F.trim(F.regexp_replace(F.lower("passage"), r"\s+", " "))
    return runs.select("id", "run", "level", F.xxhash64(normal).alias("hash"), F.size(F.split(normal, " ")).alias("words"))


def with_context(shared: DataFrame, found: DataFrame) -> DataFrame:
    """``shared`` passages with ``context``: the hash of the nearest passage one level deeper in the same message.

    That is what the passage answers. One above it goes before one below.
    """
    deeper = found.filter("level > 0").join(shared.select("id").distinct(), "id", "left_semi").select(
        "id", "run", (F.col("level") - 1).alias("level"), F.col("hash").alias("context"))
    rows = shared.unionByName(deeper, allowMissingColumns=True)
    message = Window.partitionBy("id", "level")
    above, below = (F.last("context", ignorenulls=True).over(message.orderBy(order)) for order in (F.asc("run"), F.desc("run")))
    return rows.withColumn("context", F.coalesce(above, below)).filter("hash is not null")


def latest_authors(shared: DataFrame, found: DataFrame, sole: DataFrame) -> DataFrame:
    """``id, run, level, words, parent``: who wrote each quoted passage that several messages wrote.

    The latest earlier author who answered the same text is taken first; then the
    latest one before the message that the reply surely quotes (``sole``) at the
    same or a lower level, as that is of the same conversation; then the latest.
    Authors and quotations are sorted together in ranges of about equal size, so
    no pairs are formed and a very common passage is spread over many tasks.
    """
    surely = sole.groupBy("id").agg(F.min(F.struct("level", "parent")).alias("sure"))
    rows = with_context(shared, found).join(surely, "id", "left")

    def place(rank: int, key: Column, at: str) -> Column:
        return F.struct(F.lit(rank).alias("rank"), key.alias("key"), F.col(at).alias("at"))

    alone, answering = F.xxhash64("hash"), F.xxhash64("hash", "context")
    places = F.array(place(0, alone, "id"), F.when(F.expr("level > 0 and sure.level <= level"), place(1, alone, "sure.parent")),
                     F.when(F.col("context").isNotNull(), place(2, answering, "id")))
    events = rows.select("id", "run", "level", "words", F.explode(F.filter(places, lambda x: x.isNotNull())).alias("place"))
    parts = int(shared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = save_step(events.select("id", "run", "level", "words", "place.*").repartitionByRange(parts, "key", "at")
                       .withColumn("part", F.spark_partition_id()), "shared-passages")
    author = F.when(F.col("level") == 0, F.col("at"))
    ends = ranged.groupBy("key", "part").agg(F.max(author).alias("end"))
    carried = ends.select("key", "part", F.max("end").over(
        Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried")).filter("carried is not null")
    earlier = Window.partitionBy("key", "part").orderBy("at", F.col("level") == 0).rowsBetween(Window.unboundedPreceding, 0)
    known = (ranged.withColumn("latest", F.last(author, ignorenulls=True).over(earlier)).filter("level > 0")
             .join(carried, ["key", "part"], "left").withColumn("parent", F.coalesce("latest", "carried")).filter("parent is not null"))
    return known.groupBy("id", "run", "level", "words").agg(F.max(F.struct("rank", "parent"))["parent"].alias("parent"))


def reply_links(messages: DataFrame) -> DataFrame:
    """``id, parent``: for each message that quotes an earlier one, the message replied to.

    Of the messages quoted at the lowest level, the one with the most quoted words
    is the parent; ties go to the latest. Deeper quotations tell apart messages
    that wrote the same passage (see ``latest_authors``).
    """
    found = save_step(passages(messages), "passages")
    # Read back from files, both sides of the join are shuffled, so a very common passage can be split over tasks.
    originals = save_step(found.filter("level = 0").groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")),
                          "original-passages")
    known = save_step(found.join(originals, "hash").filter("if(level = 0, first <> last, first < id)"), "known-passages")
    sole = known.filter("first = last").select("id", "run", "level", "words", F.col("first").alias("parent"))
    shared = known.filter("first <> last").drop("first", "last")
    quoted = sole.unionByName(latest_authors(shared, found, sole))
    weighed = quoted.groupBy("id", "level", "parent").agg(F.sum("words").alias("words"))
    best = weighed.groupBy("id").agg(F.max(F.struct(-F.col("level"), F.col("words"), F.col("parent"))).alias("best"))
    return best.select("id", F.col("best.parent").alias("parent"))


def conversation_roots(links: DataFrame) -> DataFrame:
    """``id, root, level``: the first message above each reply, and how many replies lie between.

    Every pass doubles the distance that a message looks up, so a chain of a
    thousand replies takes ten passes. ``parent`` is always smaller than ``id``.
    """
    found = save_step(links.select("id", F.col("parent").alias("root"), F.lit(1).cast("long").alias("level")), "reply-roots")
    while True:
        above = found.select(F.col("id").alias("root"), F.col("root").alias("_root"), F.col("level").alias("_level"))
        climbed = found.join(above, "root", "left")
        if climbed.filter("_root is not null").isEmpty():
            return found
        found = save_step(climbed.select("id", F.coalesce("_root", "root").alias("root"),
                                         (F.col("level") + F.coalesce("_level", F.lit(0))).alias("level")), "reply-roots")


def link_conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Messages as reply-ordered conversations: id, ``conversation_id``, ``parent_id``, ``level``, ``text``.

    Ids must grow with time. ``conversation_id`` is the id of the first message,
    ``level`` the number of replies down to this one, and ``text`` the message
    without quotations. Rows are sorted by conversation, level and id, so a reply
    follows what it answers. Messages that quote nothing known start a
    conversation of their own, as do null and empty texts. When several messages
    wrote the same passage, a reply goes to the latest earlier one that fits what
    else it quotes. Repeated rows stay repeated; rows without an id keep a null conversation and come first.
    Other columns are ignored.
    """
    rows = messages.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    links = save_step(reply_links(rows.filter("id is not null and text is not null").dropDuplicates(["id"])), "replies")
    placed = conversation_roots(links).join(links, "id")
    return (rows.join(placed, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("root", "id").alias("conversation_id"),
                    F.col("parent").alias("parent_id"), F.coalesce("level", F.lit(0)).alias("level"),
                    own_text(F.col("text")).alias("text"))
            .orderBy("conversation_id", "level", id_col))
