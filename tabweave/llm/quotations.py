"""Rebuild conversations from messages that quote one another.

Lines that begin with ``>`` are quotations, one level deep for every ``>``.  Quoted
passages and the messages' own words are normalised (letter case, white space and quote
marks don't count) and hashed; a passage leads to the latest earlier message that said it.
Following these links gives every message its conversation and its place in the order of
replies, with the quotations taken out of its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabweave.llm.storage import stored
from tabweave.operators.quantiles import range_of

_QUOTED_LINE = r"(?m)^[ \t]*>[^\n]*(?:\n|\z)"
_INNER_BLANKS = r"(?m)(?:^|(?<=>))[ \t]+(?=>)"
# neighbouring lines with the same number of quote marks
_PASSAGE = r"(?m)^(>+)[^>\n][^\n]*(?:\n\1[^>\n][^\n]*)*+"
# the line that mail programs put above a quotation, in English, German, French and Spanish
_INTRODUCTION = r"(?im)^(?:on\b[^\n]*\bwrote|am\b[^\n]*\bschrieb[^\n]*|le\b[^\n]*\ba écrit|el\b[^\n]*\bescribió)\s*:[ \t]*\n(?=[ \t]*>)"


def own_words(text: Column) -> Column:
    """The text without quotations and the lines that introduce them."""
    said = F.regexp_replace(F.coalesce(text, F.lit("")), _INTRODUCTION, "")
    return F.trim(F.regexp_replace(said, _QUOTED_LINE, ""), F.lit(" \t\r\n"))


def passages(text: Column) -> Column:
    """Quoted passages of a text in order, each with its quote marks."""
    return F.regexp_extract_all(F.regexp_replace(text, _INNER_BLANKS, ""), F.lit(_PASSAGE), F.lit(0))


def _normal(text: Column) -> Column:
    return F.trim(F.lower(F.regexp_replace(text, r"[\s>]+", " ")))


def _units(text: Column) -> Column:
    """A passage as a whole and each of its lines, normalised."""
    lines = F.transform(F.split(text, "\n"), _normal)
    return F.filter(F.array_distinct(F.concat(F.array(_normal(text)), lines)), lambda u: u != "")


def _posts(rows: DataFrame, *keys: str | Column) -> DataFrame:
    said = rows.select(*keys, F.explode(_units(F.col("said"))).alias("unit"))
    return said.withColumn("chars", F.length("unit")).withColumn("unit", F.sha2("unit", 256))


def _last_sayers(said: DataFrame, quoted: DataFrame, keys: list[str], in_range: Column) -> DataFrame:
    """``quoted`` with parent_id, the latest earlier message that said the unit, where there is one.

    A unit that very many messages say or quote is dealt out by ranges of their ids: the sayer is
    looked for in the message's own range, then in the ranges before it."""
    columns = [*keys, "message_id", "chars", "level"]
    rows = quoted.select(*columns, F.lit(None).cast(said.schema["message_id"].dataType).alias("sayer")).unionByName(
        said.select(*keys, "message_id", F.lit(None).cast("int").alias("chars"), F.lit(None).cast("int").alias("level"),
                    F.col("message_id").alias("sayer")).distinct())
    rows = rows.withColumn("range", in_range)
    parts = [*keys, "range"]
    # a message's quotations come before its own words, so it never quotes itself
    before = Window.partitionBy(*parts).orderBy("message_id", F.col("sayer").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    tops = rows.groupBy(*parts).agg(F.max("sayer").alias("top")).withColumn("earlier", F.max("top").over(ranges)).drop("top")
    near = rows.withColumn("near", F.max("sayer").over(before)).where("sayer IS NULL")
    return near.join(tops, parts).withColumn("parent_id", F.coalesce("near", "earlier")).where("parent_id IS NOT NULL")


def reply_links(messages: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """(message_id, parent_id): the earlier message that each reply quotes.

    Of several that said the same, the latest counts.  The shallowest level that leads anywhere
    decides, there the message of which most characters are quoted, then the later one.
    """
    messages = messages.dropna(subset=["message_id", *within])
    said = _posts(messages.select(*within, "message_id", own_words(F.col("text")).alias("said")), *within, "message_id")
    quoted = messages.select(*within, "message_id", F.explode(passages(F.col("text"))).alias("said"))
    level = F.length(F.regexp_extract("said", "^>+", 0)).alias("level")
    hits = (_last_sayers(said, _posts(quoted, *within, "message_id", level), [*within, "unit"], range_of(messages, "message_id"))
            .groupBy("message_id", "level", "parent_id").agg(F.sum("chars").alias("chars")))
    best = F.max(F.struct((-F.col("level")).alias("near"), "chars", "parent_id"))
    return hits.groupBy("message_id").agg(best["parent_id"].alias("parent_id"))


def _places(links: DataFrame) -> DataFrame:
    """(message_id, conversation_id, turn) of every reply: where its chain of parents begins, and its length."""
    chain = stored(links.select("message_id", F.col("parent_id").alias("conversation_id"), F.lit(1).alias("turn"),
                                F.lit(True).alias("open")), "quotation-chains")
    while chain.where("open").limit(1).count():
        above = chain.select(F.col("message_id").alias("conversation_id"), F.col("conversation_id").alias("top"),
                             F.col("turn").alias("more"))
        longer = chain.where("open").join(above, "conversation_id", "left").select(
            "message_id", F.coalesce("top", "conversation_id").alias("conversation_id"),
            (F.col("turn") + F.coalesce("more", F.lit(0))).alias("turn"), F.col("top").isNotNull().alias("open"))
        chain = stored(longer.union(chain.where("NOT open")), "quotation-chains")
    return chain.drop("open")


def link_quotations(messages: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Conversations without quotations: conversation_id, turn, message_id, parent_id, role, text.

    ``messages`` has message_id (a number growing with time), role and text.  ``within`` names
    columns, such as a forum or mailbox, that a quotation never leaves.  The first message
    of a conversation gives it its id and has turn 0; the reply to turn n has turn n + 1.
    A message that quotes nothing known begins a conversation.  A null text counts as empty;
    a message without id links with nothing; repeated rows are kept.
    """
    links = stored(reply_links(messages, within), "quotation-links")
    placed = (messages.select("message_id", "role", "text").join(links, "message_id", "left")
              .join(_places(links), "message_id", "left"))
    return placed.select(
        F.coalesce("conversation_id", "message_id").alias("conversation_id"), F.coalesce("turn", F.lit(0)).alias("turn"),
        "message_id", "parent_id", "role", own_words(F.col("text")).alias("text"))
