"""Exact duplicates, with heavy hitters taken out before the shuffle.

A mergeable frequent-items sketch (the Misra-Gries family) over the digests names
those that may be very frequent. Their groups are counted exactly and the rows that
stay are broadcast, a table of bounded size, so the copies of very common texts are
decided where they lie. Only the remaining digests, none of them frequent, are
shuffled. Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costsieve.llm.frames import land

# What white space means here: space and the control characters from tab to carriage return.
WHITE_SPACE = "[ \\t-\\r]+"
HEAVY = 1_000
TRACKED = 16_384


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without its white space, in lower-case hex."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row. Of equal texts
    the longest original stays, then the smallest id. Null texts equal empty ones; rows that share
    an id share its verdict; an empty table gives no rows; other columns are ignored."""
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = land(docs.select(docs[id_col].alias("id"), F.char_length(text).alias("size"),
                            text_digest(text).alias("digest")), "digests")
    best = F.struct((-F.col("size")).alias("size"), "id")
    frequent = rows.agg(F.expr(f"approx_top_k(digest, {HEAVY}, {TRACKED})").alias("top")).select(
        F.explode("top").alias("top")).where("top.count > 1").select(F.col("top.item").alias("digest"))
    # At most HEAVY rows, counted exactly.
    winners = land(rows.join(F.broadcast(frequent), "digest", "left_semi").groupBy("digest")
                   .agg(F.min(best)["id"].alias("keep_id"), F.count("*").alias("group_size")), "winners")
    common = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rare = (rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
            .withColumn("keep_id", F.min(best).over(group)["id"])
            .withColumn("group_size", F.count("*").over(group)))
    return common.unionByName(rare).select(
        "id", "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))
