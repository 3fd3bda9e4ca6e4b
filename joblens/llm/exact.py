"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed size. Blocks are dealt into buckets by
hash, the different blocks of a bucket are sorted, and bucket and rank are the
block's name: two integers that no other block has, whatever the hash. Adjacent
pairs of names are then named in the same way, level by level, until each
document has one name. Equal names mean equal texts, without trusting a hash.

Only different blocks of a bucket need comparing, and buckets with two of them
are all but unheard of with 64-bit hashes, so texts are shuffled once, after
equal blocks have been combined where they were read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from joblens.llm.tables import fixed, table, text_of

BLOCK_CHARS = 16_384
# Names of this many clashing blocks are small enough to send to every task.
BROADCAST_ROWS = 10_000


def _named(items: DataFrame, content: str, hashed: Callable[..., Column]) -> DataFrame:
    """``items`` with ``content`` replaced by ``name``: equal if and only if the content is."""
    bucketed = items.withColumn("bucket", hashed(content))
    different = bucketed.select("bucket", content).distinct()
    clashing = fixed(different.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket"))
    clashes = clashing.count()
    rank = F.lit(0)
    if clashes:
        few = F.broadcast if clashes <= BROADCAST_ROWS else lambda df: df
        ranks = different.join(few(clashing), "bucket", "left_semi").withColumn(
            "rank", F.row_number().over(Window.partitionBy("bucket").orderBy(content)))
        bucketed = bucketed.join(ranks, ["bucket", content], "left")
        rank = F.coalesce("rank", F.lit(0))
    return bucketed.withColumn("name", F.struct("bucket", rank.alias("rank"))).drop("bucket", "rank", content)


def identities(docs: DataFrame, block_chars: int = BLOCK_CHARS, hashed: Callable[..., Column] = F.xxhash64) -> DataFrame:
    """``doc_id``, ``text_sha256`` and ``name`` per row: names are equal exactly where texts are."""
    text = docs.select("doc_id", text_of().alias("text")).withColumn("row", F.monotonically_increasing_id())
    blocks = F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.length("text") / block_chars) - 1, F.lit(0)).cast("int")),
        lambda i: F.substring(F.col("text"), i * block_chars + 1, F.lit(block_chars)))
    rows = text.select("row", "doc_id", F.sha2("text", 256).alias("text_sha256"),
                       F.size(blocks).alias("blocks"), F.posexplode(blocks).alias("place", "block"))
    level = fixed(_named(rows, "block", hashed))
    finished = [level.filter("blocks = 1")]
    while not (level := level.filter("blocks > 1")).isEmpty():
        # Each row of the level is a block; the left of a pair meets its right neighbour.
        pairs = (level.withColumn("half", F.shiftright("place", 1)).groupBy("row", "half")
                 .agg(F.min("doc_id").alias("doc_id"), F.min("text_sha256").alias("text_sha256"),
                      F.ceil(F.min("blocks") / 2).cast("int").alias("blocks"),
                      F.struct(F.min(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
                               F.min(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("right")).alias("pair"))
                 .withColumnRenamed("half", "place"))
        level = fixed(_named(pairs, "pair", hashed))
        finished.append(level.filter("blocks = 1"))
    # Texts of different depth are different: the depth is part of the identity.
    result = None
    for depth, part in enumerate(finished):
        part = part.select("doc_id", "text_sha256", F.struct(F.lit(depth).alias("depth"), "name").alias("name"))
        result = part if result is None else result.unionByName(part)
    return result


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS,
                     hashed: Callable[..., Column] = F.xxhash64) -> DataFrame:
    """Per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Null and empty texts are equal. Of equal texts the row with the largest
    ``doc_id`` stays; where that id itself is repeated with the same text, its
    rows all count as kept. A group without any id has a null ``keep_id`` and
    stays. Other columns are ignored; no rows give none.
    """
    named = identities(docs, block_chars, hashed)
    groups = fixed(named.groupBy("name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    return named.join(groups, "name").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark, tables_dir: str) -> DataFrame:
    """Every document with the copy that stands for its text."""
    return exact_duplicates(table(spark, tables_dir, "documents"))
