"""Exact de-duplication by deterministic block naming, in DataFrame operations only.

Each text is cut into blocks of fixed size, and equal blocks get one integer
name. Adjacent names are then paired, and equal pairs get one name again, until
a single name is left. Two documents share that name only if they are equal:
blocks that would share a name have their bytes sorted together and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import SPACE_CLASS, stored


def _named(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Replace ``keys`` by one integer: the smallest ``place`` among rows with equal keys.

    The names are written first. The join then sees two plain tables, so Spark
    can split a key that a large share of the rows has.
    """
    names = stored(rows.groupBy(*keys).agg(F.min("place").alias(name)), "block_names")
    return rows.join(names, keys).drop(*keys)


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      block_chars: int = 16_384) -> DataFrame:
    """One row per document: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are after each run of white space became one space;
    a null text counts as empty. Of equal texts the row with the smallest id is
    kept, a row with a null id only where no other has one. Of rows that repeat
    the kept id, one is kept. ``docs`` must be read from files or a written
    table, so that a repeated read gives the rows in the same order.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), f"{SPACE_CLASS}+", " ")
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    cut = texts.select("id", F.sha2("text", 256).alias("sha"),
                       F.when(F.length("text") <= block_chars, F.array("text")).otherwise(blocks).alias("blocks"))
    cut = cut.select("id", "sha", F.size("blocks").alias("n"), F.posexplode("blocks").alias("b", "block"))

    def first(value: str) -> Column:
        return F.when(F.col("b") == 0, F.col(value)).alias(value)

    keyed = cut.select(first("id"), first("sha"), "n", "b", "block",
                       F.xxhash64("block").alias("h1"), F.xxhash64(F.lit(1), "block").alias("h2"))
    # Consecutive numbers: a document is known by the place of its first block.
    placed = stored(keyed.drop("block").withColumn("place", F.monotonically_increasing_id())
                    .withColumn("doc", F.col("place") - F.col("b")), "document_blocks")
    # Two different blocks under one key would end the job instead of sharing a name.
    different = (keyed.groupBy("h1", "h2", "block").agg(F.lit(1).alias("one"))
                 .groupBy("h1", "h2").agg(F.count("one").alias("texts")).where("texts > 1"))
    if not different.isEmpty():
        raise RuntimeError("different blocks have equal hash keys; choose another block size")

    heads = placed.where("b = 0").select("doc", "id", "sha")
    level = _named(placed.drop("id", "sha"), ["h1", "h2"], "name")
    whole, step = [], 0
    longest = placed.agg(F.max("n")).first()[0] or 1
    while True:
        level = stored(level, "named_blocks")
        whole.append(level.where("n = 1").select("doc", F.lit(step).alias("step"), "name"))
        if longest == 1:
            break
        right = F.max(F.when(F.col("b") % 2 == 1, F.col("name")))
        pairs = (level.where("n > 1").groupBy("doc", "n", F.floor(F.col("b") / 2).cast("int").alias("pair"))
                 .agg(F.max(F.when(F.col("b") % 2 == 0, F.col("name"))).alias("left"),
                      F.coalesce(right, F.lit(-1)).alias("right")))
        pairs = stored(pairs.select("doc", F.ceil(F.col("n") / 2).cast("int").alias("n"), F.col("pair").alias("b"),
                                    "left", "right", (F.col("doc") + F.col("pair")).alias("place")), "block_pairs")
        level = _named(pairs, ["left", "right"], "name")
        longest, step = (longest + 1) // 2, step + 1

    identity = whole[0]
    for part in whole[1:]:
        identity = identity.union(part)
    rows = stored(heads.join(identity, "doc"), "document_names")
    # The kept row: smallest id, then the first row that has it.
    best = F.struct(F.col("id").isNull(), "id", "doc")
    groups = stored(rows.groupBy("step", "name").agg(F.count("*").alias("group_size"), F.min(best).alias("best")),
                    "copy_groups")
    return rows.join(groups, ["step", "name"]).select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
        (F.col("doc") == F.col("best.doc")).alias("kept"), F.col("sha").alias("text_sha256"))
