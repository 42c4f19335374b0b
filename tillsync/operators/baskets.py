"""Which items are bought together: pairs counted within bills.

The items of a bill are dealt out to blocks of bounded size.  Pairs within a
block are made from that block alone; pairs across blocks from two blocks that
meet under a key of their own.  A bill with very many items, whose pairs grow
with the square of their number, is thus spread over as many tasks as it has
pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BILL = ("billdate", "billno", "admsite_code")


def item_blocks(lines: DataFrame, bill: Sequence[str] = BILL, item: str = "icode", most: int = 100) -> DataFrame:
    """Distinct items of each bill, in blocks of about ``most``: ``bill``, ``block``, ``blocks``, ``items``."""
    rows = lines.filter(F.col(item).isNotNull()).select(F.struct(*bill).alias("bill"), F.col(item).alias("item"))
    # Lines bound the number of items from above; only bills with many of them need more than one block.
    large = rows.groupBy("bill").agg(F.count(F.lit(1)).alias("n_lines")).filter(F.col("n_lines") > most)
    blocks = F.coalesce(F.ceil(F.col("n_lines") / most), F.lit(1)).cast("int")
    return (rows.join(large, "bill", "left").withColumn("blocks", blocks)
            .withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
            .groupBy("bill", "block", "blocks").agg(F.array_sort(F.collect_set("item")).alias("items")))


def pairs_together(blocks: DataFrame) -> DataFrame:
    """``item_a``, ``item_b`` (in code-point order), ``bills_together`` from the blocks of all bills."""
    after = lambda items, i: F.slice(items, i + 2, F.size(items))
    within = F.transform("items", lambda a, i: F.transform(after(F.col("items"), i), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    pairs = blocks.select(F.explode(F.flatten(within)).alias("p"))
    split = blocks.filter("blocks > 1")
    # Each block meets every other one of its bill under the numbers of both.
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda n: n != F.col("block"))
    sent = split.select("bill", "block", "items", F.explode(others).alias("other"))
    low = sent.filter("block < other").select("bill", F.col("block").alias("i"), F.col("other").alias("j"), "items")
    high = sent.filter("block > other").select("bill", F.col("other").alias("i"), F.col("block").alias("j"),
                                               F.col("items").alias("others"))
    across = low.join(high, ["bill", "i", "j"]).select(F.explode("items").alias("x"), "others").select(
        "x", F.explode("others").alias("y")).select(F.struct(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).alias("p"))
    return (pairs.unionByName(across).groupBy(F.col("p.a").alias("item_a"), F.col("p.b").alias("item_b"))
            .agg(F.count(F.lit(1)).alias("bills_together")))


def items_bought_together(blocks: DataFrame) -> DataFrame:
    """Each pair of items on a common bill, with how much likelier it is there than by chance.

    ``blocks`` comes from :func:`item_blocks`, staged as it is read several
    times.  ``lift`` is 1 where two items share as many bills as they would by
    chance.
    """
    bills = blocks.select("bill").distinct().count()
    sold = blocks.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("bills"))
    return (pairs_together(blocks)
            .join(sold.select(F.col("item").alias("item_a"), F.col("bills").alias("bills_a")), "item_a")
            .join(sold.select(F.col("item").alias("item_b"), F.col("bills").alias("bills_b")), "item_b")
            .select("item_a", "item_b", "bills_together", "bills_a", "bills_b",
                    (F.col("bills_together").cast("double") * bills / (F.col("bills_a").cast("double") * F.col("bills_b"))).alias("lift")))
