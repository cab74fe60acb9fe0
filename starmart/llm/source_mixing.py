"""Mixing of sources to target weights over a tree such as domain, language and source.

Weights are handed down the tree, so each leaf has a budget of tokens. What a leaf cannot supply goes to its siblings by
weight, and only what these cannot supply either goes to the siblings of their parent. Each leaf then gives whole documents
in a seeded order, epoch after epoch, until its budget is used up.

All work is done with DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import run_dir

# Rows of a leaf that are put in exact order together, on average.
BLOCK_ROWS = 2048


def share_out(nodes: DataFrame, above: list[str]) -> DataFrame:
    """Split each parent's ``budget`` over its rows by ``weight``, none getting more than its ``supply``.

    Rows are filled up in order of supply by weight. As long as a row's supply is below its part of what is left, it gives
    all it has; the rest share the remainder by weight.
    """
    siblings = Window.partitionBy(*above)
    in_order = siblings.orderBy(F.col("supply") / F.col("weight"), "node")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("budget") - F.coalesce(F.sum("supply").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(in_order.rowsBetween(0, Window.unboundedFollowing))
    level = nodes.withColumn("_part", left / weight_left).withColumn("_full", F.col("supply") <= F.col("weight") * F.col("_part"))
    # The part of the first row that is not used up holds for it and all after it.
    level = level.withColumn("_rest", F.min(F.when(~F.col("_full"), F.struct(F.col("supply") / F.col("weight"), "node", "_part"))).over(siblings)["_part"])
    return level.withColumn("budget", F.when(F.col("_full"), F.col("supply")).otherwise(F.col("weight") * F.col("_rest"))).drop("_part", "_full", "_rest")


def leaf_budgets(supply: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: Column) -> DataFrame:
    """The tokens that each leaf is to give, from ``supply`` (a row for each leaf: the levels and ``supply`` in tokens)."""
    budgets = supply.agg(total.cast("double").alias("budget"))
    for depth, level in enumerate(levels):
        above = levels[:depth]
        nodes = supply.groupBy(*above, level).agg(F.sum("supply").cast("double").alias("supply")).withColumn("node", F.col(level))
        own = F.lit(1.0)
        for value, weight in weights.get(level, {}).items():
            own = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(own)
        nodes = nodes.withColumn("weight", own).where("weight > 0")
        renamed = budgets.select(*(F.col(c).alias(f"_{c}") for c in above), "budget")
        nodes = nodes.join(renamed, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in above]) if above else nodes.crossJoin(renamed)
        budgets = share_out(nodes, above).select(*above, level, "budget")
    return budgets


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """A small table written to the shared folder: Spark then knows its size when it plans joins."""
    folder = run_dir(table.sparkSession, purpose)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def mix(
    docs: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], tokens: Column, doc_id: str = "doc_id",
    total_share: float = 1.0, epochs: int = 1, seed: int = 0,
) -> DataFrame:
    """Documents drawn to target weights: the columns of ``docs`` with ``n_tokens`` and ``epoch`` (from 0).

    ``weights`` gives, by level, the weights of values among their siblings; others weigh 1, and 0 leaves a value out. The
    total budget is ``total_share`` of all tokens. A leaf may give each document up to ``epochs`` times, once in each epoch;
    the last epoch, of which it gives only a part, is ordered by a hash of seed, epoch and id. It gives the documents that
    begin within its budget, so it exceeds that by less than one document. NULL is a value like others. Rows without tokens
    are never drawn; rows of equal id are drawn together.
    """
    leaf = {c: f"_level{i}" for i, c in enumerate(levels)}
    keys = list(leaf.values())
    sized = docs.withColumn("n_tokens", tokens.cast("long")).where("n_tokens > 0")
    items = sized.select(*(F.col(c).alias(k) for c, k in leaf.items()), F.col(doc_id).alias("_id"), "n_tokens").checkpoint()
    leaves = items.groupBy(*keys).agg(F.count("*").alias("rows"), F.sum("n_tokens").alias("tokens"))
    leaves = stored(leaves.withColumn("supply", F.col("tokens") * epochs), "mixing-leaves")
    budgets = leaf_budgets(leaves, keys, {leaf[c]: w for c, w in weights.items()}, total_share / epochs * F.sum("supply"))
    matching = lambda a, b: [F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in keys]
    plan = leaves.alias("l").join(budgets.alias("b"), matching("l", "b")).select("l.*", "b.budget")
    plan = plan.withColumn("whole", F.least(F.floor(F.col("budget") / F.col("tokens") + 1e-9), F.lit(epochs)).cast("int"))
    plan = stored(plan.withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens")), "mixing-budgets")

    # Where the last epoch of each leaf ends: first the block of the order, by the blocks' sums, then the row in it.
    order = lambda epoch, id_: F.xxhash64(F.lit(seed), epoch, id_)
    last = items.alias("i").join(plan.where("rest > 0.5").alias("p"), matching("i", "p")).select("i.*", "p.rows", "p.rest", order(F.col("p.whole"), F.col("i._id")).alias("order"))
    last = last.withColumn("block", F.floor((F.col("order") / 2.0**64 + 0.5) * F.ceil(F.col("rows") / BLOCK_ROWS)))
    running = Window.partitionBy(*keys).orderBy("block")
    blocks = last.groupBy(*keys, "block").agg(F.sum("n_tokens").alias("held")).withColumn("before", F.sum("held").over(running) - F.col("held"))
    ended = last.alias("i").join(blocks.alias("b"), [*matching("i", "b"), F.col("i.block") == F.col("b.block")]).where("b.before < i.rest AND i.rest <= b.before + b.held")
    rows = ended.select("i.*", "b.before").withColumn("begin", F.col("before") + F.sum("n_tokens").over(Window.partitionBy(*keys).orderBy("order").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_tokens"))
    cuts = rows.where("begin < rest").groupBy(*keys).agg(F.max("order").alias("cut"))
    drawn = plan.alias("p").join(cuts.alias("c"), matching("p", "c"), "left").select(*(F.col(f"p.{k}").alias(k) for k in keys), "p.whole", "p.rest", "c.cut")
    drawn = stored(drawn, "mixing-cuts")

    # A leaf whose remainder lies behind all blocks by rounding alone has no cut, and gives all of that epoch.
    joined = sized.join(drawn, [F.col(c).eqNullSafe(F.col(k)) for c, k in leaf.items()])
    partly = (F.col("rest") > 0.5) & (order(F.col("whole"), F.col(doc_id)) <= F.coalesce("cut", F.lit(2**63 - 1)))
    times = F.col("whole") + partly.cast("int")
    return joined.withColumn("_times", times).where("_times > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1))).drop(*keys, "whole", "rest", "cut", "_times")


# Texts of each leaf, and their characters, that are counted to tell how many bytes its tokens have.
SAMPLE_ROWS, SAMPLE_CHARS = 40, 60_000


def with_estimated_tokens(docs: DataFrame, levels: list[str], count: Callable[[str], int], text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add about how many tokens each text has, as its bytes by the bytes per token of its leaf (replacing a column of that name).

    That ratio comes from a bounded sample of each leaf's texts, taken in the order of a hash and counted by ``count`` on the driver:
    up to ``SAMPLE_ROWS`` of them, and no more once they reach ``SAMPLE_CHARS`` characters. NULL and empty texts have none.
    """
    some = docs.where(F.char_length(text) > 0).select(*levels, F.col(text).alias("_text"))
    leaf = Window.partitionBy(*levels).orderBy(F.xxhash64("_text"))
    some = some.withColumn("_rank", F.row_number().over(leaf)).where(F.col("_rank") <= SAMPLE_ROWS)
    some = some.withColumn("_before", F.sum(F.char_length("_text")).over(leaf.rowsBetween(Window.unboundedPreceding, 0)) - F.char_length("_text"))
    sizes: dict[tuple, list[int]] = {}
    for row in some.where(F.col("_before") < SAMPLE_CHARS).select(*levels, "_text").toLocalIterator():
        size = sizes.setdefault(tuple(row[:-1]), [0, 0])
        size[0] += count(row[-1])
        size[1] += len(row[-1].encode())
    names = [f"_leaf{i}" for i in range(len(levels))]
    types = ", ".join(f"{n} {docs.schema[c].dataType.simpleString()}" for n, c in zip(names, levels))
    ratios = docs.sparkSession.createDataFrame([(*k, tokens / size) for k, (tokens, size) in sizes.items()], f"{types}, _ratio double")
    joined = docs.drop(into).join(ratios, [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(levels, names)], "left")
    return joined.withColumn(into, F.coalesce(F.ceil(F.octet_length(text) * F.col("_ratio")), F.lit(0)).cast("long")).drop(*names, "_ratio")
