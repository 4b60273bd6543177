"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Every source is cut into blocks of documents and gets an exact quota of block draws.  The draws
are divided among the output shards by a binary tree: each node splits its vector of per-source
draws in two halves with a multivariate hypergeometric draw, which is what shuffling all draws
and cutting them in half would give, without shuffling anything.  A shard then draws as many
blocks from its own stretch of each source's permuted order, so no block is drawn twice by
accident, and orders its documents locally.  What the mix takes follows from these draws.

Everything is built from DataFrame and SQL functions.  Texts are read once to count words; the
plan itself works on one row per block, source or shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import WORD, stored

#: Weights dealt to the sources in order of their name, repeating.
WEIGHTS = (3.0, 1.0, 2.0)

#: Words in the mix per word in the corpus, and the most copies of one document.
SHARE, MOST = 1.5, 2

#: Aimed size of a block and of an output shard, in words.
BLOCK_WORDS, SHARD_WORDS = 1_000_000, 4_000_000

#: Blocks of a source and levels of the tree at least, so that small corpora are mixed alike.
FEWEST_BLOCKS, FEWEST_LEVELS = 64, 3

#: Level from which the nodes of the tree are spread over this many tasks.
_SPREAD_LEVEL, _SPREAD_TASKS = 10, 256

_SEED = 20_011


def size_in_words(text: Column) -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST
) -> DataFrame:
    """Add ``weight`` and ``target`` (words) to rows of ``source`` and ``source_size``.

    Sources are weighed in code-point order, null last.  They share ``share`` times all words by
    weight; no target exceeds ``most`` times its source, and what is cut off goes to the others
    by weight.  The table has one row per source, as the list of weights has.
    """
    whole = Window.partitionBy()
    listed = sources.withColumn("at", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("at") - 1) % len(weights) + 1).cast("int"))
    listed = listed.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    # Sources reach their limit in order of limit per weight.  After the first k are full the rest
    # get (words left) / (weight left) per unit of weight; the level they settle at is the largest.
    order = Window.orderBy(F.col("limit") / F.col("weight"), "at")
    full = order.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(full), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    listed = listed.withColumn("level", level).withColumn("level", F.max("level").over(whole))
    return listed.select(
        "source", "at", "source_size", "weight", F.least("limit", F.col("level") * F.col("weight")).alias("target")
    )


def _log_factorial(n: Column) -> Column:
    """ln n!, exact up to 20 and by Stirling's series (error below 1e-12) beyond."""
    n = n.cast("double")
    series = n * F.log(n) - n + 0.5 * F.log(2 * F.pi() * n) + 1 / (12 * n) - 1 / (360 * n * n * n)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def _log_choose(n: Column, k: Column) -> Column:
    return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` items are marked, if ``marked`` of ``total`` are, at quantile ``chance``.

    Sums the exact probabilities over the values within twelve deviations of the mean.
    """
    mean = drawn * marked / F.greatest(total, F.lit(1))
    reach = F.ceil(12 * F.sqrt(mean + 1))
    low = F.greatest(F.lit(0), drawn - (total - marked), F.floor(mean) - reach).cast("long")
    high = F.least(drawn, marked, F.ceil(mean) + reach).cast("long")
    every = _log_choose(total, drawn)

    def step(seen: Column, x: Column) -> Column:
        here = F.exp(_log_choose(marked, x) + _log_choose(total - marked, drawn - x) - every)
        value = F.when(seen["below"] < chance, x).otherwise(seen["value"])
        return F.struct((seen["below"] + here).alias("below"), value.alias("value"))

    start = F.struct(F.lit(0.0).alias("below"), low.alias("value"))
    return F.aggregate(F.sequence(low, high), start, step, lambda seen: seen["value"])


def _uniform(*parts: Column) -> Column:
    """A repeatable number in (0, 1) made from ``parts``."""
    return (F.pmod(F.xxhash64(F.lit(_SEED), *parts), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def _left_half(level: int) -> Column:
    """How many of each source's ``draws`` go to the left child of a node."""

    def deal(state: Column, count: Column) -> Column:
        chance = _uniform(F.lit(level), F.col("shard"), F.size(state["left"]))
        taken = hypergeometric(state["total"], count, state["open"], chance)
        return F.struct(
            (state["total"] - count).alias("total"),
            (state["open"] - taken).alias("open"),
            F.concat(state["left"], F.array(taken)).alias("left"),
        )

    total = F.aggregate("draws", F.lit(0).cast("long"), lambda a, b: a + b)
    start = F.struct(
        total.alias("total"),
        F.ceil(total / 2).cast("long").alias("open"),
        F.array().cast("array<bigint>").alias("left"),
    )
    return F.aggregate("draws", start, deal, lambda state: state["left"])


def split_quotas(quotas: DataFrame, levels: int) -> DataFrame:
    """Deal the draws of each source to 2**levels shards; halves differ by one draw at most.

    ``quotas`` has one row with two arrays, ``sources`` and their ``draws`` (long).  Returned are
    rows of ``shard``, ``sources`` and the shard's ``draws``.
    """
    nodes = quotas.select(F.lit(0).cast("long").alias("shard"), "sources", "draws")
    for level in range(levels):
        if level == _SPREAD_LEVEL:
            nodes = nodes.repartition(_SPREAD_TASKS, "shard")
        right = F.zip_with("draws", "left", lambda a, b: a - b)
        halves = F.array(
            F.struct((F.col("shard") * 2).alias("shard"), F.col("left").alias("draws")),
            F.struct((F.col("shard") * 2 + 1).alias("shard"), right.alias("draws")),
        )
        nodes = nodes.withColumn("left", _left_half(level)).select("sources", F.explode(halves).alias("half"))
        nodes = nodes.select("half.shard", "sources", "half.draws")
    return nodes


@dataclass(frozen=True)
class MixPlan:
    """Small tables that decide what the mix takes: one row per source, and one per block."""

    sources: DataFrame
    blocks: DataFrame


def with_size(docs: DataFrame) -> DataFrame:
    """Add ``size`` (words) and ``ticket``, a hash that orders documents and is equal only for equal ones."""
    ticket = F.xxhash64(F.lit(_SEED), F.col("doc_id"), F.col("text"))
    return docs.withColumns({"size": size_in_words(F.col("text")), "ticket": ticket})


def plan_mix(
    sized: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> MixPlan:
    """Plan the mix of documents given by ``source``, ``size`` and ``ticket`` (see ``with_size``)."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    blocks = F.greatest(F.ceil(F.col("source_size") / block_words), F.lit(FEWEST_BLOCKS)).cast("long")
    sources = stored(source_targets(sources, weights, share, most).withColumn("blocks", blocks), "mix-sources")
    placed = _placed(sized.select("source", "size", "ticket"), sources)

    filled = placed.groupBy("at", "block").agg(F.sum("size").alias("words")).where("words > 0")
    permuted = Window.partitionBy("at").orderBy(F.xxhash64(F.lit(_SEED), "at", "block"), "block")
    filled = stored(filled.withColumn("slot", F.row_number().over(permuted).cast("long") - 1), "mix-blocks")

    words = sources.agg(F.sum("target")).first()[0] or 0
    levels = max(int(words // shard_words).bit_length(), FEWEST_LEVELS)
    draws = _dealt(_quotas(filled, sources), levels).join(filled, ["at", "slot"])
    # The blocks a shard drew come first.  Blocks differ in size, so the last of them may be cut or
    # left out, or spare ones used, until the source meets its target: ``rest`` is what is taken there.
    last_pass = F.col("pass") > F.col("passes")
    order = Window.partitionBy("at", last_pass).orderBy("spare", "slot", "pass")
    before = F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")
    rest = F.least("words", F.greatest(F.col("open") - before, F.lit(0)))
    draws = draws.withColumn("rest", F.when(last_pass, rest)).where("rest is null or rest > 0")
    planned = draws.groupBy("at", "block", "words", "passes").agg(
        F.max("rest").alias("rest"), F.array_sort(F.collect_list(F.struct("pass", "shard"))).alias("draws")
    )
    planned = stored(planned, "mix-draws")
    cuts = _cuts(placed, planned)
    return MixPlan(sources, stored(planned.drop("words", "rest").join(cuts, ["at", "block"], "left"), "mix-plan"))


def _quotas(filled: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source: its ``slots`` (blocks with words), and how its target is drawn from them.

    Whole ``passes`` draw every block.  One more pass draws ``last`` blocks for the ``open`` words.
    """
    target, size = F.round("target").cast("long"), F.col("source_size")
    quotas = filled.groupBy("at").agg(F.count("*").alias("slots")).join(sources, "at")
    quotas = quotas.withColumn("passes", F.floor(target / size).cast("long"))
    quotas = quotas.withColumn("open", target - F.col("passes") * size)
    last = F.least("slots", F.ceil(F.col("open") * F.col("slots") / size).cast("long"))
    return stored(quotas.select("at", "slots", "passes", "open", last.alias("last")), "mix-quotas")


def _dealt(quotas: DataFrame, levels: int) -> DataFrame:
    """The blocks that each shard draws: ``at``, ``slot``, ``pass``, ``shard``, and ``spare`` ones.

    The tree decides how many blocks of each source a shard draws.  Shards draw them one after
    another from the permuted order.  In the last pass, which needs only some of the blocks, a
    shard's stretch of that order is as long as its draws are many; it draws the first blocks of
    the stretch and leaves the others spare.  So no block is drawn twice in a pass, and which
    blocks are left out follows from the tree.
    """
    whole = F.col("passes") * F.col("slots")
    every = quotas.select("at", (whole + F.col("last")).alias("n"))
    every = every.agg(F.array_sort(F.collect_list(F.struct("at", "n"))).alias("all"))
    shards = split_quotas(every.select(F.col("all.at").alias("sources"), F.col("all.n").alias("draws")), levels)
    dealt = shards.select("shard", F.explode(F.arrays_zip("sources", "draws")).alias("quota"))
    dealt = dealt.select("shard", F.col("quota.sources").alias("at"), F.col("quota.draws").alias("n")).where("n > 0")
    dealt = dealt.withColumn("end", F.sum("n").over(Window.partitionBy("at").orderBy("shard")))
    dealt = dealt.withColumn("start", F.col("end") - F.col("n")).join(quotas, "at").withColumn("whole", whole)

    full = dealt.where("start < whole").withColumn("turn", F.explode(F.expr("sequence(start, least(end, whole) - 1)")))
    full = full.selectExpr("at", "turn % slots as slot", "turn div slots + 1 as pass", "shard", "false as spare", "passes", "open")
    some = dealt.where("end > whole").selectExpr("*", "greatest(start, whole) - whole as begin", "end - whole as until")
    some = some.withColumn("first", F.expr("begin * slots div last"))
    some = some.withColumn("slot", F.explode(F.expr("sequence(first, until * slots div last - 1)")))
    spare = "slot >= first + until - begin as spare"
    return full.unionByName(some.selectExpr("at", "slot", "passes + 1 as pass", "shard", spare, "passes", "open"))


def _placed(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows with their source's number ``at`` and their ``block``."""
    known = sources.withColumnRenamed("source", "_source")
    placed = sized.join(known, sized["source"].eqNullSafe(known["_source"])).drop("_source")
    return placed.withColumn("block", F.pmod("ticket", "blocks"))


def _cuts(placed: DataFrame, planned: DataFrame) -> DataFrame:
    """For each block in which a source meets its target: the last ``ticket`` taken, and its ``words``."""
    edge = planned.where("rest > 0 and rest < words").select("at", "block", "rest")
    inside = placed.select("at", "block", "ticket", "size").join(edge, ["at", "block"])
    inside = inside.groupBy("at", "block", "rest", "ticket").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    before = F.sum("size").over(Window.partitionBy("at", "block").orderBy("ticket")) - F.col("size")
    inside = inside.withColumn("before", before).where("before < rest and before + size >= rest")
    words = F.floor((F.col("rest") - F.col("before")) / F.col("rows"))
    return inside.select("at", "block", F.struct("ticket", words.alias("words")).alias("cut"))


def with_takes(sized: DataFrame, plan: MixPlan) -> DataFrame:
    """Add ``source_size``, ``target`` and ``takes``, one entry (``shard``, ``words``) per copy in the mix.

    Copies are whole documents.  Only the last copy drawn from a source is cut, so that the source
    meets its target to the word; rows repeated in full share the cut.  Documents without words
    are never taken.  Equal input gives equal takes on any cluster.
    """
    placed = _placed(sized, plan.sources).join(plan.blocks, ["at", "block"], "left")
    ticket, size = F.col("ticket"), F.col("size")
    last = F.when(F.col("cut").isNull() | (ticket < F.col("cut.ticket")), size)
    last = last.when(ticket == F.col("cut.ticket"), F.least(size, F.col("cut.words"))).otherwise(0)

    def take(draw: Column) -> Column:
        words = F.when(draw["pass"] > F.col("passes"), last).otherwise(size)
        return F.struct(draw["shard"].alias("shard"), words.cast("long").alias("words"))

    takes = F.filter(F.transform("draws", take), lambda t: t["words"] > 0)
    none = F.array().cast("array<struct<shard:bigint,words:bigint>>")
    return placed.withColumn("takes", F.coalesce(takes, none)).select(*sized.columns, "source_size", "target", "takes")


def mix_amounts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, its source's ``source_size`` and ``target``, and ``taken`` words per document."""
    sized = stored(with_size(docs.select("doc_id", "text", "source")).drop("text"), "mix-sizes")
    taken = F.aggregate("takes", F.lit(0).cast("long"), lambda sum_, t: sum_ + t["words"])
    return with_takes(sized, plan_mix(sized)).select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: a row per copy with the columns of ``docs``, each shard's rows in shuffled order.

    Texts stay whole: where a source meets its target inside a document, that copy is taken if at
    least half of it was wanted, and left out otherwise.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    sized = with_size(docs.select("doc_id", "text", "source", row))
    plan = plan_mix(stored(sized.select("source", "size", "ticket"), "mix-sizes"))
    taken = with_takes(sized.drop("doc_id", "text"), plan).select("row", "size", "ticket", F.posexplode("takes").alias("copy", "take"))
    taken = taken.where(2 * F.col("take.words") >= F.col("size"))
    mixed = taken.select("row", "take.shard", F.xxhash64("ticket", "copy").alias("turn"))
    mixed = mixed.repartition("shard").sortWithinPartitions("shard", "turn")
    return mixed.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
