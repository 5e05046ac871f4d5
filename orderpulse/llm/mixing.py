"""Mix the sources of a corpus to target weights, with built-in expressions only.

Each source has a number of words to give: its share by weight, at most a few times what it
holds. Its documents are dealt into many small blocks by a hash, and the blocks are drawn in a
permuted order: as many whole passes as fit, then blocks that fill up the rest.

The mix is made in shards of equal numbers of blocks. A splitting tree says how many blocks of
each source a shard gets: at every node the blocks are divided between two halves of the shards as
a fair draw from an urn would (a multivariate hypergeometric draw), so that each shard
is a random sample of the mix while every source gives exactly its quota. Shards then take
the next blocks of each source's permuted order, and shuffle their documents locally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.llm.tables import written

SHARD_WORDS = 1 << 24
_BLOCKS_A_SHARD = 64
_LEAST_BLOCKS = 256
_ROUNDS = 6
_WIDE = 5


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, most: float = 3) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``: its share of the whole size by weight.

    A target stops at ``most`` times its source's size, and what is left over goes to
    the others by weight, until none is above. Sources without a positive weight get 0.
    """
    weight, limit = F.greatest(F.coalesce("weight", F.lit(0)).cast("double"), F.lit(0.0)), F.col("source_size") * float(most)
    # Sources fill up in the order of limit by weight. One row a source, so a single task can order them.
    order = Window.orderBy(F.try_divide("_limit", "_weight").asc_nulls_last(), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    rows = sources.withColumns({"_weight": weight, "_limit": F.when(weight > 0, limit).otherwise(0.0)})
    rows = rows.withColumns({
        "_full": F.coalesce(F.sum("_limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "_open": F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing)),
        "_all": F.sum("source_size").over(whole).cast("double"),
    })
    rows = rows.withColumn("_level", F.try_divide(F.col("_all") - F.col("_full"), F.col("_open")))
    # The first source that stays below its limit sets the words for one unit of weight.
    below = F.when(F.col("_level") * F.col("_weight") < F.col("_limit"), F.struct(F.try_divide("_limit", "_weight").alias("at"), "_level"))
    level = F.min(below).over(whole)["_level"]
    return rows.withColumn("target", F.coalesce(F.least("_limit", level * F.col("_weight")), F.col("_limit"))).drop("_weight", "_limit", "_full", "_open", "_all", "_level")


def _filled(blocks: DataFrame) -> DataFrame:
    """``blocks`` (source_no, block, words, rest) with ``more``: whether the block helps to fill the source's ``rest`` words.

    Each round takes blocks in permuted order as long as they fit, skipping those too large for
    what is left, so the gap gets much smaller than a block.
    """
    own = Window.partitionBy("source_no")
    order = own.orderBy("key", "block").rowsBetween(Window.unboundedPreceding, 0)
    blocks = blocks.withColumns({"more": F.lit(False), "gap": F.col("rest")})
    for _ in range(_ROUNDS):
        fits = ~F.col("more") & (F.col("words") <= F.col("gap"))
        blocks = blocks.withColumn("_sum", F.when(fits, F.sum(F.when(fits, F.col("words")).otherwise(0)).over(order)))
        blocks = blocks.withColumn("_new", F.coalesce(F.col("_sum") <= F.col("gap"), F.lit(False)))
        blocks = blocks.withColumns({"gap": F.col("gap") - F.sum(F.when(F.col("_new"), F.col("words")).otherwise(0)).over(own), "more": F.col("more") | F.col("_new")})
    return blocks.drop("_sum", "_new", "gap")


def _halved(seed: int) -> Column:
    """A node's quotas with ``left``: how many blocks of each source go to its left half.

    Block after block, the chance to go left is the room there by all blocks still to be dealt.
    """
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda n, q: n + q["n"])
    room = F.floor(total * F.col("half") / F.col("shards"))
    draw = lambda source, i, rest: F.pmod(F.xxhash64(F.lit(seed), F.lit("split"), F.col("first"), F.col("shards"), source, i), rest)

    def source(state: Column, quota: Column) -> Column:
        deal = lambda s, i: F.struct((s["room"] - (draw(quota["source_no"], i, s["rest"]) < s["room"]).cast("long")).alias("room"), (s["rest"] - 1).alias("rest"))
        after = F.aggregate(F.sequence(F.lit(1).cast("long"), quota["n"]), F.struct(state["room"].alias("room"), state["rest"].alias("rest")), deal)
        return F.struct(after["room"].alias("room"), after["rest"].alias("rest"), F.concat(state["rooms"], F.array(after["room"])).alias("rooms"))

    start = F.struct(room.alias("room"), total.alias("rest"), F.array(room).alias("rooms"))
    return F.aggregate("quotas", start, source, lambda s: s["rooms"])


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal each source's blocks among ``shards``; ``quotas`` has source_no and n, the number of blocks.

    Returns shard (from 0), source_no and n for all n above 0. Shards get equal numbers of
    blocks, give or take a few, and each source gives exactly its own number.
    """
    entry = F.struct(F.col("source_no").cast("int").alias("source_no"), F.col("n").cast("long").alias("n"))
    # The list has one entry a source.
    nodes = quotas.where("n > 0").agg(F.array_sort(F.collect_list(entry)).alias("quotas"))
    nodes = nodes.select(F.lit(0).alias("first"), F.lit(shards).alias("shards"), "quotas")
    for level in range((shards - 1).bit_length()):
        if level and level % _WIDE == 0:
            nodes = written(nodes.repartition("first"), "split-nodes")
        nodes = nodes.withColumn("half", F.floor(F.col("shards") / 2).cast("int")).withColumn("rooms", _halved(seed))
        part = lambda n: F.filter(F.transform("quotas", lambda q, i: F.struct(q["source_no"].alias("source_no"), n(q, i).alias("n"))), lambda q: q["n"] > 0)
        left = lambda q, i: F.get("rooms", i) - F.get("rooms", i + 1)
        halves = F.array(
            F.struct("first", F.col("half").alias("shards"), part(left).alias("quotas")),
            F.struct((F.col("first") + F.col("half")).alias("first"), (F.col("shards") - F.col("half")).alias("shards"), part(lambda q, i: q["n"] - left(q, i)).alias("quotas")),
        )
        nodes = nodes.select(F.inline(halves)).where("shards > 0")
    return nodes.select(F.col("first").alias("shard"), F.inline("quotas"))


def mix(docs: DataFrame, weights: DataFrame, most: float = 3, shard_words: int = SHARD_WORDS, seed: int = 0) -> DataFrame:
    """Say how often, and in which shards of the mix, each document stands.

    ``docs`` has doc_id, source and size (words); ``weights`` has source and weight, a row for each
    source, null included. Adds source_size, target (the source's words in the mix) and ``places``: for each time
    that the document is taken, its shard and ``position``, a random number that orders the
    shard's documents. Other columns are kept. The mix is as large as the corpus, if limits allow;
    a source comes near its target in whole documents, each at most ``most`` times rounded up.
    Documents without words or with a null size are never taken. The same input gives the same mix.
    """
    sizes = docs.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    weights = weights.select(F.col("source").alias("_named"), "weight")
    sources = targets(sizes.join(weights, F.col("source").eqNullSafe(F.col("_named")), "left").drop("_named"), most)
    whole = Window.partitionBy()
    shards = F.greatest(F.ceil(F.sum("source_size").over(whole) / shard_words), F.lit(1))
    share = F.coalesce(F.try_divide("source_size", F.sum("source_size").over(whole)), F.lit(0.0))
    sources = sources.select(
        F.col("source").alias("_source"), "source_size", "target", shards.cast("int").alias("_shards"),
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("source_no"),
        (_LEAST_BLOCKS + F.ceil(shards * share * _BLOCKS_A_SHARD)).cast("int").alias("_blocks"),
    )
    sources = written(sources, "sources")
    first = sources.select("_shards").first()

    dealt = docs.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "_blocks"))
    blocks = dealt.where("size > 0").groupBy("source_no", "block").agg(F.sum("size").alias("words"))
    blocks = blocks.join(sources.select("source_no", "source_size", "target"), "source_no")
    passes = F.floor(F.col("target") / F.col("source_size"))
    blocks = blocks.withColumns({"passes": passes, "rest": F.round(F.col("target") - passes * F.col("source_size")).cast("long"), "key": F.xxhash64(F.lit(seed), F.lit("order"), "source_no", "block")})
    draws = _filled(blocks).withColumn("times", F.col("passes") + F.col("more").cast("long")).where("times > 0")
    draws = draws.select("source_no", "block", "key", F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("pass"))
    draws = draws.withColumn("place", F.row_number().over(Window.partitionBy("source_no").orderBy("pass", "key", "block")).cast("long"))
    draws = written(draws.select("source_no", "block", "pass", "place"), "drawn-blocks")

    quotas = split_quotas(draws.groupBy("source_no").agg(F.count("*").alias("n")), first._shards if first else 1, seed)
    before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum("n").over(before)
    slots = quotas.withColumn("end", end).select("source_no", "shard", F.explode(F.sequence(F.col("end") - F.col("n") + 1, "end")).alias("place"))
    placed = draws.join(slots, ["source_no", "place"]).groupBy("source_no", "block").agg(F.array_sort(F.collect_list(F.struct("pass", "shard"))).alias("_draws"))
    placed = written(placed, "placed-blocks")

    found = dealt.join(placed, ["source_no", "block"], "left")
    position = lambda d: F.xxhash64(F.lit(seed), F.lit("position"), "doc_id", d["pass"])
    places = F.when(F.col("size") > 0, F.transform("_draws", lambda d: F.struct(d["shard"].alias("shard"), position(d).alias("position"))))
    none = F.array().cast("array<struct<shard:int,position:bigint>>")
    return found.select(*docs.columns, "source_size", "target", F.coalesce(places, none).alias("places"))


def shuffled(mixed: DataFrame) -> DataFrame:
    """The mix itself: a row for each time a document is taken, shard by shard in random order."""
    rows = mixed.select(*[c for c in mixed.columns if c != "places"], F.inline("places"))
    return rows.repartition("shard").sortWithinPartitions("shard", "position")
