"""Mix text sources to target weights by Sainte-Laguë apportionment.

The corpus is cut into blocks of equally many words.  Blocks go to sources, and
within a source to its shards, by highest quotients; every shard then takes its
quota of blocks from its documents in a seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import count_words
from tillroll.session import numbered, stored

BLOCK_WORDS = 64
SHARD_WORDS = 1 << 20  # one task orders about so many words of documents

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3


def apportion(parties: DataFrame, votes: str, seats: str, party: str, group: tuple[str, ...] = ()) -> DataFrame:
    """Add ``quota``: the seats that each party of a group gets by Sainte-Laguë.

    Seats go one by one to the highest quotient votes / (2 * seats so far + 1).
    A party ends within share * parties / 2 + 1/2 seats of its exact share, so
    only the few quotients around that share are ranked.
    """
    kept, whole = parties.columns, Window.partitionBy(*group)
    share = F.coalesce(F.try_divide(F.col(votes), F.sum(votes).over(whole)), F.lit(0.0))
    slack = F.ceil(share * F.count("*").over(whole) / 2) + 1
    exact = F.floor(share * F.col(seats))
    parties = parties.withColumn("_low", F.greatest(F.lit(0), exact - slack).cast("long")).withColumn(
        "_high", (exact + slack).cast("long")
    )
    parties = parties.withColumn("_left", F.col(seats) - F.sum("_low").over(whole))
    quotient = (F.col(votes) / (2 * F.col("_seat") + 1)).desc()
    ranked = parties.withColumn("_seat", F.explode(F.sequence("_low", "_high"))).withColumn(
        "_rank", F.row_number().over(whole.orderBy(quotient, F.col(party).asc_nulls_last(), "_seat"))
    )
    won = ((F.col("_rank") <= F.col("_left")) & (F.col(votes) > 0)).cast("long")
    return ranked.groupBy(*kept, "_low").agg(F.sum(won).alias("_won")).select(
        *kept, (F.col("_low") + F.col("_won")).alias("quota")
    )


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target``: the words that each source contributes to the mix.

    ``sources`` has one row per source: ``source`` and ``source_size``.  Sources
    in code point order, null last, take the weights in turn and share the sum
    of all sizes by weight.  A target stops at ``most`` times its source's size
    and the others share the excess, until none is above.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = ((F.row_number().over(order) - 1) % len(weights)).cast("int")
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place))
    # Raising all shares together, sources reach their caps in the order of cap / weight.
    sources = sources.withColumn("_cap", most * F.col("source_size")).withColumn("_reach", F.col("_cap") / F.col("weight"))
    so_far = Window.orderBy("_reach").rangeBetween(Window.unboundedPreceding, 0)
    spent = F.sum("_cap").over(so_far) + F.col("_reach") * (F.sum("weight").over(everything) - F.sum("weight").over(so_far))
    sources = sources.withColumn("_capped", spent <= F.sum("source_size").over(everything))
    left = F.sum("source_size").over(everything) - F.sum(F.when(F.col("_capped"), F.col("_cap")).otherwise(0)).over(everything)
    sharing = F.sum(F.when(F.col("_capped"), 0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("_capped"), F.col("_cap").cast("double")).otherwise(F.try_divide(left * F.col("weight"), sharing))
    return sources.withColumn("target", target).drop("_cap", "_reach", "_capped")


def seeded(seed: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def mix_sources(
    docs: DataFrame, seed: int = 17, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, also: tuple[str, ...] = ()
) -> DataFrame:
    """Decide how many words of each document the mix takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  Returns one row per row
    of ``docs``: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``taken`` (words, repeats counted), ``copies`` (how often the
    whole text is taken) and ``cut`` (words of one more, partial copy).  Columns
    of ``docs`` named in ``also`` are added.

    Null sources form one source.  Texts without words have size 0 and none is
    taken.  The same rows and seed give the same mix.
    """
    # Documents without an id are dealt by their text, so that they do not all meet in one shard.
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("unnamed")
    sizes = stored(docs.select("doc_id", "source", *also, unnamed, count_words(F.col("text")).alias("size")), "sizes")
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("long")
    sources = apportion(sources.withColumn("blocks", blocks), "target", "blocks", "source").withColumn(
        "shards", F.ceil((F.col("source_size") + 1) / SHARD_WORDS)
    )
    sources = stored(sources.withColumnRenamed("source", "_source"), "sources")

    dealt = sizes.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "shard", F.pmod(seeded(seed, "doc_id", "unnamed"), F.col("shards"))
    )
    shards = apportion(
        dealt.groupBy("_source", "shard", "quota").agg(F.sum("size").alias("shard_size")).withColumnRenamed("quota", "blocks"),
        "shard_size", "blocks", "shard", ("_source",),
    ).select(F.col("_source").alias("_of"), F.col("shard").alias("_shard"), "shard_size", (F.col("quota") * BLOCK_WORDS).alias("wanted"))

    in_order = Window.partitionBy("_source", "shard").orderBy(seeded(seed + 1, "doc_id", "unnamed"), "doc_id", "size", *also)
    placed = dealt.drop("quota", "blocks").withColumn(
        "start", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    ).join(shards, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("shard") == F.col("_shard")))
    rounds = F.coalesce(F.floor(F.try_divide(F.col("wanted"), F.col("shard_size"))), F.lit(0))
    placed = placed.withColumn("copies", F.least(rounds, F.lit(most)).cast("long"))
    rest = F.when(F.col("copies") < most, F.col("wanted") - F.col("copies") * F.col("shard_size")).otherwise(0)
    cut = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start"))).cast("long")
    # A partial copy that holds the whole text is one more copy.
    placed = placed.withColumn("cut", cut).withColumns({
        "copies": F.col("copies") + ((F.col("cut") == F.col("size")) & (F.col("size") > 0)).cast("long"),
        "cut": F.when(F.col("cut") < F.col("size"), F.col("cut")).otherwise(0),
    })
    return placed.select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("copies") * F.col("size") + F.col("cut")).alias("taken"), "copies", "cut", *also,
    )


def first_words(text: Column, n: Column) -> Column:
    """The text up to and including its ``n``-th word, white space as it was."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")


def mixed_texts(docs: DataFrame, **options: object) -> DataFrame:
    """Documents as the mix takes them: repeated, cut or left out.

    Returns the columns of ``docs``, one row per copy taken.  Every row counts
    as a document, also if its ``doc_id`` is null or repeated; ``options`` are
    those of :func:`mix_sources`.
    """
    rows = numbered(docs, "numbered-documents")
    taken = mix_sources(rows.select("row.doc_id", "row.source", "row.text", "row_id"), also=("row_id",), **options)
    taken = taken.where("taken > 0").select("row_id", "copies", "cut")
    parts = F.concat(
        F.array_repeat(F.lit(0).cast("long"), F.col("copies").cast("int")),
        F.when(F.col("cut") > 0, F.array("cut")).otherwise(F.array().cast("array<bigint>")),
    )
    copies = rows.join(taken, "row_id").select("row", F.explode(parts).alias("_cut"))
    text = F.when(F.col("_cut") > 0, first_words(F.col("row.text"), F.col("_cut"))).otherwise(F.col("row.text"))
    return copies.withColumn("row", F.col("row").withField("text", text)).select("row.*")
