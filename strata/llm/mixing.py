"""Mix sources to target weights in fixed-length blocks of words.

The documents of a source, in a hashed order, form one stream that is cut into blocks of
``BLOCK_WORDS`` words. The mix is a row of output shards of equal size. Every source gets as many slots as
its target needs, and all slots are shuffled before they are dealt to the shards: the counts of the sources
in a shard are a multinomial draw, on condition that the draws of all shards add up to the targets. The
n-th slot of a source holds block p(n) of its stream, where p is a pseudorandom permutation of the
block numbers with a new key for each pass over the source. Joining on the block number gives the documents.

Everything is built-in expressions, joins and windows over numbers; texts are read once, to count words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.spans import spaced_words, word_count
from strata.session import cut_lineage
from strata.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 128
SHARD_SLOTS = 1 << 14
MOST_TASKS = 1 << 14
BUCKET_ROWS = 1 << 13
SWAPS = 12
SEED = 20240101


def _with_earlier(rows: DataFrame, order: list[Column], **amounts: Column) -> DataFrame:
    """``rows`` with, for each name, the sum of its amount over all rows that come earlier in ``order``.

    Rows are split into ranges of the order; only one total for each range passes through a single task.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(rows.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("_range").agg(*[F.sum(amount).alias(f"_{name}") for name, amount in amounts.items()])
    carried = ranges.select("_range", *[F.coalesce(F.sum(f"_{name}").over(before(Window.orderBy("_range"))), F.lit(0)).alias(f"_{name}") for name in amounts])
    inside = before(Window.partitionBy("_range").orderBy(*order))
    return ranged.join(F.broadcast(carried), "_range").select(
        *rows.columns, *[(F.col(f"_{name}") + F.coalesce(F.sum(amount).over(inside), F.lit(0))).alias(name) for name, amount in amounts.items()]
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_PASSES) -> DataFrame:
    """``source, place, source_size, target`` for ``sizes(source, source_size)``, one row per source.

    Sources in code point order, NULL last, take the weights in turn and share ``share`` times all
    words. A target stops at ``most`` times its source's size; the excess goes to the others by
    weight until none is above. That ends at one level L with target = min(most * size, L * weight),
    found by passing the sources in the order in which they fill up.
    """
    placed = _with_earlier(sizes, [F.col("source").asc_nulls_last()], place=F.lit(1))
    weighed = placed.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
    limits = weighed.withColumn("cap", most * F.col("source_size")).withColumn("full_at", F.col("cap") / F.col("weight"))
    filling = _with_earlier(limits, [F.col("full_at"), F.col("place")], full=F.col("cap"), gone=F.col("weight"))
    words, weight = filling.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(0))).first()
    level = (F.lit(share * words) - F.col("full")) / (weight - F.col("gone"))
    first_open = filling.where(level < F.col("full_at")).agg(F.min(F.struct("full_at", "place", level.alias("level")))["level"]).first()[0]
    reached = F.col("cap") if first_open is None else F.least(F.col("cap"), first_open * F.col("weight"))
    return filling.select("source", "place", "source_size", reached.cast("double").alias("target"))


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """Where ``index`` lands in a pseudorandom permutation of ``0 .. size - 1`` chosen by ``key``.

    Each round pairs every number with one other by a keyed reflection and swaps the pair or not by
    a keyed coin, so the result is a permutation for any size.
    """
    def swap(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *key), size) - x, size)
        coin = F.pmod(F.xxhash64(F.greatest(x, partner), turn + SWAPS, *key), F.lit(2)) == 0
        return F.when(coin, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SWAPS)), index.cast("long"), swap)


def _uniform(*key: Column) -> Column:
    """A number from 0 up to 1, fixed by ``key``."""
    return F.pmod(F.xxhash64(*key), F.lit(1 << 40)) / float(1 << 40)


def _slots(sources: DataFrame, seed: int) -> DataFrame:
    """``place, blocks, shard, nth``: the slots of all shards, numbered within each source from 0."""
    # The last block of a source is not full, so a slot counts by the source's mean block length.
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    expected = F.round(F.col("target") * blocks / F.col("source_size"), 6)
    # A fraction of a slot becomes one slot as often as it says, so the mean over small sources is right.
    count = F.floor(expected + _uniform(F.lit(seed), F.col("place")))
    counted = sources.where("target > 0").select("place", blocks.alias("blocks"), count.alias("slots"))
    total = counted.agg(F.sum("slots")).first()[0] or 0
    shards = max(1, -(-total // SHARD_SLOTS))
    # Slots are made in runs of SHARD_SLOTS, so that those of a large source come from many tasks.
    runs = _with_earlier(counted.where("slots > 0"), [F.col("place")], before=F.col("slots")).withColumn("begin", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(SHARD_SLOTS).cast("long"))))
    numbers = F.sequence("begin", F.least(F.col("begin") + SHARD_SLOTS, F.col("slots")) - 1)
    slots = runs.repartition(min(shards, MOST_TASKS), "place", "begin").select("place", "blocks", "before", F.explode(numbers).alias("nth"))
    shuffled = permuted(F.col("before") + F.col("nth"), F.lit(total).cast("long"), F.lit(seed))
    return slots.select("place", "blocks", "nth", (shuffled % shards).cast("int").alias("shard"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The documents as the mix sees them, and the mix itself.

    The first table has every row of ``docs`` as ``id, row, size, source_size, target``, where ``row``
    tells rows apart that repeat an id. The second has a row for each stretch of a document in each
    block: ``shard, place, nth, pass, id, row, start, n_words``. No stretch is taken in more than
    ``MOST_PASSES`` passes, and the same rows always give the same mix. Texts that are NULL or blank
    have size 0 and are never taken.
    """
    sized = cut_lineage(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(text_col).alias("size"), F.xxhash64(text_col).alias("print")
    ))
    sources = cut_lineage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    buckets = max(1, sized.count() // BUCKET_ROWS)
    dealt = (
        sized.withColumnRenamed("source", "_source").join(sources, F.col("_source").eqNullSafe(F.col("source")))
        .withColumn("bucket", F.pmod(F.xxhash64("id", "print", F.lit(seed)), F.lit(buckets)))
    )
    before = Window.partitionBy("place").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begin = dealt.groupBy("place", "bucket").agg(F.sum("size").alias("words")).select(
        "place", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("begin")
    )
    order = [F.xxhash64("id", F.lit(seed)), F.col("id"), F.col("print")]
    inside = Window.partitionBy("place", "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy("place", "bucket", "id", "print").orderBy("size")
    placed = cut_lineage(
        dealt.join(begin, ["place", "bucket"])
        .withColumn("offset", F.col("begin") + F.sum("size").over(inside) - F.col("size"))
        .withColumn("row", F.struct("print", F.row_number().over(same).alias("copy")))
        .select("id", "row", "size", "place", "source_size", "target", "offset")
    )
    first, last = F.col("offset"), F.col("offset") + F.col("size") - 1
    stretches = placed.where("size > 0").select(
        "place", "id", "row", "offset", "size",
        F.explode(F.sequence(F.floor(first / BLOCK_WORDS), F.floor(last / BLOCK_WORDS))).alias("block"),
    ).select(
        "place", "id", "row", "block",
        F.greatest(F.col("block") * BLOCK_WORDS - first, F.lit(0)).alias("start"),
        F.least((F.col("block") + 1) * BLOCK_WORDS - first, F.col("size")).alias("end"),
    )
    slots = _slots(sources, seed).withColumn("pass", F.floor(F.col("nth") / F.col("blocks"))).where(F.col("pass") < MOST_PASSES)
    slots = slots.withColumn("block", permuted(F.col("nth") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("place"), F.col("pass")))
    # The planner takes the slots for as few as the sources they are made from; both sides grow with the input.
    mix = slots.join(stretches.hint("merge"), ["place", "block"]).select(
        "shard", "place", "nth", "pass", "id", "row", "start", (F.col("end") - F.col("start")).alias("n_words")
    )
    return placed.select("id", "row", "size", "source_size", "target"), mix


def mixed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix as documents: for each pass over a document, one row for each unbroken passage taken in it.

    Columns are those of ``docs``; a text taken whole stays as it is, and ``n_chars``, where there is
    one, is counted anew.
    """
    _, mix = mix_sources(docs, id_col, text_col, source_col)
    taken = mix.groupBy("id", "row", "pass").agg(
        F.array_sort(F.collect_list(F.struct("start", (F.col("start") + F.col("n_words")).alias("end")))).alias("_parts"), F.sum("n_words").alias("_taken")
    )
    # Stretches that follow on each other make one passage, from the start of its first to the end of its last.
    begins = F.filter("_parts", lambda p, i: F.coalesce(F.get("_parts", i - 1)["end"], F.lit(-1)) != p["start"])
    ends = F.filter("_parts", lambda p, i: F.coalesce(F.get("_parts", i + 1)["start"], F.lit(-1)) != p["end"])
    taken = taken.withColumn("_parts", F.zip_with(begins, ends, lambda b, e: F.struct(b["start"].alias("start"), (e["end"] - b["start"]).alias("n_words"))))
    same = Window.partitionBy("_id", "_print").orderBy(F.lit(1))
    rows = docs.withColumn("_id", F.col(id_col)).withColumn("_print", F.xxhash64(text_col)).withColumn("_copy", F.row_number().over(same))
    taken = taken.select(F.col("id").alias("_i"), F.col("row.print").alias("_p"), F.col("row.copy").alias("_c"), "_parts", "_taken")
    both = rows.join(taken, F.col("_id").eqNullSafe(F.col("_i")) & (F.col("_print") == F.col("_p")) & (F.col("_copy") == F.col("_c")))
    cut = F.transform("_parts", lambda p: F.array_join(F.slice(F.col("_words"), (p["start"] + 1).cast("int"), p["n_words"].cast("int")), ""))
    partly = F.col("_taken") < word_count(text_col)
    out = both.withColumn("_words", F.when(partly, spaced_words(text_col))).withColumn(
        "_passage", F.explode(F.when(F.col("_words").isNotNull(), cut).otherwise(F.array(text_col)))
    ).withColumn(text_col, F.col("_passage"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length(text_col).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def document_mix(spark, root: str) -> DataFrame:
    """Words that the mix of all documents takes from each document, beside its source's target."""
    placed, mix = mix_sources(read_table(spark, root, "documents", ["doc_id", "text", "source"]))
    taken = mix.groupBy("id", "row").agg(F.sum("n_words").alias("taken"))
    keys = placed["id"].eqNullSafe(taken["id"]) & (placed["row"] == taken["row"])
    return placed.join(taken, keys, "left").select(
        placed["id"].alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )
