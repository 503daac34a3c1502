"""Interleave sources so that every prefix of the corpus holds them in their target weights.

The text of each source is cut into blocks, and the mixed corpus is a row of
slots for one block each.  If text could flow, all sources would be read at the
same time, each at the speed of its weight; once one has run out, the others
share its time in their weights.  A block is released when the flow reaches its
beginning and due when the flow has passed its end.  Every slot then goes to
the released block with the earliest deadline.  All blocks meet their
deadlines, so each source is always less than one block off its share.

The schedule is found without stepping through the slots one after the other.
Which slots a set of blocks takes up does not depend on their order, only on
how many are released when: a slot stays free if all blocks released so far have
had an earlier one.  So the half of the blocks with the earlier deadlines gets
its slots from running totals, the other half the slots left over, and the halves are
divided again until a few hundred blocks are left, which are placed one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.storage import stored, text_of

#: Characters in a block.
BLOCK_CHARS = 65_536
#: Documents that one running total spans on average.
CELL_ROWS = 5_000
#: Slots or blocks that one running total spans on average.
CELL_SLOTS = 65_536
#: Blocks that are placed one by one.
LEAF_BLOCKS = 512
#: Differences in time that come from rounding alone.
ROUNDING = 1e-6

EARLIER = (Window.unboundedPreceding, -1)
SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def with_totals_before(df: DataFrame, order: list[str], rows: int, **values) -> DataFrame:
    """Add the total of each of ``values`` over all rows that come earlier in ``order``, which must be unique.

    ``df`` of about ``rows`` rows is stored in ranges of bounded size, and only their totals are summed in one place.
    """
    ranges = df.repartitionByRange(max(1, rows // CELL_SLOTS), *order).select("*", F.spark_partition_id().alias("range"))
    ranges = stored(ranges, "mixing-ranges")
    totals = ranges.groupBy("range").agg(*[F.sum(value).alias(name) for name, value in values.items()])
    starts = totals.select("range", *[F.coalesce(F.sum(name).over(Window.orderBy("range").rowsBetween(*EARLIER)), F.lit(0))
                                      .alias(f"{name}_start") for name in values])
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(*EARLIER)
    return ranges.join(starts, "range").select(
        *df.columns, *[(F.col(f"{name}_start") + F.coalesce(F.sum(value).over(within), F.lit(0))).alias(name)
                       for name, value in values.items()])


def block_times(blocks: DataFrame, count: int, total_weight: float) -> DataFrame:
    """``source, block, release, due`` in slots for ``blocks(source, block, blocks, wanted)``.

    ``blocks`` is the number of blocks of the source and ``wanted`` its weight, of ``total_weight`` in all.
    """
    last = F.col("block") == F.col("blocks") - 1
    ends = blocks.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("end"))
    ends = ends.select("source", "block", "end", ((F.col("block") + F.col("end")) / F.col("wanted")).alias("flow"),
                       F.when(last & (F.col("end") == 1), F.struct("blocks", "wanted")).alias("over"))
    ends = with_totals_before(
        ends, ["flow", "end", "source", "block"], 2 * count, over_blocks=F.coalesce("over.blocks", F.lit(0)),
        over_weight=F.coalesce("over.wanted", F.lit(0.0)), released=1 - F.col("end"))
    time = F.col("over_blocks") + F.col("flow") * F.greatest(F.lit(0.0), F.lit(total_weight) - F.col("over_weight"))
    # As many blocks as slots have passed are released at any time; rounding must not delay one.
    release = F.least(F.floor(time + ROUNDING), F.col("released"))
    return ends.groupBy("source", "block").agg(
        F.max(F.when(F.col("end") == 0, release)).alias("release"),
        F.max(F.when(F.col("end") == 1, F.ceil(time - ROUNDING))).alias("due"))


def halved(slots: DataFrame, early: DataFrame) -> DataFrame:
    """``node, slot`` with each node's slots divided between its earlier blocks, ``early(node, release)``, and the others."""
    steps = (slots.select("node", F.col("slot").alias("time"), F.lit(1).alias("step"))
             .unionByName(early.select("node", F.col("release").alias("time"), F.lit(-1).alias("step")))
             .withColumn("cell", F.floor(F.col("time") / CELL_SLOTS)))
    # Slots less releases so far: a slot stays free where this reaches a new height.
    within = Window.partitionBy("node", "cell").orderBy("time", "step")
    steps = steps.withColumn("height", F.sum("step").over(within.rowsBetween(*SO_FAR)))
    steps = steps.withColumn("peak", F.max("height").over(within.rowsBetween(*EARLIER)))
    cells = steps.groupBy("node", "cell").agg(F.sum("step").alias("rise"), F.max("height").alias("top"))
    before = Window.partitionBy("node").orderBy("cell").rowsBetween(*EARLIER)
    cells = cells.withColumn("start", F.coalesce(F.sum("rise").over(before), F.lit(0)))
    cells = cells.withColumn("highest", F.greatest(F.lit(0), F.max(F.col("start") + F.col("top")).over(before)))
    free = F.col("start") + F.col("height") > F.greatest("highest", F.col("start") + F.col("peak"))
    return (steps.join(cells.select("node", "cell", "start", "highest"), ["node", "cell"]).filter("step = 1")
            .select((2 * F.col("node") + free.cast("int")).alias("node"), F.col("time").alias("slot")))


#: Each block of ``waiting``, in order of deadlines, takes the first free slot from its release on.
PLACED = """aggregate(waiting, named_struct('free', slots, 'taken', cast(array() as array<bigint>)),
    (state, b) -> transform(slice(filter(state.free, s -> s >= b.release), 1, 1),
        s -> named_struct('free', array_remove(state.free, s), 'taken', array_append(state.taken, s)))[0],
    state -> state.taken)"""


def earliest_deadline_first(times: DataFrame, count: int, leaf_blocks: int = LEAF_BLOCKS) -> DataFrame:
    """``source, block, slot`` for the ``count`` blocks of ``times(source, block, release, due)``."""
    spark = times.sparkSession
    ranked = stored(with_totals_before(times, ["due", "source", "block"], count, rank=F.lit(1)), "mixing-deadlines")
    size = leaf_blocks
    while size < count:
        size *= 2
    slots = spark.range(count).select(F.lit(0).cast("long").alias("node"), F.col("id").alias("slot"))
    while size > leaf_blocks:
        node, half = F.floor(F.col("rank") / size), F.floor(F.col("rank") / (size // 2))
        slots = stored(halved(slots, ranked.filter(half % 2 == 0).select(node.alias("node"), "release")), "mixing-slots")
        size //= 2
    waiting = ranked.groupBy(F.floor(F.col("rank") / size).alias("node")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "release", "source", "block"))).alias("waiting"))
    free = slots.groupBy("node").agg(F.sort_array(F.collect_list("slot")).alias("slots"))
    return (waiting.join(free, "node").select("waiting", F.expr(PLACED).alias("taken"))
            .select(F.explode(F.arrays_zip("waiting", "taken")).alias("found"))
            .select("found.waiting.source", "found.waiting.block", F.col("found.taken").alias("slot")))


def with_schedule(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  weights: dict[str, float] | None = None, flatten: float = 0.5,
                  block_chars: int = BLOCK_CHARS, carry: tuple[str, ...] = ("*",)) -> DataFrame:
    """Every input row, its ``carry`` columns only if named, with its place in the mixed order, as a struct column ``__mix``.

    ``__mix`` holds ``slot``, ``place``, ``block``, ``source`` and ``weight``, the
    source's target share; reading rows by ``slot`` and then ``place`` gives the mixed corpus.  Within
    a source, documents come in a pseudo-random order fixed by identifier and
    text.  A document belongs to the block in which it starts.

    ``weights`` names the target weight of each source, above 0; sources it leaves out
    get its smallest one.  Without it, weights follow the sources' volumes to
    the power ``flatten``, which lifts small sources.  No row is dropped: once a
    source has run out, the others share its slots in their relative weights.
    NULL and empty source are one source, NULL text is empty, repeated rows all
    stay, and an empty table gives an empty result.
    """
    text = text_of(text_col)
    shuffle = F.xxhash64(F.col(id_col), text)
    source, size = F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"), F.length(text).cast("long").alias("size")
    # A source is summed in cells of bounded size, so one that holds a third of all rows is spread out.
    cell = F.pmod(F.xxhash64(shuffle), F.lit(max(1, docs.count() // CELL_ROWS))).alias("cell")
    totals = docs.select(source, size, cell).groupBy("source", "cell").agg(F.sum("size").alias("total"))
    whole = Window.partitionBy("source")
    cells = totals.select(
        "source", "cell", "total", F.coalesce(F.sum("total").over(whole.orderBy("cell").rowsBetween(*EARLIER)), F.lit(0)).alias("start"),
        F.sum("total").over(whole).alias("volume"), (F.min("cell").over(whole) == F.col("cell")).alias("first"))
    if weights:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
        wanted = F.coalesce(F.try_element_at(given, F.col("source")), F.lit(float(min(weights.values()))))
    else:
        wanted = F.pow(F.greatest("volume", F.lit(1)).cast("double"), F.lit(flatten))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("volume") / block_chars))
    cells = stored(cells.select("*", wanted.alias("wanted"), blocks.alias("blocks")), "mixing-cells")
    sums = cells.filter("first").agg(F.sum("blocks").alias("blocks"), F.sum("wanted").alias("wanted")).first()
    count, total_weight = sums["blocks"] or 0, sums["wanted"] or 1.0

    def block_at(place):
        return F.least(F.floor(place / block_chars), F.col("blocks") - 1)

    spans = cells.select("source", "cell", "blocks", "wanted", F.explode(F.sequence(
        block_at(F.col("start")), block_at(F.col("start") + F.col("total")))).alias("block"))
    times = block_times(spans.drop("cell").distinct(), count, total_weight)
    slots = spans.select("source", "cell", "block").join(earliest_deadline_first(times, count), ["source", "block"])
    slots = slots.groupBy("source", "cell").agg(F.map_from_entries(F.collect_list(F.struct("block", "slot"))).alias("slots"))
    turns = stored(cells.join(slots, ["source", "cell"]).select(
        "source", "cell", "start", "blocks", "slots", (F.col("wanted") / total_weight).alias("weight")), "mixing-turns")

    within = Window.partitionBy("source", "cell").orderBy("shuffle").rowsBetween(*EARLIER)
    rows = docs.select(F.struct(*carry).alias("row"), source, size, cell, shuffle.alias("shuffle"))
    return (rows.withColumn("place", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(turns, ["source", "cell"])
            .withColumn("place", F.col("start") + F.col("place"))
            .withColumn("block", block_at(F.col("place")))
            .select("row.*", F.struct(F.element_at("slots", F.col("block")).alias("slot"), "place", "block", "source", "weight")
                    .alias("__mix")))


def mixing_order(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 **options) -> DataFrame:
    """``doc_id``, ``source``, ``weight``, ``block``, ``slot`` and ``place`` for every document.

    See ``with_schedule`` for their meaning and for the options.
    """
    text = text_of(text_col)
    slim = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.col(source_col).alias("source"))
    return (with_schedule(slim, "doc_id", "text", "source", carry=("doc_id",), **options)
            .select("doc_id", "__mix.source", "__mix.weight", "__mix.block", "__mix.slot", "__mix.place"))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          **options) -> DataFrame:
    """All input rows and columns, sorted into the mixed order.

    Stored files do not keep an order of rows; store ``with_schedule`` instead and sort what is read back.
    """
    return in_order(with_schedule(docs, id_col, text_col, source_col, **options))


def in_order(scheduled: DataFrame) -> DataFrame:
    """Rows of ``with_schedule`` sorted by their places, without them."""
    return scheduled.orderBy("__mix.slot", "__mix.place").drop("__mix")
