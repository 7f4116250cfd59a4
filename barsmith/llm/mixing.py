"""Mixing the documents of several sources to target shares of words.

Each source gets a share of all words by its weight, never more than
``MOST_COPIES`` times what it has. Entropy balancing then finds how often
each document is taken: among all rates that meet a source's target it picks
those closest to taking every document once, which are exponentially tilted
by document size, ``min(MOST_COPIES, exp(tilt * size))``. The tilt of a
source solves a convex dual. Each Newton step on it is one grouped sum, for
all sources at once, over counts of documents by source and size, which say
all that the dual needs. The rates are then rounded into whole copies.

Everything is DataFrame and SQL functions. The driver only asks after each
step whether a source is left that misses its target.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.store import read_table, stored

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
NEWTON_STEPS = 40
SHARD_DOCS = 5000
WORD = r"[^\x20\x09-\x0D]+"

# Whole copies for each class, largest documents first; ``left`` carries the words still due to
# smaller documents, and the tilt rides along so that it is solved only once. Classes go in blocks so that growing the list of results stays cheap.
_ROUNDED = """
aggregate(sequence(0, (size(classes) - 1) div 1000), named_struct('left', 0D, 'tilt', tilt, 'out', cast(array() as array<array<bigint>>)), (s, b) ->
  element_at(transform(array(
    aggregate(slice(classes, b * 1000 + 1, 1000), named_struct('left', s.left, 'tilt', s.tilt, 'out', cast(array() as array<bigint>)), (a, c) ->
      element_at(transform(array(a.left + c.size * c.n * exp(least(a.tilt * c.size / scale, ln({most}D)))), due ->
        element_at(transform(array(cast(greatest(0D, least({most}D * c.n, round(due / c.size))) as bigint)), k ->
          named_struct('left', due - k * c.size, 'tilt', a.tilt, 'out', concat(a.out, array(k)))), 1)), 1))
  ), r -> named_struct('left', r.left, 'tilt', s.tilt, 'out', concat(s.out, array(r.out)))), 1), s -> flatten(s.out))
"""


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``, more columns stay).

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the sum of all sizes. A target stops at ``most`` times the source's
    size; what is over goes to the others by weight until none is above.
    At that point every open source has the same level per weight. Sources
    fill up in order of limit per weight, so running sums over them find it.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    all_sources = Window.partitionBy()
    turn = (F.row_number().over(in_order) - 1) % len(weights) + 1
    full_before = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    added = ("weight", "limit", "full_at", "level")
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
            .withColumn("limit", F.col("source_size") * float(most))
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(all_sources) - full_before) / open_weight)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(all_sources))
            .withColumn("target", F.least(F.col("limit"), F.col("level") * F.col("weight")))
            .drop(*added))


def source_tilts(by_size: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, ``scale`` and the ``tilt`` that meets the target.

    ``by_size`` counts the documents (``n``) of each source and size. Every
    Newton step is a grouped sum over it, for all sources at once; a step that
    leaves the bracket halves it instead. A source is done when the words it
    takes miss the target by less than half its shortest document, which whole
    copies can't tell apart. Sums are whole millionths of a word, so that their
    order doesn't matter and reruns agree.
    """
    used = F.col("size") > 0
    words = F.col("size") * F.col("n")
    sources = by_size.groupBy("source").agg(
        F.sum(words).alias("source_size"), F.min(F.when(used, F.col("size"))).alias("least"),
        (F.sum(F.when(used, words)) / F.sum(F.when(used, F.col("n")))).alias("scale"))
    ratio = F.col("target") / F.nullif(F.col("source_size"), F.lit(0))
    full = F.lit(math.log(most))
    state = stored(source_targets(sources, weights, most)
                   .withColumn("low", F.least(F.lit(0.0), F.log(ratio)) * F.col("scale") / F.col("least"))
                   .withColumn("high", full * F.col("scale") / F.col("least"))
                   .withColumn("tilt", F.when(ratio >= most, F.col("high")).otherwise(F.lit(0.0)))
                   .withColumn("done", F.col("least").isNull() | (ratio >= most)))
    classes = by_size.where(used).select(F.col("source").alias("of"), "size", "n")
    power = F.col("tilt") * F.col("size") / F.col("scale")
    taken = F.col("size") * F.col("n") * F.exp(F.least(power, full))
    missed = F.col("got") - F.col("target")
    newton = F.col("tilt") - missed / F.nullif(F.col("slope"), F.lit(0.0))
    low, high = F.when(missed < 0, F.col("tilt")).otherwise(F.col("low")), F.when(missed < 0, F.col("high")).otherwise(F.col("tilt"))
    close = F.abs(missed) < F.col("least") / 2
    finished = []
    for _ in range(NEWTON_STEPS):
        finished.append(state.where("done"))
        going = state.where("not done")
        if going.isEmpty():
            break
        sums = (classes.join(going, F.col("of").eqNullSafe(F.col("source"))).groupBy(*going.columns)
                .agg(_exact_sum(taken).alias("got"), _exact_sum(F.when(power < full, taken * F.col("size") / F.col("scale")).otherwise(0.0)).alias("slope")))
        state = stored(sums.select("source", "source_size", "least", "scale", "target", low.alias("low"), high.alias("high"),
                                   F.when(close, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("tilt"),
                                   close.alias("done")))
    else:
        finished.append(state)
    return reduce(DataFrame.unionByName, finished).select("source", "source_size", "target", "scale", "tilt")


def _exact_sum(value: F.Column) -> F.Column:
    return F.sum(F.round(value * 1e6).cast("decimal(28,0)")).cast("double") / 1e6


def _copies_by_size(by_size: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """For every source and size the target and the whole copies that its ``n`` documents get together."""
    lists = by_size.groupBy(F.col("source").alias("of")).agg(
        F.sort_array(F.collect_list(F.when(F.col("size") > 0, F.struct("size", "n"))), asc=False).alias("classes"))
    rounded = (lists.join(source_tilts(by_size, weights, most), F.col("of").eqNullSafe(F.col("source")))
               .withColumn("copies", F.expr(_ROUNDED.format(most=most))))
    wordless = F.expr("array(named_struct('classes', named_struct('size', 0L, 'n', 1L), 'copies', 0L))")
    return (rounded.select("source", "source_size", "target", F.explode(F.concat(F.arrays_zip("classes", "copies"), wordless)).alias("c"))
            .select("source", "source_size", "target", "c.classes.size", "c.classes.n", "c.copies"))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    Returns ``doc`` (the whole row as a struct, so no column name can clash),
    ``size`` (words of the text), ``source_size``, ``target`` and ``copies``
    (0 to ``most``). Documents without words, or with a null text, get no
    copies; a null source is a source of its own; repeated rows count one by
    one. Documents of equal source and size differ by at most one copy,
    settled by a hash of the id, so reruns agree. An empty table gives an
    empty result.
    """
    rows = docs.select(F.struct("*").alias("doc")).select(
        "doc", F.col(f"doc.`{id_col}`").alias("id"), F.col(f"doc.`{source_col}`").cast("string").alias("source"),
        F.regexp_count(F.coalesce(F.col(f"doc.`{text_col}`").cast("string"), F.lit("")), F.lit(WORD)).cast("long").alias("size"))
    by_size = stored(rows.groupBy("source", "size").agg(F.count("*").alias("n")))
    return spread(rows, _copies_by_size(by_size, weights, most), most)


def spread(rows: DataFrame, classes: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Deals the copies of each source and size out to its documents.

    Large classes go in shards of about ``SHARD_DOCS`` documents, each with
    its share of the copies, so that no task has to number a whole class.
    """
    share = classes.select(F.col("source").alias("s"), F.col("size").alias("z"), "source_size", "target", "n", F.col("copies").alias("given"))
    joined = rows.join(share, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")), "left")
    shards = F.ceil(F.coalesce("n", F.lit(1)) / SHARD_DOCS)
    joined = joined.withColumn("shard", F.when(shards > 1, F.pmod(F.xxhash64("id"), shards)).otherwise(F.lit(0)).cast("long"))
    shard = Window.partitionBy("source", "size", "shard")
    members = F.count("*").over(shard)
    offset = (F.lit(0.5) + F.col("shard") * 0.6180339887498949) % 1
    due = F.least(F.floor(F.col("given") / F.col("n") * members + offset), members * most)
    copies = F.floor(due / members) + F.when(F.row_number().over(shard.orderBy(F.xxhash64("id"), "id")) <= due % members, 1).otherwise(0)
    return joined.select("doc", "id", "source", "size", "source_size", "target", F.coalesce(copies, F.lit(0)).cast("long").alias("copies"))


def copies_of(docs: DataFrame) -> DataFrame:
    """The rows of the mix itself: every document as often as the mix takes it, with its own columns."""
    times = mixed(docs).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return times.select("doc.*")


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with the words that the mix takes of it, beside its source's size and target."""
    return mixed(read_table(spark, tables_dir, "documents")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
