"""Mix the sources of a corpus to target shares by repeating or leaving out documents.

Each source has a rate: how many times, on average, its documents enter the mix. A document
enters the whole part of it; the fractions are settled by pivotal rounding. Documents of a
source meet in small chunks, where one passes words to the next at random until one of the
two is in or out; what each chunk leaves undecided meets again in the next level of a tree,
so a source ends within one document of its target. Everything is built from Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelens.session import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
CHUNK = 128
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``source_no`` and ``target`` to one row per source (``source``, ``source_size``).

    The sources in code-point order, null last, take the weights in turn and share the words
    of all. A target stops at ``most_repeats`` times its source; the others share the excess.
    """
    every = Window.partitionBy(F.lit(0))
    order = every.orderBy(F.col("source").asc_nulls_last())
    filled = every.orderBy("_full_at", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    most = F.col("source_size") * F.lit(float(most_repeats))
    share = F.array(*[F.lit(float(w)) for w in weights])
    # A source is full once the words per unit of weight reach ``_full_at``. The level that
    # all words fill is the first one that its own source does not reach.
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(filled), F.lit(0.0)))
             / (F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(filled), F.lit(0.0))))
    return (sources.withColumn("source_no", F.row_number().over(order))
            .withColumn("_weight", F.get(share, (F.col("source_no") - 1) % len(weights)))
            .withColumn("_full_at", most / F.col("_weight"))
            .withColumn("_level", level)
            .withColumn("_level", F.min_by(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level")),
                                           F.when(F.col("_level") <= F.col("_full_at"),
                                                  F.struct("_full_at", "source_no"))).over(every))
            .withColumn("target", F.least(most, F.col("_level") * F.col("_weight")))
            .drop("_weight", "_full_at", "_level"))


def _settle(items: Column) -> Column:
    """Fold a chunk of (luck, doc_id, source, size, part) into those decided, with ``part``
    0 or 1, and the one still open."""
    def step(state: Column, other: Column) -> Column:
        open_ = state["open"]
        up = F.least((1 - open_["part"]) * open_["size"], other["part"] * other["size"])
        down = F.least(open_["part"] * open_["size"], (1 - other["part"]) * other["size"])
        moved = F.when(other["luck"] * (up + down) < down, up).otherwise(-down)

        def now(item: Column, words: Column) -> Column:
            part = item["part"] + words / item["size"]
            return item.withField("part", F.when(part < 1e-9, 0.0).when(part > 1 - 1e-9, 1.0)
                                  .otherwise(part))

        pair = F.array(now(open_, moved), now(other, -moved))
        decided = F.transform(F.array(pair), lambda p: F.when(
            p[0]["part"].isin(0.0, 1.0), p).otherwise(F.reverse(p)))[0]
        return F.transform(F.array(decided), lambda p: F.struct(
            F.concat(state["decided"], F.array(p[0])).alias("decided"), p[1].alias("open")))[0]

    first = F.struct(F.slice(items, 1, 0).alias("decided"), items[0].alias("open"))
    return F.aggregate(F.slice(items, 2, F.size(items)), first, step)


def luck_of(doc_id: str, seed: int, level: int) -> Column:
    """A number from 0 to 1 that depends on the document, the seed and the level alone."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed), F.lit(level)), 11) / float(1 << 53)


def mix_rates(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
              most_repeats: int = MOST_REPEATS, seed: int = 7) -> DataFrame:
    """How often each document enters the mix: doc_id, source, size (its words), source_size,
    target, copies.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. Rows that
    share doc_id and source are one document of their joint size. Null and empty texts have
    no words; they enter as often as the whole part of their source's rate. The choice
    depends on ids and ``seed`` alone, so reruns agree. An empty table gives no rows.
    """
    sized = cut_lineage(
        docs.select(F.col("doc_id").cast("long"), "source",
                    F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .groupBy("doc_id", "source").agg(F.sum("size").alias("size")))
    sources = cut_lineage(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                    F.count_if(F.col("size") > 0).alias("_docs")),
        weights, most_repeats))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    sources = sources.withColumn("_whole", F.floor(rate)).withColumn("_part", rate - F.floor(rate))
    known = sized.join(sources.withColumnRenamed("source", "_source"),
                       F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    open_ = known.where("size > 0 AND _part > 0").select(
        "source_no", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("_docs") / CHUNK)).alias("chunk"),
        F.struct(luck_of("doc_id", seed, 0).alias("luck"), "doc_id", "source", "size",
                 F.col("_part").alias("part")).alias("item"))
    chunks = sources.agg(F.max(F.ceil(F.col("_docs") / CHUNK))).first()[0] or 0
    decided, level = [], 0
    while chunks:
        level += 1
        met = (open_.groupBy("source_no", "chunk")
               .agg(_settle(F.array_sort(F.collect_list("item"))).alias("met")))
        met = cut_lineage(met)
        decided.append(met.select("source_no", F.inline("met.decided")))
        open_ = met.select("source_no", F.floor(F.col("chunk") / CHUNK).alias("chunk"),
                           F.col("met.open").withField("luck", luck_of("met.open.doc_id", seed, level)).alias("item"))
        if chunks == 1:
            decided.append(open_.select("source_no", "item.*").withColumn(
                "part", (F.col("luck") < F.col("part")).cast("double")))
        chunks = -(-chunks // CHUNK) if chunks > 1 else 0
    settled = known.where("size = 0 OR _part = 0").select(
        "source_no", "doc_id", "source", "size", F.lit(0.0).alias("part"))
    rows = reduce(DataFrame.unionByName, [d.drop("luck") for d in decided], settled)
    return (rows.join(sources.drop("source", "_docs", "_part"), "source_no")
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("_whole") + F.col("part")).cast("int").alias("copies")))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated or left out as ``mix_rates`` decides."""
    rates = mix_rates(docs, **options).where("copies > 0").select(F.struct("doc_id", "source", "copies").alias("rate"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return (rows.join(rates, F.col("row.doc_id").eqNullSafe(F.col("rate.doc_id"))
                      & F.col("row.source").eqNullSafe(F.col("rate.source")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("rate.copies")))).select("row.*"))


def mixed_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``, the words that a mix by the default weights takes."""
    rates = mix_rates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return rates.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
