"""Mixing sources to target weights, by pivotal dependent rounding.

Every source gets a target number of words, and so an expected number of
copies for each of its documents. Whole copies are taken as they are. The
fractions are rounded together: two documents of similar length meet, one
passes probability to the other at random until either has 0 or 1, and the
rest goes on. The number of copies of a source therefore stays within one of
its expectation, and its words stay near the target.

Blocks of documents are rounded side by side. Each leaves at most one open
fraction, and these meet in new blocks until one per source is left, which a
last draw decides. Draws are hashes of the documents, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitlens.llm.repeats import NO_ID
from commitlens.llm.tables import WORD, read_table
from commitlens.session import stored

BLOCK = 128
WEIGHTS = (3.0, 1.0, 2.0)
DRAW_SEED = 1
ROWS_AT_ONCE = 1 << 16
_ITEM = "struct<size:bigint,draw:bigint,id:bigint,open:double>"


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most_copies: int) -> DataFrame:
    """``(source, source_size, target)``: weights repeat over the sources by code point, NULL last.

    Targets share ``share`` times all words by weight. None passes
    ``most_copies`` times its source; what it can't take is shared anew. The
    level at which the uncapped ones stand is the largest that any prefix of
    sources, by how soon they are full, implies. One row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy("source")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(in_order) - 1) % len(weights) + 1))
    sources = sources.withColumn("weight", weight).withColumn("cap", F.lit(most_copies) * F.col("source_size"))
    full_first = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    after = full_first.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    return (sources.withColumn("level", level)
            .select("source", "source_size",
                    F.least(F.col("cap").cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target")))


def _uniform(*seed: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*seed), 11) / F.lit(float(1 << 53))


def _round_pair(state: Column, item: Column) -> Column:
    """Let the open document and the next one exchange probability; decide one of them."""
    a, b = state["open"], item
    total = a["open"] + b["open"]
    draw = _uniform(a["draw"], b["draw"], F.lit(1))
    spills = total >= 1
    a_decided = F.when(spills, draw < (1 - b["open"]) / (2 - total)).otherwise(draw >= a["open"] / total)
    decided, stays = F.when(a_decided, a).otherwise(b), F.when(a_decided, b).otherwise(a)
    rest = F.when(spills, total - 1).otherwise(total)
    done = F.struct(decided["id"].alias("id"), decided["size"].alias("size"), spills.cast("int").alias("extra"))
    return F.struct(F.struct(stays["size"].alias("size"), stays["draw"].alias("draw"), stays["id"].alias("id"),
                             rest.alias("open")).alias("open"),
                    F.concat(state["done"], F.array(done)).alias("done"))


def _round_blocks(items: DataFrame, group: list[str]) -> DataFrame:
    """One row per block of about ``BLOCK`` items: its source, decided items and open one."""
    sizes = stored(items.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")), "block-counts")
    # Without this shuffle by block, all blocks of a large source would stay in the task that joined them.
    blocks = (items.join(sizes, group).withColumn("block", F.pmod("draw", "blocks")).repartition(*group, "block")
              .groupBy(*group, "block")
              .agg(F.sort_array(F.collect_list(F.struct("size", "draw", "id", "open"))).cast(f"array<{_ITEM}>").alias("items")))
    start = F.struct(F.col("items")[0].alias("open"),
                     F.expr("CAST(array() AS array<struct<id:bigint,size:bigint,extra:int>>)").alias("done"))
    typed = start.cast(f"struct<open:{_ITEM},done:array<struct<id:bigint,size:bigint,extra:int>>>")
    rounded = F.aggregate(F.slice("items", 2, F.size("items")), typed, _round_pair)
    return blocks.select("source", rounded.alias("r")).select("source", "r.open", "r.done")


def round_copies(items: DataFrame) -> DataFrame:
    """``(source, id, size, extra)``: fractions ``open`` of ``items`` rounded to 0 or 1 within each source."""
    decided = []
    length = F.floor(F.log2(F.col("size") + 1))
    step = stored(_round_blocks(items.withColumn("length", length), ["source", "length"]), "rounded")
    while True:
        decided.append(step.select("source", F.explode("done").alias("d")).select("source", "d.*"))
        left = step.select("source", "open.*")
        if left.groupBy("source").count().where("count > 1").isEmpty():
            last = left.select("source", "id", "size", (_uniform(F.col("draw"), F.lit(2)) < F.col("open")).cast("int").alias("extra"))
            return _union([*decided, last])
        step = stored(_round_blocks(left, ["source"]), "rounded")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _keys(docs: DataFrame, doc_id: str, text: str, source: str) -> list[Column]:
    """Id, source and size of each row. A struct with a NULL inside equals itself and sorts last, so NULL sources join."""
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    named = F.struct(F.col(source).isNull().alias("missing"), F.col(source).alias("name"))
    return [F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"), named.alias("source"), size.alias("size")]


def copies_of(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most_copies: int = 2,
              doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``(id, source, size, rows, source_size, target, whole, extra)``: one row per distinct id, source and size.

    Each of its ``rows`` is taken ``whole`` times, and ``extra`` of them once more. Equal rows add up their
    fractions, so that only what is left of the sum is drawn.
    """
    sized = stored(docs.select(*_keys(docs, doc_id, text, source)), "sizes")
    targets = stored(source_targets(sized, weights, share, most_copies), "targets")
    rows = sized.groupBy("id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
    expected = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    more = F.greatest(expected - F.col("whole"), F.lit(0.0)) * F.col("rows")
    planned = stored(rows.join(targets, "source").withColumn("whole", F.floor(expected + 1e-9))
                     .withColumn("sure", F.floor(more + 1e-9)).withColumn("open", more - F.col("sure")), "planned")
    drawn = round_copies(planned.where("open > 1e-9")
                         .select("source", "size", F.xxhash64("id", "size", "source").alias("draw"), "id", "open"))
    return (planned.join(drawn, ["id", "source", "size"], "left")
            .select("id", "source", "size", "rows", "source_size", "target", "whole",
                    (F.col("sure") + F.coalesce("extra", F.lit(0))).alias("extra")))


def _numbered(groups: DataFrame) -> DataFrame:
    """One row for each of the ``rows`` of a group, with its number ``row`` from 1; large groups are spread over tasks."""
    first = F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"), F.lit(ROWS_AT_ONCE).cast("long"))).alias("first")
    partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = groups.select("*", first).repartition(partitions, "id", "size", "first")
    last = F.least(F.col("rows"), F.col("first") + (ROWS_AT_ONCE - 1))
    return parts.select("*", F.explode(F.sequence(F.col("first"), last)).alias("row"))


def mixture(docs: DataFrame, **options) -> DataFrame:
    """How often the mix takes each document: one row per row of ``docs``.

    Returns ``doc_id, size, source_size, target, taken, source, copies``, where
    ``size`` is the number of words and ``taken`` is ``copies`` times it. Of
    rows that agree in id, source and size, as many are taken once more as
    their fractions add up to. NULL texts have no words, NULL sources are one
    source, and texts without words are never taken. Options are those of
    ``copies_of``.
    """
    copies = (F.col("whole") + (F.col("row") <= F.col("extra")).cast("int")).cast("int")
    return (_numbered(copies_of(docs, **options)).withColumn("copies", copies)
            .select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), F.col("source.name").alias("source"), "copies"))


def mixed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``copies``: how often each is to be read.

    Which of several rows with equal id, source and size are read once more is
    drawn for each row alone, so their number is near ``extra``, not always equal to it.
    """
    docs = docs.drop("copies")
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    taken = (copies_of(docs, doc_id=doc_id, text=text, source=source, **options).where("whole + extra > 0")
             .select("id", "source", "size", "whole", (F.col("extra") / F.col("rows")).alias("chance")))
    return (docs.select(*_keys(docs, doc_id, text, source), whole).join(taken, ["id", "source", "size"])
            .withColumn("_copies", (F.col("whole") + (F.rand(DRAW_SEED) < F.col("chance")).cast("int")).cast("int"))
            .where("_copies > 0").select("doc.*", F.col("_copies").alias("copies")))


def mixture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words a weighted mix of one and a half times the corpus takes from each document."""
    return mixture(read_table(spark, data_dir, "documents"))
