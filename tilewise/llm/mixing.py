"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words; each of its documents is then due
``target / source words`` copies, which is rarely a whole number.  Rounding each
document on its own would miss the target by chance.  The pivotal method rounds
them together: two documents with open fractions meet, words move from one to
the other until one of them is due a whole number, and the other goes on with
the rest.  The words due in total never change, every document keeps its expected
number of copies, and at the end a single document per source is open.

Spark runs the meetings as a reduction tree: groups of about ``GROUP`` documents
are settled inside the tasks, their open remainders form the next level.

Only built-in functions are used.  Defined results: a null text has size 0 and is
never taken; documents without a source form a source of their own, last in
order; whole repeated rows share one decision; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilewise.llm import tables
from tilewise.session import materialize

# Weights of the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
# Words of the mix as a share of all words, and the most that a source is repeated.
BUDGET = 1.5
MOST_COPIES = 2
# Documents whose fractions are settled in one group of the reduction tree.
GROUP = 256

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, budget: float = BUDGET,
                   most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, documents, target) from rows of (source, size).

    Targets share ``budget`` of all words by weight.  Sources that would exceed
    ``most`` times their own words stop there, and the rest share what is left.
    Taken in the order in which they reach their limit, a source is limited if
    its share of what the ones before it left over reaches the limit.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((place - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(most)
    # one row per source: these windows see the sources, not the documents
    ordered = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) * budget
            - F.coalesce(F.sum(limit).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    level = left / F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    ranked = per_source.withColumn("weight", weight).withColumn("level", level)
    open_level = F.when(F.col("level") * F.col("weight") < limit, F.col("level"))
    shared = F.first(open_level, ignorenulls=True).over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(limit, F.coalesce(shared * F.col("weight"), limit))
    return ranked.select("source", "source_size", "documents", target.alias("target"))


def mix(docs: DataFrame, weights: tuple = WEIGHTS, budget: float = BUDGET, most: int = MOST_COPIES) -> DataFrame:
    """(doc_id, text_hash, source, size, source_size, target, copies) for every row of ``docs``."""
    sizes = materialize(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source",
                                    F.regexp_count(tables.text_or_empty(), F.lit(_WORD)).cast("bigint").alias("size")),
                        "sizes")
    targets = materialize(source_targets(sizes, weights, budget, most), "targets")
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    due = sizes.alias("s").join(targets.alias("t"), same_source).select(
        "s.*", "source_size", "target", "documents",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("due"))
    fraction = F.col("due") - F.floor("due")
    unit = F.xxhash64("doc_id", "text_hash", "source")
    whole = F.floor("due").cast("int")
    open_units = (due.where((F.col("size") > 0) & (fraction > 0))
                  .groupBy("doc_id", "text_hash", "source", "documents")
                  .agg(F.sum("size").cast("double").alias("size"), F.first(fraction).alias("part"))
                  .withColumn("unit", unit))
    most_documents = targets.agg(F.max("documents")).first()[0] or 0
    raised = _pivot(open_units, most_documents).withColumn("up", F.lit(1))
    identity = [F.col(f"d.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("doc_id", "text_hash", "source")]
    return due.alias("d").join(raised.alias("r"), identity, "left").select(
        "d.doc_id", "d.text_hash", "d.source", "d.size", "source_size", "target",
        (whole + F.coalesce("up", F.lit(0))).alias("copies"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's target."""
    found = mix(tables.read(spark, root, "documents"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def apply_mix(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, numbered by ``copy``."""
    columns = [c for c in docs.columns if c != "copy"]
    taken = mix(docs).where("copies > 0 and size > 0").groupBy("doc_id", "text_hash", "source").agg(
        F.max("copies").alias("copies"))
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ("doc_id", "text_hash", "source")]
    own = tables.apart(docs.select(*[f"`{c}`" for c in columns]), "doc_id", "text", "source")
    rows = own.withColumn("text_hash", F.xxhash64("text")).alias("d").join(taken.alias("t"), same)
    rows = rows.select("d.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return rows.select(*tables.together(rows, columns), "copy")


def _pivot(units: DataFrame, most_documents: int) -> DataFrame:
    """The units (doc_id, text_hash, source) that are rounded up."""
    raised = []
    groups = F.ceil(F.col("documents") / F.lit(GROUP))
    level = units.withColumn("group", F.pmod(F.col("unit"), groups))
    while True:
        member = F.struct(F.xxhash64("unit", F.lit(len(raised))).alias("order"), "unit", "doc_id", "text_hash", "size",
                          "part")
        settled = materialize(level.groupBy("source", "group").agg(
            _settle(F.sort_array(F.collect_list(member))).alias("result")).select("source", "group", "result.*"), "mix-level")
        raised.append(settled.select(F.explode("raised").alias("u"), "source").select(
            "u.doc_id", "u.text_hash", "source"))
        last = settled.select("source", "group", "open.*")
        if most_documents <= GROUP:
            break
        most_documents = -(-most_documents // GROUP)
        level = last.where("part > 0").withColumn("group", F.floor(F.col("group") / GROUP).cast("bigint"))
    # what is left over is rounded alone, by a draw that a rerun repeats
    raised.append(last.where(_draw(F.col("unit"), 99) < F.col("part")).select("doc_id", "text_hash", "source"))
    out = raised[0]
    for more in raised[1:]:
        out = out.union(more)
    return out


def _settle(members: Column) -> Column:
    """Fold the members of a group: (open: the one still open, raised: those rounded up)."""
    none = F.filter(members, lambda m: F.lit(False))
    start = F.struct(F.element_at(members, 1).alias("open"), none.alias("raised"))

    def meet(state: Column, new: Column) -> Column:
        old = state["open"]
        # words that can move before one of the two is due a whole number of copies
        give = F.least(old["part"] * old["size"], (1 - new["part"]) * new["size"])
        take = F.least(new["part"] * new["size"], (1 - old["part"]) * old["size"])
        return _let(F.struct(give.alias("give"), take.alias("take"),
                             (_draw(new["unit"], 7) * (give + take) < take).alias("gives")),
                    lambda move: _moved(state, old, new, move))

    return F.aggregate(F.slice(members, F.lit(2), F.greatest(F.size(members) - 1, F.lit(0))), start, meet)


def _moved(state: Column, old: Column, new: Column, move: Column) -> Column:
    old_emptied = move["give"] >= old["part"] * old["size"]
    new_emptied = move["take"] >= new["part"] * new["size"]
    moved = F.when(move["gives"], move["give"]).otherwise(-move["take"])
    old_after = old.withField("part", old["part"] - moved / old["size"])
    new_after = new.withField("part", new["part"] + moved / new["size"])

    def outcome(still_open: Column, rounded_up: Column | None) -> Column:
        raised = state["raised"] if rounded_up is None else F.concat(state["raised"], F.array(rounded_up))
        return F.struct(still_open.alias("open"), raised.alias("raised"))

    return (F.when(move["gives"] & old_emptied, outcome(new_after, None))
            .when(move["gives"], outcome(old_after, new))
            .when(new_emptied, outcome(old_after, None))
            .otherwise(outcome(new_after, old)))


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, evaluated once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _draw(unit: Column, salt: int) -> Column:
    """A number in [0, 1) that depends on the unit alone."""
    return F.pmod(F.xxhash64(unit, F.lit(salt)), F.lit(1 << 40)) / F.lit(float(1 << 40))
