"""Drop lines that follow a template which recurs across documents.

Lines go down a tree of fixed depth: by their number of words, then by their
leading words, where words with a digit count as a variable field. A leaf may
hold many templates. How many lines of the leaf have a word at its place tells
fixed words from variable ones: a line's template consists of its best supported
words, as many as it must share with others. A template recurs if enough
different texts have it, the fewer the more fixed words it has. One text keeps
its lines, so that nothing which texts share is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwright.llm.quality_rules import bound, words_of
from tickwright.session import materialize
from tickwright.sources.tables import read_table

# Leading words that choose the branch; share of the places after them that must be fixed.
LEADING = 3
FIT = 0.6
# A template recurs when its fixed words times its different texts reach this, two texts at least.
EVIDENCE = 30
# Share of a line's places that must hold fixed words, so that rows of figures stay.
WORDED = 0.33
# A word from its first digit on, and what takes its place: words with a digit then end in it.
FIGURE = r"[0-9][^\x20\x09-\x0D]*+"
NUMBER = "0"
# Bits that tell leaves which several texts reach from most others: 16 MB, whatever the input.
LEAF_BITS = 1 << 27


def _lines(docs: DataFrame) -> DataFrame:
    """Every line: hash of its text, number, ``masked`` line, and its words' number, leaf and ``shape``."""
    # Few lines hold figures, so only those are taken apart to mask the whole word.
    whole = F.array_join(F.transform(
        words_of(F.col("part")), lambda w: F.when(w.endswith(NUMBER), NUMBER).otherwise(w)), " ")
    words = words_of(F.col("masked"))
    # The text is hashed before its lines are dealt out, or each line would hash it again.
    return (docs.where("text is not null").select(F.xxhash64("text").alias("text_key"), "text")
            .select("text_key", F.posexplode(
                F.split(F.regexp_replace("text", FIGURE, NUMBER), "\n")).alias("line", "part"))
            .select("text_key", "line", F.when(F.contains("part", F.lit(NUMBER)), whole)
                    .otherwise(F.col("part")).alias("masked"))
            .select("text_key", "line", "masked", F.size(words).alias("size"),
                    F.xxhash64(F.size(words), F.slice(words, 1, LEADING)).alias("leaf"),
                    F.xxhash64(words).alias("shape")))


def _likely(lines: DataFrame, leaves: DataFrame) -> DataFrame:
    """Lines whose ``leaf`` is among ``leaves``, and a few others.

    Most lines go before a join has to shuffle them with their words. Each leaf sets one
    of ``LEAF_BITS`` bits, which lie in rows of 4 KB.
    """
    bit = F.pmod("leaf", F.lit(LEAF_BITS))
    bits = (leaves.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("of"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("getbit", byte, F.pmod(place, F.lit(8)).cast("int")) == 1
    return lines.join(F.broadcast(bits), F.bitmap_bucket_number(bit) == F.col("of")).where(is_set).drop("of", "bits")


def line_templates(lines: DataFrame) -> DataFrame:
    """Template of each ``shape`` of line: ``template`` and its number of ``fixed`` words.

    Lines with too few fixed words have no template. In a leaf that is ``uniform``, all
    lines have one shape, which is their template.
    """
    words = words_of(F.col("masked"))
    shapes = materialize(lines.groupBy("leaf", "shape", "size", "uniform")
                         .agg(F.count("*").alias("n"), F.first("masked").alias("masked")))
    uniform = shapes.where("uniform").select(
        "shape", "size", F.col("shape").alias("template"), F.size(F.array_remove(words, NUMBER)).alias("fixed"))
    # A word at its place in a leaf is one number, below zero for figures.
    place = F.shiftrightunsigned(F.xxhash64("leaf", "place", "word"), 1)
    placed = (shapes.where("not uniform").select("leaf", "shape", "size", "n", F.posexplode(words).alias("place", "word"))
              .select("shape", "size", "n", F.when(F.col("word") == NUMBER, -place).otherwise(place).alias("word")))
    support = (placed.groupBy("word").agg(F.sum("n").alias("lines"))
               .where("lines > 1"))  # a template with a word of one line can't recur
    # Leading words have the most support in their leaf, so they are always among the first.
    shared = (F.least("size", F.lit(LEADING))
              + F.ceil(FIT * F.greatest(F.col("size") - LEADING, F.lit(0)))).cast("int")
    fixed = bound(F.get("words", shared - 1)["lines"], lambda least: F.transform(
        F.filter("words", lambda w: w["lines"] >= least), lambda w: w["word"]))
    # Spark takes the words for as small as their lines, so it must not choose to broadcast them.
    mixed = (placed.join(support.hint("merge"), "word").groupBy("shape", "size")
             .agg(F.sort_array(F.collect_list(F.struct("lines", "word")), asc=False).alias("words"))
             .where(F.size("words") >= shared).select("shape", "size", fixed.alias("fixed"))
             .select("shape", "size", F.xxhash64("fixed").alias("template"),
                     F.size(F.filter("fixed", lambda w: w >= 0)).alias("fixed")))
    return uniform.unionByName(mixed).where(F.col("fixed") >= WORDED * F.col("size")).drop("size")


def drop_template_lines(docs: DataFrame) -> DataFrame:
    """Documents without the lines that follow a recurring template.

    A template recurs when its number of fixed words times the number of different
    texts with it is at least ``EVIDENCE``, and two texts have it; copies of a text
    count once. The text with the smallest hash keeps its lines, and so do its
    copies. Returns one row for each input row: ``doc_id``, ``n_lines``,
    ``n_dropped`` and ``text`` (the other lines, in order). Lines without words
    and rows of figures stay. A null text stays null and has no lines. Other
    columns are not read.
    """
    found = materialize(_lines(docs))
    # Only leaves that different texts reach can hold a recurring template.
    reached = materialize(
        found.where("size > 0").groupBy("leaf").agg(
            (F.min("text_key") < F.max("text_key")).alias("reached"),
            (F.min("shape") == F.max("shape")).alias("uniform")).where("reached").drop("reached"))
    lines = materialize(_likely(found, reached).join(reached, "leaf").dropDuplicates(["text_key", "line"]))
    following = materialize(lines.select("text_key", "line", "shape").join(line_templates(lines), "shape")
                            .select("template", "fixed", "text_key", "line"))
    recurring = (following.select("template", "fixed", "text_key").distinct()
                 .groupBy("template", "fixed").agg(F.count("*").alias("texts"), F.min("text_key").alias("keeper"))
                 .where((F.col("texts") > 1) & (F.col("texts") * F.col("fixed") >= EVIDENCE))
                 .select("template", "keeper"))
    dropped = materialize(following.join(recurring, "template").where("text_key != keeper")
                          .groupBy("text_key").agg(F.collect_set("line").alias("dropped")))
    split = F.split("text", "\n")
    others = bound(split, lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped"), lambda i: F.get(lines, i)), "\n"))
    # The lists grow with the input and are far larger in memory than stored, so they aren't broadcast.
    return (docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
            .join(dropped.hint("merge"), "text_key", "left")
            .select("doc_id",
                    F.when(F.col("text").isNull(), 0).otherwise(F.size(split))
                    .cast("long").alias("n_lines"),
                    F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped"))
                    .cast("long").alias("n_dropped"),
                    F.when(F.col("dropped").isNull(), F.col("text")).otherwise(others).alias("text")))


def texts_without_templates(spark: SparkSession, root: str) -> DataFrame:
    """Every document without lines that recur from other documents."""
    return drop_template_lines(read_table(spark, root, "documents"))
