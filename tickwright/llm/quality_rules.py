"""Quality rules whose thresholds follow the data of each language and source.

Every document gets its measures in one pass of column expressions. For each
measure, quantile sketches per language and source give the usual range there,
and a document that lies far outside of it is rejected. A sketch is a count per
bin of a logarithmic scale: sketches merge by adding counts, so quantiles have
a bounded relative error and do not depend on how the rows were dealt out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tickwright.session import materialize
from tickwright.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_SPAN = 5

# Relative width of a bin, and the value below which all is one bin.
BIN_WIDTH, LEAST_VALUE = 1.02, 1e-3
# The language counts in each source's sketch like so many documents, dealt over so many points.
LANGUAGE_WEIGHT, POINTS = 100, 20
# A value may exceed the upper quartile by so many times the spread between
# the quartiles; the spread counts as at least the given value.
REACH = 4.0
LEAST_SPREAD = {"symbol_rate": 0.03, "capital_rate": 0.03, "word_length": 0.5,
                "duplicate_line_rate": 0.1, "repeat_rate": 0.05}


def bound(value: Column, use) -> Column:
    """Evaluate ``value`` once and hand it to ``use``, however often that reads it."""
    return F.transform(F.array(value), use).getItem(0)


def words_of(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def _repeated_words(words: Column) -> Column:
    """Words inside runs of ``REPEAT_SPAN`` words that the text holds twice or more."""
    def spans(codes):
        return F.slice(F.transform(codes, lambda x, i: F.xxhash64(
            x, *(F.get(codes, i + n) for n in range(1, REPEAT_SPAN)))), 1,
            F.greatest(F.size(codes) - (REPEAT_SPAN - 1), F.lit(0)))

    def covered(starts):
        return F.aggregate(
            F.transform(starts, lambda p, i: F.least(
                F.lit(REPEAT_SPAN), F.coalesce(F.get(starts, i + 1) - p, F.lit(REPEAT_SPAN)))),
            F.lit(0).cast("long"), lambda total, n: total + n)

    def repeats(ordered):
        code = lambda i: F.get(ordered, i).getField("code")
        return F.filter(ordered, lambda x, i: (x["code"] == F.when(i > 0, code(i - 1)))
                        .eqNullSafe(F.lit(True)) | (x["code"] == code(i + 1)).eqNullSafe(F.lit(True)))

    def count(found):
        ordered = F.sort_array(F.transform(found, lambda x, i: F.struct(
            x.alias("code"), i.alias("at"))))
        starts = bound(ordered, lambda o: F.sort_array(F.transform(repeats(o), lambda x: x["at"])))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")) \
            .otherwise(bound(starts, covered))

    codes = F.transform(words, lambda w: F.xxhash64(w))
    return bound(bound(codes, spans), count)


def measures(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The row's ``doc_id``, ``lang``, ``source``, ``keep`` and what the rules measure in its text.

    A null text counts as one without words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " \t\x0b\x0c\r", "")) > 0)
    return docs.select(
        "doc_id", "lang", "source", *keep,
        bound(words_of(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            _repeated_words(w).alias("n_repeat_words"))).alias("w"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.struct(
            F.size(x).alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
    ).select("doc_id", "lang", "source", *keep, "w.n_words", "word_chars", "n_symbols", "l.n_lines",
             "l.n_dup_lines", "w.n_repeat_words", "n_capitals")


RATES = {
    "symbol_rate": ("n_symbols", "n_words"),
    "capital_rate": ("n_capitals", "word_chars"),
    "word_length": ("word_chars", "n_words"),
    "duplicate_line_rate": ("n_dup_lines", "n_lines"),
    "repeat_rate": ("n_repeat_words", "n_words"),
}


def _ranked(bins: DataFrame, by: list[str]) -> DataFrame:
    """Summed bins of each group and rate, with the count up to each bin and in all."""
    group = Window.partitionBy(*by, "rate")
    return (bins.groupBy(*by, "rate", "bin").agg(F.sum("n").alias("n"))
            .withColumn("upto", F.sum("n").over(group.orderBy("bin")))
            .withColumn("total", F.sum("n").over(group)))


def _with_language(bins: DataFrame) -> DataFrame:
    """Each source's bins and, with a fixed weight, those of its language.

    A language is reduced to ``POINTS`` evenly spaced quantiles, so that many
    sources stay cheap. A large source outweighs its language, a small one follows
    it, and nothing changes suddenly in between.
    """
    point = lambda upto: F.floor(POINTS * upto / F.col("total") + 0.5)
    language = (_ranked(bins, ["lang"])
                .select(F.col("lang").alias("of_lang"), F.col("rate").alias("of_rate"), "bin",
                        ((point(F.col("upto")) - point(F.col("upto") - F.col("n")))
                         * (LANGUAGE_WEIGHT / POINTS)).alias("n")).where("n > 0"))
    sources = bins.select("lang", "source", "rate").distinct()
    shared = sources.join(language, F.col("lang").eqNullSafe(F.col("of_lang"))
                          & (F.col("rate") == F.col("of_rate")))
    own = bins.withColumn("n", F.col("n").cast("double"))
    return own.unionByName(shared.select(*own.columns))


def thresholds(measured: DataFrame) -> DataFrame:
    """The highest usual value of each rate, one row per language and source."""
    rates = F.explode(F.array(*(F.struct(F.lit(name).alias("rate"), (F.col(a) / F.col(b)).alias("v"))
                                for name, (a, b) in RATES.items())))
    bins = materialize(
        measured.where("n_words > 0").select("lang", "source", rates.alias("r"))
        .select("lang", "source", "r.rate", F.when(F.col("r.v") > LEAST_VALUE, F.ceil(
            F.log(F.col("r.v") / LEAST_VALUE) / F.log(F.lit(BIN_WIDTH)))).otherwise(0)
            .cast("int").alias("bin"))
        .groupBy("lang", "source", "rate", "bin").agg(F.count("*").alias("n")))
    value = F.when(F.col("bin") > 0, F.pow(F.lit(BIN_WIDTH), F.col("bin") - 0.5) * LEAST_VALUE) \
        .otherwise(0.0)
    at = lambda q: F.min(F.when(F.col("upto") >= q * F.col("total"), value))
    spread = F.greatest(F.col("high") - F.col("low"), F.create_map(
        *(F.lit(x) for item in LEAST_SPREAD.items() for x in item))[F.col("rate")])
    return (_ranked(_with_language(bins), ["lang", "source"]).groupBy("lang", "source", "rate")
            .agg(at(0.25).alias("low"), at(0.75).alias("high"))
            .select("lang", "source", "rate", (F.col("high") + REACH * spread).alias("most"))
            .groupBy("lang", "source").pivot("rate", list(RATES)).agg(F.first("most")))


def judge(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Measures of each document with ``base_failed`` and ``kept``, and the columns in ``keep``.

    ``base_failed``: fewer than 10 words, or over 20 % of them in repeated
    runs. ``kept``: not ``base_failed``, and no rate above the threshold of the
    document's language and source. Null languages and sources are groups of
    their own. One row for each input row; repeated rows get equal verdicts.
    Other columns are not read unless named in ``keep``.
    """
    measured = materialize(measures(docs, keep))
    limits = materialize(thresholds(measured)).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    fits = F.lit(True)
    for name, (a, b) in RATES.items():
        fits &= F.coalesce(F.col(a) / F.col(b) <= F.col(name), F.lit(True))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                          & F.col("source").eqNullSafe(F.col("of_source")), "left")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & fits)
            .drop("of_lang", "of_source"))


def drop_rejected(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with all their columns, whatever their names.

    Repeated rows stay or go together.
    """
    # Two hashes, never null, stand for a row, so that no text is stored on the way.
    key = [F.xxhash64("doc_id").alias("_id"), F.xxhash64(
        "text", F.isnull("lang"), "lang", F.isnull("source"), "source").alias("_content")]
    names = ["_id", "_content"]
    rejected = materialize(judge(docs.select("doc_id", "text", "lang", "source", *key), tuple(names))
                           .where("not kept").select(*names).distinct())
    return docs.select(F.struct("*").alias("row"), *key).join(rejected, names, "left_anti").select("row.*")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
