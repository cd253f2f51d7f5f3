"""Group the spelling variants of a vocabulary.

Two words are near when one inserted, deleted or replaced letter turns one into
the other. Such an edit touches at most one of two bigrams that don't overlap, so
one of them stays. Bigrams are ordered from rare to common. The three rarest of a
word are its prefix, from which dynamic programming picks the two rarest that
don't overlap, its pivots. Of two near words, the one whose prefix ends earlier in
that order shares a pivot with the prefix of the other, at a place that the words'
lengths fix. Only pairs that meet there are verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tickwright.session import materialize

LETTERS = "[A-Za-zÀ-ÿ]+"
#: A shorter word may have too few bigrams for the search.
LEAST_LENGTH = 4


def letter_runs(docs: DataFrame, shortest: int = 1) -> DataFrame:
    """``doc_id`` and ``word`` of every run of at least ``shortest`` letters, with A-Z in lower case."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(
        "text", F.lit(f"{LETTERS[:-1]}{{{shortest},}}"), F.lit(0))).alias("word"))
    ascii_only = F.octet_length("word") == F.length("word")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return runs.select("doc_id", F.when(ascii_only, F.lower("word")).otherwise(
        F.translate("word", upper, lower)).alias("word"))


def count_words(words: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """``word`` and ``n`` of words of at least ``shortest`` letters that occur ``least`` times."""
    return (words.where(F.length("word") >= shortest).groupBy("word")
            .agg(F.count("*").alias("n")).where(F.col("n") >= least))


def _pivots(prefix: Column) -> Column:
    """The two bigrams of a prefix that don't overlap and have the least sum of counts."""
    gram = "struct<rank:struct<count:bigint,gram:string>,pos:int>"
    none = lambda kind: F.lit(None).cast(kind)
    pair = f"struct<cost:bigint,a:{gram},b:{gram}>"
    start = F.struct(none(gram).alias("free"), none(gram).alias("last"), none(pair).alias("best"))

    def step(done: Column, g: Column) -> Column:
        # ``free`` is the rarest bigram before the last one; the last may overlap with this.
        before = F.when(g["pos"] - done["last"]["pos"] >= 2, F.least(done["free"], done["last"])
                        ).otherwise(done["free"])
        both = F.when(before.isNotNull(), F.struct(
            (before["rank"]["count"] + g["rank"]["count"]).alias("cost"), before.alias("a"), g.alias("b")))
        return F.struct(F.least(done["free"], done["last"]).alias("free"), g.alias("last"),
                        F.least(done["best"], both).alias("best"))

    by_place = F.array_sort(prefix, lambda x, y: x["pos"] - y["pos"])
    return F.aggregate(by_place, start, step, lambda s: F.array(s["best"]["a"], s["best"]["b"]))


def prefixes(words: DataFrame) -> DataFrame:
    """Each word with its ``prefix`` (rank and place of its rarest bigrams), ``last`` rank and ``pivots``."""
    grams = words.select("word", "n", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("word") - 1),
        lambda i: F.struct(F.substring(F.col("word"), i, F.lit(2)).alias("gram"), i.alias("pos")))).alias("g")
    ).select("word", "n", "g.*")
    counts = grams.groupBy("gram").agg(F.count("*").alias("count"))
    ranked = (grams.join(counts, "gram").groupBy("word", "n").agg(F.array_sort(F.collect_list(F.struct(
        F.struct("count", "gram").alias("rank"), "pos"))).alias("all")))
    last = F.col("all")[2]["rank"]
    # Other places of the last bigram belong to the prefix as well.
    return (ranked.select("word", "n", last.alias("last"),
                          F.filter("all", lambda g: g["rank"] <= last).alias("prefix"))
            .withColumn("pivots", _pivots(F.col("prefix"))))


def near_pairs(words: DataFrame) -> DataFrame:
    """Every pair of near words once: ``a``, ``n_a``, ``b`` and ``n_b``."""
    indexed = materialize(prefixes(words))
    size = F.length("word")
    # One edit moves no bigram, or moves it with the change in length.
    places = F.array(*[F.struct((size + longer).alias("size"), F.lit(moved).alias("moved"))
                       for longer, moved in ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))])
    pivots = (indexed.select("word", "n", "last", F.explode("pivots").alias("g"), places.alias("places"))
              .select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("last").alias("last_a"),
                      "g", F.explode("places").alias("p"))
              .select("a", "n_a", "last_a", F.col("g.rank.gram").alias("gram"), F.col("p.size").alias("size"),
                      (F.col("g.pos") + F.col("p.moved")).alias("pos")))
    index = (indexed.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.col("last").alias("last_b"),
                            size.alias("size"), F.explode("prefix").alias("g"))
             .select("b", "n_b", "last_b", F.col("g.rank.gram").alias("gram"), "size", F.col("g.pos").alias("pos")))
    met = (pivots.join(index, ["gram", "size", "pos"])
           .where((F.col("last_a") <= F.col("last_b")) & (F.col("a") != F.col("b"))
                  & (F.levenshtein("a", "b", 1) == 1)))
    ordered = F.when(F.col("a") < F.col("b"), F.struct("a", "n_a", "b", "n_b")).otherwise(
        F.struct(F.col("b").alias("a"), F.col("n_b").alias("n_a"), F.col("a").alias("b"), F.col("n_a").alias("n_b")))
    return met.select(ordered.alias("p")).select("p.*").distinct()


def follow(forms: DataFrame) -> DataFrame:
    """The end of every chain of ``word`` and ``form``: ``word`` and ``root``.

    Each round doubles the length followed. Chains must not close.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("via"), F.col("root").alias("further"))
        after = materialize(roots.join(onward, roots.root == onward.via, "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = after.select("word", "root")
        if after.where("moved").isEmpty():
            return roots


def variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Link each word to the usual spelling that it is probably a variant of.

    ``words`` has a ``word`` and its count ``n``, as from ``count_words``; words
    are distinct and have ``LEAST_LENGTH`` letters or more, others are left out.
    Returns for each word ``n``, ``n_near`` (its near words), ``form`` (the near
    word of the greatest count, if that is at least ``times`` its own; of equal
    ones the first by code points), ``form_n`` (the form's count) and ``root``
    (the last word that forms lead to, or the word itself). ``times`` exceeds 1,
    so chains of forms end. Other columns are not read.
    """
    words = materialize(words.where(F.length("word") >= LEAST_LENGTH).select("word", "n"))
    pairs = materialize(near_pairs(words))
    sides = pairs.select(F.col("a").alias("word"), F.col("b").alias("other"), F.col("n_b").alias("n")).union(
        pairs.select("b", "a", "n_a"))
    near = sides.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(
        (-F.col("n")).alias("less"), F.col("other").alias("form"))).alias("top"))
    usual = -F.col("top.less") >= times * F.col("n")
    linked = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("top.form")).alias("form"), F.when(usual, -F.col("top.less")).alias("form_n")))
    roots = follow(linked.where("form is not null"))
    return linked.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
