"""Find secrets in every version of a set of texts, reading each version once.

A text is addressed by the digest of its content (its blob), so copies and
unchanged versions share an address. A ledger keeps which rule versions have
read which blobs and what they found. A scan reads only pairs of blob and rule
version that the ledger lacks, then joins all findings back to every row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tickwright.queries import job_folder
from tickwright.session import materialize
from tickwright.sources.storage import read_table
from tickwright.sources.tables import read_table as landed_table


class Rule(NamedTuple):
    """A kind of secret. Raise ``version`` with every change, so that old texts are read again."""
    kind: str
    version: int
    pattern: str
    #: A match counts if this group of the pattern has ``least`` characters or more.
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                      r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", 1, "AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, "[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[^-]{1,20000}-----END"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

_SCANNED = "blob binary, rules array<string>"
_FINDINGS = "blob binary, rule string, kind string, start long, end long"


def _name(rule: Rule) -> str:
    return f"{rule.kind}@{rule.version}"


def _matches(text: Column, rule: Rule) -> Column:
    """Each match in order: the characters before it since the last one, its own, and if it counts."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.slice(F.split(text, rule.pattern, -1), 1, F.size(found))
    group = lambda m: m if rule.group == 0 else F.regexp_extract(m, rule.pattern, rule.group)
    return F.when(text.rlike(rule.pattern), F.zip_with(between, found, lambda gap, m: F.struct(
        F.lit(_name(rule)).alias("rule"), F.lit(rule.kind).alias("kind"),
        F.length(gap).cast("long").alias("gap"), F.length(m).cast("long").alias("size"),
        (F.length(group(m)) >= rule.least).alias("counts"))))


def _read(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Findings of the rules named in ``rules`` in each text (columns blob, text, rules)."""
    per_rule = [F.when(F.array_contains("rules", _name(r)), _matches(F.col("text"), r)) for r in rules]
    found = (texts.select("blob", F.monotonically_increasing_id().alias("row"),
                          F.explode(F.array(*per_rule)).alias("matches"))
             .select("blob", "row", F.posexplode("matches").alias("i", "m"))
             .select("blob", "row", "i", "m.*"))
    upto = Window.partitionBy("row", "rule").orderBy("i").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("size")).over(upto)
    return (found.withColumn("end", end).where("counts")
            .select("blob", "rule", "kind", (F.col("end") - F.col("size")).alias("start"), "end"))


def update_ledger(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the blobs of ``docs`` (``doc_id``, ``text``, ``blob``) that some rule has not read yet.

    Returns the blobs that were read and the rules that read them. Findings are
    stored first; a scan stopped before it records its blobs reads them again.
    """
    spark = docs.sparkSession
    names = F.array(*[F.lit(_name(r)) for r in rules])
    seen = (read_table(spark, f"{ledger}/scanned", spark.createDataFrame([], _SCANNED).schema)
            .groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done")))
    # One row stands for all copies of a blob.
    blobs = docs.groupBy("blob").agg(F.min(F.struct("doc_id")).alias("holder"))
    unread = materialize(
        blobs.join(seen, "blob", "left")
        .select("blob", "holder.doc_id", F.array_except(names, F.coalesce("done", F.array().cast(
            "array<string>"))).alias("rules"))
        .where(F.size("rules") > 0))
    if unread.isEmpty():
        return unread.select("blob", "rules")
    mine = unread.select(F.col("blob").alias("b"), F.col("doc_id").alias("d"), "rules")
    texts = docs.join(mine, (F.col("blob") == F.col("b")) & F.col("doc_id").eqNullSafe(F.col("d")))
    _read(texts, rules).write.mode("append").parquet(f"{ledger}/findings")
    unread.select("blob", "rules").write.mode("append").parquet(f"{ledger}/scanned")
    return unread.select("blob", "rules")


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The secrets in every row of ``docs``, by way of the ledger stored in the folder ``ledger``.

    Returns ``doc_id`` and ``secrets``, an array of (start, end, kind) in order of
    start, then of the rules; places count code points and ``end`` is exclusive.
    Matches of one rule don't overlap; those of different rules may. Each row has
    a result: a null or empty text has no secrets, repeated rows have equal ones.
    Other columns are not read.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    own = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob"))
    update_ledger(own, ledger, rules)
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    found = (read_table(spark, f"{ledger}/findings", spark.createDataFrame([], _FINDINGS).schema)
             .where(F.col("rule").isin([_name(r) for r in rules]))
             .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct(
                 "start", order[F.col("kind")].alias("order"), "end", "kind"))).alias("found")))
    secrets = F.transform(F.coalesce("found", F.array()), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return own.select("doc_id", "blob").join(found, "blob", "left").select(
        "doc_id", secrets.alias("secrets"))


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the three basic kinds, and all places."""
    found = find_secrets(landed_table(spark, root, "documents"), job_folder(spark, "secret_ledger", root))
    basic = ("assign", "access", "hex")
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in basic],
                        F.sha2(_listed(of(*basic)), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
