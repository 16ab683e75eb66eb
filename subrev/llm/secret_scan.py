"""Secret scanning over every historical version of a set of files.

The blob ledger addresses each version by the hash of its content. A scan looks
only at pairs of content and rule that the ledger has not seen, appends what it
finds, and joins the findings back to every path that holds the content. Running
it again over old and new versions scans the new content only; adding or
changing a rule rescans with that rule alone. Matching uses the JVM's regular
expressions inside column expressions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """A pattern, and the capture group that must reach ``min_chars`` characters.

    Matches are leftmost and do not overlap; one that is too short still uses up
    its characters.
    """

    kind: str
    pattern: str
    group: int
    min_chars: int

    @property
    def version(self) -> str:
        return hashlib.sha256(repr((self.kind, self.pattern, self.group, self.min_chars)).encode()).hexdigest()[:16]


# What counts as a secret: an assigned credential, a cloud access key id, a long hexadecimal token.
SECRET_RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}", 0, 24),
)

SPANS = "array<struct<start: int, rule: int, end: int, kind: string, version: string>>"
LEDGER_SCHEMA = f"blob string, rules array<string>, found {SPANS}"


def _find(text: Column, rule: SecretRule, position: int) -> Column:
    """All matches of a rule with their code-point spans.

    The text between the matches gives their positions: each match starts where
    the pieces and matches before it end.
    """
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    held = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    pieces = F.transform(F.split(text, rule.pattern, -1), lambda p: F.length(p))
    steps = F.arrays_zip(pieces.alias("gap"), F.transform(whole, lambda m: F.length(m)).alias("width"),
                         F.transform(held, lambda m: F.length(m)).alias("held"))
    none = F.array().cast(SPANS)
    walked = F.aggregate(
        F.filter(steps, lambda s: s["width"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda acc, s: F.struct(
            (acc["at"] + s["gap"] + s["width"]).alias("at"),
            F.when(s["held"] >= rule.min_chars, F.concat(acc["found"], F.array(F.struct(
                (acc["at"] + s["gap"]).alias("start"), F.lit(position).alias("rule"),
                (acc["at"] + s["gap"] + s["width"]).alias("end"), F.lit(rule.kind).alias("kind"),
                F.lit(rule.version).alias("version"))).cast(SPANS))).otherwise(acc["found"]).alias("found")))
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), walked["found"]).otherwise(none)


def _read_ledger(spark, path: str) -> DataFrame:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target):
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def scan_versions(versions: DataFrame, ledger: str, path: str = "path", text: str = "text",
                  rules: tuple[SecretRule, ...] = SECRET_RULES) -> DataFrame:
    """Scan what is new and return ``versions`` with ``blob`` and ``secrets``.

    ``ledger`` is a folder of the blob ledger; it is created by the first run and
    appended to by later ones, in one commit, so a run that dies leaves it as it
    was. One content is scanned once, however many paths hold it: only hashes and
    one path each are grouped, then the text of that path is fetched. A NULL text
    is empty content; NULL paths, repeated rows and
    other columns are kept, except that columns named blob or secrets are replaced.
    ``secrets`` lists (start, rule, end, kind, version) by start, then rule order,
    and is empty when nothing was found.
    """
    spark = versions.sparkSession
    wanted = F.array(*[F.lit(r.version) for r in rules])
    body = F.coalesce(F.col(text), F.lit(""))
    held = versions.select(F.coalesce(F.col(path).cast("string"), F.lit("")).alias("at"), body.alias("body"),
                           F.sha2(body.cast("binary"), 256).alias("blob"))
    known = _read_ledger(spark, ledger).select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(
        F.collect_set("rule").alias("known"))
    unseen = (
        held.groupBy("blob").agg(F.min("at").alias("at"))
        .join(known, "blob", "left")
        .select("blob", "at", F.array_except(wanted, F.coalesce("known", F.array().cast("array<string>"))).alias("todo"))
        .where(F.size("todo") > 0)
    )
    found = [F.when(F.array_contains("todo", rule.version), _find(F.col("body"), rule, position)).otherwise(
        F.array().cast(SPANS))
        for position, rule in enumerate(rules)]
    (held.join(unseen, ["blob", "at"])
     .select("blob", F.col("todo").alias("rules"), F.concat(*found).alias("found"))
     .write.mode("append").parquet(ledger))

    findings = (
        _read_ledger(spark, ledger).where(F.size("found") > 0).distinct()
        .select("blob", F.explode("found").alias("f")).where(F.col("f.version").isin(*[r.version for r in rules]))
        .distinct().groupBy("blob").agg(F.sort_array(F.collect_list("f")).alias("secrets"))
    )
    return versions.drop("secrets").withColumn("blob", F.sha2(body.cast("binary"), 256)).join(findings, "blob", "left").withColumn(
        "secrets", F.coalesce("secrets", F.array().cast(SPANS)))


def secrets_digest(found: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Counts per kind and the spans as ``kind:start:end``, with their SHA-256."""
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.col("secrets.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
              for rule in SECRET_RULES]
    return found.select(doc_id, *counts, F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"))


def redact_secrets(found: DataFrame, text: str = "text", mark: str = "[SECRET]",
                   rules: tuple[SecretRule, ...] = SECRET_RULES) -> DataFrame:
    """Replace every found span of ``text`` by ``mark``; rows without findings stay as they are."""
    def cut(acc: Column, s: Column) -> Column:
        inside = F.greatest(s["start"], acc["at"])
        return F.struct(
            F.greatest(s["end"], acc["at"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.concat(acc["out"], F.col(text).substr(
                acc["at"] + 1, inside - acc["at"]), F.lit(mark))).otherwise(acc["out"]).alias("out"))

    walked = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut)
    rest = F.col("_cut.out"), F.col(text).substr(F.col("_cut.at") + 1, F.length(text))
    return found.withColumn("_cut", F.when(F.size("secrets") > 0, walked)).withColumn(
        text, F.when(F.size("secrets") > 0, F.concat(*rest)).otherwise(F.col(text))).drop("_cut")
