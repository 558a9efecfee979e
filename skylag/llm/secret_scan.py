"""Secret scanning with a ledger of texts already seen.

Every version of every document is addressed by the digest of its content.
The ledger records which contents were scanned under which version of which
rule, so a run scans only unseen pairs, and a text copied to many documents
is scanned once.  Findings are then joined back to all documents.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rule name: (version, pattern, group that must be long enough, least length).
#: Raise a version when its pattern changes; only that rule is then run anew.
RULES = {
    "assign": (1, r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               2, 8),
    "access": (1, r"AKIA[A-Z0-9]+", 0, 16),
    # Runs under 32 characters are skipped by the pattern itself, which finds the same runs.
    "hex": (1, r"[0-9a-f]{32,}", 0, 32),
}
LEDGER_SCHEMA = ("content binary, rule string, version int, "
                 "spans array<struct<start: long, end: long>>")


def find_spans(text: str, pattern: re.Pattern, group: int, least: int) -> list[dict[str, int]]:
    """Leftmost matches, in characters, whose ``group`` is long enough."""
    return [{"start": m.start(), "end": m.end()} for m in pattern.finditer(text)
            if m.end(group) - m.start(group) >= least]


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Stored scans, or an empty ledger where none has been written yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path) and len(files.listStatus(path)):
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def unseen_texts(texts: DataFrame, seen: DataFrame, rules: list[str]) -> DataFrame:
    """Each content once, with the rules still ``open`` for it; ``seen`` lists those done by content.

    Texts are grouped by their digest alone, the key of the ledger too, so they are shuffled only once.
    """
    done = F.coalesce("seen", F.array().cast("array<string>"))
    return (texts.dropDuplicates(["content"]).join(seen, "content", "left")
            .withColumn("open", F.array_except(F.array(*[F.lit(n) for n in rules]), done))
            .where(F.size("open") > 0))


def scan_unseen(texts: DataFrame, ledger: str, rules: dict = RULES) -> DataFrame:
    """Scan contents the ledger lacks, append them to it, and return the whole ledger.

    ``texts`` has ``content`` (digest) and ``text``; equal contents are scanned once.
    """
    spark = texts.sparkSession
    wanted = [(name, rule[0]) for name, rule in rules.items()]
    current = spark.createDataFrame(wanted, "rule string, version int")
    seen = (read_ledger(spark, ledger).join(F.broadcast(current), ["rule", "version"], "left_semi")
            .groupBy("content").agg(F.collect_set("rule").alias("seen")))
    unseen = unseen_texts(texts, seen, list(rules))

    def scan(values: pd.Series, open_rules: pd.Series) -> pd.Series:
        patterns = {name: (re.compile(p), group, least) for name, (_, p, group, least) in rules.items()}
        return pd.Series([[{"rule": name, "spans": find_spans(text, *patterns[name])} for name in names]
                          for text, names in zip(values, open_rules)], dtype=object)

    result = F.pandas_udf(scan, "array<struct<rule: string, spans: array<struct<start: long, end: long>>>>")
    (unseen.select("content", F.explode(result("text", "open")).alias("found"))
     .select("content", "found.*").join(F.broadcast(current), "rule")
     .select("content", "rule", "version", "spans").write.mode("append").parquet(ledger))
    return read_ledger(spark, ledger).join(F.broadcast(current), ["rule", "version"], "left_semi")


def find_secrets(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text",
                 rules: dict = RULES) -> DataFrame:
    """``(id, findings)``, one row per document.

    ``findings`` lists ``start``, ``end`` (characters, end exclusive) and
    ``rule``, sorted by start and then in the order of the rules.  Null texts
    count as empty and have none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = F.unhex(F.sha2(text, 256))
    scanned = scan_unseen(docs.select(content.alias("content"), text.alias("text")), ledger, rules)
    place = F.array_position(F.array(*[F.lit(name) for name in rules]), F.col("rule"))
    found = (scanned.where(F.size("spans") > 0)
             .select("content", F.explode("spans").alias("span"), place.alias("place"), "rule").distinct()
             .groupBy("content").agg(F.sort_array(F.collect_list(F.struct(
                 F.col("span.start").alias("start"), "place", F.col("span.end").alias("end"), "rule")))
                 .alias("findings")))
    none = F.array().cast("array<struct<start: long, place: int, end: long, rule: string>>")
    return (docs.select(F.col(id_col), content.alias("content")).join(found, "content", "left")
            .select(id_col, F.coalesce("findings", none).alias("findings")))
