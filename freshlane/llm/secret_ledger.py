"""Secret scans over every version of every file, each distinct content scanned once.

Contents are addressed by their SHA-256. The ledger is a table of findings by
content and rule version; a run scans only the pairs it does not hold yet,
appends them and joins the findings back to all paths with that content.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlane.llm.common import map_batches, stage

Span = tuple[str, int, int]
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----")
WEB_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")
KINDS = ("assign", "access", "hex", "private_key", "web_token")
BASE_KINDS = KINDS[:3]


def credential_spans(text: str) -> Iterator[Span]:
    """Assigned credentials of six characters or more, cloud access keys, long hexadecimal strings."""
    lowered = text.lower()
    if any(word in lowered for word in ("passw", "secret", "token", "apikey", "api_key")):
        yield from (("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6)
    if "AKIA" in text:
        yield from (("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20)
    yield from (("hex", *m.span()) for m in HEX.finditer(text))


def key_spans(text: str) -> Iterator[Span]:
    """Headers of private keys, and signed web tokens."""
    if "PRIVATE KEY-----" in text:
        yield from (("private_key", *m.span()) for m in PRIVATE_KEY.finditer(text))
    if "eyJ" in text:
        yield from (("web_token", *m.span()) for m in WEB_TOKEN.finditer(text))


# Rule versions. A changed rule gets a new name, so that old contents are scanned again by it alone.
RULES: dict[str, Callable[[str], Iterator[Span]]] = {"credentials-1": credential_spans, "keys-1": key_spans}
SPANS = "array<struct<kind: string, start: int, end: int>>"
LEDGER = f"blob string, rules string, spans {SPANS}"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Findings so far; none if the ledger does not exist yet."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_versions(
    versions: DataFrame, ledger: str, path_column: str = "path", text_column: str = "text",
    rules: dict[str, Callable[[str], Iterator[Span]]] | None = None,
) -> DataFrame:
    """Path, blob and all spans of every version, scanning only contents and rules new to the ledger.

    A null text counts as empty. Repeated rows, null paths and paths with several
    versions each keep their own row. ``ledger`` is a folder that runs share.
    """
    rules = rules or RULES
    spark = versions.sparkSession
    path, text = F.col(path_column), F.coalesce(F.col(text_column), F.lit(""))
    addressed = versions.select(path.alias("path"), text.alias("text")).withColumn("blob", F.sha2("text", 256))
    paths = stage(addressed.select("path", "blob"), "versions")
    known = read_ledger(spark, ledger)
    unseen = (
        paths.groupBy("blob").agg(F.min("path").alias("path"))
        .withColumn("rules", F.explode(F.array(*map(F.lit, rules))))
        .join(known.select("blob", "rules"), ["blob", "rules"], "left_anti")
        .groupBy("blob", "path").agg(F.collect_set("rules").alias("rules"))
    )
    unseen = stage(unseen.withColumnRenamed("blob", "wanted").withColumnRenamed("path", "at"), "unseen")
    one_text_each = addressed.join(
        unseen.hint("shuffle_hash"), F.col("path").eqNullSafe(F.col("at")) & (F.col("blob") == F.col("wanted"))
    ).select("blob", "rules", "text")

    def convert(rows: dict[str, list]) -> dict[str, object]:
        found = [
            (blob, name, [dict(zip(("kind", "start", "end"), span)) for span in rules[name](text)])
            for blob, names, text in zip(rows["blob"], rows["rules"], rows["text"]) for name in names
        ]
        return dict(zip(("blob", "rules", "spans"), map(list, zip(*found)))) if found else {"b": [], "r": [], "s": []}

    scanned = map_batches(one_text_each, convert, LEDGER)
    scanned.write.mode("append").parquet(ledger)
    findings = (
        read_ledger(spark, ledger).where(F.col("rules").isin(*rules) & (F.size("spans") > 0))
        .dropDuplicates(["blob", "rules"])
        .groupBy("blob").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )
    return paths.join(findings, "blob", "left").select(
        "path", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")
    )


def summarise(found: DataFrame) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans as text, per version."""
    rank = F.create_map(*(F.lit(x) for pair in zip(KINDS, range(len(KINDS))) for x in pair))
    ordered = F.array_sort(
        F.transform("spans", lambda s: F.struct(s["start"], rank[s["kind"]].alias("rank"), s["end"], s["kind"]))
    )

    def spelt(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind))

    base = F.filter("ordered", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.withColumn("ordered", ordered).select(
        F.col("path").alias("doc_id"),
        *(number_of(kind).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(spelt(base), 256).alias("base_sha256"),
        spelt(F.col("ordered")).alias("spans"), "blob",
    )
