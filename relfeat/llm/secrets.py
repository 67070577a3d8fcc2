"""Secret scans: credentials found on their own, and multipart credentials found by linking.

Patterns that are telling by themselves (assigned secrets, access keys, long hex strings) are
always reported.  Weaker candidates (user names, opaque tokens, service addresses) are only
reported when the parts that complete a credential stand within the same scope: an interval
join on text positions links identifiers, secrets and endpoints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relfeat.llm.text import bind
from relfeat.session import work_path

ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Weak candidates, by the part of a credential that they may be.
USER = r"""(?i:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}"""
# Long runs that mix at least two of lower case, upper case and digits, or that have the length of a secret access key.
OPAQUE = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20})(?:(?=[A-Z0-9+/_-]*[a-z])(?=[a-z+/_-]*[A-Z0-9])"
          r"|(?=[A-Z+/_-]*[0-9])(?=[0-9+/_-]*[A-Z]))[A-Za-z0-9+/_-]++={0,2}"
          r"|(?<![A-Za-z0-9+/])(?=[a-z+/]*[A-Z0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])")
ADDRESS = (r"""(?:https?|jdbc|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)[:a-z]*://[^\x20\x09-\x0D"'<>]+"""
           r"|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])")
# Kinds in the order in which spans with the same start are listed, with the part that each plays.
KINDS = {"assign": "secret", "access": "identifier", "hex": "secret",
         "user": "identifier", "opaque": "secret", "address": "endpoint"}
PATTERNS = {"assign": ASSIGNED, "access": ACCESS, "hex": HEX, "user": USER, "opaque": OPAQUE, "address": ADDRESS}
STRONG = ("assign", "access", "hex")
# The parts that have to stand nearby before a weak candidate is reported.
NEEDS = {"user": ("secret",), "opaque": ("identifier",), "address": ("identifier", "secret")}
SPAN = "array<struct<start:int,rank:int,end:int>>"
MARK = "\u0001"


def spans_of(text: Column, kind: str) -> Column:
    """Leftmost non-overlapping matches of a kind: start and end (exclusive) in code points, and the kind's rank.

    The matches are put between marks, so that the lengths of the pieces give the positions.
    A mark that the text already holds is first replaced by another control character, which
    no pattern tells from it.
    """
    pattern, rank = PATTERNS[kind], list(KINDS).index(kind)
    marked = F.regexp_replace(F.translate(text, MARK, "\u0002"), f"(?:{pattern})", f"{MARK}$0{MARK}")

    def step(done: Column, piece: Column) -> Column:
        end = done["at"] + F.length(piece)
        found = F.array(F.struct(done["at"].alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        wanted = done["inside"]
        if kind == "assign":  # what is assigned has six characters at least
            wanted = wanted & (F.length(F.regexp_extract(piece, pattern, 2)) >= 6)
        return F.struct(end.alias("at"), (~done["inside"]).alias("inside"),
                        F.when(wanted, F.concat(done["spans"], found)).otherwise(done["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.array().cast(SPAN).alias("spans"))
    placed = bind(F.split(marked, MARK), lambda pieces: F.when(
        F.size(pieces) > 1, F.aggregate(pieces, begin, step, lambda x: x["spans"])).otherwise(F.array().cast(SPAN)))
    return placed


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, by start and then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, *, scope: int = 300) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``strong`` and ``linked`` spans (start, rank of the kind in KINDS, end).

    Strong spans tell by themselves.  A weak candidate is linked if every part that it NEEDS
    starts within ``scope`` characters of it.  Spans of different kinds may overlap, but a weak
    candidate that overlaps a strong span says nothing new and is left out.  Null and empty
    texts have no spans; repeated rows get equal rows.  Columns other than doc_id and text are
    neither read nor returned.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    stored = work_path(spark, "secret-spans")
    # An opaque token that is part of a strong span, such as an access key, is no secret besides it.
    opaque = list(KINDS).index("opaque")
    apart = lambda w: (w["rank"] != opaque) | ~F.exists("strong", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"]))
    docs.select("doc_id", F.xxhash64("text").alias("version"),
                F.concat(*(spans_of(text, k) for k in STRONG)).alias("strong"),
                F.concat(*(spans_of(text, k) for k in NEEDS)).alias("weak")).withColumn(
        "weak", F.filter("weak", apart)).write.parquet(stored)
    found = spark.read.parquet(stored)

    # Interval join: parts meet in cells as wide as the scope, then by their distance. A cell
    # holds a bounded number of parts, since each takes several characters of the text.
    role = F.get(F.array(*map(F.lit, KINDS.values())), F.col("s.rank"))
    parts = found.filter(F.size("weak") > 0).select(
        "doc_id", "version", F.explode(F.concat("strong", "weak")).alias("s")).distinct().select(
        "doc_id", "version", "s", role.alias("role"), F.floor(F.col("s.start") / scope).alias("cell"))
    weak = parts.filter(F.col("s.rank") >= len(STRONG)).select("doc_id", "version", "cell", F.col("s").alias("w"))
    around = parts.withColumn("cell", F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)))
    overlaps = (F.col("s.rank") < len(STRONG)) & (F.col("s.start") < F.col("w.end")) & (F.col("w.start") < F.col("s.end"))
    seen = weak.join(around, ["doc_id", "version", "cell"]).filter(
        F.abs(F.col("s.start") - F.col("w.start")) <= scope).groupBy("doc_id", "version", "w").agg(
        F.max(overlaps).alias("known"), *(F.max(F.col("role") == r).alias(r) for r in ("identifier", "secret", "endpoint")))
    complete = F.lit(False)
    for kind, needs in NEEDS.items():
        all_there = F.col("w.rank") == list(KINDS).index(kind)
        for r in needs:
            all_there = all_there & F.col(r)
        complete = complete | all_there
    linked = seen.filter(complete & ~F.col("known")).groupBy("doc_id", "version").agg(
        F.array_sort(F.collect_list("w")).alias("linked"))
    return found.alias("f").join(
        linked.alias("l"), F.col("f.doc_id").eqNullSafe(F.col("l.doc_id")) & F.col("f.version").eqNullSafe(F.col("l.version")),
        "left").select("f.doc_id", "f.version", "strong", F.coalesce("linked", F.array().cast(SPAN)).alias("linked"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the strong spans, and the list of all spans."""
    found = find_secrets(spark.read.parquet(f"{base}/documents.parquet"))
    count = lambda kind: F.size(F.filter("strong", lambda s: s["rank"] == list(KINDS).index(kind))).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in STRONG), F.sha2(_listed(F.col("strong")), 256).alias("base_sha256"),
        _listed(F.concat("strong", "linked")).alias("spans"))


def redact_secrets(docs: DataFrame, *, scope: int = 300) -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``[secret]``, and n_chars, if there, recounted.

    Rows, columns and their order stay; null texts stay null.
    """
    found = find_secrets(docs, scope=scope).select(
        "doc_id", "version", F.array_sort(F.concat("strong", "linked")).alias("spans")).filter(F.size("spans") > 0)
    found = found.dropDuplicates(["doc_id", "version"]).select(F.struct("doc_id", "version").alias("__key"), "spans")
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    key = F.struct(F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("version"))
    joined = rows.join(found, key.eqNullSafe(F.col("__key")), "left")
    text = F.col("row.text")

    def step(done: Column, s: Column) -> Column:
        """Appends what lies between the last span and this one; overlapping spans merge."""
        apart = s["start"] >= done["at"]
        before = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(apart, F.concat(done["text"], before, F.lit("[secret]"))).otherwise(done["text"]).alias("text"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.when(F.col("spans").isNull(), text).otherwise(F.aggregate(
        "spans", begin, step, lambda x: F.concat(x["text"], F.substring(text, x["at"] + 1, F.length(text)))))
    cleaned = joined.select("row", clean.alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return cleaned.select(*(new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))
