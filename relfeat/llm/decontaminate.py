"""Benchmark decontamination by template canonicalisation.

Numbers, units and names are replaced with typed placeholders, so that a question keeps its
template when someone changes its figures.  Names are told by their capitals, so a second form of the
template leaves them as words, for texts in other letter case.  Windows of five template words are hash-joined with
those of the benchmark.  A text that holds most windows of an item is a hit if the slots of one occurrence are
consistent: what stands in place of a value of the item must be the same wherever that value occurs.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relfeat.llm.text import bind, following
from relfeat.session import materialize

WINDOW = 5
BROADCAST_ROWS = 2_000_000
# Common units of measure and currency that may follow a number.
UNITS = ("mm", "cm", "m", "km", "g", "kg", "mg", "t", "l", "ml", "s", "min", "h", "ms", "miles", "feet", "inches", "pounds",
         "hours", "minutes", "seconds", "days", "weeks", "years", "dollars", "euros", "cents", "percent", "degrees")


def template_windows(text: Column, values: bool = False) -> Column:
    """Hashes of the windows of a text's template, in two forms.

    In the plain form only numbers and units are slots, and letter case does not matter; in the other, capitalised words are
    slots too.  Windows without such words are the same in both and listed once.  With ``values`` they are structs of that
    hash ``h``, the position ``at`` of the first word, the hashes of the single words (``raw``), whether each is a ``slot``,
    and the ``forms`` (whether plain) that the window belongs to.  A window needs three ordinary words; placeholders
    alone would match anything.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def typed(words: Column) -> Column:
        """Per word: hash of its plain form, and whether it is a slot or a name; for values, also its own hash and position."""
        number = lambda w: (w >= "0") & (w < ":")
        pairs = F.arrays_zip(words.alias("w"), F.concat(F.array(F.lit("")), words).alias("before"))

        def form(p: Column) -> Column:
            low = F.lower(p["w"])
            return (F.when(number(p["w"]), F.lit("<number>"))
                    .when(number(p["before"]) & low.isin(*UNITS), F.lit("<unit>")).otherwise(low))

        def word(p: Column, i: Column) -> Column:
            return bind(form(p), lambda f: F.struct(
                F.xxhash64(f).alias("t"), f.startswith("<").alias("s"),
                (~f.startswith("<") & (F.substring(p["w"], 1, 1) != F.substring(f, 1, 1))).alias("name"),
                *([F.xxhash64(F.lower(p["w"])).alias("r"), i.alias("i")] if values else [])))

        return F.transform(F.slice(pairs, 1, F.greatest(F.size(words), F.lit(0))), word)

    def windows(typed: Column) -> Column:
        names = [f"k{j}" for j in range(WINDOW)]
        zipped = F.arrays_zip(*(following(typed, j).alias(n) for j, n in enumerate(names)))
        whole = F.slice(zipped, 1, F.greatest(F.size(typed) - WINDOW + 1, F.lit(0)))
        count = lambda z, *kinds: sum((z[n][k].cast("int") for n in names for k in kinds), F.lit(0))
        named = lambda z: reduce(or_, (z[n]["name"] for n in names))

        def window(z: Column, plain: bool) -> Column:
            h = F.xxhash64(*(z[n]["t"] if plain else F.when(z[n]["name"], F.xxhash64(F.lit("<name>"))).otherwise(z[n]["t"])
                             for n in names))
            if not values:
                return h
            forms = F.when(named(z), F.array(F.lit(True))).otherwise(F.array(F.lit(True), F.lit(False)))
            return F.struct(h.alias("h"), z[names[0]]["i"].alias("at"), F.array(*(z[n]["r"] for n in names)).alias("raw"),
                            F.array(*(z[n]["s"] if plain else z[n]["s"] | z[n]["name"] for n in names)).alias("slot"),
                            (forms if plain else F.array(F.lit(False))).alias("forms"))

        return F.concat(
            F.transform(F.filter(whole, lambda z: count(z, "s") <= WINDOW - 3), lambda z: window(z, True)),
            F.transform(F.filter(whole, lambda z: named(z) & (count(z, "s", "name") <= WINDOW - 3)), lambda z: window(z, False)))

    return bind(bind(words, typed), windows)


def contaminated(docs: DataFrame, benchmark: DataFrame, *, min_share: float = 0.8, min_consistent: float = 0.8) -> DataFrame:
    """Texts that hold items of a benchmark: doc_id, item_id, share, consistency and verbatim.

    ``share`` is the part of the item's distinct template windows that the text holds, in the form that finds more.
    ``consistency`` is the part of the item's slots whose values correspond one to one, in the text's best occurrence of the
    item, and ``verbatim`` tells whether every value of the item occurs in its place in an occurrence (where
    only the plain form finds the item, whether all its windows are there).  Items with fewer than ``WINDOW`` words, or
    only placeholders, cannot be matched.  Null and empty texts match nothing.  Rows that repeat a doc_id count as one
    text, and rows that repeat an item_id as one item.  Other columns are neither read nor returned.
    """
    items = materialize(benchmark.select("item_id", F.explode(template_windows(F.col("text"), values=True)).alias("x")).select(
        "item_id", "x.h", F.col("x.at").alias("item_at"), F.col("x.raw").alias("item_raw"), "x.slot",
        F.explode("x.forms").alias("plain")).dropDuplicates(["item_id", "plain", "h", "item_at"]))
    sizes = items.groupBy("item_id", "plain").agg(
        F.count_distinct("h").alias("windows"), (F.max("item_at") + WINDOW).alias("length"))
    hits = docs.select("doc_id", F.explode(template_windows(F.col("text"))).alias("h")).join(
        _small(items.select("item_id", "plain", "h").distinct()), "h")
    enough = F.col("n") >= min_share * F.col("windows")
    shares = materialize(hits.groupBy("doc_id", "item_id", "plain").agg(F.count_distinct("h").alias("n")).join(
        sizes, ["item_id", "plain"]).filter(enough).select(
        "doc_id", "item_id", "plain", "windows", "length", (F.col("n") / F.col("windows")).alias("share")))

    # A second look at the texts that were hit, for the values in their slots.  An occurrence is what starts at the same
    # word; or, if words were put in or left out, within the item's length (a cell of that width never holds two whole
    # copies, and of two grids half a cell apart one does not cut the copy); or else the text as a whole.
    texts = docs.select("doc_id", "text").join(_small(shares.select("doc_id").distinct()), "doc_id", "left_semi")
    start, length = F.col("at") - F.col("item_at"), F.col("length")
    places = [start, F.floor(start / length), F.floor(start / length + 0.5), F.lit(0)]
    filled = materialize(texts.select("doc_id", F.explode(template_windows(F.col("text"), values=True)).alias("x")).select(
        "doc_id", "x.h", "x.raw", "x.at").join(_small(items), "h").join(shares, ["doc_id", "item_id", "plain"]).select(
        "doc_id", "item_id", "plain", "share", "windows", "h", "slot", "item_raw", "raw", F.explode(F.array(*(
            F.struct(F.lit(k).alias("grid"), p.cast("long").alias("cell")) for k, p in enumerate(places)))).alias("place")))
    key = ["doc_id", "item_id", "plain", "place"]
    occurrences = filled.groupBy(*key, "share", "windows").agg(F.count_distinct("h").alias("n")).filter(enough)
    counts = filled.select(*key, F.explode(F.arrays_zip("slot", "item_raw", "raw")).alias("p")).filter(
        "p.slot").groupBy(*key, "p.item_raw", "p.raw").agg(F.count(F.lit(1)).alias("n"))
    agreement = counts.groupBy(*key, "item_raw").agg(
        F.max("n").alias("most"), F.sum("n").alias("all"), F.max(F.col("item_raw") == F.col("raw")).alias("same")).groupBy(
        *key).agg((F.sum("most") / F.sum("all")).alias("consistency"), F.min("same").alias("same"))
    return occurrences.join(agreement, key, "left").withColumns({
        "consistency": F.coalesce("consistency", F.lit(1.0)),
        "verbatim": F.coalesce("same", F.lit(True)) & (~F.col("plain") | (F.col("n") == F.col("windows")))}).filter(
        F.col("consistency") >= min_consistent).groupBy("doc_id", "item_id").agg(
        F.max("share").alias("share"), F.max("consistency").alias("consistency"), F.max("verbatim").alias("verbatim"))


def _small(rows: DataFrame) -> DataFrame:
    """``rows``, to be broadcast if they are few, as benchmarks and hits mostly are."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold questions of the benchmark, word for word or with other values."""
    return contaminated(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
