"""Chat formatting from every participant's perspective.

A dialogue of several speakers is rendered once for each of them: that speaker becomes the
assistant, the others are named users, and only the assistant's words are marked for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def rotate_perspectives(turns: DataFrame, *, section: int = 512) -> DataFrame:
    """One row per conversation, section and participant: conv_id, section, speaker, text and trained.

    ``turns`` has conv_id, turn, role (the speaker's name) and text.  ``trained`` lists the
    spans of ``text`` (code points, end exclusive) that the assistant learns: its words and the mark
    that ends its turn.  Speaker ``system`` sets the scene in every rendering and is no
    participant.  Dialogues are cut into sections of ``section`` turn numbers, so that the turns of an endless
    one never meet in one task.  Every participant gets a rendering of every section, also of those in
    which they are silent, and a section begins with what ``system`` said in earlier ones.

    A null speaker appears as the user ``unknown`` and gets no rendering.  Turns with the
    same number are ordered by speaker and text; those without a number form a section of
    their own, with a null number.  Null texts are empty.  Rows that repeat all four columns count once.
    A conversation without participants has no rows.  Other columns are neither read nor returned.
    """
    part = F.floor(F.col("turn") / section).alias("section")
    said = F.struct("turn", F.col("role").alias("name"), F.coalesce("text", F.lit("")).alias("text"))
    dialogues = turns.select("conv_id", part, said.alias("said")).groupBy("conv_id", "section").agg(
        F.array_sort(F.collect_set("said")).alias("said"))
    is_system = F.col("role") == "system"
    casts = turns.groupBy(F.col("conv_id").alias("of")).agg(
        F.collect_set(F.when(~is_system, F.col("role"))).alias("speakers"),
        F.array_sort(F.collect_set(F.when(is_system & F.col("turn").isNotNull(), said))).alias("scene"))
    earlier = F.filter("scene", lambda s: F.col("section").isNull() | (F.floor(s["turn"] / section) < F.col("section")))
    views = dialogues.join(casts, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "section", F.concat(earlier, "said").alias("said"), F.explode("speakers").alias("speaker"))

    def opening(s: Column) -> Column:
        name = F.coalesce(s["name"], F.lit("unknown"))
        role = F.when(name == F.col("speaker"), F.lit("assistant")).when(s["name"] == "system", F.lit("system")).otherwise(
            F.concat(F.lit("user name="), name))
        return F.concat(F.lit(TURN_START), role, F.lit("\n"))

    pieces = F.transform("said", lambda s: F.struct(
        opening(s).alias("opening"), F.concat(s["text"], F.lit(TURN_END)).alias("words"),
        F.coalesce(s["name"] == F.col("speaker"), F.lit(False)).alias("own")))

    def step(done: Column, p: Column) -> Column:
        start = done["at"] + F.length(p["opening"])
        end = start + F.length(p["words"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(p["own"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return views.select("conv_id", "section", "speaker", pieces.alias("pieces")).select(
        "conv_id", "section", "speaker",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["opening"], p["words"])), "").alias("text"),
        F.aggregate("pieces", begin, step, lambda x: x["spans"]).alias("trained"))


def rotated_conversations(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation, rendered from each participant's perspective."""
    return rotate_perspectives(spark.read.parquet(f"{base}/conversations.parquet"))
