"""Chat formatting: the best branches of reply trees as training conversations.

Messages name the message they reply to. Self-joins that double their reach each time
sum the scores on the way to the root and list every message of the chosen branches,
so a thread of a thousand turns takes ten joins. Each chosen branch becomes one string
in a marked-up chat template, with the spans that a model should learn to produce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

# Control strings of this and other common chat templates, after their first character.
CONTROL = r"(\|im_(?:start|end)\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, one more if it has some already; nulls become empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def branches(messages: DataFrame, best: int = 1) -> DataFrame:
    """The messages of each thread's ``best`` branches from root to leaf.

    ``messages`` has thread, id (unique in its thread), parent, role, text and score. Branches rank by mean
    score, then by the smaller leaf id. A parent that is null or missing makes its reply a root. Messages
    whose parents run in a circle have no root and are left out. Returns thread, leaf, rank, branch_score,
    step (1 at the root), role and text.
    """
    # Nulls inside a struct compare as equal, so a null thread is a thread of its own.
    nodes = messages.select(F.struct("thread").alias("tree"), "id", "parent", "role", "text",
                            F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")).checkpoint()
    known = nodes.select("tree", F.col("id").alias("parent"), F.col("id").alias("up"))
    reach = nodes.join(known, ["tree", "parent"], "left").select(
        "tree", "id", "up", F.col("score").alias("total"), F.lit(1).cast("long").alias("depth")).checkpoint()
    jumps = []
    longest = nodes.count()
    while reach.filter("up is not null").limit(1).count() and 1 << len(jumps) <= longest:
        jumps.append(reach)
        far = reach.select("tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"),
                           F.col("depth").alias("further"))
        # Messages that reached their root rest; only the others jump on, twice as far each time.
        moved = reach.filter("up is not null").join(far, ["tree", "up"]).select(
            "tree", "id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("depth") + F.col("further")).alias("depth"))
        reach = reach.filter("up is null").unionByName(moved).checkpoint()

    replied = nodes.select("tree", F.col("parent").alias("id")).distinct()
    leaves = reach.filter("up is null").join(replied, ["tree", "id"], "left_anti")
    leaves = leaves.withColumn("branch_score", F.col("total") / F.col("depth"))
    order = Window.partitionBy("tree").orderBy(F.desc("branch_score"), "id")
    chosen = leaves.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    path = chosen.select("tree", F.col("id").alias("leaf"), "rank", "branch_score", "id", F.col("depth").alias("step"))
    for k, jump in enumerate(jumps):
        higher = path.filter(F.col("step") > 1 << k).join(jump.select("tree", "id", "up"), ["tree", "id"])
        path = path.unionByName(higher.withColumn("id", F.col("up")).withColumn("step", F.col("step") - (1 << k)).drop("up")).checkpoint()
    return path.join(nodes, ["tree", "id"]).select("tree.thread", "leaf", "rank", "branch_score", "step", "role", "text")


def format_branches(paths: DataFrame) -> DataFrame:
    """One conversation per branch: thread, leaf, rank, turns, formatted and loss_spans.

    A turn is its role and its text between the template's marks. Control strings inside texts are
    escaped reversibly. A loss span is the start (from 1) and length in ``formatted`` of one assistant
    text. Null roles and texts are empty. A conversation is one string by nature, however long.
    """
    role = F.regexp_replace(F.regexp_replace(escape(F.col("role")), r"\\", r"\\\\"), "\n", r"\\n")
    header, body = F.concat(F.lit(START), role, F.lit("\n")), escape(F.col("text"))
    turn = paths.select(F.struct("thread").alias("tree"), "leaf", "rank", "step", "role", header.alias("header"), body.alias("body"))
    turn = turn.withColumn("piece", F.concat("header", "body", F.lit(END + "\n")))
    order = Window.partitionBy("tree", "leaf").orderBy("step")
    begin = F.sum(F.length("piece")).over(order) - F.length("piece") + F.length("header") + 1
    span = F.when(F.col("role") == "assistant", F.struct(begin.cast("int").alias("start"), F.length("body").alias("length")))
    joined = turn.withColumn("span", span).groupBy("tree", "leaf", "rank").agg(
        F.count("*").alias("turns"), F.sort_array(F.collect_list(F.struct("step", "piece"))).alias("pieces"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"))
    return joined.select("tree.thread", "leaf", "rank", "turns", F.array_join("pieces.piece", "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, unescaped: an array of role, text."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    whole = F.slice(pieces, 1, F.size(pieces) - 1)
    return F.transform(whole, lambda turn: F.struct(
        read_role(F.regexp_extract(turn, r"(?s)^<\|im_start\|>([^\n]*)", 1)).alias("role"),
        unescape(F.regexp_replace(turn, r"^[^\n]*\n", "")).alias("text")))


def read_role(role: Column) -> Column:
    plain = F.regexp_replace(F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
    return unescape(plain)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text that a model should learn to produce, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")


def linear_threads(turns: DataFrame) -> DataFrame:
    """Plain conversations as threads in which each row replies to the row before it.

    Takes conv_id, turn, role and text; every row counts, repeated ones too, in order of turn (null first),
    then role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order).cast("long")
    return turns.select(F.col("conv_id").alias("thread"), place.alias("id"), (place - 1).alias("parent"), "role", "text",
                        F.lit(0.0).alias("score"))
