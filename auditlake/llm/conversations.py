"""Conversations for training, formatted from trees of replies.

A message may have several replies, so a discussion is a tree and each path from
its root to a leaf is a possible conversation. Paths are ranked by the mean score
of their messages, and the best are written out as one text each.

The paths are found by self-joins that double the distance covered each time, on
ids and scores alone; only the chosen paths fetch their texts. Everything is a
DataFrame expression.

A turn is written as ``### role: text</turn>`` and a line feed. Inside texts and
roles, a backslash becomes ``\\b``, ``###`` becomes ``\\h`` and ``</turn>`` becomes
``\\t``, so that no text can imitate a turn and everything can be read back. In
roles, a colon becomes ``\\c`` too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.stored import stored

HEAD, END = "### ", "</turn>\n"


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


_CONTROL = [("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\t")]


def escape(text: Column) -> Column:
    """A text without any control string; null becomes empty."""
    return _replaced(F.coalesce(text, F.lit("")), _CONTROL)


def unescape(text: Column) -> Column:
    return _replaced(text, [(new, old) for old, new in reversed(_CONTROL)])


def _linked(messages: DataFrame) -> DataFrame:
    """(tree_id, message_id, up, score, leaf): each message with the one it replies to, if that is there and earlier."""
    own = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    above = own.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("there"))
    linked = own.join(above, ["tree_id", "parent_id"], "left").withColumn(
        "up", F.when(F.col("there") & (F.col("parent_id") < F.col("message_id")), F.col("parent_id")))
    answered = linked.where("up is not null").select("tree_id", F.col("up").alias("message_id"), F.lit(False).alias("leaf")).distinct()
    return linked.join(answered, ["tree_id", "message_id"], "left").select(
        "tree_id", "message_id", "up", "score", F.coalesce("leaf", F.lit(True)).alias("leaf"))


def _best_paths(messages: DataFrame, paths: int) -> DataFrame:
    """(tree_id, leaf_id, rank, above, message_id): every message on the best paths; above: steps up from the leaf."""
    steps = stored(_linked(messages).withColumn("n", F.lit(1)), "replies")
    leaps = [steps]
    while not steps.where("up is not null").isEmpty():
        # Only paths that haven't reached their root leap on; short trees are done after a few rounds.
        onward = steps.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("further"),
                              F.col("score").alias("more"), F.col("n").alias("n_more"))
        moved = steps.where("up is not null").join(onward, ["tree_id", "up"]).select(
            "tree_id", "message_id", F.col("further").alias("up"), (F.col("score") + F.col("more")).alias("score"),
            "leaf", (F.col("n") + F.col("n_more")).alias("n"))
        steps = stored(steps.where("up is null").union(moved), "replies")
        leaps.append(steps)
    order = Window.partitionBy("tree_id").orderBy((F.col("score") / F.col("n")).desc(), "message_id")
    found = steps.where("leaf").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= paths).select(
        "tree_id", F.col("message_id").alias("leaf_id"), "rank", F.lit(0).alias("above"), "message_id")
    for k, leap in enumerate(leaps[:-1]):  # a path's message at distance d is reached by the leaps in d's binary digits
        higher = found.join(leap.where("up is not null").select("tree_id", "message_id", "up"), ["tree_id", "message_id"])
        higher = higher.select("tree_id", "leaf_id", "rank", F.col("above") + (1 << k), F.col("up").alias("message_id"))
        found = stored(found.union(higher), "paths")  # each leap uses it twice, which would double the plan
    return found


def format_conversations(messages: DataFrame, paths: int = 1, learn_from: str = "assistant") -> DataFrame:
    """(tree_id, leaf_id, rank, formatted, loss_spans): the best paths of each tree as text.

    ``messages`` has ``tree_id``, ``message_id`` (integer, distinct in its tree, later messages larger), ``parent_id``,
    ``role``, ``text`` and ``score``; other columns don't matter. A message whose parent is null, missing or not earlier
    begins a tree of its own. A null score counts as 0; of equal paths the one whose leaf has the smaller id ranks first.
    Null roles and texts are written as empty ones.

    loss_spans are the places (start from 1, and length, in characters) of the texts with the role ``learn_from``, which
    training should learn to write.
    """
    chosen = _best_paths(messages, paths).join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
    head = F.concat(F.lit(HEAD), F.replace(escape(F.col("role")), F.lit(":"), F.lit("\\c")), F.lit(": "))
    pieces = chosen.select("tree_id", "leaf_id", "rank", "above", head.alias("head"), escape(F.col("text")).alias("body"),
                           F.coalesce(F.col("role") == learn_from, F.lit(False)).alias("learn"))
    size = F.length("head") + F.length("body") + len(END)
    before = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head") + 1)
    turn = F.struct("start", F.concat("head", "body", F.lit(END)).alias("turn"), F.length("body").alias("length"), "learn")
    turns = placed.groupBy("tree_id", "leaf_id", "rank").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return turns.select("tree_id", "leaf_id", "rank", F.array_join(F.col("turns.turn"), "").alias("formatted"), F.transform(
        F.filter("turns", lambda t: t.learn), lambda t: F.struct(t.start.alias("start"), t.length.alias("length"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    turns = F.split(formatted, END)
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)

    def turn(x: Column) -> Column:
        role = F.substring_index(x, ": ", 1)
        return F.struct(unescape(F.replace(F.substr(role, F.lit(len(HEAD) + 1)), F.lit("\\c"), F.lit(":"))).alias("role"),
                        unescape(F.substr(x, F.length(role) + 3)).alias("text"))
    return F.transform(turns, turn)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text that the loss spans cover, as it was before formatting."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s.start.cast("int"), s.length))), "")
