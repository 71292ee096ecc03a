"""Formats reply trees as conversations.

Messages name the message they answer.  A path from a first message to one that
nobody answered is a branch; the branches of a tree are ranked by the scores of
their messages, and each chosen one becomes a single text.

Ancestors are found by self-joins that double their reach: after n of them every
message knows the one 2^n steps up, so that the number of joins grows with the
logarithm of the longest branch only.

The text of a message is ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Inside
roles and texts every ``<|`` gets a backslash in between (``<\\|``), and one that
has backslashes there gets one more, so that no text can forge a turn and
reading restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgweave.session import shared_dir

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_chains(turns: DataFrame) -> DataFrame:
    """Messages of linear conversations (conv_id, turn, role, text): each turn answers the one before.

    Rows that tie in turn are ordered by role and text and all kept.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    nth = F.row_number().over(order).cast("long")
    return turns.select("conv_id", "role", "text", nth.alias("message_id")).select(
        F.col("conv_id").alias("tree_id"),
        "message_id",
        F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def _links(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """For n = 0, 1, ...: each message that has an ancestor 2^n steps up, and that ancestor (``up``).

    Also returns the messages whose ancestors never end, as they lead into a circle.
    """
    known = messages.select("tree_id", "message_id")
    parents = messages.select("tree_id", "message_id", F.col("parent_id").alias("up")).where("up IS NOT NULL")
    reach = parents.join(known.withColumnRenamed("message_id", "up"), ["tree_id", "up"], "left_semi")
    reach = reach.select("tree_id", "message_id", "up").checkpoint()
    levels = []
    before, size = None, reach.count()
    while size and size != before:  # where ancestors end, ever fewer messages have one so far up
        levels.append(reach)
        above = reach.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"))
        reach = reach.join(above, ["tree_id", "up"]).select("tree_id", "message_id", F.col("next").alias("up")).checkpoint()
        before, size = size, reach.count()
    endless = reach.select("tree_id", "message_id")
    return [level.join(endless, ["tree_id", "message_id"], "left_anti") for level in levels] if size else levels, endless


def branches(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """The messages of each tree's ``best`` branches (None: all): tree_id, leaf_id, rank, message_id, above.

    ``above`` counts the steps from the leaf up to the message.  A branch's
    score is the mean of its messages' scores, null counting as 0; ties go to
    the smaller leaf_id.
    """
    levels, endless = _links(messages)
    messages = messages.join(endless, ["tree_id", "message_id"], "left_anti")
    leaves = messages.select("tree_id", "message_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    if levels:
        answered = levels[0].select("tree_id", F.col("up").alias("message_id"))
        leaves = leaves.join(answered, ["tree_id", "message_id"], "left_anti")
    members = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("above"))
    for n, reach in reversed(list(enumerate(levels))):
        higher = members.join(reach, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("up").alias("message_id"), (F.col("above") + (1 << n)).alias("above")
        )
        members = members.union(higher).checkpoint()
    scores = messages.select("tree_id", "message_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    scored = members.join(scores, ["tree_id", "message_id"]).groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score"))
    order = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")
    ranked = scored.select("tree_id", "leaf_id", F.row_number().over(order).alias("rank"))
    if best is not None:
        ranked = ranked.where(F.col("rank") <= best)
    return members.join(ranked, ["tree_id", "leaf_id"]).select("tree_id", "leaf_id", "rank", "message_id", "above")


def format_conversations(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """One text per chosen branch of the reply trees in ``messages``.

    ``messages`` has tree_id, message_id (unique in its tree), parent_id (null
    for a first message), role, text and score.  Returns tree_id, leaf_id, rank,
    formatted, and loss_spans: where in it the assistant's texts lie, as
    start (from 0) and length in characters.

    Null roles and texts count as empty.  A message whose parent is missing
    begins a branch; messages that answer each other in a circle belong to no
    branch.  Null tree ids are one tree.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    shared_dir(messages.sparkSession)
    no_tree = F.col("tree_id").isNull()
    messages = messages.select(
        F.struct(no_tree.alias("none"), F.coalesce("tree_id", F.lit(0)).alias("id")).alias("tree_id"),
        "message_id", "parent_id", "role", "text", "score",
    )
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), escape(role), F.lit(SEPARATOR))
    turns = branches(messages, best).join(messages, ["tree_id", "message_id"]).select(
        "tree_id", "leaf_id", "rank", "above", (role == LEARNED_ROLE).alias("learned"), head.alias("head"), text.alias("body")
    )
    before = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    placed = turns.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head"))
    span = F.struct(F.col("start").cast("long").alias("start"), F.length("body").cast("long").alias("length"))
    turn = F.struct("start", F.concat("head", "body", F.lit(END)).alias("turn"))
    return placed.groupBy("tree_id", "leaf_id").agg(
        F.first("rank").alias("rank"),
        F.array_join(F.transform(F.array_sort(F.collect_list(turn)), lambda t: t["turn"]), "").alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("learned"), span))).alias("loss_spans"),
    ).select(F.when(~F.col("tree_id.none"), F.col("tree_id.id")).alias("tree_id"), "leaf_id", "rank", "formatted", "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    turns = F.slice(F.split(formatted, r"<\|im_end\|>", -1), F.lit(1), F.size(F.split(formatted, r"<\|im_end\|>", -1)) - 1)
    return F.transform(
        turns,
        lambda turn: F.struct(
            unescape(F.substring_index(F.substring(turn, len(START) + 1, 2**31 - 1), SEPARATOR, 1)).alias("role"),
            unescape(F.substring_index(turn, SEPARATOR, -1)).alias("text"),
        ),
    )


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, as it was before escaping."""
    return F.array_join(
        F.transform(loss_spans, lambda span: unescape(F.substring(formatted, span["start"].cast("int") + 1, span["length"].cast("int")))), ""
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, all read back from the formatted text.

    Returns conv_id, n_turns, turns_sha256 (of role, line end, text, line end
    per turn), loss_chars and loss_sha256 (of the text under the loss mask) and
    formatted_chars.
    """
    read = formatted.select(
        F.col("tree_id").alias("conv_id"),
        read_turns(F.col("formatted")).alias("turns"),
        read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
