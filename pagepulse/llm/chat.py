"""Chat transcripts from reply trees: choose branches, write them in a template, read them back.

A turn is written as ``### role: text</turn>`` and a line feed.  Inside roles
and texts the template's control strings are escaped, so that reading back
gives the same turns whatever the texts say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.session import stored

START, COLON, END = "### ", ": ", "</turn>\n"
#: Control strings and what stands for them inside texts.  The backslash comes first.
ESCAPES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\t"))
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def linear_replies(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Rows of linear conversations as a reply tree: each turn answers the one before.

    Every row is a turn, repeated rows too.  Rows follow the turn number, null
    first, then role and text.  Null roles and texts become empty.
    """
    order = Window.partitionBy(conversation).orderBy(F.col(turn), F.col("role"), F.col("text"))
    return turns.withColumn("node", F.row_number().over(order)).select(
        F.col(conversation).alias("tree"),
        "node",
        F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(0.0).alias("score"),
    )


def follow_replies(replies: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Length and score of the path from the root to each message, and jumps to the messages above it.

    Returns the messages that hang from a root (tree, node, length, score as a
    sum, leaf), and tables of tree, node, up, where ``up`` is 1, 2, 4, ...
    messages above.  Each round joins the table with itself and doubles the
    jump, so no path is ever stored and the number of rounds is the logarithm
    of the longest one.  A reply to a missing message starts a path of its own.
    Messages whose replies run in a circle have no root, and neither have
    messages whose tree is null (``format_conversations`` gives them a tree of
    their own).
    """
    nodes = replies.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known")).distinct()
    answered = nodes.select("tree", F.col("parent").alias("node")).filter(F.col("node").isNotNull()).distinct()
    ends = stored(
        nodes.join(known, ["tree", "parent"], "left")
        .join(answered.withColumn("answered", F.lit(True)), ["tree", "node"], "left")
        .select(
            "tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), F.lit(1).alias("length"), "score",
            F.col("answered").isNull().alias("leaf"),
        ),
        "replies",
    )
    rounds = max(1, ends.count()).bit_length()
    rooted, open_ends, jumps = ends.filter("up IS NULL"), ends.filter("up IS NOT NULL"), []
    while rounds and open_ends.limit(1).count():
        jumps.append(open_ends.select("tree", "node", "up"))
        above = rooted.unionByName(open_ends).select(
            "tree", F.col("node").alias("up"), F.col("up").alias("up2"), F.col("length").alias("length2"), F.col("score").alias("score2")
        )
        longer = open_ends.join(above, ["tree", "up"]).select(
            "tree", "node", F.col("up2").alias("up"), (F.col("length") + F.col("length2")).alias("length"),
            (F.col("score") + F.col("score2")).alias("score"), "leaf",
        )
        longer = stored(longer, "replies")
        rooted, open_ends = rooted.unionByName(longer.filter("up IS NULL")), longer.filter("up IS NOT NULL")
        rounds -= 1
    return rooted.drop("up"), jumps


def path_messages(leaves: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """Every message from the root to the given leaves (tree, branch, node), with its place: 0 is the leaf, -1 the one above.

    Every distance is one sum of powers of two, so taking each jump or leaving
    it, the longest first, meets every message above a leaf once.
    """
    found = leaves.select("tree", "branch", "node", F.lit(0).alias("place"))
    for level in reversed(range(len(jumps))):
        stay = F.struct("node", "place")
        jump = F.struct(F.col("up").alias("node"), (F.col("place") - (1 << level)).alias("place"))
        both = F.when(F.col("up").isNull(), F.array(stay)).otherwise(F.array(stay, jump))
        found = found.join(jumps[level], ["tree", "node"], "left").select("tree", "branch", F.inline(both))
    return found


def format_conversations(replies: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best paths of each tree as transcripts.

    ``replies`` has tree, node (unique in its tree), parent, role, text, score.
    Paths rank by their mean score, then by length, longer first, then by leaf.
    Messages without a tree make up one tree together.
    Returns tree, branch (1 is the best), formatted, and loss_mask: the spans of
    ``formatted`` (code points, end exclusive) that hold the assistant's texts.
    """
    # Joins never match a null, but they match structs that hold one.
    replies = replies.withColumn("tree", F.struct(F.col("tree").alias("id")))
    rooted, jumps = follow_replies(replies)
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("length")), F.desc("length"), "node")
    leaves = rooted.filter("leaf").withColumn("branch", F.row_number().over(order)).filter(F.col("branch") <= branches)
    head = F.concat(F.lit(START), F.replace(escape(F.coalesce("role", F.lit(""))), F.lit(":"), F.lit("\\c")), F.lit(COLON))
    body = escape(F.coalesce("text", F.lit("")))
    written = replies.select(
        "tree", "node", F.concat(head, body, F.lit(END)).alias("line"), F.length(body).alias("body"),
        F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("learned"),
    )
    so_far = Window.partitionBy("tree", "branch").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length("line")).over(so_far).cast("int") - len(END)
    turn = F.struct("place", "line", (F.col("end") - F.col("body")).alias("start"), "end", "learned")
    return (
        path_messages(leaves, jumps)
        .join(written, ["tree", "node"])
        .withColumn("end", end)
        .groupBy("tree", "branch")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .select(
            F.col("tree.id").alias("tree"),
            "branch",
            F.array_join(F.col("turns.line"), "").alias("formatted"),
            F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["start"], t["end"])).alias("loss_mask"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a transcript: an array of role and text."""
    pieces = F.split(formatted, END)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, COLON, 1)
        text = piece.substr(F.length(role) + len(COLON) + 1, F.length(piece))
        name = F.replace(role.substr(F.lit(len(START) + 1), F.length(role)), F.lit("\\c"), F.lit(":"))
        return F.struct(unescape(name).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def learned_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(
        F.transform(loss_mask, lambda s: unescape(formatted.substr(s["start"] + 1, s["end"] - s["start"]))), ""
    )
