"""Chat formatting: conversations to marked-up text with a loss flag for every segment.

A declarative template names the marks around a turn, the roles whose text is learnt,
and the turn order as a finite-state machine over roles. Marks inside texts are escaped
by one more backslash (``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|``), so a formatted
conversation can always be read back, whatever its texts say.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



@dataclass(frozen=True)
class ChatTemplate:
    """Marks of a turn, learnt roles, and the roles that may follow each state.

    Every mark starts with ``<|``. A state is the last role; ``start`` is the first state.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    learnt: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    final: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    """The text with no ``<|`` left in it."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _valid_order(turns: Column, template: ChatTemplate) -> Column:
    """True if the roles take the machine from its start to a final state."""
    steps = [(F.lit(f"{state}\n{role}"), F.lit(role)) for state, roles in template.order.items() for role in roles]
    table = F.create_map(*chain.from_iterable(steps))
    end = F.aggregate(
        turns, F.lit("start"), lambda state, turn: F.coalesce(table[F.concat(state, F.lit("\n"), turn["role"])], F.lit(""))
    )
    return end.isin(*template.final)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: conv_id, valid (turn order) and segments of (text, loss).

    The formatted conversation is the segments' texts one after the other. ``turns`` has
    conv_id, turn, role and text; turns are sorted by turn, then role and text, and a null
    role or text counts as empty. Invalid conversations are formatted all the same. The
    turns of one conversation make one row and so must fit into a string of 2 GB.
    """
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.turn_start), escape(turn["role"]), F.lit(template.role_end))
        parts = [(head, F.lit(False)), (escape(turn["text"]), turn["role"].isin(*template.learnt))]
        parts.append((F.lit(template.turn_end), F.lit(False)))
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    return conversations.select(
        "conv_id",
        _valid_order(F.col("turns"), template).alias("valid"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Array of (role, text) read from a formatted conversation."""
    pieces = F.split(formatted, "\\Q" + template.turn_end + "\\E", -1)
    turns = F.transform(
        F.filter(pieces, lambda piece: piece != ""),
        lambda piece: F.split(F.substr(piece, F.lit(len(template.turn_start) + 1)), "\\Q" + template.role_end + "\\E", 2),
    )
    return F.transform(
        turns, lambda parts: F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))
    )


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What formatted conversations say when read back.

    Columns: conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of every
    turn), loss_chars and loss_sha256 (all text under the loss flag, unescaped),
    formatted_chars and valid.
    """
    texts = F.transform("segments", lambda s: s["text"])
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = formatted.select(
        "conv_id", "valid", F.array_join(texts, "").alias("formatted"), F.array_join(learnt, "").alias("learnt")
    )
    turns = read.withColumn("turns", read_turns(F.col("formatted"), template))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
