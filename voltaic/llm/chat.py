"""Chat transcripts as training text, by a state machine over roles and a declarative template.

Everything is a column expression: the machine is a fold over the turns of a
conversation, the output an array of text segments with a loss flag each.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NAMED, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


@dataclass(frozen=True)
class ChatTemplate:
    """What stands around a turn, which roles are learnt, and which may follow which.

    ``follows`` maps a state to the roles allowed next; the state after a turn
    is its role, and the first state is ``start``.  ``ends`` are the roles that
    may close a conversation.
    """

    learnt: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    """``text`` without control strings: a backslash before each backslash and inside each ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def format_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: conv_id, valid, first_bad_turn, segments, formatted.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``segments`` is an array of (text, loss); joined they are ``formatted``.
    Turns are ordered by ``turn``, then role, then text, nulls first; repeated
    rows stay.  A null role or text is empty.  The state machine finds the
    place (from 0) of the first turn whose role may not follow (null if none);
    ``valid`` also asks for a permitted end.  Invalid conversations are
    formatted all the same, for the caller to keep or drop.  Rows with a null
    conv_id form one conversation; an empty table gives no rows.
    """
    template = template or ChatTemplate()
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    chats = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("turn").alias("at"), role.alias("role"), text.alias("text")))).alias("turns"))

    moves = F.create_map(*[F.lit(f"{state}>{after}") for state, roles in template.follows.items() for after in roles for _ in (0, 1)])
    begin = F.struct(F.lit("start").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("bad"))

    def move(seen: Column, turn: Column) -> Column:
        allowed = F.map_contains_key(moves, F.concat(seen["state"], F.lit(">"), turn["role"]))
        return F.struct(turn["role"].alias("state"), (seen["at"] + 1).alias("at"),
                        F.when(seen["bad"].isNull() & ~allowed, seen["at"]).otherwise(seen["bad"]).alias("bad"))

    def segment(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    def emit(turn: Column) -> Column:
        return F.array(segment(F.concat(F.lit(OPEN), escape(turn["role"]), F.lit(NAMED)), F.lit(False)),
                       segment(escape(turn["text"]), turn["role"].isin(*template.learnt)),
                       segment(F.lit(CLOSE + "\n"), F.lit(False)))

    end = F.aggregate("turns", begin, move)
    return (chats.select("conv_id", end.alias("end"), F.flatten(F.transform("turns", emit)).alias("segments"))
            .select("conv_id", (F.col("end.bad").isNull() & F.col("end.state").isin(*template.ends)).alias("valid"),
                    F.col("end.bad").alias("first_bad_turn"), "segments",
                    F.concat_ws("", F.col("segments.text")).alias("formatted")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    opened = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda part, at: at > 0)
    return F.transform(opened, lambda part: F.struct(
        unescape(F.substring_index(part, NAMED, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(part, NAMED, -1), CLOSE, 1)).alias("text")))


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.concat_ws("", F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])))


def describe_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Formatted conversations, digested as read back from the output.

    Per conversation: its number of turns, SHA-256 of role and text of all
    turns (a line end after each), length in code points and SHA-256 of the
    text under the loss mask, and the length of the formatted text.
    """
    read = (format_chats(turns, template)
            .select("conv_id", "valid", "first_bad_turn", F.length("formatted").cast("long").alias("formatted_chars"),
                    read_turns(F.col("formatted")).alias("turns"), learnt_text(F.col("segments")).alias("learnt")))
    lines = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       "formatted_chars", "valid", "first_bad_turn")
