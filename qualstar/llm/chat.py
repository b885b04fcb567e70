"""Chat conversations as training texts with a loss mask.

A finite-state machine over the roles checks the order of turns. A declarative template says how
a turn is marked and whether its text counts towards the loss. Strings that control a model
are escaped inside the texts, so that no text can open or close a turn, and can be restored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written begin + role + line feed + text + end."""

    begin: str = "<|turn|>"
    end: str = "<|end|>"
    #: Roles whose texts the model learns to write.
    learned: tuple[str, ...] = ("assistant",)
    #: The role that may follow each state; the machine begins in "".
    moves: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    #: Control strings as patterns in two parts: the first character, and what follows it.
    controls: tuple[tuple[str, str], ...] = (("<", r"\|"), ("<", r"/?s>"), ("<", r"</?SYS>>"), (r"\[", r"/?INST\]"))


TEMPLATE = ChatTemplate()


def escape(text: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """Put a backslash after the first character of every control string; where text already has
    backslashes there, one more."""
    for first, rest in template.controls:
        text = F.regexp_replace(text, F.lit(rf"({first})(\\*)(?={rest})"), F.lit(r"$1$2\\"))
    return text


def unescape(text: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """Undo `escape`."""
    for first, rest in reversed(template.controls):
        text = F.regexp_replace(text, F.lit(rf"({first})(\\*)\\(?={rest})"), F.lit("$1$2"))
    return text


def format_chats(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """One row per conversation: conv_id, valid, segments and formatted.

    `turns` needs conv_id, turn, role and text; its other columns are ignored. Turns are ordered
    by number, then role and text, and repeated rows are repeated turns. A null role or text is
    empty. `segments` lists (text, loss) in order, and `formatted` is their texts in one string.
    `valid` says whether the machine accepts the order of roles; the others are formatted too.
    """
    role = F.regexp_replace(F.regexp_replace(F.coalesce("role", F.lit("")), r"\\", r"\\\\"), "\n", r"\\n")
    rows = turns.select(
        "conv_id",
        F.struct(F.col("turn"), escape(role, template).alias("role"), escape(F.coalesce("text", F.lit("")), template).alias("text")).alias("t"),
    )
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(t: Column) -> Column:
        no = F.lit(False)
        return F.array(
            segment(F.concat(F.lit(template.begin), t["role"], F.lit("\n")), no),
            segment(t["text"], t["role"].isin(*template.learned)),
            segment(F.lit(template.end), no),
        )

    allowed = F.array(*[F.lit(f"{state}\n{role}") for state, roles in template.moves.items() for role in roles])
    roles = F.transform("turns", lambda t: t["role"])
    # The state is the last role, or null once a move was not allowed.
    state = F.aggregate(roles, F.lit(""), lambda s, r: F.when(F.array_contains(allowed, F.concat(s, F.lit("\n"), r)), r))
    segments = F.flatten(F.transform("turns", written))
    return chats.select("conv_id", state.isNotNull().alias("valid"), segments.alias("segments")).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")
    )


def read_turns(formatted: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """The (role, text) of every turn of a formatted conversation, restored."""
    parts = F.split(formatted, "".join("\\" + c if not c.isalnum() else c for c in template.end))
    parts = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def restored(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part))
        role = unescape(F.substring(role, F.lit(len(template.begin) + 1), F.length(role)), template)
        role = F.regexp_replace(F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
        return F.struct(role.alias("role"), unescape(text, template).alias("text"))

    return F.transform(parts, restored)


def chat_digests(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """What can be read back from every formatted conversation: the number of turns, a digest of
    roles and texts, the length and digest of the text under the loss mask, and the length of
    the formatted string."""
    chats = format_chats(turns, template).withColumn("read", read_turns(F.col("formatted"), template))
    all_turns = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"], template)), "")
    return chats.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(all_turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
