"""Conversations as training text, with the parts that count for the loss marked."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written, which roles are learned and which role may follow which.

    A turn is ``open`` + role + ``middle`` + text + ``close``.  Inside roles
    and texts the control strings are replaced by ``escape`` and a digit, so a
    formatted conversation can always be read back.
    """

    open: str = "### "
    middle: str = ":\n"
    close: str = "</turn>\n"
    controls: tuple[str, ...] = ("###", "</turn>")
    escape: str = "\\"
    learned: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def escaped(self, text: Column) -> Column:
        for i, control in enumerate((self.escape, *self.controls)):
            text = F.replace(text, F.lit(control), F.lit(f"{self.escape}{i}"))
        return text

    def unescaped(self, text: Column) -> Column:
        for i, control in reversed([*enumerate((self.escape, *self.controls))]):
            text = F.replace(text, F.lit(f"{self.escape}{i}"), F.lit(control))
        return text


def first_error(roles: Column, template: Template) -> Column:
    """Position (from 0) of the first turn whose role may not come there, or NULL.

    A finite-state machine: the state is the last role, and a role outside
    the template's order leads to a state that nothing leaves.
    """
    steps = [F.lit(f"{a}>{b}") for a, following in template.order.items() for b in following]
    start = F.struct(F.lit("start").alias("state"), F.lit(0).alias("turn"))

    def step(at: Column, role: Column) -> Column:
        fits = F.array_contains(F.array(*steps), F.concat_ws(">", at["state"], F.coalesce(role, F.lit(""))))
        return F.when(fits, F.struct(role.alias("state"), (at["turn"] + 1).alias("turn"))).otherwise(
            F.struct(F.lit("error").alias("state"), at["turn"].alias("turn")))

    end = F.aggregate(roles, start, step)
    return F.when(end["state"] == "error", end["turn"])


def format_chats(turns: DataFrame, template: Template | None = None, conversation: str = "conv_id",
                 turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, segments, formatted, first_error and valid.

    ``segments`` is the text in pieces with a loss flag each; joined they give
    ``formatted``.  Turns are ordered by number, then role and text.  NULL
    roles and texts count as empty.  A conversation whose roles come in a wrong
    order is formatted too, with ``valid`` false and the first bad turn.
    Repeated rows are turns of their own; an empty table gives no rows.
    """
    t = template or Template()
    rows = turns.select(F.col(conversation).alias("id"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text")).alias("said"))
    chats = rows.groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def segment(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    pieces = F.flatten(F.transform("said", lambda s: F.array(
        segment(F.concat(F.lit(t.open), F.replace(t.escaped(s["role"]), F.lit("\n"), F.lit(t.escape + "n")),
                         F.lit(t.middle)), F.lit(False)),
        segment(t.escaped(s["text"]), s["role"].isin(*t.learned)),
        segment(F.lit(t.close), F.lit(False)))))
    wrong = first_error(F.transform("said", lambda s: s["role"]), t)
    return (chats.select(F.col("id").alias(conversation), pieces.alias("segments"), wrong.alias("first_error"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
            .withColumn("valid", F.col("first_error").isNull()))


def read_turns(formatted: Column, template: Template | None = None) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    t = template or Template()
    parts = F.split(formatted, r"\Q" + t.close + r"\E")

    def turn(part: Column) -> Column:
        head = F.substring_index(part, t.middle, 1)
        role = F.replace(F.substring(head, len(t.open) + 1, F.length(head)), F.lit(t.escape + "n"), F.lit("\n"))
        body = F.substring(part, F.length(head) + 1 + len(t.middle), F.length(part))
        return F.struct(t.unescaped(role).alias("role"), t.unescaped(body).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def learned_text(segments: Column, template: Template | None = None) -> Column:
    """All text under the loss mask, unescaped and joined."""
    t = template or Template()
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: t.unescaped(s["text"])), "")


def digests(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """Counts and SHA-256 digests of every formatted conversation, read back from the output.

    conv_id, n_turns, turns_sha256 (role and text of each turn, a line end
    after each), loss_chars, loss_sha256, formatted_chars, valid.
    """
    chats = format_chats(turns, template).withColumn("read", read_turns(F.col("formatted"), template))
    said = F.array_join(F.transform("read", lambda s: F.concat(s["role"], F.lit("\n"), s["text"], F.lit("\n"))), "")
    return chats.withColumn("learned", learned_text(F.col("segments"), template)).select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "valid")
