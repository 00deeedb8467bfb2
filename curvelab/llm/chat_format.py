"""Format conversations as training text with a mask of what to learn.

A template states how a turn looks, which roles are learned and which role may
follow which.  The order of roles runs through a finite-state machine.  All of
it is column expressions; no Python runs on the rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INVALID = "invalid"
#: A role name that is not in the template must not end its header or a turn.
_ROLE_CODES = {"%": "%25", ":": "%3A", "<": "%3C"}


@dataclass(frozen=True)
class ChatTemplate:
    """How conversations are written.

    ``names`` are the labels of known roles; another role is written as ``@``
    and its own name.  ``steps`` maps a state and a role to the next state;
    a conversation is valid if it ends in one of ``final``.
    """

    before: str = "### "
    after_role: str = ": "
    end: str = "</turn>\n"
    names: dict[str, str] = field(default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant"})
    learned: tuple[str, ...] = ("assistant",)
    steps: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "asked", ("start", "user"): "user", ("asked", "user"): "user",
        ("user", "assistant"): "assistant", ("assistant", "user"): "user",
    })
    final: tuple[str, ...] = ("assistant",)

    @property
    def control(self) -> list[str]:
        """Strings that must not occur in a text: turn ends and headers."""
        return [self.end.strip(), *[self.before + n + self.after_role.strip() for n in self.names.values()]]


def escaped(text: Column, template: ChatTemplate) -> Column:
    """``text`` with its backslashes doubled and each control string broken by
    ``\\-`` after its first character."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for c in template.control:
        text = F.replace(text, F.lit(c), F.lit(f"{c[0]}\\-{c[1:]}"))
    return text


def unescaped(text: Column, template: ChatTemplate) -> Column:
    """The inverse of :func:`escaped`."""
    for c in template.control:
        text = F.replace(text, F.lit(f"{c[0]}\\-{c[1:]}"), F.lit(c))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def _lookup(pairs: dict[str, str], key: Column, default: Column) -> Column:
    value = default
    for k, v in pairs.items():
        value = F.when(key == k, F.lit(v)).otherwise(value)
    return value


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``).

    Returns ``conv_id``, ``segments`` (text and ``loss`` in order; together
    they are the formatted conversation), ``state`` (where the roles lead) and
    ``valid``.  Turns are ordered by ``turn``; equal ones by role and text,
    repeated rows all stay.  NULL text and role are empty.  A conversation with
    roles out of order is formatted like any other and marked as not valid.
    """
    free = F.col("t.role")
    for c, code in _ROLE_CODES.items():
        free = F.replace(free, F.lit(c), F.lit(code))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turn = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("t"))
    label = _lookup(template.names, F.col("t.role"), F.concat(F.lit("@"), free))
    segment = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    segments = F.array(
        segment(F.concat(F.lit(template.before), label, F.lit(template.after_role)), F.lit(False)),
        segment(escaped(F.col("t.text"), template), F.col("t.role").isin(*template.learned)),
        segment(F.lit(template.end), F.lit(False)),
    )
    rows = turn.select("conv_id", F.struct("t", segments.alias("segments")).alias("turn"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    steps = {f"{state} {role}": after for (state, role), after in template.steps.items()}
    state = F.aggregate("turns", F.lit("start"), lambda s, x: _lookup(steps, F.concat(s, F.lit(" "), x["t"]["role"]), F.lit(INVALID)))
    return whole.select(
        "conv_id", F.flatten(F.transform("turns", lambda x: x["segments"])).alias("segments"), state.alias("state")
    ).withColumn("valid", F.col("state").isin(*template.final))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"], template)), "")


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    quoted = lambda s: "".join(f"\\{c}" if re.match(r"[^\w\s]", c) else c for c in s)
    header = f"(?s)^{quoted(template.before)}(.*?){quoted(template.after_role)}(.*)$"
    labels = {label: role for role, label in template.names.items()}

    def turn(part: Column) -> Column:
        label = F.regexp_extract(part, header, 1)
        free = F.substring(label, 2, 1 << 30)
        for c, code in reversed(_ROLE_CODES.items()):
            free = F.replace(free, F.lit(code), F.lit(c))
        return F.struct(_lookup(labels, label, free).alias("role"), unescaped(F.regexp_extract(part, header, 2), template).alias("text"))

    parts = F.split(formatted, quoted(template.end))
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)
