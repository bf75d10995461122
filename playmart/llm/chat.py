"""Format conversations for supervised fine-tuning using only native Spark expressions.

A template defines each role's delimiters, which roles contribute to the loss, and the allowed role transitions.
A finite-state machine built from the template validates the turn order, and each turn is rendered as text
segments with a loss flag. Control strings in the text are escaped, so the output can be parsed unambiguously.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from playmart.operators.joins import skew_join
from playmart.operators.ordered import with_row_number
from playmart.scratch import materialize

ESCAPE = "\\"
ROLE_NAME = "{role}"
TURNS_PER_PART = 1024


@dataclass(frozen=True)
class Role:
    """A role's delimiters, allowed next roles and loss mask settings."""

    opening: str
    closing: str
    followed_by: tuple[str, ...] = ()
    loss: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format. Undeclared roles fall back to ``stranger``, with their name as ``{role}`` in its opening."""

    roles: Mapping[str, Role]
    stranger: Role
    first: tuple[str, ...]
    last: tuple[str, ...]
    controls: tuple[str, ...]
    beginning: str = ""

    def __post_init__(self):
        name_prefix, placeholder, name_suffix = self.stranger.opening.partition(
            ROLE_NAME
        )
        openings = [name_prefix, *(role.opening for role in self.roles.values())]
        closings = [
            name_suffix,
            self.stranger.closing,
            *(role.closing for role in self.roles.values()),
        ]
        referenced_roles = chain(
            self.first, self.last, *(role.followed_by for role in self.roles.values())
        )
        if not placeholder or not set(referenced_roles) <= set(self.roles):
            raise ValueError(
                "The template names an undeclared role, or gives strangers no name."
            )
        if any(len(control) < 2 or ESCAPE in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters, and none may be the escape."
            )
        if any(
            opening.startswith(other) for opening, other in permutations(openings, 2)
        ):
            raise ValueError("No opening may begin with another.")
        for closing in closings:
            overlaps_itself = any(
                closing.endswith(closing[:size]) for size in range(1, len(closing))
            )
            if (
                not any(control in closing for control in self.controls)
                or overlaps_itself
            ):
                raise ValueError(f"A text could imitate the marker {closing!r}.")

    def escape(self, text: Column) -> Column:
        """Double each escape character, and insert one after the first character of each control string."""
        pattern = "|".join(map(re.escape, (ESCAPE, *self.controls)))
        return regexp_replace(text, f"(?s)(?={pattern})(.)", "$1" + re.escape(ESCAPE))

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, f"(?s){re.escape(ESCAPE)}(.)", "$1")


INSTRUCT = ChatTemplate(
    roles={
        "system": Role("<<SYS>>\n", "\n<</SYS>>", followed_by=("user",)),
        "user": Role("[INST] ", " [/INST]", followed_by=("assistant",)),
        "assistant": Role(" ", "</s>", followed_by=("user",), loss=True),
    },
    stranger=Role("[ROLE]{role}[TEXT]", "[/TEXT]"),
    first=("system", "user"),
    last=("assistant",),
    controls=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "[ROLE]",
        "[TEXT]",
        "[/TEXT]",
    ),
    beginning="<s>",
)


def _chunk_turns(turns: DataFrame, size: int) -> DataFrame:
    """Group each conversation's turns into parts, with the previous part's last role in ``before``.

    Only multi-part conversations are assigned row numbers, using a distributed sort.
    """
    keys = ["conversation"]
    order_by = ["unnumbered", "turn", "role", "text"]
    df = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    long_convs = materialize(
        df.groupBy(*keys).count().filter(col("count") > size), "long-conversations"
    )
    turn_struct = struct(*order_by).alias("spoken")
    chunked = df.select(
        *keys, lit(0).cast("long").alias("part"), lit(True).alias("ends"), turn_struct
    )
    chunked = chunked.withColumn("before", lit(None).cast("string"))
    if not long_convs.isEmpty():
        numbered = with_row_number(skew_join(df, long_convs, keys), keys, order_by)
        part = floor((col("position") - 1) / size)
        is_last = col("position") == col("count")
        boundary_turns = numbered.filter((col("position") % size == 0) & ~is_last)
        chunked = (
            skew_join(chunked, long_convs, keys, "left_anti", counted_on=df)
            .unionByName(
                numbered.select(
                    *keys, part.alias("part"), is_last.alias("ends"), turn_struct
                ),
                True,
            )
            .unionByName(
                boundary_turns.select(
                    *keys, (part + 1).alias("part"), col("role").alias("before")
                ),
                True,
            )
        )
    return chunked.groupBy(col("conversation.conv_id"), "part").agg(
        sort_array(collect_list("spoken")).alias("turns"),
        F.max("before").alias("before"),
        F.max("ends").alias("ends"),
    )


def _validate_role_transitions(
    template: ChatTemplate, previous_role: Column, roles: Column
) -> Column:
    """Run the state machine and return its final ``state`` (the last role) and any transition ``violations``.

    After a violation, validation resumes from the observed role, so each error is reported only once.
    """

    def transition(acc: Column, role: Column) -> Column:
        state = acc["state"]
        allowed = when(state.isNull(), role.isin(*template.first))
        for name, role_spec in template.roles.items():
            allowed = allowed.when(state == name, role.isin(*role_spec.followed_by))
        violation = struct(state.alias("after"), role.alias("role"))
        violations = when(allowed, acc["violations"]).otherwise(
            array_append(acc["violations"], violation)
        )
        return struct(role.alias("state"), violations.alias("violations"))

    no_violations = array().cast("array<struct<after: string, role: string>>")
    return aggregate(
        roles,
        struct(previous_role.alias("state"), no_violations.alias("violations")),
        transition,
    )


def _segment(text: Column, loss: bool) -> Column:
    return struct(text.alias("text"), lit(loss).alias("loss"))


def _turn_segments(template: ChatTemplate, turn: Column) -> Column:
    def render(role: Role, opening: Column) -> Column:
        body = _segment(template.escape(turn["text"]), role.loss)
        return array(
            _segment(opening, False),
            body,
            _segment(lit(role.closing), role.loss_on_closing),
        )

    name_prefix, _, name_suffix = template.stranger.opening.partition(ROLE_NAME)
    segments = render(
        template.stranger,
        concat(lit(name_prefix), template.escape(turn["role"]), lit(name_suffix)),
    )
    for name, role in template.roles.items():
        segments = when(
            turn["role"] == name, render(role, lit(role.opening))
        ).otherwise(segments)
    return segments


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Each output row has ``conv_id``, ``part``, ``segments`` (text and loss flag pairs), ``formatted`` (the
    concatenated segments), ``violations`` (invalid role transitions), ``ends`` (whether this is the last part) and
    ``complete`` (whether it also ends with an allowed final role). Conversations with more than
    ``turns_per_part`` turns are split into parts numbered from 0, so no conversation has to fit in a single task.
    Concatenating the parts gives the full conversation.

    Invalid conversations are flagged but still formatted. Null text and roles are treated as empty strings. Null
    turn numbers sort last, ties are broken by role and text, and duplicate rows are kept as separate turns. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    bos_segment = _segment(
        when(col("part") == 0, template.beginning).otherwise(""), False
    )
    segments = flatten(transform("turns", lambda turn: _turn_segments(template, turn)))
    validated = _chunk_turns(turns, turns_per_part).withColumns(
        {
            "segments": F.filter(
                array_prepend(segments, bos_segment),
                lambda segment: segment["text"] != "",
            ),
            "machine": _validate_role_transitions(
                template, col("before"), col("turns.role")
            ),
        }
    )
    return validated.select(
        "conv_id",
        "part",
        "segments",
        array_join("segments.text", "").alias("formatted"),
        "machine.violations",
        "ends",
        (col("ends") & col("machine.state").isin(*template.last)).alias("complete"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse formatted text into an array of turns, each with its ``role`` and original ``text``."""
    name_prefix, _, name_suffix = map(
        re.escape, template.stranger.opening.partition(ROLE_NAME)
    )
    fallback_pattern = f"(?s){name_prefix}(.*?){name_suffix}(.*?){re.escape(template.stranger.closing)}"
    role_patterns = {
        name: f"(?s){re.escape(role.opening)}(.*?){re.escape(role.closing)}"
        for name, role in template.roles.items()
    }

    def parse(turn: Column) -> Column:
        def extract_field(pattern: str, group: int, name: str) -> Column:
            return template.unescape(regexp_extract(turn, pattern, group)).alias(name)

        parsed = struct(
            extract_field(fallback_pattern, 1, "role"),
            extract_field(fallback_pattern, 2, "text"),
        )
        for name, pattern in role_patterns.items():
            turn_struct = struct(
                lit(name).alias("role"), extract_field(pattern, 1, "text")
            )
            parsed = when(
                turn.startswith(template.roles[name].opening), turn_struct
            ).otherwise(parsed)
        return parsed

    turn_pattern = f"(?:^{re.escape(template.beginning)})?({'|'.join([*role_patterns.values(), fallback_pattern])})"
    return transform(regexp_extract_all(formatted, lit(turn_pattern), 1), parse)


def extract_loss_text(segments: Column) -> Column:
    """Concatenate and unescape the segments that contribute to the loss."""
    return ChatTemplate.unescape(
        array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )
