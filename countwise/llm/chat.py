"""Template-agnostic chat formatting with loss masks.

A template is a function from turns to text. It must be append-only: the output added by rendering
one more turn is that turn's span. Probing the template with two different single-character texts
locates the turn's content within its span. Spans are undefined for a template that rewrites earlier
output, for example by dropping old reasoning, so the result is flagged instead of masked wrongly.
"""

import re
from collections.abc import Callable, Sequence
from itertools import chain, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from countwise.llm.support.documents import valid_text
from countwise.llm.support.skew import with_group_aggregates
from countwise.operators.lookup import LookupTable
from countwise.operators.numbering import with_sorted_row_numbers
from countwise.sources.scratch import materialize

RENDERED_SCHEMA = (
    "formatted string, rewrites_history boolean, spans array<struct<"
    "role: string, start: long, stop: long, text_start: long, text_stop: long, loss: boolean>>"
)

# Opening and closing turn markers in the default template. Other role names are wrapped in tags.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
TURN_CLOSE = "[/TURN]"
CONTROL_STRINGS = [*chain(*ROLE_MARKERS.values()), ROLE_OPEN, ROLE_CLOSE, TURN_CLOSE]
CONTROL_PATTERN = re.compile("(" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")")


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]


def instruction_template(turns: Sequence[Turn]) -> str:
    """Render the default template, wrapping each turn's escaped text in its role markers."""
    segments = []
    for role, text in turns:
        opening, closing = ROLE_MARKERS.get(role) or (
            ROLE_OPEN + escape(role) + ROLE_CLOSE,
            TURN_CLOSE,
        )
        segments += [opening, escape(text), closing]
    return "".join(segments)


def parse_turns(formatted: str) -> list[Turn]:
    """Parse the output of :func:`instruction_template` back into turns."""
    role_by_marker = {closing: role for role, (_, closing) in ROLE_MARKERS.items()}
    segments = CONTROL_PATTERN.split(formatted)
    turns = []
    for content, marker in zip(segments[::2], segments[1::2], strict=False):
        if marker == ROLE_CLOSE:
            role_by_marker[TURN_CLOSE] = unescape(content)
        elif marker in role_by_marker:
            turns.append(Turn(role_by_marker[marker], unescape(content)))
    return turns


def escape(text: str) -> str:
    """Double existing backslashes, then insert one after each control string's first character."""
    return CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return re.sub(r"\\(.)", r"\1", text)


def format_conversations(
    turns: DataFrame,
    template: Template = instruction_template,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 128,
    independent_turns: bool = False,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    The result has ``conv_id``, ``part``, ``formatted``, ``rewrites_history`` and ``spans``. Each
    span holds the start and stop offsets of a turn and of its text, in code points. The loss mask
    covers the text of spans with ``loss`` set. If history was rewritten, ``spans`` is null.

    Since a turn may depend on all earlier turns, a conversation is rendered whole, with a null
    ``part``. Set ``independent_turns`` if the template only concatenates independently rendered
    turns; this is implied for the default template. Conversations longer than ``turns_per_part``
    are then split into numbered parts of that many turns, which are rendered in parallel.

    Null roles and text are treated as empty, and null ids form one conversation. Null turns sort
    first, ties are broken by role and text, and duplicate rows are kept. Empty input gives empty
    output.
    """
    rendered_type = StructType.fromDDL(RENDERED_SCHEMA)
    arrow_type = to_arrow_type(rendered_type)

    @F.arrow_udf(rendered_type)
    def render(conversations: pa.Array) -> pa.Array:
        turn_lists = (
            [Turn(t["role"], t["text"]) for t in rows.as_py()] for rows in conversations
        )
        return pa.array(
            [locate_turns(turn_list, template, loss_roles) for turn_list in turn_lists],
            arrow_type,
        )

    turn_struct = F.struct(
        "turn", valid_text("role").alias("role"), valid_text().alias("text")
    )
    messages_df = turns.select(
        "conv_id", turn_struct.alias("said"), F.lit(None).cast("long").alias("part")
    )
    if independent_turns or template is instruction_template:
        messages_df = _with_parts(messages_df, turns_per_part)
    grouped = messages_df.groupBy("conv_id", "part")
    parts_df = grouped.agg(F.sort_array(F.collect_list("said")).alias("turns"))
    rendered_df = parts_df.withColumn("rendered", render("turns"))
    return rendered_df.select("conv_id", "part", "rendered.*")


def locate_turns(
    turns: Sequence[Turn], template: Template, loss_roles: Sequence[str]
) -> dict:
    """Render successive prefixes of ``turns`` and derive each span from the appended output."""
    spans, previous = [], ""
    for index, (role, _) in enumerate(turns):
        current, start = template(turns[: index + 1]), len(previous)
        probes = [template([*turns[:index], Turn(role, char)]) for char in "ab"]
        if not all(output.startswith(previous) for output in (current, *probes)):
            return {
                "formatted": template(turns),
                "rewrites_history": True,
                "spans": None,
            }
        appended = [output[start:] for output in (current, *probes)]
        prefix_len = _common_prefix_length(appended)
        suffix_len = _common_prefix_length(
            [text[prefix_len:][::-1] for text in appended]
        )
        stop = len(current)
        spans.append(
            (
                role,
                start,
                stop,
                start + prefix_len,
                stop - suffix_len,
                role in loss_roles,
            )
        )
        previous = current
    return {"formatted": previous, "rewrites_history": False, "spans": spans}


def _common_prefix_length(texts: Sequence[str]) -> int:
    """Return the length of the longest common prefix of ``texts``."""
    columns = zip(*texts, strict=False)
    return sum(1 for _ in takewhile(lambda chars: len(set(chars)) == 1, columns))


def _with_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign ``part`` numbers to the turns of oversized conversations. Only those are ranked."""
    df = df.withColumn("key", F.to_json(F.array("conv_id")))
    oversized_keys_df = materialize(
        df.groupBy("key").count().where(F.col("count") > turns_per_part)
    )
    if oversized_keys_df.isEmpty():
        return df
    flagged_df = LookupTable.measure(
        oversized_keys_df, ["key"], F.lit(True), F.col("count")
    ).attach(df, "cut")
    # A unique id lets the sort distribute even identical rows across partitions.
    oversized_df = flagged_df.where("cut").withColumn(
        "id", F.monotonically_increasing_id()
    )
    numbered_df = with_sorted_row_numbers(
        materialize(oversized_df), "key", "said", "id"
    )
    ranked_df = with_group_aggregates(
        numbered_df, "key", "number", first=(F.min, "number")
    )
    split_df = ranked_df.withColumn(
        "part", F.floor((F.col("number") - F.col("first")) / turns_per_part)
    )
    return (
        flagged_df.where(F.isnull("cut"))
        .select(*df.columns)
        .union(split_df.select(*df.columns))
    )
