"""Format chat turns as training texts with loss spans, using only native Spark expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    flatten,
    isnull,
    length,
    lit,
    overlay,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from loadstone.llm.frames import (
    keeps_only_result,
    let,
    skew_aware_join,
    materialize,
    with_global_rank,
    text_or_empty,
    with_exclusive_prefix_sum,
)

_MESSAGES_TYPE = "array<struct<role:string,parts:array<string>>>"
_SPANS_TYPE = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers for rendering a message as ``open role body text close``, with ``join`` between merged turns.

    Within roles and texts, these markers and the ``reserved`` strings are escaped by inserting a backslash
    after their first character. Strings that already look escaped get an additional backslash. All other
    text is unchanged, so removing one backslash restores the original.
    """

    open: str = "[INST]"
    body: str = "[/INST]"
    join: str = "[MORE]"
    close: str = "</s>"
    reserved: tuple[str, ...] = ("<s>",)

    def __post_init__(self):
        controls = self._controls()
        first_chars = {control[:1] for control in controls}
        for index, control in enumerate(controls):
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} is too short, holds a backslash or can overlap a marker"
                )
            if any(
                other.startswith(control)
                for other in controls[:index] + controls[index + 1 :]
            ):
                raise ValueError(f"{control!r} is the start of another control string")

    def escape(self, text: Column) -> Column:
        """Escape all control strings in the text."""
        return regexp_replace(text, self._after_head(""), r"\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``, restoring the original text."""
        return regexp_replace(text, self._after_head(r"\\"), "")

    def _controls(self) -> tuple[str, ...]:
        return (self.open, self.body, self.join, self.close, *self.reserved)

    def _after_head(self, pattern: str) -> str:
        """Build a regex matching ``pattern`` after the first character of a control string, escaped or not."""
        return "|".join(
            rf"(?<={_escape_regex(control[0])}){pattern}(?=\\*+{_escape_regex(control[1:])})"
            for control in self._controls()
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: tuple[str, ...] = ("assistant",),
    turns_per_segment: int = 1024,
) -> DataFrame:
    """Render conversation turns as training texts with loss spans.

    Input columns: ``conv_id, turn, role, text``.
    Output columns: ``conv_id, segment, is_whole, n_messages, text, loss_spans, continued_role``.

    Turns are collected and sorted, consecutive turns with the same role are merged into one message, and
    the messages are concatenated. ``loss_spans`` holds a zero-based, half-open code point range for the
    text of each turn whose role is in ``loss_roles``, excluding markers.

    A conversation with at most ``turns_per_segment`` turns produces one row with ``is_whole`` set. Longer
    ones are split into segments of that many turns, regardless of turn numbering, to distribute them across
    tasks. Segments are numbered from 0, and concatenating them in order reproduces the full text exactly.
    A message that crosses a segment boundary is counted in the segment where it starts. The next segment
    begins with the join marker and stores the message's role in ``continued_role``, which is otherwise
    null. Spans are relative to each segment's text.

    Null roles and texts are treated as empty. Turn numbers are only used for ordering, with nulls last and
    ties broken by role and text. Duplicate rows are kept, and null IDs form a single conversation. Other
    columns are ignored, texts are never truncated, and empty input returns an empty DataFrame.
    """
    if turns_per_segment < 1:
        raise ValueError("turns_per_segment must be positive")
    role = text_or_empty("role").alias("role")
    text = text_or_empty().alias("text")
    entry = struct(isnull("turn").alias("late"), "turn", role, text)
    segments = _split_into_segments(
        turns.select("conv_id", entry.alias("entry")), turns_per_segment
    )
    messages_df = segments.withColumn(
        "messages", _group_turns_into_messages(col("turns"), template)
    )
    continues_previous = col("role_before").eqNullSafe(element_at("turns", 1)["role"])
    continues_in_next = col("role_after").eqNullSafe(element_at("turns", -1)["role"])

    def render_message(message: Column, index: Column) -> Column:
        header = concat(lit(template.open), message["role"], lit(template.body))
        return concat(
            when((index == 0) & continues_previous, template.join).otherwise(header),
            array_join(message["parts"], template.join),
            when((index == F.size("messages") - 1) & continues_in_next, "").otherwise(
                template.close
            ),
        )

    return messages_df.select(
        "conv_id",
        "segment",
        "is_whole",
        (F.size("messages") - continues_previous.cast("int")).alias("n_messages"),
        array_join(transform("messages", render_message), "").alias("text"),
        _compute_loss_spans(
            col("messages"), continues_previous, template, loss_roles
        ).alias("loss_spans"),
        when(continues_previous, col("role_before")).alias("continued_role"),
    )


def parse_turns(
    text: Column,
    template: ChatTemplate = ChatTemplate(),
    continued_role: Column | None = None,
) -> Column:
    """Parse formatted text back into its original turns, as an array of ``role, text`` structs.

    A segment of a split conversation may start mid-message, so pass its ``continued_role`` as well.
    """
    if continued_role is not None:
        header = concat(
            lit(template.open), template.escape(continued_role), lit(template.body)
        )
        text = coalesce(overlay(text, header, 1, len(template.join)), text)

    def parse_message(fields: Column) -> Column:
        role = template.unescape(substr(fields[0], lit(len(template.open) + 1)))
        return transform(
            split(fields[1], _escape_regex(template.join)),
            lambda part: struct(
                role.alias("role"), template.unescape(part).alias("text")
            ),
        )

    messages = array_remove(split(text, _escape_regex(template.close)), "")
    return flatten(
        transform(
            messages,
            lambda message: let(
                split(message, _escape_regex(template.body)), parse_message
            ),
        )
    )


def extract_loss_texts(
    text: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract and unescape the text covered by each loss span."""
    return transform(
        spans,
        lambda span: template.unescape(
            substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _split_into_segments(entries: DataFrame, size: int) -> DataFrame:
    """Group ``conv_id, entry`` rows into ``conv_id, segment, is_whole`` with up to ``size`` sorted ``turns``.

    ``role_before`` and ``role_after`` hold the roles of the turns adjacent to the segment, or null if none.
    """
    oversized_ids = materialize(
        entries.groupBy("conv_id").count().filter(col("count") > size).drop("count")
    )
    unsplit_entries = skew_aware_join(entries, oversized_ids, ["conv_id"], "left_anti")
    unsplit_df = unsplit_entries.groupBy("conv_id").agg(
        sort_array(collect_list("entry")).alias("turns")
    )
    unsplit_df = unsplit_df.withColumns(
        {"segment": lit(0).cast("long"), "is_whole": lit(True)}
    )
    unsplit_df = unsplit_df.withColumns(
        dict.fromkeys(["role_before", "role_after"], lit(None).cast("string"))
    )
    if oversized_ids.isEmpty():
        return unsplit_df
    split_df = _cut(
        skew_aware_join(entries, oversized_ids, ["conv_id"], "left_semi"), size
    )
    return unsplit_df.unionByName(split_df.withColumn("is_whole", lit(False)))


@keeps_only_result
def _cut(entries: DataFrame, size: int) -> DataFrame:
    """Assign turn positions with a distributed sort and collect the ``turns`` of each ``segment``.

    A sort cannot distribute identical rows across tasks, so they are deduplicated before sorting and
    expanded again within their segments. A turn at a segment boundary is also sent to the adjacent
    segment with zero copies, to supply its ``role_before`` or ``role_after``.
    """
    entry_counts = entries.groupBy(struct("conv_id", "entry").alias("key")).agg(
        count("*").alias("copies")
    )
    ranked_df = with_global_rank(entry_counts, "key").select(
        "key.*", "copies", "block", "rank"
    )
    offsets_df = with_exclusive_prefix_sum(
        ranked_df, "start", col("copies"), ["conv_id"], "block", ["rank"]
    )
    segment_id = expr(
        f"explode(sequence(greatest(start - 1, 0) div {size}, (start + copies) div {size}))"
    )
    segment_copies = expr(
        f"int(least(start + copies, (segment + 1) * {size}) - greatest(start, segment * {size}))"
    )
    runs = sort_array(
        collect_list(struct("start", "entry", segment_copies.alias("copies")))
    )
    turns = flatten(
        transform(runs, lambda run: array_repeat(run["entry"], run["copies"]))
    )
    role_before = expr(
        f"max(entry.role) FILTER (WHERE start < segment * {size}) AS role_before"
    )
    role_after = expr(
        f"max(entry.role) FILTER (WHERE start + copies > (segment + 1) * {size}) AS role_after"
    )
    segments = offsets_df.withColumn("segment", segment_id).groupBy(
        "conv_id", "segment"
    )
    return segments.agg(turns.alias("turns"), role_before, role_after).filter(
        F.size("turns") > 0
    )


def _group_turns_into_messages(turns: Column, template: ChatTemplate) -> Column:
    """Escape sorted turns and merge consecutive turns with the same role into one multi-part message."""

    def to_message(turn: Column) -> Column:
        parts = array(template.escape(turn["text"]))
        return struct(template.escape(turn["role"]).alias("role"), parts.alias("parts"))

    def merge_or_append(messages: Column, message: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        merged = last.withField("parts", concat(last["parts"], message["parts"]))
        updated = concat(F.slice(messages, 1, F.size(messages) - 1), array(merged))
        return when(last["role"] == message["role"], updated).otherwise(
            concat(messages, array(message))
        )

    return aggregate(
        transform(turns, to_message), array().cast(_MESSAGES_TYPE), merge_or_append
    )


def _compute_loss_spans(
    messages: Column,
    continues_previous: Column,
    template: ChatTemplate,
    loss_roles: tuple[str, ...],
) -> Column:
    """Compute the span in the rendered text of each message part whose role is in ``loss_roles``."""

    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("at"), spans.alias("spans"))

    def get_header_length(message: Column) -> Column:
        return len(template.open) + length(message["role"]) + len(template.body)

    def accumulate_message(state: Column, message: Column) -> Column:
        def accumulate_part(acc: Column, part: Column) -> Column:
            end = acc["at"] + length(part)
            updated_spans = concat(
                acc["spans"], array(struct(acc["at"].alias("start"), end.alias("end")))
            )
            spans = when(message["role"].isin(*loss_roles), updated_spans).otherwise(
                acc["spans"]
            )
            return make_state(end + len(template.join), spans)

        return aggregate(
            message["parts"],
            make_state(state["at"] + get_header_length(message), state["spans"]),
            accumulate_part,
            lambda acc: make_state(
                acc["at"] - len(template.join) + len(template.close), acc["spans"]
            ),
        )

    # A continued message starts with the join marker instead of a header.
    start = when(
        continues_previous, len(template.join) - get_header_length(messages[0])
    ).otherwise(0)
    return aggregate(
        messages, make_state(start, array().cast(_SPANS_TYPE)), accumulate_message
    )["spans"]


def _escape_regex(text: str) -> str:
    """Quote text as a Java regex literal. The text must not contain a backslash."""
    return rf"\Q{text}\E"
