"""Convert chat event logs to training texts with loss masks, using only Spark SQL.

Events follow ``EVENT_SCHEMA``. The ``kind`` column determines how an event updates its message:

- ``message``, ``edit`` and ``regenerate`` replace any existing text;
- ``delta`` appends a streamed chunk;
- ``delete`` removes the message, including any late-arriving deltas.

Events are applied in ``seq`` order, nulls first. On ties, deltas are applied last, ordered by
text. Events with an unknown or null kind are ignored, and duplicate events count once. A message's
``turn`` and ``role`` are the latest non-null values among its events. Null ids are treated as
regular ids, and null texts and roles as empty strings. Extra columns are ignored, and empty input
produces empty output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.evaluation import bind_once
from tallywatch.llm.rows import semi_join, find_hot_keys, anti_join, empty_if_null

EVENT_SCHEMA = (
    "conv_id bigint, message_id bigint, seq bigint, kind string, turn bigint, role string, "
    "text string"
)
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")

# Messages in skewed conversations are pre-aggregated in blocks of this many sequence numbers.
SEQ_BLOCK_SIZE = 1_024

_MIN_SEQ = -(1 << 63)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, newline, text, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not (self.start.startswith("<|") and self.end.startswith("<|")):
            raise ValueError(
                "markers must begin with <|, which is what escaping breaks up"
            )


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """Return the final ``turn``, ``role`` and ``text`` per ``conv_id`` and ``message_id``."""
    non_skewed, skewed = _reconstruct_split_by_skew(events)
    return non_skewed.unionByName(skewed)


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Apply :func:`reconstruct_messages` followed by :func:`render_conversations`.

    Non-skewed conversations are shuffled only once.
    """
    non_skewed, skewed = (
        render_conversations(messages, template, turns_per_part)
        for messages in _reconstruct_split_by_skew(events)
    )
    return non_skewed.unionByName(skewed)


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Return the ``formatted`` text and ``loss_spans`` per ``conv_id`` and ``part``.

    Messages are ordered by turn (nulls last), role and text; duplicates are kept. Each span holds
    the ``start`` and ``end`` offsets, in code points, of a trained role's escaped text.

    By default each conversation becomes a single row with part 0, so it must fit in one task. Set
    ``turns_per_part`` to split larger conversations at multiples of that turn number.
    """
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    role = F.replace(escape(empty_if_null("role")), F.lit("\n"), F.lit("<\\n"))
    turns = messages.select(
        "conv_id",
        part.alias("part"),
        "turn",
        empty_if_null("role").alias("role"),
        F.concat(F.lit(template.start), role, F.lit("\n")).alias("head"),
        escape(empty_if_null("text")).alias("body"),
    )
    suffix = f"{template.end}\n"
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(F.col("turn").asc_nulls_last(), "role", "body")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    body_end = F.sum(F.length("head") + F.length("body") + len(suffix)).over(
        running_window
    ) - len(suffix)
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    segment = F.struct(
        "end",
        F.concat("head", "body", F.lit(suffix)).alias("text"),
        F.when(F.col("role").isin(*template.trained_roles), span).alias("span"),
    )
    return (
        turns.withColumn("end", body_end)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(segment)).alias("segments"))
        .select(
            "conv_id",
            "part",
            F.array_join("segments.text", "").alias("formatted"),
            F.array_compact("segments.span").alias("loss_spans"),
        )
    )


def escape(text: Column) -> Column:
    r"""Escape template markers by inserting a backslash into ``<|``.

    ``<\`` is escaped the same way so that the operation is reversible.
    """
    return F.regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Recover each turn's exact ``role`` and ``text`` from :func:`render_conversations` output."""

    def parse_turn(turn: Column) -> Column:
        lines = F.split(F.substr(turn, F.lit(len(template.start) + 1)), "\n", 2)
        role = F.replace(lines[0], F.lit("<\\n"), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(lines[1]).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, f"\\Q{template.end}\\E\n"), ""), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""

    # UTF-32 is fixed-width, so a span can be sliced without scanning the preceding text. Include
    # the preceding newline so that a leading U+FEFF is not decoded as a byte order mark.
    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = F.substring(
            encoded, 4 * span["start"] - 3, 4 * (span["end"] - span["start"] + 1)
        )
        return unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

    return bind_once(
        F.encode(formatted, "UTF-32"),
        lambda encoded: F.transform(
            loss_spans, lambda span: extract_span(encoded, span)
        ),
    )


def _reconstruct_split_by_skew(events: DataFrame) -> list[DataFrame]:
    """Return reconstructed messages as [non-skewed (partitioned by conversation), skewed]."""
    valid_events = events.where(F.col("kind").isin(*EVENT_KINDS)).select(
        "conv_id",
        "message_id",
        F.coalesce("seq", F.lit(_MIN_SEQ)).alias("seq"),
        "kind",
        "turn",
        "role",
        empty_if_null("text").alias("text"),
    )
    conv_id = F.col("conv_id")
    hot_keys = find_hot_keys(valid_events, conv_id, min_rows=SEQ_BLOCK_SIZE)
    non_skewed = anti_join(valid_events, conv_id, hot_keys).repartition(conv_id)
    skewed_blocks = _compact_events(
        semi_join(valid_events, conv_id, hot_keys),
        F.floor(F.col("seq") / SEQ_BLOCK_SIZE),
    )
    return [
        _compact_events(df).where("kind != 'delete'").drop("seq", "kind")
        for df in (non_skewed, skewed_blocks)
    ]


def _compact_events(events: DataFrame, *block_keys: Column) -> DataFrame:
    """Merge events into one equivalent event per message and block.

    The output can be compacted again, which allows two-stage aggregation.
    """

    def latest_non_null(name: str) -> Column:
        return F.max(F.when(F.col(name).isNotNull(), F.struct("seq", name)))[
            name
        ].alias(name)

    is_delta = F.col("kind") == "delta"
    aggregated = events.groupBy("conv_id", "message_id", *block_keys).agg(
        F.max("seq").alias("seq"),
        latest_non_null("turn"),
        latest_non_null("role"),
        F.max(F.when(~is_delta, F.struct("seq", "kind", "text"))).alias("restart"),
        F.sort_array(F.collect_set(F.when(is_delta, F.struct("seq", "text")))).alias(
            "deltas"
        ),
    )
    restart_seq = F.coalesce("restart.seq", F.lit(_MIN_SEQ))
    delta_texts = F.filter("deltas", lambda delta: delta["seq"] >= restart_seq)["text"]
    return aggregated.select(
        "conv_id",
        "message_id",
        "seq",
        F.coalesce("restart.kind", F.lit("delta")).alias("kind"),
        "turn",
        "role",
        F.concat_ws("", "restart.text", delta_texts).alias("text"),
    )
