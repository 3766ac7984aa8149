"""Format alert messages and fan them out to the chat and social channels."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.cells import with_thousands
from tallywatch.functions.names import hashtag
from tallywatch.functions.text import (
    alert_sentence,
    drop_tag_if_long,
    render_template,
    add_header_footer,
)
from tallywatch.operators.countries import find_countries_in_names, with_country
from tallywatch.operators.skew import skew_aware_join
from tallywatch.schemas import SHEET_KEY
from tallywatch.settings import DEFAULTS, MAX_MESSAGE_LENGTH, Wording
from tallywatch.sources.scratch import materialize

# Maps each channel to the column of the sheets table that enables it.
CHANNEL_SWITCHES = {"chat": "post_chat", "social": "post_social"}


def is_enabled(channel: str) -> Column:
    """Return whether a channel is enabled, which requires its setting to be exactly ``true``."""
    return F.col(CHANNEL_SWITCHES[channel]).eqNullSafe("true")


def with_status_message(
    alerts: DataFrame,
    aliases: DataFrame,
    sheets: DataFrame,
    templates: Wording = DEFAULTS.wording,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add each alert's message as ``status``, along with the settings of its sheet."""
    if templates.flags_inside_names:
        matches = find_countries_in_names(
            alerts.select("territory").toDF("rec_territory"), aliases, materialize_fn
        )
        flags = matches.select(F.col("rec_territory").alias("territory"), "flag")
        alerts_with_flags = skew_aware_join(alerts, flags, ["territory"])
    else:
        alerts_with_flags = with_country(alerts, aliases, "territory")
    place = F.concat("flag", F.lit(" "), hashtag(F.col("territory")))
    sentence = alert_sentence(F.col("value"), F.col("total"), F.col("place"), templates)
    return (
        skew_aware_join(alerts_with_flags, sheets, SHEET_KEY)
        .withColumn("place", place)
        .withColumn("sentence", sentence)
        .withColumn(
            "status",
            add_header_footer(
                F.col("status_header"), F.col("sentence"), F.col("status_footer")
            ),
        )
    )


def fan_out_to_channels(messages: DataFrame) -> DataFrame:
    """Expand :func:`with_status_message` output to one row per channel, with a JSON ``payload``.

    Rows for disabled channels are kept as a dry run, with ``enabled`` set to false.
    """
    status = F.col("status")
    media_path = F.col("media_path")

    def build_channel_message(
        channel: str, media: Column, *payload_fields: Column
    ) -> Column:
        return F.struct(
            F.lit(channel).alias("channel"),
            is_enabled(channel).alias("enabled"),
            media.alias("media"),
            F.to_json(F.struct(*payload_fields), {"ignoreNullFields": "false"}).alias(
                "payload"
            ),
        )

    chat = build_channel_message(
        "chat", F.lit(None).cast("string"), status.alias("text")
    )
    social = build_channel_message(
        "social", media_path, status, media_path.alias("media")
    )
    return messages.select("*", F.inline(F.array(chat, social)))


def format_posts(
    ledger: DataFrame,
    sheets: DataFrame,
    template: str,
    max_length: int = MAX_MESSAGE_LENGTH,
) -> DataFrame:
    """Render a single-line message from ``template`` for each post with a non-null value.

    The template may use ``{value}`` and ``{territory}``. If a message exceeds ``max_length``, its
    sheet's optional tag is removed. If it still does, it is marked ``too_long`` but not truncated.
    """
    value = F.col("rec_value")
    message = F.col("message")
    sentence = render_template(
        template, value=with_thousands(value), territory=F.col("rec_territory")
    )
    return (
        skew_aware_join(ledger.where(value.isNotNull()), sheets, SHEET_KEY)
        .withColumn(
            "draft", F.concat_ws(" ", "status_header", sentence, "status_footer")
        )
        .withColumn(
            "message", drop_tag_if_long(F.col("draft"), F.col("trim_tag"), max_length)
        )
        .select(
            F.col("id").alias("post_id"),
            message,
            F.length(message).alias("n_chars"),
            (message != F.col("draft")).alias("trimmed"),
            (F.length(message) > max_length).alias("too_long"),
        )
    )
