import json

from tallywatch.operators.messages import fan_out_to_channels, with_status_message
from tallywatch.schemas import COUNTRY_ALIASES, SHEETS
from tallywatch.settings import Wording
from tests.helpers import make_df, rows

ALERTS_SCHEMA = "sheet_id bigint, territory string, value bigint, total bigint"


def make_messages_df(alerts, sheets=(), wording=Wording()):
    aliases_df = make_df(COUNTRY_ALIASES, [("hongkong", "HK", "Hong Kong")])
    return with_status_message(
        make_df(ALERTS_SCHEMA, alerts), aliases_df, make_df(SHEETS, sheets), wording
    )


def test_renders_all_four_alert_templates():
    expected = {
        (1, "Mordor", 1, 1): "First case reported in  #mordor.",
        (1, "Mordor", 5, 5): "First 5 cases reported in  #mordor.",
        (
            1,
            "Mordor",
            1,
            5,
        ): "A new case reported today in  #mordor. Raises total to 5.",
        (
            1,
            "Mordor",
            2,
            5,
        ): "2 new cases reported today in  #mordor. Raises total to 5.",
        (
            1,
            "Mordor",
            2,
            1234,
        ): "2 new cases reported today in  #mordor. Raises total to 1,234.",
        (1, "HONG KONG*", 2000, 2000): "First 2,000 cases reported in 🇭🇰 #hongkong.",
        (
            1,
            "1 2 3",
            0,
            -4,
        ): "0 new cases reported today in  1 2 3. Raises total to -4.",
        (1, "Mordor", 1, None): None,
        (1, "Mordor", None, 1): None,
    }
    actual = rows(
        make_messages_df(expected), "sheet_id", "territory", "value", "total", "status"
    )
    assert {row[:4]: row[4] for row in actual} == expected


def test_header_and_footer_are_optional_and_message_is_not_truncated():
    footer = "#tag " * 60
    sheets = [
        (1, None, None, None, "Head", footer, "#tag", None),
        (2, None, None, None, None, "", None, None),
    ]
    alerts = [(sheet_id, "Avia", 1, 1) for sheet_id in (1, 2, 3)]
    messages_df = make_messages_df(alerts, sheets, Wording(first_case="{place}!"))
    assert dict(rows(messages_df, "sheet_id", "status")) == {
        1: f"Head\n\n #avia!\n\n{footer}",
        2: " #avia!\n\n",
        3: " #avia!",
    }


def test_partial_country_match_adds_flag_only_when_enabled():
    for flags_inside_names, status in (
        (False, " #hongkongsar"),
        (True, "🇭🇰 #hongkongsar"),
    ):
        templates = Wording(first_case="{place}", flags_inside_names=flags_inside_names)
        messages_df = make_messages_df([(1, "Hong Kong SAR", 1, 1)], wording=templates)
        assert rows(messages_df, "status") == [(status,)]


def test_channel_is_enabled_only_by_exact_string_true():
    config_values = ["true", "True", "true ", "1", "", None]
    sheets = [
        (n, None, chat_setting, "true", None, None, None, None)
        for n, chat_setting in enumerate(config_values)
    ]
    outbox_df = fan_out_to_channels(
        make_messages_df([(n, "Avia", 1, 1) for n in range(7)], sheets)
    )
    assert outbox_df.count() == 14
    assert set(rows(outbox_df.where("enabled"), "sheet_id", "channel")) == {
        (0, "chat"),
        *[(n, "social") for n in range(6)],
    }


def test_payload_json_round_trip():
    sheets = [
        (1, None, "true", "true", 'A "quoted" \\ header', "📊", None, "image.jpg")
    ]
    messages_df = make_messages_df([(1, "Hong Kong", 1, 1)], sheets)
    [(status,)] = rows(messages_df, "status")
    payloads = dict(rows(fan_out_to_channels(messages_df), "channel", "payload"))
    assert json.loads(payloads["chat"]) == {"text": status}
    assert json.loads(payloads["social"]) == {"status": status, "media": "image.jpg"}
