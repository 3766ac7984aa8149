import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from tallywatch.functions.cells import (
    is_blank,
    plain_decimal,
    read_count,
    whole,
    with_thousands,
)
from tallywatch.functions.clock import hour_start, utc_date
from tallywatch.functions.labels import infer_date, strict_date
from tallywatch.functions.names import flag, hashtag, without_accents
from tallywatch.functions.text import drop_tag_if_long, render_template
from tallywatch.schemas import DECIMAL_TYPE
from tallywatch.session import overridden
from tests.helpers import TODAY, utc_timestamp, make_df, rows


def assert_maps(column_fn, expected: dict, input_type: str = "string"):
    input_df = make_df(f"x {input_type}", [(value,) for value in expected])
    actual = [value for (value,) in rows(input_df.select(column_fn(F.col("x"))))]
    assert dict(zip(expected, actual)) == expected


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def either_cast_mode(request, spark):
    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_daily_counts_ignore_every_plus_and_comma():
    counts = {
        "+1,234": 1234,
        "5+": 5,
        "1+2": 12,
        "1,5": 15,
        "4.5E+09": 4_500_000_000,
        "+": 0,
    }
    assert_maps(lambda cell: read_count(cell, "+,"), counts)


def test_home_counts_allow_a_plus_only_as_a_sign():
    counts = {"+1,234": 1234, "5+": 0, "1+2": 0, "1e+2": 100}
    assert_maps(lambda cell: read_count(cell, ","), counts)


def test_counts_preserve_sign_and_round_to_six_decimal_places():
    counts = {
        "-3": -3,
        " 2.7\t\n": Decimal("2.7"),
        ".4": Decimal("0.4"),
        "7.": 7,
        "0.0000005": Decimal("0.000001"),
        "-0.0000005": Decimal("-0.000001"),
        "0.00000049": 0,
        "9" * 32: int("9" * 32),
        "0" * 50 + "1": 1,
        "1e000002": 100,
    }
    assert_maps(read_count, counts)


def test_invalid_numbers_parse_as_zero():
    invalid_values = [
        None,
        "",
        " ",
        "\u00a05",
        "5\x00",
        "n/a",
        "8d",
        "1 200",
        "1_000",
        "NaN",
        "Infinity",
    ]
    invalid_values += [
        "٣",
        "0x10",
        ".",
        "-",
        "1e",
        "1" + "0" * 32,
        "1e999999999",
        "1e-999999999",
    ]
    assert_maps(read_count, dict.fromkeys(invalid_values, 0))


def test_count_parsing_matches_python_decimal_on_random_strings():
    def parse_decimal(text):
        try:
            number = Decimal(text.replace(",", ""))
            return number.quantize(Decimal("1e-6"), ROUND_HALF_UP, Context(prec=38))
        except InvalidOperation:
            return 0

    rng = random.Random(1)
    tokens = [*"0159", "000000", "4999999", "9" * 16, *"+-.,eE \t"]
    texts = {"".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(30_000)}
    assert_maps(
        lambda cell: read_count(cell, ","),
        {text: parse_decimal(text) for text in texts},
    )


def test_is_blank_handles_unicode_whitespace():
    assert_maps(
        is_blank,
        {"": True, " \t\n": True, "\u00a0\u2003": True, "x\n": False, None: None},
    )


def test_numbers_are_truncated_toward_zero():
    assert_maps(
        whole,
        {0.5: 0, 2.7: 2, -2.7: -2, 2**63 - 1: 2**63 - 1, 2**63: None},
        DECIMAL_TYPE,
    )
    expected = {
        1234.9: "1,234",
        -1234.9: "-1,234",
        -0.5: "0",
        10**20 + 1: f"{10**20 + 1:,}",
    }
    assert_maps(with_thousands, expected, DECIMAL_TYPE)


def test_plain_decimals_have_no_padding():
    expected = {
        1200: "1200",
        0: "0",
        -2: "-2",
        0.5: "0.5",
        "0.000001": "0.000001",
        None: None,
    }
    assert_maps(plain_decimal, expected, DECIMAL_TYPE)


def test_date_and_hour_truncation_use_utc():
    pre_epoch_day = date(1969, 12, 31)
    expected_dates = {
        utc_timestamp(time_str, day): day
        for time_str in ("00:00", "23:59:59.5")
        for day in (TODAY, pre_epoch_day)
    }
    assert_maps(utc_date, expected_dates, "timestamp")
    assert_maps(
        hour_start,
        {
            utc_timestamp("09:59:59.9"): utc_timestamp("09:00"),
            utc_timestamp("10:00"): utc_timestamp("10:00"),
        },
        "timestamp",
    )


def test_strict_date_parses_only_supported_formats():
    valid_labels = dict.fromkeys(
        ["2024-03-17", "3/17/2024", "03/17/2024", "3/17/24"], TODAY
    )
    invalid_labels = [
        None,
        "",
        "2/30/2024",
        "17/3/2024",
        "2024-3-17",
        "3/17",
        " 3/17/24",
        "3/17/24\n",
    ]
    invalid_labels += ["3/17/024", "0000-01-01", "2024-03-17T00:00", "2/29/23"]
    assert_maps(
        strict_date,
        valid_labels | dict.fromkeys(invalid_labels) | {"1/1/99": date(2099, 1, 1)},
    )


def test_dates_near_poll_date_round_trip():
    days = [TODAY + timedelta(days=n) for n in range(-180, 180)]
    strict_formats = ["{0}", "{0.month}/{0.day}/{0.year}", "{0:%m/%d/%y}"]
    assert_maps(
        strict_date, {fmt.format(day): day for fmt in strict_formats for day in days}
    )
    free_form_formats = [
        *strict_formats,
        "{0:%A, %d %B %Y}",
        "{0:%b} {0.day}",
        "{0.month}/{0.day}",
        "{0:%Y%m%d}",
    ]
    labels = {fmt.format(day): day for fmt in free_form_formats for day in days}
    assert_maps(lambda label: infer_date(label, F.lit(TODAY))["date"], labels)


def test_infer_date_parses_free_form_labels():
    today_labels = [
        "Mar 17",
        "17 March 2024",
        "March 17th, 2024",
        "Sun, 17 Mar 24",
        "17-Mar-24",
    ]
    today_labels += [
        "2024 Mar 17",
        "17th of March",
        "17MAR2024",
        "17/3/2024",
        "17.03.24",
        "3-17-2024",
    ]
    today_labels += [
        "2024/3/17",
        "20240317",
        "2024-03-17T08:30:00Z",
        "3/17/2024 8:30 pm",
        " 3/17 ",
    ]
    today_labels += ["17/3", "45368"]
    invalid_labels = [None, "", "next", "#VALUE!", "March", "Marketing 17"]
    invalid_labels += ["31/31/2024", "17", "12345", "Feb 30"]
    ambiguous_labels = {"3/4/2024": date(2024, 3, 4), "Dec 30": date(2023, 12, 30)}
    expected = (
        dict.fromkeys(today_labels, TODAY)
        | dict.fromkeys(invalid_labels)
        | ambiguous_labels
    )
    assert_maps(lambda label: infer_date(label, F.lit(TODAY))["date"], expected)


def test_hashtags_keep_only_letters():
    tags = {
        "Germany": "#germany",
        "Hong Kong": "#hongkong",
        " A 123 day at Hong Kong": "#adayathongkong",
        "1 2 3": "1 2 3",
        "Côte d'Ivoire": "#côtedivoire",
        "Co\u0302te": "#cote",
        "İzmir": "#izmir",
        "東京*": "#東京",
    }
    assert_maps(hashtag, tags)


def test_flag_emojis_and_accent_removal():
    assert_maps(flag, {"DE": "🇩🇪", "AZ": "🇦🇿", None: ""})
    assert_maps(
        without_accents, {"São Tomé": "Sao Tome", "Sa\u0303o": "Sao", "Việt": "Viet"}
    )


def test_drops_tag_only_when_text_exceeds_limit():
    expected = {
        "a #t. b": "a #t. b",
        "#t. #t. #tx #t.": "#tx #t.",
        "##t. t. 123": "#t. 123",
    }
    assert_maps(lambda text: drop_tag_if_long(text, F.lit("#t."), limit=7), expected)
    assert_maps(lambda text: drop_tag_if_long(text, F.lit(""), limit=1), {"a b": "a b"})


def test_renders_templates_and_rejects_unknown_placeholders():
    assert_maps(
        lambda x: render_template("100% {{of}} {name}, {name}", name=x),
        {"a": "100% {of} a, a"},
    )
    with pytest.raises(ValueError, match="nmae"):
        render_template("{nmae}", name=F.lit("a"))
