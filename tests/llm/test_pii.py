"""Tests for PII detection. All addresses, numbers and usernames are synthetic."""

import random
import re
from collections import Counter

from tallywatch.llm.pii import DISCOVERED_KIND, BootstrapSettings, find_personal_data
from tests.helpers import to_multiset, make_df, get_executed_plan, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda v: all(int(octet) <= 255 for octet in v.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 12 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(extract_digits(v)) <= 15),
}


def find_seed_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (regex, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans_by_text(df):
    return {
        text: [tuple(span.values()) for span in spans]
        for text, spans in rows(df, "text", "spans")
    }


def count_discovered_values(texts, **settings):
    spans = collect_spans_by_text(
        find_personal_data(make_documents(texts), BootstrapSettings(**settings))
    )
    return Counter(
        text[start:end]
        for text in spans
        for kind, start, end in spans[text]
        if kind == DISCOVERED_KIND
    )


def test_seed_spans_match_reference_regexes():
    rng = random.Random(9)
    fragments = [
        *"a Z é 🙂 . . @ - _ + ( ) % 0 1 255 256 000000000007 99999999999 \n".split(
            " "
        ),
        " ",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "x@y.example",
        "10.0.0.1",
        "+1 (555) 555-0100",
        "1.2.3.4",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3_000)]
    actual = collect_spans_by_text(find_personal_data(make_documents(texts)))
    assert {
        span[0] for spans in actual.values() for span in spans
    } >= REFERENCE_PII_PATTERNS.keys()
    for text in texts:
        assert [
            span for span in actual[text] if span[0] != DISCOVERED_KIND
        ] == find_seed_spans(text)


def test_bootstrapping_learns_new_patterns_from_discovered_values():
    rng = random.Random(10)

    def add_random_context(phrase):
        return f"{generate_text(rng, 5)} {phrase} {generate_text(rng, 5)}"

    handles = [f"pat_{n}_x" for n in range(5)]
    texts = [add_random_context(f"Reach me at user{n}@mail.example") for n in range(20)]
    texts += [add_random_context(f"reach me at: {handle}") for handle in handles]
    texts += [
        add_random_context(f"my login is {handle}") for handle in [*handles, "kim_2077"]
    ]
    texts += [
        add_random_context("kim_2077"),
        add_random_context("reach me at 2024-03-17"),
        add_random_context("order 12345678"),
    ]
    texts += [add_random_context("2024-03-17") for _ in range(20)]
    first_iteration_counts = Counter(handles * 2)
    assert count_discovered_values(texts, max_turns=1) == first_iteration_counts
    assert count_discovered_values(texts) == first_iteration_counts + Counter(
        ["kim_2077"] * 2
    )


def test_learns_no_patterns_from_common_words_or_duplicates():
    rng = random.Random(11)
    texts = [
        f"{generate_text(rng, 3)} the user{n}@mail.example {generate_text(rng, 3)}"
        for n in range(20)
    ]
    texts += [
        f"the {generate_text(rng, 2)} the {generate_text(rng, 2)}" for _ in range(20)
    ]
    texts += ["write to one@mail.example"] * 50 + [
        "the part_1234",
        "write to part_5678",
    ]
    assert not count_discovered_values(texts)


def test_uses_only_high_precision_cues():
    texts = [f"API key: made_up_{n}" for n in range(3)] + [
        "token 1000001",
        "token 1000002",
    ]
    texts += ["a token of thanks"] * 5
    assert count_discovered_values(texts) == Counter(f"made_up_{n}" for n in range(3))


def test_handles_edge_case_rows():
    repetitive_text = f"{'a' * 300_000} {'1 ' * 100_000}x{'.b' * 100_000} {'7' * 100_000} {'a--' * 100_000} "
    docs = [
        (1, None),
        (2, ""),
        (3, "a@b.c"),
        (3, "a@b.c"),
        (3, "none"),
        (None, "é a@b.c"),
    ]
    docs += [(4, repetitive_text + "a@b.c"), (5, "a@b.c " * 20_000)]
    result_df = find_personal_data(
        with_conflicting_columns(make_df(DOCUMENT_SCHEMA, docs))
    )
    assert to_multiset(result_df, "doc_id", "text") == Counter(docs)
    for text, spans in collect_spans_by_text(result_df).items():
        assert spans == [
            ("email", *match.span()) for match in re.finditer(r"a@b\.c", text or "")
        ]
    assert_conflicting_columns_preserved(result_df)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
    assert find_personal_data(make_documents([])).isEmpty()
