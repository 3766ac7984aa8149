"""Column expressions for rendering message text."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.functions.cells import with_thousands
from tallywatch.settings import MAX_MESSAGE_LENGTH, Wording


def render_template(template: str, **fields: Column) -> Column:
    """Render a template such as ``"{value} new cases"``, filling its fields from columns."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is None:
            continue
        if name not in fields:
            raise ValueError(f"template field {name!r} is not one of {sorted(fields)}")
        parts.append(fields[name])
    return F.concat(*parts)


def alert_sentence(
    value: Column, total: Column, place: Column, templates: Wording
) -> Column:
    """Render the alert template that matches the integer daily ``value`` and the place's ``total``.

    Return null if either number is null.
    """
    fields = {
        "value": with_thousands(value),
        "total": with_thousands(total),
        "place": place,
    }
    is_single, is_first = value == 1, value == total
    return (
        F.when(is_single & is_first, render_template(templates.first_case, **fields))
        .when(is_single & ~is_first, render_template(templates.one_more, **fields))
        .when(is_first, render_template(templates.first_cases, **fields))
        .when(~is_first, render_template(templates.several_more, **fields))
    )


def add_header_footer(
    header: Column, sentence: Column, footer: Column, separator: str = "\n\n"
) -> Column:
    """Add an optional header and footer to a sentence. Return null if the sentence is null."""
    return F.when(
        sentence.isNotNull(), F.concat_ws(separator, header, sentence, footer)
    )


def drop_tag_if_long(
    text: Column, tag: Column, limit: int = MAX_MESSAGE_LENGTH
) -> Column:
    """Remove each ``tag`` and its trailing space if the text exceeds ``limit``; never truncate."""
    shortened = F.replace(text, F.concat(tag, F.lit(" ")))
    return F.when((F.length(text) > limit) & (tag != ""), shortened).otherwise(text)
