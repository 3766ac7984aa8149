"""Parse dates from header labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.functions.evaluation import bind_once

_YEAR = r"(?!0000)[0-9]{4}"

# Strict formats: yyyy-MM-dd, M/d/yyyy and M/d/yy.
_ISO_DATE = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"
_SLASHED_DATE = rf"\A[0-9]{{1,2}}/[0-9]{{1,2}}/(?:{_YEAR}|[0-9]{{2}})\z"

# English month and weekday names, full or abbreviated.
_MONTH_PREFIXES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_MONTH = (
    r"(?<![a-z])(jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    r"|sep(?:t|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)(?![a-z])"
)
_WEEKDAY = r"\b(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?\b"
_TIME_OF_DAY = r"(?:(?<=[0-9])t|\s)[0-9]{1,2}:[0-9]{2}.*"
_FILLER = r"(?<=[0-9])(?:st|nd|rd|th)\b|\bof\b"
_SEPARATORS = r"[\p{IsWhite_Space},./'-]+"

# Spreadsheets store dates as days since this epoch; unformatted cells show that serial number.
_SERIAL_EPOCH = "1899-12-30"
# A five-digit serial further than this from the poll date is more likely a count than a date.
_SERIAL_MAX_OFFSET_DAYS = 3_660


def strict_date(label: Column) -> Column:
    """Parse a label strictly as yyyy-MM-dd, M/d/yyyy or M/d/yy (20yy); null otherwise."""
    year = F.lpad(F.substring_index(label, "/", -1), 4, "20")
    month_day = F.replace(F.substring_index(label, "/", 2), F.lit("/"), F.lit("-"))
    iso = F.when(label.rlike(_SLASHED_DATE), F.concat_ws("-", year, month_day))
    return iso.when(label.rlike(_ISO_DATE), label).try_cast("date")


def parse_free_form_dates(labels: Column, reference_date: Column) -> Column:
    """Parse a header strictly, falling back to :func:`infer_header_dates` if any label fails."""
    return bind_once(
        F.transform(labels, strict_date),
        lambda strict_dates: F.when(
            F.forall(strict_dates, lambda date: date.isNotNull()), strict_dates
        ).otherwise(infer_header_dates(labels, reference_date)["date"]),
    )


def infer_header_dates(labels: Column, reference_date: Column) -> Column:
    """Parse each label as in :func:`infer_date`, using the other labels to resolve ambiguity.

    A label such as ``1.3.2024`` can be month-first or day-first. Choose the candidate closest to
    the date extrapolated from the nearest unambiguous label, assuming one day per column. If there
    is no such label, the whole header uses the order that minimizes the range of its dates and
    ``reference_date``.
    """

    def resolve_dates(header_candidates: Column) -> Column:
        def anchor_if_unambiguous(candidates: Column, index: Column) -> Column:
            first, last = _first_and_last(candidates["date"])
            return F.when(
                first == last, F.struct(index.alias("at"), first.alias("date"))
            )

        def compute_span_days(candidate_index: int) -> Column:
            dates = F.array_append(
                F.transform(
                    header_candidates,
                    lambda candidates: _first_and_last(candidates["date"])[
                        candidate_index
                    ],
                ),
                reference_date,
            )
            return F.datediff(F.array_max(dates), F.array_min(dates))

        header_context = F.struct(
            F.array_compact(
                F.transform(header_candidates, anchor_if_unambiguous)
            ).alias("certain"),
            (compute_span_days(1) < compute_span_days(0)).alias("is_day_first"),
        )
        return bind_once(
            header_context,
            lambda context: F.transform(
                header_candidates,
                lambda candidates, index: _resolve_ambiguous_date(
                    candidates, index, context
                ),
            ),
        )

    return bind_once(
        F.transform(labels, lambda label: _candidate_dates(label, reference_date)),
        resolve_dates,
    )


def infer_date(label: Column, reference_date: Column) -> Column:
    """Parse a free-form label into a struct of ``date`` and ``style`` (the detected format).

    Weekdays, ordinal suffixes and the time of day are ignored. Numeric dates are parsed
    month-first, falling back to day-first. A missing year defaults to the one that puts the date
    closest to ``reference_date``. Return null if the label cannot be parsed.
    """
    return F.get(_candidate_dates(label, reference_date), 0)


def _first_and_last(values: Column) -> tuple[Column, Column]:
    return F.get(values, 0), F.try_element_at(values, F.lit(-1))


def _resolve_ambiguous_date(
    candidates: Column, index: Column, header_context: Column
) -> Column:
    def extrapolate_date(anchor: Column) -> Column:
        offset = index - anchor["at"]
        return F.struct(F.abs(offset), F.date_add(anchor["date"], offset).alias("date"))

    first, last = _first_and_last(candidates)
    expected = F.array_min(F.transform(header_context["certain"], extrapolate_date))[
        "date"
    ]
    first_distance, last_distance = (
        F.abs(F.datediff(candidate["date"], expected)) for candidate in (first, last)
    )
    is_day_first = F.coalesce(
        last_distance < first_distance, header_context["is_day_first"]
    )
    return F.when((first["date"] != last["date"]) & is_day_first, last).otherwise(first)


def _candidate_dates(label: Column, reference_date: Column) -> Column:
    """Return all (``date``, ``style``) candidates for a label, month-first before day-first."""
    text = F.regexp_replace(
        F.lower(label), "|".join([_TIME_OF_DAY, _WEEKDAY, _FILLER]), " "
    )
    month_name = F.substring(F.regexp_extract(text, _MONTH, 1), 1, 3)
    digits = F.trim(
        F.regexp_replace(F.regexp_replace(text, _MONTH, " "), _SEPARATORS, " ")
    )
    digits = F.regexp_replace(digits, r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1 $2 $3")
    parts = F.struct(
        F.find_in_set(month_name, F.lit(_MONTH_PREFIXES)).alias("month"),
        digits.alias("digits"),
    )
    return bind_once(
        parts,
        lambda bound_parts: _candidate_dates_from_parts(bound_parts, reference_date),
    )


def _candidate_dates_from_parts(parts: Column, reference_date: Column) -> Column:
    month, digits = parts["month"], parts["digits"]
    a, b, c = (
        F.get(F.split(digits, " "), position).try_cast("int") for position in range(3)
    )

    def build_candidate(style: str, pattern: str, date: Column) -> Column:
        is_match = ((month > 0) == (style == "month_name")) & digits.rlike(
            rf"\A{pattern}\z"
        )
        candidate = F.struct(date.alias("date"), F.lit(style).alias("style"))
        return F.when(is_match, F.when(date.isNotNull(), candidate))

    day_or_month = "[0-9]{1,2}"
    year = f"(?:{_YEAR}|[0-9]{{2}})"
    serial_date = F.date_add(F.lit(_SERIAL_EPOCH).cast("date"), a)
    is_in_range = (
        F.abs(F.datediff(serial_date, reference_date)) <= _SERIAL_MAX_OFFSET_DAYS
    )
    candidates = F.array(
        build_candidate(
            "month_name",
            f"{day_or_month} {year}",
            _try_make_date(_full_year(b), month, a),
        ),
        build_candidate(
            "month_name", f"{_YEAR} {day_or_month}", _try_make_date(a, month, b)
        ),
        build_candidate(
            "month_name", day_or_month, _closest_date(month, a, reference_date)
        ),
        build_candidate(
            "year_first",
            f"{_YEAR} {day_or_month} {day_or_month}",
            _try_make_date(a, b, c),
        ),
        build_candidate(
            "month_first",
            f"{day_or_month} {day_or_month} {year}",
            _try_make_date(_full_year(c), a, b),
        ),
        build_candidate(
            "day_first",
            f"{day_or_month} {day_or_month} {year}",
            _try_make_date(_full_year(c), b, a),
        ),
        build_candidate(
            "month_first",
            f"{day_or_month} {day_or_month}",
            _closest_date(a, b, reference_date),
        ),
        build_candidate(
            "day_first",
            f"{day_or_month} {day_or_month}",
            _closest_date(b, a, reference_date),
        ),
        build_candidate("serial_number", "[0-9]{5}", F.when(is_in_range, serial_date)),
    )
    return F.array_compact(candidates)


def _full_year(year: Column) -> Column:
    return F.when(year < 100, year + 2000).otherwise(year)


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    return F.format_string("%04d-%d-%d", year, month, day).try_cast("date")


def _closest_date(month: Column, day: Column, reference_date: Column) -> Column:
    years = F.sequence(F.year(reference_date) - 1, F.year(reference_date) + 1)
    dates = F.array_compact(
        F.transform(years, lambda year: _try_make_date(year, month, day))
    )
    by_distance = F.transform(
        dates,
        lambda date: F.struct(
            F.abs(F.datediff(date, reference_date)), date.alias("date")
        ),
    )
    return F.array_min(by_distance)["date"]
