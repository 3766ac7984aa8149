"""Build lookup keys, hashtags and flag emoji for territories."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A flag emoji is a two-letter country code in regional indicator symbols (A is U+1F1E6).
_REGIONAL_INDICATORS = "".join(chr(0x1F1E6 + offset) for offset in range(26))

# Maps each accented Latin letter to the ASCII base letter of its NFD decomposition.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if (base := unicodedata.normalize("NFD", letter)[0]) in string.ascii_letters
}


def name_key(name: Column) -> Column:
    """Lowercase a name and keep only Unicode letters. No Unicode normalization is applied."""
    return F.regexp_replace(F.lower(name), r"\P{L}+", "")


def hashtag(name: Column) -> Column:
    """Return the name's key prefixed with ``#``, or the name unchanged if it has no letters."""
    key = name_key(name)
    return F.when(key == "", name).otherwise(F.concat(F.lit("#"), key))


def flag(iso2: Column) -> Column:
    """Return the flag emoji for a two-letter country code, or an empty string for null."""
    return F.coalesce(
        F.translate(iso2, string.ascii_uppercase, _REGIONAL_INDICATORS), F.lit("")
    )


def without_accents(name: Column) -> Column:
    """Strip accents from a name, handling both precomposed Latin letters and combining marks."""
    without_marks = F.regexp_replace(name, r"\p{M}+", "")
    return F.translate(
        without_marks, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
