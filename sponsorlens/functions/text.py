"""Title casing and allowed-value lookups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

# Matches a run of alphanumeric characters or a run of non-alphanumeric characters.
_TOKEN_PATTERN = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"
_WORD_START_PATTERN = r"\A[\p{L}\p{Nd}]"

# Matches an ASCII letter in the wrong case or any non-ASCII character. Most labels contain neither.
_NEEDS_RECASING_PATTERN = r"(?<![A-Za-z0-9])[a-z]|(?<=[A-Za-z0-9])[A-Z]|\P{ASCII}"


def title_case(text: str) -> Column:
    """Uppercase each letter not preceded by a letter or digit, and lowercase the rest.

    Unlike Spark's `initcap`, which only splits words on spaces, this also produces 'Sign-Up Drive' and
    'Éco (Home_Office)'. String length is preserved, making the function idempotent: an initial
    'ß' is left unchanged, and 'İ', whose lowercase form has two code points, becomes 'i'.
    """
    first_char = (
        "if(length(upper(left(run, 1))) = 1, upper(left(run, 1)), left(run, 1))"
    )
    word = f"{first_char} || lower(replace(substr(run, 2), 'İ', 'i'))"
    tokens = f"regexp_extract_all({text}, r'{_TOKEN_PATTERN}', 0)"
    title_cased = f"array_join(transform({tokens}, run -> if(run RLIKE r'{_WORD_START_PATTERN}', {word}, run)), '')"
    return expr(f"if({text} RLIKE r'{_NEEDS_RECASING_PATTERN}', {title_cased}, {text})")


def is_allowed_for_key(
    key: Column, value: Column, allowed_by_key: Mapping[str, Sequence[str]]
) -> Column:
    """Return whether `value` is in `allowed_by_key[key]`, or null for a null value or an unknown key."""
    return coalesce(
        *[
            when(key == name, value.isin(*allowed))
            for name, allowed in allowed_by_key.items()
        ]
    )
