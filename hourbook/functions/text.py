"""Column expressions for names, email addresses and free text."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    concat_ws,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    replace,
    right,
    rlike,
)

from hourbook.functions.columns import ColumnLike, holds


def strip_accents(text: ColumnLike) -> Column:
    """Remove Unicode nonspacing marks, preserving all other characters, including non-Latin ones.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. The UDF is nested so
    that it is pickled by value when sent to executors.
    """

    def remove_marks(value: str) -> str:
        if value.isascii():
            return value
        decomposed = unicodedata.normalize("NFD", value)
        marks = {
            ord(char): None
            for char in set(decomposed)
            if unicodedata.category(char) == "Mn"
        }
        return unicodedata.normalize("NFC", decomposed.translate(marks))

    @pandas_udf("string")
    def strip_accents_udf(values: pd.Series) -> pd.Series:
        return values.map(remove_marks, na_action="ignore")

    return strip_accents_udf(text)


def is_plain_latin(text: ColumnLike) -> Column:
    """Return whether the text is non-empty and contains only ASCII letters and whitespace."""
    return holds(rlike(text, lit(r"\A[A-Za-z\s]+\z")))


def build_email_address(
    first_name: Column, last_name: Column, staff_id: str, domain: str
) -> Column:
    """Build an email address from the initials, last name and last four characters of the id.

    Example: ``mjdelacruz0042@...``.
    """
    initials = array_join(regexp_extract_all(first_name, lit(r"(\S)\S*")), "")
    name = concat_ws("", initials, replace(last_name, lit(" ")))
    return concat(lower(name), right(staff_id, lit(4)), lit(f"@{domain}"))


def clean_answer(text: ColumnLike) -> Column:
    """Remove all backslashes, then trim leading and trailing double quotes."""
    return btrim(replace(text, lit("\\")), lit('"'))


def words(text: ColumnLike) -> Column:
    """Tokenize text into lowercase words made of letters, digits, apostrophes and hyphens."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}][\p{L}\p{M}\p{N}'-]*"), 0)
