"""Column helpers shared by the corpus operators. All expressions run in the JVM."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OTHER_WHITE_SPACE = "\t\n\v\f\r"


def text_or_empty(name: str = "text") -> Column:
    """Return the column as a string, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def sanitize_utf8(name: str = "text") -> Column:
    """Make a text column safe for Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(name)).alias(name)


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. A single-character split costs a third as much as a regex split."""
    for character in _OTHER_WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so the result is independent of locale and Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended as needed to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


class ProjectionBuilder:
    """Builds result columns from intermediate values that are each computed once per row.

    The optimizer inlines a projected column's expression into any filter on it, even inside a lambda body, where
    the full text would be split again for every word. Generator outputs are never inlined.
    """

    def __init__(self, df: DataFrame):
        self._frame = df
        self._names: list[str] = []

    def bind(self, value: Column) -> Column:
        name = unused_column_name(self._frame, f"step_{len(self._names)}")
        self._frame = self._frame.select("*", F.explode(F.array(value)).alias(name))
        self._names.append(name)
        return F.col(name)

    def finish(self, **results: Column) -> DataFrame:
        """Return the input with the result columns added and the intermediate columns dropped."""
        return self._frame.withColumns(results).drop(*self._names)
