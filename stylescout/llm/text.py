"""Column expressions that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of characters other than the space and the control characters tab to carriage return.
WHITE_SPACE = r"[ \t-\r]+"
WORD = r"[^ \t-\r]+"


def text_or_empty(text: Column) -> Column:
    """The text itself; an empty string for a null."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; none for a null."""
    return F.array_remove(F.split(text_or_empty(text), WHITE_SPACE), "")


def word_count(text: Column) -> Column:
    """How many words a text has, without building the list of them."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), lambda bound: body(bound)), 1)


def free_name(taken: list[str], name: str) -> str:
    """``name``, with underscores added until no column in ``taken`` has it in any case."""
    lower = {c.lower() for c in taken}
    while name.lower() in lower:
        name = f"_{name}"
    return name
