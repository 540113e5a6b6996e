"""Column expressions over whole texts, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def unused(name: str, taken: Iterable[str]) -> str:
    """``name``, made longer until no column in ``taken`` has it."""
    taken = {c.lower() for c in taken}
    while name in taken:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    Binding the value to a lambda variable keeps the optimizer from copying its
    expression into every use, inside array lambdas above all.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def no_strings() -> Column:
    return F.array().cast("array<string>")


def space_words(text: Column) -> Column:
    """The runs of characters between ASCII white space; none for a null or blank text."""
    return let(
        F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE)),
        lambda t: F.when(t == "", no_strings()).otherwise(F.split(t, r"[\x20\x09-\x0D]+")),
    )


def window_hashes(words: Column, length: int) -> Column:
    """A 64-bit hash for each run of ``length`` words, in order; empty when there are fewer words."""
    return F.when(
        F.size(words) >= length,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - length),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
