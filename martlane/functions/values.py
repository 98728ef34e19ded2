"""Typed access to JSON messages and to text-valued change images.

Log messages are parsed once into a VARIANT (``try_parse_json``); fields are
then read by path without re-parsing.  Change images are string maps whose
numbers arrive as text and are cast with the ``try_`` forms, so a bad value
becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(16,2)"


def parse_json(line: Column | str) -> Column:
    """VARIANT of a text that is one JSON value, or null when it is anything else.

    The parser stops after the first value.  Closing the text in an array before
    an end mark shows whether something follows that value.
    """
    line = F.col(line) if isinstance(line, str) else line
    closed = F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"end"]')))
    alone = (F.try_variant_get(closed, "$[1]", "string") == "end") & F.variant_get(closed, "$[2]", "variant").isNull()
    return F.when(alone, F.variant_get(closed, "$[0]", "variant"))


def node(v: Column, path: str) -> Column:
    """The VARIANT at ``path``; SQL null when the path is absent."""
    return F.variant_get(v, path, "variant")


def json_type(v: Column, path: str) -> Column:
    """Type name of the value at ``path`` (``STRING``, ``BIGINT``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(node(v, path))


def is_present(v: Column, path: str) -> Column:
    """True when ``path`` exists and is not JSON null."""
    n = node(v, path)
    return n.isNotNull() & ~F.is_variant_null(n)


def text(v: Column, path: str) -> Column:
    """The value at ``path`` as text (strings unchanged, other scalars rendered)."""
    return F.try_variant_get(v, path, "string")


def integer(v: Column, path: str, dtype: str = "bigint") -> Column:
    """The value at ``path`` when it is a JSON integer that fits ``dtype``, else null."""
    return F.when(json_type(v, path) == "BIGINT", F.try_variant_get(v, path, dtype))
