"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Upper-case ASCII letters and what they turn into; other letters keep their case.
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def texts(column: pa.Array) -> Iterator[str]:
    """The strings of an Arrow column one by one; null counts as the empty text."""
    for value in column:
        yield value.as_py() or ""


def per_text(function: Callable[[str], tuple], schema: str) -> Callable[[Column], Column]:
    """An Arrow column function that gives each text a struct of the fields of ``schema``.

    One text is in memory as Python words at a time, so a batch costs little
    more than its Arrow buffers.
    """
    names = [field.strip().split(" ")[0] for field in schema.split(",")]

    def apply(column: pa.Array) -> pa.Array:
        fields = list(zip(*(function(text) for text in texts(column)))) or [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(list(v), types[n]) for n, v in zip(names, fields)], names=names)

    types = {field.strip().split(" ")[0]: _ARROW[field.strip().split(" ")[1]] for field in schema.split(",")}
    apply.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(apply, schema)


_ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_()}
