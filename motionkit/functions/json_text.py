"""Find the objects inside JSON text, broken text included."""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# sent with the tasks that run it, so that executors work without this package installed
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A string, which may be cut off at the end of the text, or a brace outside strings.
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*(?:"|\Z|\\\Z)|[{}]', re.DOTALL)


def outer_objects(text: str | None) -> list[str]:
    """Each text from a brace that opens outside any other object to the brace that closes it.

    Braces inside strings don't count. An object that is never closed is left out, and with it
    everything after its start.
    """
    found, depth, start = [], 0, 0
    for token in _TOKEN.finditer(text or ""):
        if token[0] == "{":
            if depth == 0:
                start = token.start()
            depth += 1
        elif token[0] == "}" and depth:
            depth -= 1
            if depth == 0:
                found.append(text[start : token.end()])
    return found


@F.pandas_udf(T.ArrayType(T.StringType()))
def json_objects(bodies: pd.Series) -> pd.Series:
    """:func:`outer_objects` of each body."""
    return bodies.map(outer_objects)
