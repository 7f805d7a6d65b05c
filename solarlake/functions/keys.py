"""Request identity: a short hash that ignores parameter order.

The identity text is the JSON object ``{"params": {...}, "url": "..."}``
with keys sorted and ``", "`` / ``": "`` separators; each parameter value
keeps its JSON text. The key is the first 16 hex digits of its SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_HEX_DIGITS = 16
#: Lists and objects may lie this deep in a parameter.
MOST_NESTED = 32

_STRING = r'"(?:[^"\\]++|\\.)*+"'


def _nested(depth: int) -> str:
    """Pattern of a list or object that holds up to ``depth`` levels of others."""
    inner = ""
    for _ in range(depth + 1):
        inner = rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING}{inner and "|" + inner})*+[\]}}]'
    return inner


# A member of a JSON object: its name, and its value as text, list or object, or number.
_MEMBER = rf'"((?:[^"\\]++|\\.)*+)"\s*+:\s*+({_STRING}|{_nested(MOST_NESTED)}|[^,}}\s]++)'


def request_key_text(url: Column, params_json: Column) -> Column:
    names, values = (F.regexp_extract_all(params_json, F.lit(_MEMBER), F.lit(i)) for i in (1, 2))
    members = F.transform(
        F.array_sort(F.arrays_zip(names.alias("name"), values.alias("value"))),
        lambda m: F.concat(F.lit('"'), m["name"], F.lit('": '), m["value"]),
    )
    return F.concat(
        F.lit('{"params": {'), F.array_join(members, ", "), F.lit('}, "url": "'), url, F.lit('"}')
    )


def request_key(url: Column, params_json: Column) -> Column:
    """16-hex-digit identity of a request from its url and JSON parameters."""
    return F.substring(F.sha2(request_key_text(url, params_json), 256), 1, KEY_HEX_DIGITS)
