"""Column expressions that parse and check landed JSON payloads.

Each body is parsed once with ``from_json`` into a typed struct; Spark keeps
the fields that match and nulls the ones that do not, so one malformed field
never loses the rest of the payload. The second, cheaper key scan
(``json_object_keys``) only runs on the rare rows where the typed parse
cannot tell "absent" from "null" (``CASE WHEN`` evaluates lazily).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from solarlake.schemas import LEAD_SUFFIX

# Header-plus-rows generation payload. 'meta' and 'Meta' are distinct JSON
# keys; the struct is cast positionally to unambiguous names right away.
GENERATION_PAYLOAD = "struct<meta:array<string>,Meta:array<string>,data:array<array<string>>>"
_GENERATION_FIELDS = "struct<meta_lower:array<string>,meta_upper:array<string>,rows:array<array<string>>>"

# Parallel-array weather payload.
WEATHER_PAYLOAD = "struct<latitude:double,longitude:double,hourly:map<string,array<string>>>"

# One trailing lead suffix: '_previous_day' then digits at the very end.
LEAD_SUFFIX_PATTERN = LEAD_SUFFIX + r"[0-9]+\z"


def strip_lead_suffix(name: Column) -> Column:
    """Remove one trailing ``_previous_day<digits>`` from a variable name."""
    return F.regexp_replace(name, LEAD_SUFFIX_PATTERN, "")


def _is_object(body: Column, nothing_parsed: Column) -> Column:
    """Whether the whole body is a JSON object; keys are scanned only where the typed parse found nothing."""
    enclosed = body.rlike(r"(?s)\A\s*\{.*\}\s*\z")
    # With a brace closed before the end, a second object may follow the first; as a list they would be no single value.
    alone = body.rlike(r"\A[^}]*+\}\s*+\z") | (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1)
    return F.coalesce(enclosed & alone & F.when(nothing_parsed, F.json_object_keys(body).isNotNull()).otherwise(F.lit(True)), F.lit(False))


# Whatever precedes a number (anything but digits and signs, and whole strings), then the number.
_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-])"
)


def numbers_as_text(body: Column) -> Column:
    """The JSON text with every number quoted, so that parsing keeps its digits as written.

    Numbers inside strings stay as they are; malformed text stays malformed.
    """
    return F.regexp_replace(body, _NUMBER, '$1"$2"')


def _size0(arr: Column) -> Column:
    return F.coalesce(F.size(arr), F.lit(0))


# Payload parsing is split into stages. Lambdas of higher-order functions
# only ever reference their own arguments: the optimizer may inline an
# outer column's expression into a lambda, which would then re-parse the
# body once per array element.

def generation_parsed(body: Column) -> Column:
    """Stage 1: the typed parse ``struct<meta_lower, meta_upper, rows>``."""
    return F.from_json(body, GENERATION_PAYLOAD).cast(_GENERATION_FIELDS)


def generation_header(parsed: Column, body: Column) -> Column:
    """Stage 2: the header list. 'meta' when that key exists, else 'Meta'.

    A 'meta' key holding anything but a list is an error even beside a
    valid 'Meta'; the key scan runs only when the typed parse is ambiguous.
    """
    lower, upper = parsed["meta_lower"], parsed["meta_upper"]
    meta_blocks_upper = F.when(
        lower.isNull() & upper.isNotNull(),
        F.coalesce(F.array_contains(F.json_object_keys(body), "meta"), F.lit(False)),
    ).otherwise(F.lit(False))
    return F.when(lower.isNotNull(), lower).when(~meta_blocks_upper, upper)


def generation_problem(parsed: Column, header: Column, body: Column, status: Column) -> Column:
    """Stage 3: the first failed check, null when usable.

    'status', 'not json', 'no header', 'no data', 'row length' (a row longer
    than the header, or rows that are all shorter).
    """
    rows = parsed["rows"]
    all_null = parsed["meta_lower"].isNull() & parsed["meta_upper"].isNull() & rows.isNull()
    not_json = ~_is_object(body, all_null)
    longest = F.array_max(F.transform(rows, _size0))
    too_long = longest > F.size(header)
    all_short = (F.size(rows) > 0) & (longest < F.size(header))
    return (
        F.when(F.coalesce(status, F.lit(0)) != 200, F.lit("status"))
        .when(not_json, F.lit("not json"))
        .when(header.isNull(), F.lit("no header"))
        .when(rows.isNull(), F.lit("no data"))
        .when(too_long | all_short, F.lit("row length"))
    )


def weather_parsed(body: Column) -> Column:
    """Stage 1: the typed parse ``struct<latitude, longitude, hourly>``."""
    return F.from_json(body, WEATHER_PAYLOAD)


def weather_names(parsed: Column) -> Column:
    """Stage 2: hourly array names with one lead suffix removed."""
    return F.transform(F.map_keys(parsed["hourly"]), strip_lead_suffix)


def weather_problem(parsed: Column, names: Column, time_len: Column, body: Column, status: Column) -> Column:
    """Stage 3: the first failed check, null when usable.

    'status', 'not json', 'no hourly', 'no time', 'array length' (an array
    whose length differs from 'time'), 'duplicate variable' (two names equal
    once their lead suffix is removed).
    """
    hourly = parsed["hourly"]
    all_null = parsed["latitude"].isNull() & parsed["longitude"].isNull() & hourly.isNull()
    not_json = ~_is_object(body, all_null)
    # An 'hourly' object with a member that is no array parses to null as a whole.
    members = F.json_object_keys(F.get_json_object(body, "$.hourly"))
    lengths = F.transform(F.map_values(hourly), lambda a: F.coalesce(F.size(a), F.lit(-1)))
    ragged = (F.array_min(lengths) != time_len) | (F.array_max(lengths) != time_len)
    return (
        F.when(F.coalesce(status, F.lit(0)) != 200, F.lit("status"))
        .when(not_json, F.lit("not json"))
        .when(hourly.isNull() & F.array_contains(members, "time"), F.lit("array length"))
        .when(hourly.isNull() & (F.size(members) > 0), F.lit("no time"))
        .when(hourly.isNull() | (F.size(hourly) == 0), F.lit("no hourly"))
        .when(~F.map_contains_key(hourly, "time"), F.lit("no time"))
        .when(ragged, F.lit("array length"))
        .when(F.size(F.array_distinct(names)) < F.size(names), F.lit("duplicate variable"))
    )
