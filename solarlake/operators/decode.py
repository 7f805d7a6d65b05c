"""Decode landed JSON responses into tables.

All work here is per response row: parse once, resolve header positions at
the response level, then explode. Nothing shuffles, so decoding scales with
the number of executors and one large response never meets another.

Payload arrays are exploded with the ``_outer`` generators followed by a
null filter on the generated position. A plain ``explode`` makes the
optimizer infer ``size(array) > 0`` on its input and push that predicate
below the parse, where it would re-evaluate ``from_json`` for every
reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarlake.functions.coerce import is_junk_measure, to_measure, whole_number
from solarlake.functions.payloads import (
    generation_header,
    generation_parsed,
    generation_problem,
    strip_lead_suffix,
    weather_names,
    weather_parsed,
    weather_problem,
)
from solarlake.functions.time import parse_utc_instant
from solarlake.schemas import HOURLY_VARIABLES, MEASURES, PERIOD_MINUTES



def half_hour() -> Column:
    """The length of one settlement period, as an interval."""
    return F.expr(f"INTERVAL {PERIOD_MINUTES} MINUTES")


def with_generation_payload(responses: DataFrame) -> DataFrame:
    """Add ``payload`` = ``struct<header, rows, problem>`` to generation responses.

    The body is parsed once; the checks then scan the parsed rows.
    """
    body, status = F.col("body"), F.col("status")
    staged = responses.withColumn("_gp", generation_parsed(body))
    staged = staged.withColumn("_gh", generation_header(F.col("_gp"), body))
    problem = generation_problem(F.col("_gp"), F.col("_gh"), body, status)
    payload = F.struct(F.col("_gh").alias("header"), F.col("_gp.rows").alias("rows"), problem.alias("problem"))
    return staged.withColumn("payload", payload).drop("_gp", "_gh")


def with_weather_payload(responses: DataFrame) -> DataFrame:
    """Add ``payload`` = ``struct<latitude, longitude, hourly, names, problem>``.

    ``names`` are the hourly array names without lead suffixes.
    """
    body, status = F.col("body"), F.col("status")
    staged = responses.withColumn("_wp", weather_parsed(body))
    staged = staged.withColumn("_wn", weather_names(F.col("_wp"))).withColumn(
        "_wt", F.size(F.col("_wp.hourly")["time"]))
    problem = weather_problem(F.col("_wp"), F.col("_wn"), F.col("_wt"), body, status)
    payload = F.struct(
        F.col("_wp.latitude").alias("latitude"),
        F.col("_wp.longitude").alias("longitude"),
        F.col("_wp.hourly").alias("hourly"),
        F.col("_wn").alias("names"),
        problem.alias("problem"),
    )
    return staged.withColumn("payload", payload).drop("_wp", "_wn", "_wt")


def payload_checks(pv: DataFrame, weather: DataFrame) -> DataFrame:
    """First failing shape check of every stored response, null when usable."""
    gen = with_generation_payload(pv).select(
        "response_id", F.lit("generation").alias("kind"), F.col("payload.problem").alias("problem"))
    wx = with_weather_payload(weather).select(
        "response_id", F.lit("weather").alias("kind"), F.col("payload.problem").alias("problem"))
    return gen.unionByName(wx)


def payload_problems(parsed: DataFrame) -> DataFrame:
    """``response_id`` and first problem of the responses that can't be used."""
    return parsed.select("response_id", F.col("payload.problem").alias("problem")).filter("problem is not null")


def usable(df: DataFrame) -> DataFrame:
    """Keep only usable payloads' contents.

    Unusable payloads keep their row but lose their data (rows or hourly
    arrays become null), so exploding them yields nothing. This is a
    projection, not a filter: a filter on the check would be pushed below
    the parse and evaluate the parse again inside the predicate.
    """
    ok = F.col("payload.problem").isNull()
    fields = F.col("payload")
    if "rows" in df.schema["payload"].dataType.fieldNames():
        masked = fields.withField("rows", F.when(ok, F.col("payload.rows"))).withField(
            "header", F.when(ok, F.col("payload.header")))
    else:
        masked = fields.withField("hourly", F.when(ok, F.col("payload.hourly")))
    return df.withColumn("payload", masked)


def _cell(row: Column, position: Column) -> Column:
    """Value at a 1-based header position; null when absent or past a short row."""
    return F.when(position > 0, F.get(row, (position - 1).cast("int")))


def decode_rows(parsed: DataFrame) -> DataFrame:
    """One row per data row and header name: ``response_id, row_index, col_index, name, value``.

    ``parsed`` carries a usable generation ``payload``. Numbers keep the digits
    of the body if it went through ``numbers_as_text`` before it was parsed.
    """
    rows = parsed.select(
        "response_id",
        F.col("payload.header").alias("header"),
        F.posexplode_outer("payload.rows").alias("row_index", "row"),
    ).filter(F.col("row_index").isNotNull())
    return rows.select(
        "response_id",
        "row_index",
        F.posexplode_outer("header").alias("col_index", "name"),
        "row",
    ).filter(F.col("col_index").isNotNull()).select(
        "response_id", "row_index", "col_index", "name",
        F.get(F.col("row"), F.col("col_index")).alias("value"),
    )


def generation_rows(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Normalise usable generation payloads to the outturn schema.

    Per data row: ``region_id`` from ``<entity_type>_id``; ``period_end_utc``
    from ``datetime_gmt`` read as UTC; ``time`` half an hour earlier (the
    period start, the one clock of the lake); measures as finite doubles;
    ``updated_gmt`` as an instant. Names missing from the header are null.
    Columns in ``carry`` are kept from the response row. Rows with a null
    time are kept; callers decide.
    """
    header = F.col("payload.header")
    names = {"region_id": F.concat(F.col("entity_type"), F.lit("_id")), "datetime_gmt": F.lit("datetime_gmt")}
    names.update({m: F.lit(m) for m in MEASURES})
    names["updated_gmt"] = F.lit("updated_gmt")
    positions = [F.array_position(header, n).alias(f"_p_{k}") for k, n in names.items()]
    exploded = parsed.select(
        "response_id", "entity_type", *carry, *positions,
        F.posexplode_outer("payload.rows").alias("row_index", "row"),
    ).filter(F.col("row_index").isNotNull())
    row = F.col("row")
    cells = exploded.select(
        "response_id", "row_index", "entity_type", *carry,
        *[_cell(row, F.col(f"_p_{k}")).alias(f"_t_{k}") for k in names],
    )
    end = parse_utc_instant(F.col("_t_datetime_gmt"))
    return cells.select(
        "response_id",
        "row_index",
        "entity_type",
        whole_number(F.col("_t_region_id")).alias("region_id"),
        (end - half_hour()).alias("time"),
        end.alias("period_end_utc"),
        *[to_measure(F.col(f"_t_{m}")).alias(m) for m in MEASURES],
        parse_utc_instant(F.col("_t_updated_gmt")).alias("updated_gmt"),
        *carry,
    )


def coercion_report(parsed: DataFrame) -> DataFrame:
    """Per response and measure its header holds: junk cells and null cells.

    Cells are exploded where the payload sits and counted per response; the
    aggregation is partial (map-side), so one response's rows collapse to
    one row per measure before any shuffle. A payload with no data rows
    still reports zeros for every measure its header holds.
    """
    names = (*MEASURES, "updated_gmt")
    located = parsed.select(
        "response_id",
        *[F.array_position(F.col("payload.header"), F.lit(n)).alias(f"_p_{n}") for n in names],
        F.posexplode_outer("payload.rows").alias("_i", "row"),
    )
    row = F.col("row")
    cells = located.select(
        "response_id",
        F.col("_i").isNotNull().alias("_present"),
        F.explode(F.array(*[
            F.struct(
                F.lit(n).alias("column"),
                (F.col(f"_p_{n}") > 0).alias("held"),
                _cell(row, F.col(f"_p_{n}")).alias("text"),
            ) for n in names
        ])).alias("c"),
    ).filter(F.col("c.held"))
    text = F.col("c.text")
    junk = F.when(
        F.col("c.column") == "updated_gmt", text.isNotNull() & parse_utc_instant(text).isNull()
    ).otherwise(is_junk_measure(text))
    present = F.col("_present")
    return cells.groupBy("response_id", F.col("c.column").alias("column")).agg(
        F.sum((present & junk).cast("long")).alias("junk"),
        F.sum((present & text.isNull()).cast("long")).alias("nulls"),
    )


def decode_hourly(parsed: DataFrame) -> DataFrame:
    """One row per hour and variable of usable weather payloads.

    ``variable`` has its lead suffix removed; ``value`` is a double.
    """
    hourly = F.col("payload.hourly")
    arrays = parsed.select(
        "response_id",
        hourly["time"].alias("times"),
        F.explode_outer(F.map_filter(hourly, lambda k, v: k != F.lit("time"))).alias("name", "values"),
    ).filter(F.col("name").isNotNull())
    return arrays.select(
        "response_id", "times", strip_lead_suffix(F.col("name")).alias("variable"),
        F.posexplode_outer("values").alias("pos", "value"),
    ).filter(F.col("pos").isNotNull()).select(
        "response_id",
        parse_utc_instant(F.get(F.col("times"), F.col("pos"))).alias("time"),
        "variable",
        F.col("value").try_cast("double").alias("value"),
    )


def weather_rows(
    parsed: DataFrame, variables: tuple[str, ...] = HOURLY_VARIABLES, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Usable weather payloads as one wide row per hour in the shared schema.

    Every source gives the same columns: lead suffixes are stripped, absent
    variables are null, ``source`` and ``lead_days`` (0 when none) come from
    the request row and the coordinates from the response body.
    """
    by_name = F.when(
        F.col("payload.problem").isNull(),
        F.map_from_arrays(F.col("payload.names"), F.map_values(F.col("payload.hourly"))),
    )
    staged = parsed.withColumn("_by_name", by_name)
    hours = F.arrays_zip(
        F.col("payload.hourly")["time"].alias("time_text"),
        *[F.coalesce(F.try_element_at(F.col("_by_name"), F.lit(v)), F.array()).alias(v) for v in variables],
    )
    exploded = staged.select(
        "response_id", "source", "lead_days", "region_id", *carry,
        F.col("payload.latitude").alias("body_latitude"),
        F.col("payload.longitude").alias("body_longitude"),
        F.posexplode_outer(hours).alias("_i", "_h"),
    ).filter(F.col("_i").isNotNull()).select("*", "_h.*")
    return exploded.select(
        "response_id",
        parse_utc_instant(F.col("time_text")).alias("time"),
        *[F.col(v).try_cast("double").alias(v) for v in variables],
        "source",
        F.coalesce(F.col("lead_days"), F.lit(0)).alias("lead_days"),
        F.col("body_latitude").alias("latitude"),
        F.col("body_longitude").alias("longitude"),
        "region_id",
        *carry,
    )


def hourly_names(weather: DataFrame) -> DataFrame:
    """Every hourly array name other than 'time', with its source-neutral variable name."""
    hourly = F.from_json(F.col("body"), "struct<hourly:map<string,string>>")["hourly"]
    names = weather.select("response_id", F.explode_outer(F.map_keys(hourly)).alias("name"))
    return names.filter(F.col("name").isNotNull() & (F.col("name") != "time")).select(
        "response_id", "name", strip_lead_suffix(F.col("name")).alias("variable"))


def coordinate_drift(weather: DataFrame) -> DataFrame:
    """Offset of the grid point a response reports from the requested location."""
    body = F.from_json(F.col("body"), "struct<latitude:double,longitude:double>")
    ok = (F.col("status") == 200) & F.json_object_keys(F.col("body")).isNotNull()
    return weather.filter(ok).select(
        "response_id",
        (body["latitude"] - F.col("latitude")).alias("lat_offset"),
        (body["longitude"] - F.col("longitude")).alias("lon_offset"),
    )
