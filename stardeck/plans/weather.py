"""Weather observations landed as JSON lines: load, repair, shred, flatten and export.

``weather_docs`` holds one JSON text per landed line. Most lines are one
observation object; some hold a top-level array of observations, sometimes
with a trailing comma before the closing bracket; a few are truncated or use
unquoted keys. An observation is identified by its line and ``elem``, its
position in an array line (0 for an object line).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.sources import documents as D
from stardeck.session import prepare, read_table, run_dir, save

KELVIN = 273.15

TYPED_SCHEMA = (
    "observation_time timestamp, city_id int, city_name string, country string, "
    "city_lat double, city_lon double, clouds int, temp_avg double, temp_min double, "
    "temp_max double, weather string, weather_desc string, weather_icon string, "
    "wind_dir double, wind_speed double"
)


def weather_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "weather_docs")


def classify(docs: DataFrame) -> DataFrame:
    """Each line with ``valid`` (one strict JSON value) and its top-level type."""
    v = D.strict_json(F.col("doc"))
    return docs.select(
        "file_path",
        "line_no",
        "doc",
        v.alias("v"),
    ).select(
        "file_path",
        "line_no",
        "doc",
        "v",
        F.col("v").isNotNull().alias("valid"),
        F.when(F.col("v").isNotNull(), D.top_level_type(F.col("doc"))).alias("doc_type"),
    )


def weather_load(spark: SparkSession, root: str) -> DataFrame:
    """Split landed lines into a document table and a quarantine of invalid lines."""
    folder = run_dir(spark, "weather-load")
    classified = save(classify(weather_docs(spark, root)), f"{folder}/classified")
    save(classified.where("valid").select("file_path", "line_no", "doc_type", "v"), f"{folder}/documents")
    save(classified.where(~F.col("valid")).select("file_path", "line_no", "doc"), f"{folder}/quarantine")
    return classified.select("file_path", "line_no", "valid", "doc_type")


def observations(docs: DataFrame) -> DataFrame:
    """One row per observation: ``file_path, line_no, elem, obs`` (a variant).

    Object lines give their object; array lines, also with one trailing comma
    repaired, give every element in order.
    """
    text = F.col("doc")
    v = F.coalesce(D.strict_json(text), D.strict_json(D.drop_trailing_comma(text)))
    kind = D.top_level_type(text)
    parsed = v.isNotNull()
    items = F.when(parsed & (kind == "ARRAY"), D.elements(v)).when(parsed & (kind == "OBJECT"), F.array(v))
    return docs.select("file_path", "line_no", F.posexplode(items).alias("elem", "obs"))


def _epoch(obs: Column) -> Column:
    return F.timestamp_seconds(D.path(obs, "$.time", "double"))


def weather_strip_outer_array(spark: SparkSession, root: str) -> DataFrame:
    """Array lines as one row per observation; object lines as one row."""
    obs = observations(weather_docs(spark, root))
    o = F.col("obs")
    return obs.select(
        "file_path",
        "line_no",
        F.col("elem").alias("idx"),
        _epoch(o).alias("obs_time"),
        D.path(o, "$.city.name", "string").alias("city_name"),
    )


def shred(obs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fifteen typed columns per observation, temperatures in Celsius."""
    o = F.col("obs")
    return obs.select(
        *keep,
        _epoch(o).alias("observation_time"),
        D.path(o, "$.city.id", "int").alias("city_id"),
        D.path(o, "$.city.name", "string").alias("city_name"),
        D.path(o, "$.city.country", "string").alias("country"),
        D.path(o, "$.city.coord.lat", "double").alias("city_lat"),
        D.path(o, "$.city.coord.lon", "double").alias("city_lon"),
        D.path(o, "$.clouds.all", "int").alias("clouds"),
        (D.path(o, "$.main.temp", "double") - KELVIN).alias("temp_avg"),
        (D.path(o, "$.main.temp_min", "double") - KELVIN).alias("temp_min"),
        (D.path(o, "$.main.temp_max", "double") - KELVIN).alias("temp_max"),
        D.path(o, "$.weather[0].main", "string").alias("weather"),
        D.path(o, "$.weather[0].description", "string").alias("weather_desc"),
        D.path(o, "$.weather[0].icon", "string").alias("weather_icon"),
        D.path(o, "$.wind.deg", "double").alias("wind_dir"),
        D.path(o, "$.wind.speed", "double").alias("wind_speed"),
    )


def busiest_city(typed: DataFrame) -> DataFrame:
    """One row: the city id with the most observations (ties: smallest id)."""
    return (
        typed.where(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("city_id"))
        .limit(1)
        .select("city_id")
    )


def weather_typed_view(spark: SparkSession, root: str) -> DataFrame:
    """Typed observations of the city with the most observations."""
    typed = shred(observations(weather_docs(spark, root)))
    return typed.join(busiest_city(typed), "city_id", "left_semi").select(
        *[c.split(" ")[0] for c in TYPED_SCHEMA.split(", ")]
    )


def weather_conditions_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Each observation's weather conditions, one row per element with its position."""
    obs = observations(weather_docs(spark, root))
    conditions = obs.select(
        "file_path",
        "line_no",
        "elem",
        F.posexplode(D.elements(D.path(F.col("obs"), "$.weather", "variant"))).alias("idx", "w"),
    )
    w = F.col("w")
    return conditions.select(
        "file_path",
        "line_no",
        "elem",
        "idx",
        D.path(w, "$.main", "string").alias("main"),
        D.path(w, "$.description", "string").alias("description"),
        D.path(w, "$.icon", "string").alias("icon"),
    )


def weather_alert_zones(spark: SparkSession, root: str) -> DataFrame:
    """Nested alerts flattened, then each alert's zones: one row per alert zone."""
    obs = observations(weather_docs(spark, root))
    alerts = obs.select(
        "file_path",
        "line_no",
        "elem",
        D.path(F.col("obs"), "$.city.id", "int").alias("city_id"),
        F.posexplode(D.elements(D.path(F.col("obs"), "$.alerts", "variant"))).alias("alert_idx", "a"),
    )
    zones = alerts.select(
        "file_path",
        "line_no",
        "elem",
        "alert_idx",
        "city_id",
        D.path(F.col("a"), "$.event", "string").alias("event"),
        F.posexplode(D.elements(D.path(F.col("a"), "$.zones", "variant"))).alias("zone_idx", "z"),
    )
    return zones.select(
        "file_path",
        "line_no",
        "elem",
        "alert_idx",
        "zone_idx",
        "city_id",
        "event",
        D.path(F.col("z"), "$", "string").alias("zone"),
    )


def weather_json_path(spark: SparkSession, root: str) -> DataFrame:
    """A few key and index paths read from every strict JSON object line."""
    docs = classify(weather_docs(spark, root)).where(F.col("doc_type") == "OBJECT")
    v = F.col("v")
    return docs.select(
        "file_path",
        "line_no",
        D.path(v, "$.weather[0].main", "string").alias("first_main"),
        D.path(v, "$.city.coord.lat", "double").alias("lat"),
        D.path(v, "$.city.country", "string").alias("country"),
    )


def weather_lenient_parse(spark: SparkSession, root: str) -> DataFrame:
    """Lines with unquoted keys recovered by a lenient parse."""
    docs = weather_docs(spark, root)
    text = F.col("doc")
    v = D.lenient_json(text)
    recovered = docs.where(
        D.strict_json(text).isNull() & (D.top_level_type(text) == "OBJECT")
    ).select("file_path", "line_no", v.alias("v")).where(F.col("v").isNotNull())
    return recovered.select(
        "file_path",
        "line_no",
        D.path(F.col("v"), "$.city.name", "string").alias("city_name"),
        _epoch(F.col("v")).alias("obs_time"),
    )


def weather_daily_city_summary(spark: SparkSession, root: str) -> DataFrame:
    """Observations per city and UTC day with average, lowest and highest temperature."""
    typed = shred(observations(weather_docs(spark, root)))
    return typed.groupBy("city_id", F.to_date("observation_time").alias("day")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("temp_avg").alias("temp_avg_c"),
        F.min("temp_min").alias("temp_low_c"),
        F.max("temp_max").alias("temp_high_c"),
    )


def weather_export_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export every typed observation as gzip JSON objects and read the files back."""
    typed = shred(observations(weather_docs(spark, root)))
    cols = [c.split(" ")[0] for c in TYPED_SCHEMA.split(", ")]
    folder = run_dir(spark, "weather-export")
    D.write_json_lines(typed.select(D.to_json_object(F.struct(*cols)).alias("value")), folder)
    return D.read_json_lines(spark, folder, TYPED_SCHEMA)


# DuckDB statements of the same results, used by the tests as an oracle.
# DuckDB's json_valid accepts a comma before a closing bracket, which strict
# JSON does not, so such text is excluded explicitly.
_STRICT = "(json_valid(doc) AND NOT regexp_matches(doc, ',\\s*[\\]}]'))"

WEATHER_LOAD_SQL = f"""
SELECT file_path, line_no, {_STRICT} AS valid,
  CASE WHEN {_STRICT} THEN json_type(doc::JSON) END AS doc_type
FROM weather_docs
"""

WEATHER_JSON_PATH_SQL = f"""
SELECT file_path, line_no,
  json_extract_string(doc, '$.weather[0].main') AS first_main,
  TRY_CAST(json_extract(doc, '$.city.coord.lat') AS DOUBLE) AS lat,
  json_extract_string(doc, '$.city.country') AS country
FROM weather_docs WHERE {_STRICT} AND json_type(doc::JSON) = 'OBJECT'
"""


def _strict(text: str) -> str:
    return f"(json_valid({text}) AND NOT regexp_matches({text}, ',\\s*[\\]}}]'))"


# One row per observation: object lines, and every element of array lines
# after repairing one comma before the closing bracket.
_OBSERVATIONS_SQL = f"""
WITH d AS (
  SELECT file_path, line_no,
    CASE WHEN {_strict("doc")} THEN doc WHEN {_strict("fixed")} THEN fixed END AS j
  FROM (SELECT *, regexp_replace(doc, ',\\s*\\]\\s*$', ']') AS fixed FROM weather_docs)),
arrays AS (
  SELECT file_path, line_no, j, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS elem
  FROM d WHERE json_type(j::JSON) = 'ARRAY'),
obs AS (
  SELECT file_path, line_no, 0 AS elem, j AS o FROM d WHERE json_type(j::JSON) = 'OBJECT'
  UNION ALL
  SELECT file_path, line_no, elem, json_extract(j, '$[' || elem || ']') FROM arrays)
"""

WEATHER_STRIP_OUTER_ARRAY_SQL = _OBSERVATIONS_SQL + """
SELECT file_path, line_no, CAST(elem AS INTEGER) AS idx,
  to_timestamp(TRY_CAST(json_extract(o, '$.time') AS DOUBLE)) AS obs_time,
  json_extract_string(o, '$.city.name') AS city_name
FROM obs
"""

WEATHER_DAILY_CITY_SUMMARY_SQL = _OBSERVATIONS_SQL + """
, typed AS (
  SELECT TRY_CAST(json_extract_string(o, '$.city.id') AS INTEGER) AS city_id,
    to_timestamp(TRY_CAST(json_extract(o, '$.time') AS DOUBLE)) AS t,
    TRY_CAST(json_extract(o, '$.main.temp') AS DOUBLE) - 273.15 AS temp_avg,
    TRY_CAST(json_extract(o, '$.main.temp_min') AS DOUBLE) - 273.15 AS temp_min,
    TRY_CAST(json_extract(o, '$.main.temp_max') AS DOUBLE) - 273.15 AS temp_max
  FROM obs)
SELECT city_id, CAST(timezone('UTC', t) AS DATE) AS day, count(*) AS observations,
  avg(temp_avg) AS temp_avg_c, min(temp_min) AS temp_low_c, max(temp_max) AS temp_high_c
FROM typed GROUP BY 1, 2
"""

WEATHER_CONDITIONS_FLATTEN_SQL = _OBSERVATIONS_SQL + """
, conditions AS (
  SELECT file_path, line_no, elem, o,
    unnest(range(CAST(coalesce(json_array_length(json_extract(o, '$.weather')), 0) AS BIGINT))) AS idx
  FROM obs WHERE json_type(json_extract(o, '$.weather')) = 'ARRAY')
SELECT file_path, line_no, CAST(elem AS INTEGER) AS elem, CAST(idx AS INTEGER) AS idx,
  json_extract_string(o, '$.weather[' || idx || '].main') AS main,
  json_extract_string(o, '$.weather[' || idx || '].description') AS description,
  json_extract_string(o, '$.weather[' || idx || '].icon') AS icon
FROM conditions
"""

WEATHER_ALERT_ZONES_SQL = _OBSERVATIONS_SQL + """
, alerts AS (
  SELECT file_path, line_no, elem, o,
    unnest(range(CAST(coalesce(json_array_length(json_extract(o, '$.alerts')), 0) AS BIGINT))) AS alert_idx
  FROM obs WHERE json_type(json_extract(o, '$.alerts')) = 'ARRAY'),
zones AS (
  SELECT file_path, line_no, elem, o, alert_idx,
    unnest(range(CAST(coalesce(json_array_length(json_extract(o, '$.alerts[' || alert_idx || '].zones')), 0) AS BIGINT))) AS zone_idx
  FROM alerts WHERE json_type(json_extract(o, '$.alerts[' || alert_idx || '].zones')) = 'ARRAY')
SELECT file_path, line_no, CAST(elem AS INTEGER) AS elem, CAST(alert_idx AS INTEGER) AS alert_idx,
  CAST(zone_idx AS INTEGER) AS zone_idx,
  TRY_CAST(json_extract_string(o, '$.city.id') AS INTEGER) AS city_id,
  json_extract_string(o, '$.alerts[' || alert_idx || '].event') AS event,
  json_extract_string(o, '$.alerts[' || alert_idx || '].zones[' || zone_idx || ']') AS zone
FROM zones
"""

WEATHER_TYPED_VIEW_SQL = _OBSERVATIONS_SQL + """
, typed AS (
  SELECT to_timestamp(TRY_CAST(json_extract(o, '$.time') AS DOUBLE)) AS observation_time,
    TRY_CAST(json_extract_string(o, '$.city.id') AS INTEGER) AS city_id,
    json_extract_string(o, '$.city.name') AS city_name,
    json_extract_string(o, '$.city.country') AS country,
    TRY_CAST(json_extract(o, '$.city.coord.lat') AS DOUBLE) AS city_lat,
    TRY_CAST(json_extract(o, '$.city.coord.lon') AS DOUBLE) AS city_lon,
    TRY_CAST(json_extract(o, '$.clouds.all') AS INTEGER) AS clouds,
    TRY_CAST(json_extract(o, '$.main.temp') AS DOUBLE) - 273.15 AS temp_avg,
    TRY_CAST(json_extract(o, '$.main.temp_min') AS DOUBLE) - 273.15 AS temp_min,
    TRY_CAST(json_extract(o, '$.main.temp_max') AS DOUBLE) - 273.15 AS temp_max,
    json_extract_string(o, '$.weather[0].main') AS weather,
    json_extract_string(o, '$.weather[0].description') AS weather_desc,
    json_extract_string(o, '$.weather[0].icon') AS weather_icon,
    TRY_CAST(json_extract(o, '$.wind.deg') AS DOUBLE) AS wind_dir,
    TRY_CAST(json_extract(o, '$.wind.speed') AS DOUBLE) AS wind_speed
  FROM obs),
top AS (SELECT city_id FROM typed WHERE city_id IS NOT NULL GROUP BY city_id ORDER BY count(*) DESC, city_id LIMIT 1)
SELECT * FROM typed WHERE city_id = (SELECT city_id FROM top)
"""

WEATHER_LENIENT_PARSE_SQL = f"""
WITH fixed AS (
  SELECT file_path, line_no, doc,
    regexp_replace(doc, '([{{,]\\s*)([A-Za-z_][A-Za-z0-9_]*)(\\s*:)', '\\1"\\2"\\3', 'g') AS quoted
  FROM weather_docs)
SELECT file_path, line_no, json_extract_string(quoted, '$.city.name') AS city_name,
  to_timestamp(TRY_CAST(json_extract(quoted, '$.time') AS DOUBLE)) AS obs_time
FROM fixed
WHERE NOT {_strict("doc")} AND {_strict("quoted")} AND json_type(quoted::JSON) = 'OBJECT'
"""
