"""DuckDB SQL stating the expected result of the named queries, for testing them.

Each constant is a complete query over the stored tables, registered as
views under their own names (``vehicle_messages``, ``vehicle_ms_messages``,
``vehicle_history``, ``vehicle_partition_messages``). The SQL restates the parsing and counting rules
independently of the Spark code: JSON types are read with DuckDB's JSON
functions and first sightings with ``QUALIFY row_number()``. Times are
returned as UTC timestamps without a zone.
"""

from __future__ import annotations

_FIELDS = ("vehicleId", "vehicleType", "routeId", "latitude", "longitude", "timestamp", "speed", "fuelLevel")
_TEXT = ("vehicleId", "vehicleType", "routeId", "latitude", "longitude")
_NUMBERS = ("speed", "fuelLevel")
_COLUMNS = "vehicleId, vehicleType, routeId, latitude, longitude, \"timestamp\", speed, fuelLevel, seq, arrival_ts"


def _text(node: str) -> str:
    return (
        f"CASE json_type({node}) WHEN 'VARCHAR' THEN json_extract_string({node}, '$') "
        f"WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' "
        f"ELSE CAST({node} AS VARCHAR) END"
    )


def _number(node: str) -> str:
    return (
        f"CASE json_type({node}) "
        f"WHEN 'VARCHAR' THEN coalesce(TRY_CAST(json_extract_string({node}, '$') AS DOUBLE), 0.0) "
        f"WHEN 'BOOLEAN' THEN CASE WHEN CAST({node} AS VARCHAR) = 'true' THEN 1.0 ELSE 0.0 END "
        f"WHEN 'NULL' THEN 0.0 WHEN 'OBJECT' THEN 0.0 WHEN 'ARRAY' THEN 0.0 "
        f"ELSE CAST({node} AS DOUBLE) END"
    )


def _text_time(node: str) -> str:
    text = f"json_extract_string({node}, '$')"
    return (
        f"CASE WHEN json_type({node}) = 'VARCHAR' "
        f"AND regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') - INTERVAL 330 MINUTE END"
    )


def _millis_time(node: str) -> str:
    return f"CASE WHEN json_type({node}) IN ('BIGINT', 'UBIGINT') THEN epoch_ms(CAST({node} AS BIGINT)) END"


def _parsed(table: str, time_rule: str, place: str = "seq, ") -> str:
    """CTEs ``parsed`` (every message, with ``error``) and ``valid`` over a raw topic table.

    ``place`` names the columns that place a message, beside its arrival time.
    """
    time_of = _text_time if time_rule == "text" else _millis_time
    nodes = ",\n    ".join(f"CASE WHEN is_obj THEN json_extract(value, '$.{f}') END AS n_{f}" for f in _FIELDS)
    typed = ",\n    ".join(
        [f"{_text('n_' + f)} AS t_{f}" for f in _TEXT]
        + [f"{time_of('n_timestamp')} AS t_timestamp"]
        + [f"{_number('n_' + f)} AS t_{f}" for f in _NUMBERS]
    )
    missing = " OR ".join(f"n_{f} IS NULL" for f in _FIELDS)
    out = ", ".join(f"CASE WHEN error IS NULL THEN t_{f} END AS \"{f}\"" for f in _FIELDS)
    return f"""
raw AS (
  SELECT value, {place}arrival_ts AT TIME ZONE 'UTC' AS arrival_ts FROM {table}
), objects AS (
  SELECT *, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
      AND len(json_keys(value)) = len(list_distinct(json_keys(value))) END, false) AS is_obj
  FROM raw
), nodes AS (
  SELECT *,
    {nodes}
  FROM objects
), typed AS (
  SELECT *,
    {typed}
  FROM nodes
), checked AS (
  SELECT *, CASE WHEN NOT is_obj THEN 'bad_json' WHEN {missing} THEN 'missing_field'
      WHEN t_timestamp IS NULL THEN 'bad_timestamp' END AS error
  FROM typed
), parsed AS (
  SELECT {out}, {place}arrival_ts, error FROM checked
), valid AS (
  SELECT * EXCLUDE (error) FROM parsed WHERE error IS NULL
)"""


_LIVE = _parsed("vehicle_messages", "text")
_MS = _parsed("vehicle_ms_messages", "epoch_millis")
_HISTORY = """
history AS (
  SELECT vehicleId, vehicleType, routeId, latitude, longitude, "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
         speed, fuelLevel, seq, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts
  FROM vehicle_history
)"""
_FIRSTS = """
firsts AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY vehicleId ORDER BY seq) = 1
)"""
_HISTORY_FIRSTS = """
hfirsts AS (
  SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY vehicleId ORDER BY seq) = 1
)"""
_COMBINED_FIRSTS = f"""
cfirsts AS (
  SELECT * FROM (SELECT {_COLUMNS} FROM history UNION ALL SELECT {_COLUMNS} FROM valid)
  QUALIFY row_number() OVER (PARTITION BY vehicleId ORDER BY seq) = 1
)"""


def _window(source: str, time_col: str, length: str) -> str:
    return f"""
SELECT time_bucket(INTERVAL '{length}', {time_col}) AS window_start,
       time_bucket(INTERVAL '{length}', {time_col}) + INTERVAL '{length}' AS window_end,
       routeId, vehicleType, count(*) AS vehicle_count
FROM {source} GROUP BY ALL"""


TELEMETRY_SOURCE = "SELECT value, seq, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts FROM vehicle_messages"
TELEMETRY_PARSE = f"WITH {_LIVE}\nSELECT * FROM parsed"
UNIQUE_VEHICLES = f"WITH {_LIVE}, {_FIRSTS}\nSELECT * FROM firsts"
FIRST_SEEN_FLAG = (
    f"WITH {_LIVE}\nSELECT *, row_number() OVER (PARTITION BY vehicleId ORDER BY seq) = 1 AS is_first FROM valid"
)
FIRST_RECORD_CARRY = f"""WITH {_LIVE}, {_FIRSTS}
SELECT f.vehicleId, f.vehicleType, f.routeId, f.latitude, f.longitude, f."timestamp", f.speed, f.fuelLevel,
       v.seq, v.arrival_ts
FROM valid v JOIN firsts f ON v.vehicleId = f.vehicleId"""
ROUTE_TYPE_PAIRS = f"WITH {_LIVE}, {_FIRSTS}\nSELECT routeId, vehicleType, CAST(1 AS BIGINT) AS n FROM firsts"
TOTAL_TRAFFIC = (
    f"WITH {_LIVE}, {_FIRSTS}\nSELECT routeId, vehicleType, count(*) AS vehicle_count FROM firsts GROUP BY ALL"
)
_RUNNING = """
SELECT seq, routeId, vehicleType,
       row_number() OVER (PARTITION BY routeId, vehicleType ORDER BY seq) AS vehicle_count
FROM firsts"""
RUNNING_TRAFFIC = f"WITH {_LIVE}, {_FIRSTS}" + _RUNNING
WINDOW_TRAFFIC = f"WITH {_LIVE}, {_FIRSTS}" + _window("firsts", "arrival_ts", "30 seconds")
WINDOW_TRAFFIC_HOURLY = f"WITH {_LIVE}, {_FIRSTS}" + _window("firsts", "arrival_ts", "1 hour")
WINDOW_TRAFFIC_EVENT_TIME = f"WITH {_LIVE}, {_FIRSTS}" + _window("firsts", '"timestamp"', "30 seconds")
TOTAL_TRAFFIC_REPORT = f"""WITH {_LIVE}, {_FIRSTS}, running AS ({_RUNNING})
SELECT seq, printf('Total Count for Key::: routeId=''%s'', vehicleType=''%s'' Count:: %d',
                   routeId, vehicleType, vehicle_count) AS line
FROM running"""
WINDOW_TRAFFIC_REPORT = f"""WITH {_LIVE}, {_FIRSTS}, windows AS ({_window("firsts", "arrival_ts", "30 seconds")})
SELECT window_start, routeId, vehicleType,
       printf('Total Count  per Window for Key::: routeId=''%s'', vehicleType=''%s'' Count:: %d',
              routeId, vehicleType, vehicle_count) AS line
FROM windows"""
WINDOW_BATCH_PARSE = f"""WITH {_LIVE}
SELECT time_bucket(INTERVAL '30 seconds', arrival_ts) AS window_start,
       time_bucket(INTERVAL '30 seconds', arrival_ts) + INTERVAL '30 seconds' AS window_end, *
FROM valid"""
REASSIGNED_VEHICLES = f"""WITH {_LIVE}, {_FIRSTS}
SELECT f.vehicleId, f.routeId, f.vehicleType, count(*) AS other_messages
FROM valid v JOIN firsts f ON v.vehicleId = f.vehicleId
WHERE v.routeId IS DISTINCT FROM f.routeId OR v.vehicleType IS DISTINCT FROM f.vehicleType
GROUP BY ALL"""
WINDOW_TOTAL_RECONCILE = f"""WITH {_LIVE}, {_FIRSTS},
totals AS (SELECT routeId, vehicleType, count(*) AS vehicle_count FROM firsts GROUP BY ALL),
windows AS ({_window("firsts", "arrival_ts", "30 seconds")}),
sums AS (SELECT routeId, vehicleType, CAST(sum(vehicle_count) AS BIGINT) AS window_sum, count(*) AS windows
         FROM windows GROUP BY ALL)
SELECT t.routeId, t.vehicleType, t.vehicle_count, coalesce(s.window_sum, 0) AS window_sum,
       coalesce(s.windows, 0) AS windows, t.vehicle_count = coalesce(s.window_sum, 0) AS matches
FROM totals t LEFT JOIN sums s ON t.routeId IS NOT DISTINCT FROM s.routeId
                               AND t.vehicleType IS NOT DISTINCT FROM s.vehicleType"""
REDELIVERED_MESSAGES = """SELECT seq, first_seq FROM (
  SELECT seq, min(seq) OVER (PARTITION BY value) AS first_seq FROM vehicle_messages WHERE value IS NOT NULL
) WHERE seq > first_seq"""
PARSE_ERROR_QUARANTINE = f"WITH {_LIVE}\nSELECT seq, r.arrival_ts, r.value, error FROM parsed JOIN raw r USING (seq) WHERE error IS NOT NULL"
PARSE_ERROR_COUNTS = f"WITH {_LIVE}\nSELECT coalesce(error, 'ok') AS error, count(*) AS messages FROM parsed GROUP BY ALL"
TELEMETRY_INGEST_JOB = f"WITH {_LIVE}\nSELECT * FROM valid"
VEHICLE_TRAFFIC_BACKFILL = f"""WITH {_LIVE}, {_FIRSTS},
totals AS (SELECT routeId, vehicleType, count(*) AS vehicle_count FROM firsts GROUP BY ALL),
windows AS ({_window("firsts", "arrival_ts", "30 seconds")})
SELECT w.window_start, w.window_end, w.routeId, w.vehicleType, w.vehicle_count AS window_count, t.vehicle_count
FROM windows w JOIN totals t ON w.routeId IS NOT DISTINCT FROM t.routeId
                             AND w.vehicleType IS NOT DISTINCT FROM t.vehicleType"""

HISTORY_UNIQUE_VEHICLES = f"WITH {_HISTORY}, {_HISTORY_FIRSTS}\nSELECT * FROM hfirsts"
HISTORY_TOTAL_TRAFFIC = (
    f"WITH {_HISTORY}, {_HISTORY_FIRSTS}\nSELECT routeId, vehicleType, count(*) AS vehicle_count FROM hfirsts GROUP BY ALL"
)
HISTORY_RUNNING_TRAFFIC = f"""WITH {_HISTORY}, {_HISTORY_FIRSTS}
SELECT seq, routeId, vehicleType,
       row_number() OVER (PARTITION BY routeId, vehicleType ORDER BY seq) AS vehicle_count
FROM hfirsts"""
HISTORY_WINDOW_TRAFFIC = f"WITH {_HISTORY}, {_HISTORY_FIRSTS}" + _window("hfirsts", "arrival_ts", "30 seconds")
HISTORY_REPLAY_TOTAL_TRAFFIC = f"""WITH {_HISTORY},
replayed AS (
  SELECT vehicleId, coalesce(routeId, 'null') AS routeId, coalesce(vehicleType, 'null') AS vehicleType, seq
  FROM history WHERE "timestamp" IS NOT NULL AND vehicleId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicleId ORDER BY seq) = 1
)
SELECT routeId, vehicleType, count(*) AS vehicle_count FROM replayed GROUP BY ALL"""

MS_TELEMETRY_PARSE = f"WITH {_MS}\nSELECT * FROM parsed"
MS_UNIQUE_VEHICLES = f"WITH {_MS}, {_FIRSTS}\nSELECT * FROM firsts"
MS_TOTAL_TRAFFIC = (
    f"WITH {_MS}, {_FIRSTS}\nSELECT routeId, vehicleType, count(*) AS vehicle_count FROM firsts GROUP BY ALL"
)
MS_WINDOW_TRAFFIC = f"WITH {_MS}, {_FIRSTS}" + _window("firsts", '"timestamp"', "30 seconds")
EVENT_TIME_WATERMARK = f"""WITH {_MS}
SELECT seq, arrival_ts,
       CASE WHEN is_obj THEN coalesce({_millis_time("n_timestamp")}, {_text_time("n_timestamp")}) END AS event_ts
FROM nodes"""

COMBINED_FIRST_RECORDS = f"WITH {_LIVE}, {_HISTORY}, {_COMBINED_FIRSTS}\nSELECT * FROM cfirsts"
COMBINED_TOTAL_TRAFFIC = (
    f"WITH {_LIVE}, {_HISTORY}, {_COMBINED_FIRSTS}\n"
    "SELECT routeId, vehicleType, count(*) AS vehicle_count FROM cfirsts GROUP BY ALL"
)
COMBINED_WINDOW_TRAFFIC = f"WITH {_LIVE}, {_HISTORY}, {_COMBINED_FIRSTS}" + _window("cfirsts", "arrival_ts", "30 seconds")
LIVE_NEW_VEHICLES = f"""WITH {_LIVE}, {_FIRSTS}
SELECT routeId, vehicleType, count(*) AS vehicle_count FROM firsts
WHERE vehicleId NOT IN (SELECT vehicleId FROM vehicle_history WHERE vehicleId IS NOT NULL)
GROUP BY ALL"""
WINDOW_BATCH_RELEASE = f"""WITH {_LIVE},
released AS (
  SELECT time_bucket(INTERVAL '30 seconds', arrival_ts) AS window_start,
         time_bucket(INTERVAL '30 seconds', arrival_ts) + INTERVAL '30 seconds' AS window_end, *
  FROM valid
)
SELECT * FROM released
WHERE window_end <= (SELECT max(arrival_ts) FROM raw) - INTERVAL 1 MINUTE"""
EVENT_TIME_LAG = f"""WITH {_LIVE},
lags AS (SELECT epoch_us(arrival_ts) - epoch_us("timestamp") AS lag FROM valid)
SELECT CASE WHEN lag < 0 THEN 'ahead' WHEN lag < 10000000 THEN 'under_10s' WHEN lag < 60000000 THEN 'under_1m'
            WHEN lag < 600000000 THEN 'under_10m' WHEN lag < 3600000000 THEN 'under_1h'
            WHEN lag < 21600000000 THEN 'under_6h' ELSE 'over_6h' END AS lag_bucket,
       count(*) AS messages
FROM lags GROUP BY ALL"""
VEHICLE_TYPE_SPELLINGS = f"""WITH {_LIVE}, {_FIRSTS}
SELECT lower(trim(regexp_replace(regexp_replace(vehicleType, '[\\x{{200B}}\\x{{200C}}\\x{{200D}}\\x{{FEFF}}]', '', 'g'),
                                 '[\\s\\x{{00A0}}]+', ' ', 'g'))) AS normalized_type,
       vehicleType, count(*) AS vehicle_count
FROM firsts GROUP BY ALL"""
TELEMETRY_ENCODE = f"""WITH {_HISTORY}
SELECT to_json({{'vehicleId': vehicleId, 'vehicleType': vehicleType, 'routeId': routeId,
                'latitude': latitude, 'longitude': longitude,
                'timestamp': strftime("timestamp" + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M:%S'),
                'speed': speed, 'fuelLevel': fuelLevel}})::VARCHAR AS value, seq, arrival_ts
FROM history"""
WIRE_ROUND_TRIP_CHECK = f"""WITH {_HISTORY},
changes AS (
  SELECT seq,
         CASE WHEN "timestamp" IS NULL
              THEN ['vehicleId', 'vehicleType', 'routeId', 'latitude', 'longitude', 'timestamp', 'speed', 'fuelLevel']
              ELSE list_filter([CASE WHEN vehicleId IS NULL THEN 'vehicleId' END,
                                CASE WHEN vehicleType IS NULL THEN 'vehicleType' END,
                                CASE WHEN routeId IS NULL THEN 'routeId' END,
                                CASE WHEN latitude IS NULL THEN 'latitude' END,
                                CASE WHEN longitude IS NULL THEN 'longitude' END,
                                NULL,
                                CASE WHEN speed IS NULL THEN 'speed' END,
                                CASE WHEN fuelLevel IS NULL THEN 'fuelLevel' END], lambda x: x IS NOT NULL)
         END AS changed
  FROM history
)
SELECT seq, changed FROM changes WHERE len(changed) > 0"""

PARTITIONED_TRAFFIC = f"""WITH {_parsed("vehicle_partition_messages", "text", "partition, seq, ")},
firsts AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY vehicleId ORDER BY arrival_ts, partition, seq) = 1
)
SELECT vehicleId, routeId, vehicleType, partition, seq, arrival_ts,
       time_bucket(INTERVAL '30 seconds', arrival_ts) AS window_start,
       row_number() OVER (PARTITION BY routeId, vehicleType ORDER BY arrival_ts, partition, seq) AS vehicle_count
FROM firsts"""
EVENT_WINDOW_RELEASE = f"""WITH {_MS},
released AS (
  SELECT time_bucket(INTERVAL '30 seconds', "timestamp") AS window_start,
         time_bucket(INTERVAL '30 seconds', "timestamp") + INTERVAL '30 seconds' AS window_end, *
  FROM valid
)
SELECT * FROM released WHERE window_end <= (SELECT max("timestamp") FROM valid)"""
_MARKED = """
marked AS (
  SELECT *, time_bucket(INTERVAL '30 seconds', "timestamp") AS window_start,
         max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE AS watermark
  FROM firsts
)"""
WINDOW_TRAFFIC_LATE = f"""WITH {_LIVE}, {_FIRSTS}, {_MARKED}
SELECT vehicleId, routeId, vehicleType, seq, arrival_ts, "timestamp", watermark, window_start,
       window_start + INTERVAL '30 seconds' <= watermark AS dropped
FROM marked WHERE "timestamp" < watermark"""
WINDOW_TRAFFIC_EVENT_TIME_IN_TIME = f"""WITH {_LIVE}, {_FIRSTS}, {_MARKED}
SELECT window_start, window_start + INTERVAL '30 seconds' AS window_end, routeId, vehicleType, count(*) AS vehicle_count
FROM marked WHERE watermark IS NULL OR window_start + INTERVAL '30 seconds' > watermark GROUP BY ALL"""
FLEET_STATUS = f"""WITH {_LIVE}, {_HISTORY}
SELECT * FROM (SELECT {_COLUMNS} FROM history UNION ALL SELECT {_COLUMNS} FROM valid)
QUALIFY row_number() OVER (PARTITION BY vehicleId ORDER BY "timestamp" DESC NULLS LAST, seq DESC) = 1"""
PAYLOAD_FIELDS = f"""WITH {_LIVE},
fields AS (SELECT seq, value, unnest(json_keys(value)) AS field FROM objects WHERE is_obj),
typed_fields AS (SELECT seq, field, json_type(json_extract(value, '$."' || field || '"')) AS kind FROM fields)
SELECT field,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq
FROM typed_fields GROUP BY ALL"""
ASSIGNMENT_PERIODS = f"""WITH {_LIVE}, {_HISTORY},
readings AS (
  SELECT vehicleId, routeId, vehicleType, "timestamp" AS event_ts
  FROM (SELECT {_COLUMNS} FROM history UNION ALL SELECT {_COLUMNS} FROM valid)
  WHERE "timestamp" IS NOT NULL AND routeId IS NOT NULL AND vehicleType IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicleId, "timestamp" ORDER BY seq) = 1
), changes AS (
  SELECT * FROM readings
  WINDOW by_time AS (PARTITION BY vehicleId ORDER BY event_ts)
  QUALIFY (lag(routeId) OVER by_time, lag(vehicleType) OVER by_time) IS DISTINCT FROM (routeId, vehicleType)
)
SELECT vehicleId, routeId, vehicleType, event_ts AS valid_from, lead(event_ts) OVER (PARTITION BY vehicleId ORDER BY event_ts) AS valid_to
FROM changes"""
SLOW_PERIODS = f"""WITH {_LIVE}, {_HISTORY},
speeds AS (
  SELECT live, routeId, time_bucket(INTERVAL '5 minutes', arrival_ts) AS start, speed
  FROM (SELECT false AS live, {_COLUMNS} FROM history UNION ALL SELECT true, {_COLUMNS} FROM valid)
  WHERE routeId IS NOT NULL AND isfinite(speed)
  QUALIFY row_number() OVER (PARTITION BY live, routeId, start, vehicleId ORDER BY seq DESC) = 1
), usual AS (
  SELECT routeId, avg(speed) AS usual_speed FROM speeds WHERE NOT live GROUP BY ALL
), slow AS (
  SELECT routeId, start, avg(speed) AS speed, usual_speed FROM speeds JOIN usual USING (routeId)
  WHERE live GROUP BY routeId, start, usual_speed HAVING avg(speed) < usual_speed / 2
), runs AS (
  SELECT *, start - INTERVAL '5 minutes' * row_number() OVER (PARTITION BY routeId ORDER BY start) AS run FROM slow
)
SELECT routeId, min(start) AS slow_from, max(start) + INTERVAL '5 minutes' AS slow_to, min(speed) AS lowest_speed, usual_speed
FROM runs GROUP BY routeId, run, usual_speed"""
NEAR_PLACES = f"""WITH {_LIVE}, {_FIRSTS},
points(point, plat, plon) AS (VALUES ('south', 41.5, -83.5), ('north', 44.5, -86.5)),
located AS (
  SELECT vehicleId, "timestamp", TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon FROM valid
  WHERE regexp_full_match(latitude, '-?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(longitude, '-?[0-9]+(\\.[0-9]+)?')
), distances AS (
  SELECT *, 12742 * asin(sqrt(pow(sin(radians(plat - lat) / 2), 2)
                              + cos(radians(lat)) * cos(radians(plat)) * pow(sin(radians(plon - lon) / 2), 2))) AS km
  FROM located, points WHERE abs(lat) <= 90 AND abs(lon) <= 180
)
SELECT point, vehicleId, firsts.routeId, firsts.vehicleType, min(d."timestamp") AS first_near, max(d."timestamp") AS last_near,
       min(km) AS nearest_km
FROM distances d JOIN firsts USING (vehicleId) WHERE km <= 30 GROUP BY ALL"""
