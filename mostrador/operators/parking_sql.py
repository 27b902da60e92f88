"""What the parking operators return, stated as DuckDB SQL; tests compare with these."""

CLASSIFY_PLATES_SQL = r"""
SELECT raw_plate, plate,
       CASE WHEN regexp_full_match(plate, '[A-Z]{3}[0-9]{2}[A-Z]?') THEN 'M' ELSE 'A' END
         AS vehicle_class
FROM (SELECT DISTINCT plate AS raw_plate,
             upper(regexp_replace(plate, '^\s+|\s+$', '', 'g')) AS plate
      FROM gate_events)
"""

LOCAL_TIME_SQL = """
SELECT event_id, local_ts,
       ['D', 'L', 'M', 'MI', 'J', 'V', 'S'][dayofweek(local_ts) + 1] AS weekday,
       CAST(hour(local_ts) * 60 + minute(local_ts) AS INTEGER) AS minute_of_day
FROM (SELECT DISTINCT event_id, ts - INTERVAL 5 HOUR AS local_ts FROM gate_events)
"""

PARKING_OCCUPANCY_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, id_empresa AS c, id_sucursal AS s,
         UPPER(regexp_replace(plate, '^\\s+|\\s+$', '', 'g')) AS p, ts - INTERVAL 5 HOUR AS moment,
         COALESCE(doorway = 'entrance', FALSE) AS enters
  FROM gate_events WHERE kind = 'gate'),
seen AS (SELECT *, LAG(enters, 1, FALSE) OVER (PARTITION BY c, s, p ORDER BY moment, event_id) AS inside FROM e),
moves AS (SELECT c, s, moment, enters::INT AS a, (NOT enters)::INT AS b FROM seen WHERE enters <> inside),
calendar AS (
  SELECT c, s, UNNEST(generate_series(lo, hi, INTERVAL 1 DAY)) AS day
  FROM (SELECT c, s, MIN(moment)::DATE::TIMESTAMP AS lo FROM moves GROUP BY ALL)
  JOIN (SELECT c, s, MAX(moment)::DATE::TIMESTAMP AS hi FROM e GROUP BY ALL) USING (c, s)),
levels AS (
  SELECT DISTINCT c, s, moment, SUM(a - b) OVER (PARTITION BY c, s ORDER BY moment) AS n
  FROM (SELECT * FROM moves UNION ALL SELECT c, s, day, 0, 0 FROM calendar)),
peaks AS (SELECT c, s, moment::DATE AS dia, MAX(n) AS peak FROM levels GROUP BY ALL),
flows AS (SELECT c, s, moment::DATE AS dia, SUM(a) AS entries, SUM(b) AS exits FROM moves GROUP BY ALL)
SELECT c AS id_empresa, s AS id_sucursal, dia, COALESCE(entries, 0) AS entries, COALESCE(exits, 0) AS exits, peak
FROM peaks LEFT JOIN flows USING (c, s, dia)
"""
