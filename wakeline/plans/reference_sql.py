"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant is a complete query over views named after the input tables
(``pings``, ``stations``, ``catches``, ``assignments``, ``registry``,
``harbours``, ``routes``), with the jobs' default parameters: run clock
2024-11-10 00:00:00 UTC, lookback from 2024-09-10, staleness from
2024-10-10. The connection's time zone must be UTC. The tests compare every
job with its query; the SQL is written independently of the Spark code (plain
windows per transponder, a relational point-in-polygon test), so the two
check each other.
"""

from __future__ import annotations

LOOKBACK_FROM = "TIMESTAMPTZ '2024-09-10 00:00:00+00'"
STALE_FROM = "TIMESTAMPTZ '2024-10-10 00:00:00+00'"
RUN_DATE = "DATE '2024-11-10'"

PING_COLS = "mid, time, rectime, lon, lat, speed, heading, hid, io"
TRACK = ("time NULLS FIRST, rectime NULLS FIRST, lon NULLS FIRST, lat NULLS FIRST, "
         "speed NULLS FIRST, heading NULLS FIRST, hid NULLS FIRST, io NULLS FIRST")
IN_AREA = "lon BETWEEN -35 AND 30 AND lat BETWEEN 50 AND 79"

# Great-circle distance in metres between (lon1, lat1) and (lon2, lat2).
HAVERSINE = ("(2e0 * 6371008.8e0 * asin(sqrt(least(1e0, "
             "pow(sin(({lat2} - {lat1}) * (pi() / 180e0) / 2), 2) + "
             "cos({lat1} * (pi() / 180e0)) * cos({lat2} * (pi() / 180e0)) * "
             "pow(sin(({lon2} - {lon1}) * (pi() / 180e0) / 2), 2)))))")

# A leg from fix a to fix b faster than 25 knots.
TOO_FAST = ("(CASE WHEN epoch_us({tb}) = epoch_us({ta}) THEN ({lonb} <> {lona} OR {latb} <> {lata}) "
            "ELSE " + HAVERSINE.format(lon1="{lona}", lat1="{lata}", lon2="{lonb}", lat2="{latb}")
            + " > (25e0 * 1852e0 / 3600000000e0) * (epoch_us({tb}) - epoch_us({ta})) END)")


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


CLEAN = f"clean AS (SELECT DISTINCT {PING_COLS} FROM pings WHERE {IN_AREA})"

HARBOUR_EDGES = """
h AS (SELECT row_number() OVER () AS _hid, harbour, rings FROM harbours),
h_rings AS (SELECT _hid, harbour, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ri FROM h),
h_verts AS (SELECT _hid, harbour, ri, unnest(ring) AS v, generate_subscripts(ring, 1) AS vi FROM h_rings),
h_box AS (SELECT _hid, min(v.lon) AS x0, max(v.lon) AS x1, min(v.lat) AS y0, max(v.lat) AS y1
          FROM h_verts GROUP BY _hid),
edges AS (SELECT a._hid, a.harbour, a.v.lon AS ax, a.v.lat AS ay, b.v.lon AS ex, b.v.lat AS ey,
                 x0, x1, y0, y1
          FROM h_verts a JOIN h_verts b ON a._hid = b._hid AND a.ri = b.ri AND b.vi = a.vi + 1
          JOIN h_box ON h_box._hid = a._hid)
"""


def tag(src: str, out: str, zone: bool) -> str:
    """CTEs tagging ``src`` (which has a unique ``_rid``) with harbours."""
    cross = "((e.ex - e.ax) * (p.lat - e.ay) - (p.lon - e.ax) * (e.ey - e.ay))"
    harbour = "CASE WHEN p.lon > 10 THEN 'NOR' ELSE i.harbour END" if zone else "i.harbour"
    return f"""
{out}_pe AS (
  SELECT p._rid, e._hid, e.harbour,
         max(CASE WHEN {cross} = 0 AND p.lon >= least(e.ax, e.ex) AND p.lon <= greatest(e.ax, e.ex)
                   AND p.lat >= least(e.ay, e.ey) AND p.lat <= greatest(e.ay, e.ey) THEN 1 ELSE 0 END) AS on_edge,
         sum(CASE WHEN (e.ay > p.lat) <> (e.ey > p.lat) AND (({cross} > 0) = (e.ey > e.ay)) THEN 1 ELSE 0 END) AS crossings
  FROM {src} p JOIN edges e ON p.lon BETWEEN e.x0 AND e.x1 AND p.lat BETWEEN e.y0 AND e.y1
  GROUP BY p._rid, e._hid, e.harbour),
{out}_in AS (SELECT _rid, harbour FROM {out}_pe WHERE on_edge = 1 OR crossings % 2 = 1),
{out} AS (SELECT p.*, {harbour} AS harbour FROM {src} p LEFT JOIN {out}_in i ON i._rid = p._rid)
"""


def segment(src: str, out: str) -> str:
    """CTEs adding ``trip`` to harbour-tagged rows of ``src``."""
    order = f"{TRACK}, harbour NULLS FIRST"
    return f"""
{out}_n AS (SELECT *, lag(harbour IS NOT NULL) OVER w AS _p_in, lead(harbour IS NOT NULL) OVER w AS _n_in
            FROM {src} WINDOW w AS (PARTITION BY mid ORDER BY {order})),
{out}_b AS (SELECT *, CASE WHEN harbour IS NOT NULL AND coalesce(_p_in, false) AND _n_in IS NOT NULL
                           AND NOT _n_in THEN 1 ELSE 0 END AS _b FROM {out}_n),
{out} AS (SELECT * EXCLUDE (_p_in, _n_in, _b),
                 CAST(sum(_b) OVER (PARTITION BY mid ORDER BY {order}
                      RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS BIGINT) AS trip
          FROM {out}_b)
"""


def spike(src: str, out: str) -> str:
    """CTEs adding ``is_outlier`` (speed-spike rule) to the rows of ``src``."""
    inc = TOO_FAST.format(ta="_pt", lona="_plon", lata="_plat", tb="time", lonb="lon", latb="lat")
    outg = TOO_FAST.format(ta="time", lona="lon", lata="lat", tb="_nt", lonb="_nlon", latb="_nlat")
    return f"""
{out}_n AS (SELECT *, lag(time) OVER w AS _pt, lag(lon) OVER w AS _plon, lag(lat) OVER w AS _plat,
                   lead(time) OVER w AS _nt, lead(lon) OVER w AS _nlon, lead(lat) OVER w AS _nlat
            FROM {src} WINDOW w AS (PARTITION BY mid ORDER BY {TRACK})),
{out} AS (SELECT * EXCLUDE (_pt, _plon, _plat, _nt, _nlon, _nlat),
                 CASE WHEN _pt IS NULL OR _nt IS NULL THEN false
                      ELSE coalesce({inc} AND {outg}, false) END AS is_outlier
          FROM {out}_n)
"""


ZONED_CLEAN = [CLEAN, "clean_r AS (SELECT *, row_number() OVER () AS _rid FROM clean)", HARBOUR_EDGES,
               tag("clean_r", "zoned", zone=True)]

FLEET = """
vessels AS (
  SELECT vid FROM (SELECT DISTINCT s.vid FROM stations s
                   WHERE s.datel >= DATE '2020-07-01' AND s.gid_ln IN (9, 10)
                     AND s.station_id IN (SELECT station_id FROM catches WHERE sid IN (30, 31, 34, 36)))
  WHERE vid IS NULL OR vid NOT IN (1972, 2903)
  UNION SELECT 1131 UNION SELECT 2350),
fleet AS (
  SELECT a.mid, v.vid, r.vessel,
         CASE WHEN r.vid IS NULL THEN NULL ELSE r.vid BETWEEN 3700 AND 4999 END AS is_foreign, a.d1, a.d2
  FROM vessels v LEFT JOIN assignments a ON a.vid = v.vid LEFT JOIN registry r ON r.vid = v.vid)
"""

FLEET_PINGS = f"""
fleet_pings AS (
  SELECT mid, time, rectime,
         CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
         CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
         CASE WHEN isnan(speed) THEN NULL ELSE speed END AS speed,
         CASE WHEN isnan(heading) THEN NULL ELSE heading END AS heading, hid, io
  FROM pings
  WHERE mid IN (SELECT mid FROM fleet WHERE mid > 0) AND rectime >= {LOOKBACK_FROM})
"""

CLEAN_FLEET = f"""
clean_fleet AS (
  SELECT mid, time, rectime, lon, lat, CASE WHEN speed > 12 THEN 12e0 ELSE speed END AS speed, heading, hid, io,
         (hid IS NOT NULL OR io IS NOT NULL) AS in_harbour_reported,
         min(time) OVER (PARTITION BY mid) AS min_time, max(time) OVER (PARTITION BY mid) AS max_time,
         CAST({RUN_DATE} - CAST(time AS DATE) AS INTEGER) AS days
  FROM (SELECT DISTINCT * FROM fleet_pings) WHERE {IN_AREA})
"""

TRAIL = [FLEET, FLEET_PINGS, CLEAN_FLEET,
         "cf_r AS (SELECT *, row_number() OVER () AS _rid FROM clean_fleet)",
         HARBOUR_EDGES, tag("cf_r", "cf_zoned", zone=True), spike("cf_zoned", "cf_flag"),
         segment("cf_flag", "cf_seg"),
         f"""
linked AS (
  SELECT k.mid, k.time, k.rectime, k.lon, k.lat, k.speed, k.heading, k.max_time, k.min_time, k.days, k.trip,
         f.vid, f.vessel, f.is_foreign, f.d1, f.d2
  FROM cf_seg k LEFT JOIN fleet f ON f.mid = k.mid AND k.time BETWEEN f.d1 AND f.d2
  WHERE NOT k.is_outlier AND k.trip BETWEEN 0 AND 3),
base AS (SELECT vid, min(trip) AS mt FROM linked WHERE vid IS NOT NULL GROUP BY vid),
rebased AS (SELECT l.* REPLACE (CASE WHEN l.vid IS NULL THEN NULL ELSE l.trip - b.mt END AS trip)
            FROM linked l LEFT JOIN base b ON b.vid = l.vid),
act AS (SELECT vid, is_foreign, max(time) AS last_seen,
               coalesce(NOT is_foreign, false) OR coalesce(max(time) >= {STALE_FROM}, false) AS keep
        FROM rebased GROUP BY vid, is_foreign),
trail AS (SELECT r.*, {{'lon': r.lon, 'lat': r.lat}} AS geometry FROM rebased r
          WHERE EXISTS (SELECT 1 FROM act a WHERE a.keep AND a.vid IS NOT DISTINCT FROM r.vid))
"""]

DIRECTORY = """
directory AS (
  SELECT row_number() OVER (ORDER BY is_foreign, vessel COLLATE "is", mid, vessel) AS position,
         mid, vessel, is_foreign
  FROM (SELECT DISTINCT mid, vessel, is_foreign FROM trail
        WHERE mid IS NOT NULL AND vessel IS NOT NULL AND is_foreign IS NOT NULL))
"""

SELECTION = [*TRAIL, DIRECTORY,
             "sel AS (SELECT * FROM trail WHERE mid IN (SELECT mid FROM directory) AND trip <= 0)"]

# ---------------------------------------------------------------- feed jobs

DEDUPE_PINGS = "SELECT DISTINCT * FROM pings"

FILTER_AREA = f"SELECT * FROM pings WHERE {IN_AREA}"

CAP_SPEED = (f"SELECT mid, time, rectime, lon, lat, "
             f"CASE WHEN isnan(speed) THEN NULL WHEN speed > 12 THEN 12e0 ELSE speed END AS speed, "
             f"heading, hid, io FROM pings")

FLAG_REPORTED_HARBOUR = "SELECT *, (hid IS NOT NULL OR io IS NOT NULL) AS reported_in_harbour FROM pings"

FILTER_LOOKBACK = f"SELECT * FROM pings WHERE rectime >= {LOOKBACK_FROM}"

PING_AGE_DAYS = f"SELECT *, CAST({RUN_DATE} - CAST(time AS DATE) AS INTEGER) AS days FROM pings"

TIME_EXTENT = "SELECT mid, min(time) AS min_time, max(time) AS max_time, count(*) AS n_rows FROM pings GROUP BY mid"

BUSIEST_TRANSPONDERS = """
SELECT CAST(rank AS INTEGER) AS rank, mid, n_rows, share FROM (
  SELECT row_number() OVER (ORDER BY n_rows DESC, mid) AS rank, mid, n_rows,
         n_rows / (SELECT count(*) FROM pings)::DOUBLE AS share
  FROM (SELECT mid, count(*) AS n_rows FROM pings GROUP BY mid))
WHERE rank <= 20
"""

PING_CLEANING_REPORT = _with(
    f"recent AS (SELECT * FROM pings WHERE rectime >= {LOOKBACK_FROM})",
    f"dist AS (SELECT {PING_COLS}, count(*) AS copies FROM recent GROUP BY ALL)",
    f"rem AS (SELECT {PING_COLS} FROM dist WHERE {IN_AREA})",
    spike("rem", "rem_f"),
) + f"""
SELECT m.mid,
       m.n_rows, m.n_before_lookback,
       coalesce(d.n_repeats, 0) AS n_repeats, coalesce(d.n_outside, 0) AS n_outside,
       coalesce(r.n_capped, 0) AS n_capped, coalesce(r.n_outliers, 0) AS n_outliers,
       coalesce(r.n_rem, 0) - coalesce(r.n_outliers, 0) AS n_kept
FROM (SELECT mid, count(*) AS n_rows, count(*) FILTER (WHERE rectime < {LOOKBACK_FROM}) AS n_before_lookback
      FROM pings GROUP BY mid) m
LEFT JOIN (SELECT mid, sum(copies - 1) AS n_repeats,
                  count(*) FILTER (WHERE NOT coalesce({IN_AREA}, false)) AS n_outside
           FROM dist GROUP BY mid) d ON d.mid = m.mid
LEFT JOIN (SELECT mid, count(*) AS n_rem, count(*) FILTER (WHERE speed > 12 AND NOT isnan(speed)) AS n_capped,
                  count(*) FILTER (WHERE is_outlier) AS n_outliers FROM rem_f GROUP BY mid) r ON r.mid = m.mid
"""

# ---------------------------------------------------------------- geometry

READ_HARBOUR_POLYGONS = """
SELECT harbour, rings, CAST(len(rings) AS INTEGER) AS n_rings,
       CAST(list_sum([len(r) for r in rings]) AS INTEGER) AS n_vertices,
       list_min([p.lon for p in rings[1]]) AS min_lon, list_max([p.lon for p in rings[1]]) AS max_lon,
       list_min([p.lat for p in rings[1]]) AS min_lat, list_max([p.lat for p in rings[1]]) AS max_lat,
       coalesce(len(rings) >= 1 AND list_bool_and([
           len(r) >= 4 AND r[1] = r[-1]
           AND list_bool_and([p.lon IS NOT NULL AND p.lat IS NOT NULL AND NOT isnan(p.lon) AND NOT isnan(p.lat)
                              for p in r])
           for r in rings]), false) AS valid
FROM harbours
"""

READ_ROUTE_LINES = "SELECT route_id, path, CAST(len(path) AS INTEGER) AS n_vertices FROM routes"

TAG_HARBOUR = _with("raw_r AS (SELECT *, row_number() OVER () AS _rid FROM pings)", HARBOUR_EDGES,
                    tag("raw_r", "tagged", zone=False)) + \
    f"\nSELECT {PING_COLS}, harbour FROM tagged"

HARBOUR_ZONE = _with("raw_r AS (SELECT *, row_number() OVER () AS _rid FROM pings)", HARBOUR_EDGES,
                     tag("raw_r", "tagged", zone=True)) + \
    f"\nSELECT {PING_COLS}, harbour FROM tagged"

HARBOUR_TRAFFIC_DAILY = _with(CLEAN, "clean_r AS (SELECT *, row_number() OVER () AS _rid FROM clean)",
                              HARBOUR_EDGES, tag("clean_r", "tagged", zone=False)) + """
SELECT harbour, CAST(time AS DATE) AS day, count(DISTINCT mid) AS n_transponders, count(DISTINCT _rid) AS n_fixes
FROM tagged WHERE harbour IS NOT NULL GROUP BY ALL
"""

# ---------------------------------------------------------------- tracks

TRIP_EVENTS = _with(*ZONED_CLEAN) + f"""
, ev AS (SELECT *, lag(harbour IS NOT NULL) OVER w AS _p, lead(harbour IS NOT NULL) OVER w AS _n
         FROM zoned WINDOW w AS (PARTITION BY mid ORDER BY {TRACK}, harbour NULLS FIRST))
SELECT {PING_COLS}, harbour,
       CASE WHEN _p IS NOT NULL THEN
              CASE WHEN _p AND harbour IS NULL THEN 'outto' WHEN NOT _p AND harbour IS NULL THEN 'atsea'
                   WHEN NOT _p THEN 'into' ELSE 'in' END
            WHEN _n IS NOT NULL THEN
              CASE WHEN harbour IS NOT NULL AND NOT _n THEN 'outto' WHEN harbour IS NULL AND NOT _n THEN 'atsea'
                   WHEN harbour IS NULL THEN 'into' ELSE 'in' END
       END AS event
FROM ev
"""

SEGMENT_TRIPS = _with(*ZONED_CLEAN, segment("zoned", "seg")) + f"\nSELECT {PING_COLS}, harbour, trip FROM seg"

KEEP_RECENT_TRIPS = _with(*ZONED_CLEAN, segment("zoned", "seg")) + \
    f"\nSELECT {PING_COLS}, harbour, trip FROM seg WHERE trip BETWEEN 0 AND 3"

TRIP_SUMMARIES = _with(*ZONED_CLEAN, segment("zoned", "seg"),
                       f"fix AS (SELECT {PING_COLS}, trip, min(harbour) AS harbour FROM seg GROUP BY ALL)",
                       f"""legs AS (SELECT *, lag(lon) OVER w AS _plon, lag(lat) OVER w AS _plat, lag(trip) OVER w AS _ptrip,
                       row_number() OVER (PARTITION BY mid, trip ORDER BY {TRACK.replace('NULLS FIRST', 'DESC NULLS LAST')}) AS _last
                FROM fix WINDOW w AS (PARTITION BY mid ORDER BY {TRACK}))""") + f"""
SELECT mid, trip, min(time) AS start_time, max(time) AS end_time, count(*) AS n_fixes,
       sum(CASE WHEN _ptrip = trip THEN {HAVERSINE.format(lon1='_plon', lat1='_plat', lon2='lon', lat2='lat')} / 1000e0
                ELSE 0e0 END) AS distance_km,
       max(CASE WHEN isnan(speed) THEN NULL ELSE speed END) AS max_speed,
       max(CASE WHEN _last = 1 THEN harbour END) AS end_harbour
FROM legs GROUP BY mid, trip
"""

HARBOUR_ROUTES = TRIP_SUMMARIES.replace(
    "SELECT mid, trip, min(time) AS start_time", ", summ AS (SELECT mid, trip, min(time) AS start_time") + """)
SELECT d.end_harbour AS from_harbour, a.end_harbour AS to_harbour, count(*) AS n_trips,
       count(DISTINCT a.mid) AS n_transponders, sum(a.distance_km) AS total_distance_km
FROM summ a JOIN summ d ON d.mid = a.mid AND d.trip = a.trip + 1
WHERE a.end_harbour IS NOT NULL AND d.end_harbour IS NOT NULL
GROUP BY 1, 2
"""

HARBOUR_VISITS = _with(*ZONED_CLEAN,
                       f"fix AS (SELECT {PING_COLS}, list_sort(list(DISTINCT harbour) FILTER (WHERE harbour IS NOT NULL)) AS hs "
                       f"FROM zoned GROUP BY ALL)",
                       f"seqd AS (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY {TRACK}) AS seq FROM fix)",
                       "per_h AS (SELECT mid, time, seq, unnest(hs) AS harbour FROM seqd)",
                       "isl AS (SELECT *, seq - row_number() OVER (PARTITION BY mid, harbour ORDER BY seq) AS g FROM per_h)") + """
SELECT mid, harbour, arg_min(time, seq) AS arrival, arg_max(time, seq) AS departure, count(*) AS n_fixes
FROM isl GROUP BY mid, harbour, g
"""

VESSEL_HARBOUR_VISITS = HARBOUR_VISITS.replace(
    "SELECT mid, harbour, arg_min(time, seq) AS arrival",
    ", visits AS (SELECT mid, harbour, arg_min(time, seq) AS arrival") + """)
SELECT v.mid, v.harbour, v.arrival, v.departure, v.n_fixes, a.vid, r.vessel
FROM visits v LEFT JOIN assignments a ON a.mid = v.mid AND v.arrival BETWEEN a.d1 AND a.d2
LEFT JOIN registry r ON r.vid = a.vid
"""

ORDER_TRACK = _with(CLEAN) + f"\nSELECT *, row_number() OVER (PARTITION BY mid ORDER BY {TRACK}) AS seq FROM clean"

FLAG_SPEED_OUTLIERS = _with(CLEAN, spike("clean", "flagged")) + f"\nSELECT {PING_COLS}, is_outlier FROM flagged"

_SEQ_FAST = TOO_FAST.format(ta="w.at", lona="w.alon", lata="w.alat", tb="o.time", lonb="o.lon", latb="o.lat")

FLAG_SPEED_OUTLIERS_SEQUENTIAL = "WITH RECURSIVE " + _with(
    CLEAN,
    f"ord AS (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY {TRACK}) AS seq FROM clean)",
    f"""walk AS (
  SELECT mid, seq, false AS is_outlier, time AS at, lon AS alon, lat AS alat FROM ord WHERE seq = 1
  UNION ALL
  SELECT o.mid, o.seq, {_SEQ_FAST},
         CASE WHEN {_SEQ_FAST} THEN w.at ELSE o.time END,
         CASE WHEN {_SEQ_FAST} THEN w.alon ELSE o.lon END,
         CASE WHEN {_SEQ_FAST} THEN w.alat ELSE o.lat END
  FROM walk w JOIN ord o ON o.mid = w.mid AND o.seq = w.seq + 1)""")[len("WITH "):] + f"""
SELECT o.{PING_COLS.replace(', ', ', o.')}, w.is_outlier FROM ord o JOIN walk w ON w.mid = o.mid AND w.seq = o.seq
"""

JOIN_VALID_AT = _with(CLEAN) + f"""
SELECT c.*, a.vid, a.d1, a.d2 FROM clean c LEFT JOIN assignments a ON a.mid = c.mid AND c.time BETWEEN a.d1 AND a.d2
"""

VESSEL_TRIPS = _with(*ZONED_CLEAN, segment("zoned", "seg"), f"""
linked AS (SELECT s.*, a.vid, a.d1, a.d2 FROM seg s
           LEFT JOIN assignments a ON a.mid = s.mid AND s.time BETWEEN a.d1 AND a.d2)""",
                     "base AS (SELECT vid, min(trip) AS mt FROM linked WHERE vid IS NOT NULL GROUP BY vid)") + f"""
SELECT l.{PING_COLS.replace(', ', ', l.')}, l.harbour, l.vid, l.d1, l.d2,
       CASE WHEN l.vid IS NULL THEN NULL ELSE l.trip - b.mt END AS trip
FROM linked l LEFT JOIN base b ON b.vid = l.vid
"""

# ---------------------------------------------------------------- fleet

SELECT_FLEET_VESSELS = _with(FLEET) + "\nSELECT vid FROM vessels"

BUILD_FLEET = _with(FLEET) + "\nSELECT mid, vid, vessel, is_foreign, d1, d2 FROM fleet"

FLEET_TRANSPONDERS = _with(FLEET) + "\nSELECT DISTINCT mid FROM fleet WHERE mid > 0"

FLAG_FOREIGN_REGISTRY = "SELECT vid, vessel, coalesce(vid BETWEEN 3700 AND 4999, false) AS is_foreign FROM registry"

FLEET_IDENTITY_GAPS = _with(FLEET) + """
SELECT v.vid,
       (SELECT count(*) FROM assignments a WHERE a.vid = v.vid) AS n_assignments,
       (SELECT count(DISTINCT a.mid) FROM assignments a WHERE a.vid = v.vid AND a.mid > 0) AS n_transponders,
       EXISTS (SELECT 1 FROM registry r WHERE r.vid = v.vid) AS in_registry,
       (SELECT any_value(r.vessel) FROM registry r WHERE r.vid = v.vid) AS vessel
FROM vessels v WHERE v.vid IS NOT NULL
"""

OVERLAPPING_ASSIGNMENTS = """
WITH a AS (SELECT DISTINCT mid, vid, d1, d2 FROM assignments WHERE mid IS NOT NULL AND d1 IS NOT NULL AND d2 IS NOT NULL)
SELECT x.mid, x.vid AS vid_a, x.d1 AS d1_a, x.d2 AS d2_a, y.vid AS vid_b, y.d1 AS d1_b, y.d2 AS d2_b,
       greatest(x.d1, y.d1) AS overlap_start, least(x.d2, y.d2) AS overlap_end
FROM a x JOIN a y ON x.mid = y.mid AND (x.d1, x.d2, x.vid) < (y.d1, y.d2, y.vid)
WHERE x.d1 <= y.d2 AND y.d1 <= x.d2 AND x.d1 <= x.d2 AND y.d1 <= y.d2
"""

LOAD_FLEET_PINGS = _with(FLEET, FLEET_PINGS) + "\nSELECT * FROM fleet_pings"

CLEAN_FLEET_PINGS = _with(FLEET, FLEET_PINGS, CLEAN_FLEET) + "\nSELECT * FROM clean_fleet"

SILENT_FLEET_TRANSPONDERS = _with(FLEET) + f"""
SELECT m.mid, max(p.time) AS last_time, max(p.rectime) AS last_rectime
FROM (SELECT DISTINCT mid FROM fleet WHERE mid > 0) m LEFT JOIN pings p ON p.mid = m.mid
GROUP BY m.mid
HAVING coalesce(max(p.rectime) >= {LOOKBACK_FROM}, false) = false
"""

UNMATCHED_FLEET_PINGS = _with(FLEET, FLEET_PINGS,
                              f"rows AS (SELECT DISTINCT * FROM fleet_pings WHERE {IN_AREA})",
                              "links AS (SELECT DISTINCT * FROM assignments)") + f"""
SELECT mid, count(*) AS n_rows, count(*) FILTER (WHERE m = 0) AS n_unmatched, count(*) FILTER (WHERE m >= 2) AS n_multi
FROM (SELECT r.*, (SELECT count(*) FROM links a WHERE a.mid = r.mid AND r.time BETWEEN a.d1 AND a.d2) AS m
      FROM rows r)
GROUP BY mid
"""

# ---------------------------------------------------------------- trail

_TRAIL_COLS = ("mid, time, rectime, lon, lat, speed, heading, max_time, min_time, days, trip, vid, vessel, "
               "is_foreign, d1, d2, geometry")

BUILD_TRAIL = _with(*TRAIL) + f"\nSELECT {_TRAIL_COLS} FROM trail"

ACTIVE_VESSELS = _with(*TRAIL) + "\nSELECT vid, is_foreign, last_seen, keep FROM act"

VESSEL_DIRECTORY = _with(*TRAIL, DIRECTORY) + "\nSELECT position, mid, vessel, is_foreign FROM directory"

SELECT_TRAIL = _with(*SELECTION) + f"\nSELECT {_TRAIL_COLS} FROM sel"

VESSEL_PATHS = _with(*SELECTION) + """
SELECT vessel, CAST(count(*) AS INTEGER) AS n_points,
       list({'lon': lon, 'lat': lat} ORDER BY mid, time, rectime, lon, lat) AS path
FROM sel GROUP BY vessel
"""

VESSEL_TRIP_PATHS = _with(*TRAIL) + """
SELECT vid, trip, CAST(count(*) AS INTEGER) AS n_points, min(time) AS start_time, max(time) AS end_time,
       list({'lon': lon, 'lat': lat} ORDER BY time, mid, rectime, lon, lat) AS path
FROM trail WHERE vid IS NOT NULL AND trip IS NOT NULL GROUP BY vid, trip
"""

TRAIL_POINTS = _with(*SELECTION) + """
SELECT mid, vid, vessel, time, speed, lon, lat,
       (SELECT min(speed) FROM sel) AS speed_lo, (SELECT max(speed) FROM sel) AS speed_hi,
       CASE WHEN speed IS NOT NULL AND (SELECT max(speed) FROM sel) <> (SELECT min(speed) FROM sel)
            THEN (speed - (SELECT min(speed) FROM sel)) / ((SELECT max(speed) FROM sel) - (SELECT min(speed) FROM sel))
       END AS speed_frac
FROM sel
"""

LAST_POSITIONS = _with(*SELECTION) + """
SELECT vessel, vid, time, speed, heading, round_even(lon, 2) AS lon, round_even(lat, 2) AS lat,
       {'lon': lon, 'lat': lat} AS geometry
FROM sel WHERE time = max_time
"""

LAST_POSITIONS_RECOMPUTED = _with(*SELECTION) + """
SELECT mid, vessel, vid, time, speed, heading, round_even(lon, 2) AS lon, round_even(lat, 2) AS lat,
       {'lon': lon, 'lat': lat} AS geometry
FROM (SELECT *, max(time) OVER (PARTITION BY mid) AS latest FROM sel) WHERE time = latest
"""

MAP_LAYERS = _with(*SELECTION) + """
SELECT 'path' AS layer, vessel, NULL::BIGINT AS mid, NULL::BIGINT AS vid, NULL::TIMESTAMPTZ AS time,
       NULL::DOUBLE AS speed, NULL::DOUBLE AS heading, NULL::DOUBLE AS lon, NULL::DOUBLE AS lat,
       NULL::DOUBLE AS speed_frac, CAST(count(*) AS INTEGER) AS n_points,
       list({'lon': lon, 'lat': lat} ORDER BY mid, time, rectime, lon, lat) AS path
FROM sel GROUP BY vessel
UNION ALL
SELECT 'point', vessel, mid, vid, time, speed, NULL, lon, lat,
       CASE WHEN speed IS NOT NULL AND (SELECT max(speed) FROM sel) <> (SELECT min(speed) FROM sel)
            THEN (speed - (SELECT min(speed) FROM sel)) / ((SELECT max(speed) FROM sel) - (SELECT min(speed) FROM sel))
       END, NULL, NULL
FROM sel
UNION ALL
SELECT 'last', vessel, NULL, vid, time, speed, heading, round_even(lon, 2), round_even(lat, 2), NULL, NULL, NULL
FROM sel WHERE time = max_time
"""

# ---------------------------------------------------------------- streaming

APPEND_PING_HISTORY = """
SELECT mid, time, rectime,
       CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon, CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
       CASE WHEN isnan(speed) THEN NULL ELSE speed END AS speed,
       CASE WHEN isnan(heading) THEN NULL ELSE heading END AS heading,
       hid, io, CAST(rectime AS DATE) AS rec_date
FROM pings
"""

STREAM_LATEST_FIX = f"""
SELECT {PING_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY mid ORDER BY {TRACK.replace('NULLS FIRST', 'DESC NULLS LAST')}) AS rn
  FROM pings WHERE {IN_AREA})
WHERE rn = 1
"""

STREAM_FEED_VOLUME = """
SELECT date_trunc('hour', rectime) AS hour, count(*) AS n_rows, count(DISTINCT mid) AS n_transponders,
       max((epoch_us(rectime) - epoch_us(time)) / 1e6) AS max_delay_s
FROM pings GROUP BY 1
"""

LEGS = [spike("clean", "flagged"), "kept AS (SELECT *, row_number() OVER () AS _rid FROM flagged WHERE NOT is_outlier)",
        tag("kept", "kept_zoned", zone=True), f"""
fixes AS (SELECT {PING_COLS}, bool_or(harbour IS NOT NULL) AS inside FROM kept_zoned GROUP BY ALL),
steps AS (SELECT *, lead(time) OVER w AS time2, lead(lon) OVER w AS lon2, lead(lat) OVER w AS lat2, lead(inside) OVER w AS inside2
          FROM fixes WINDOW w AS (PARTITION BY mid ORDER BY {TRACK})),
legs AS (SELECT *, row_number() OVER () AS leg, epoch_us(time) AS a, epoch_us(time2) AS b,
                {HAVERSINE.format(lon1="lon", lat1="lat", lon2="lon2", lat2="lat2")} / 1000 AS km
         FROM steps WHERE time2 IS NOT NULL AND NOT (inside AND inside2))
"""]

LEGS_AT_SEA = [CLEAN, HARBOUR_EDGES, *LEGS]

VESSEL_DAYS_AT_SEA = _with(*LEGS_AT_SEA, """
owned AS (SELECT DISTINCT s.vid, l.mid, l.leg, l.a, l.b, l.km FROM legs l
          JOIN assignments s ON s.mid = l.mid AND s.vid IS NOT NULL AND s.d1 <= l.time AND s.d2 >= l.time2),
parts AS (SELECT *, unnest(range(a // 86400000000, b // 86400000000 + 1)) AS d FROM owned),
timed AS (SELECT *, least(b, (d + 1) * 86400000000) - greatest(a, d * 86400000000) AS us FROM parts),
sums AS (SELECT vid, mid, d, sum(us) AS us, sum(CASE WHEN b > a THEN km * us / (b - a) ELSE km END) AS km
         FROM timed GROUP BY vid, mid, d)
""") + """
SELECT vid, CAST(DATE '1970-01-01' + CAST(d AS INTEGER) AS DATE) AS day, max(us) / 3.6e9 AS hours_at_sea, max(km) AS distance_km
FROM sums GROUP BY vid, d HAVING max(us) > 0"""

EFFORT_GRID = _with(*LEGS_AT_SEA, """
ends AS (SELECT mid, lon, lat, time, b - a AS us FROM legs UNION ALL SELECT mid, lon2, lat2, time2, b - a FROM legs)
""") + """
SELECT floor(lon / 0.25) * 0.25e0 AS cell_lon, floor(lat / 0.125) * 0.125e0 AS cell_lat,
       CAST(date_trunc('month', time) AS DATE) AS month, sum(us) / 7.2e9 AS hours, count(DISTINCT mid) AS n_transponders
FROM ends WHERE us > 0 GROUP BY 1, 2, 3"""

REPORTED_HARBOUR_CHECK = _with(CLEAN, "coded AS (SELECT *, row_number() OVER () AS _rid FROM clean WHERE hid IS NOT NULL)",
                               HARBOUR_EDGES, tag("coded", "located", zone=False), """
codes AS (SELECT hid, min(harbour) AS harbour FROM harbour_codes GROUP BY hid),
each AS (SELECT l._rid, l.hid, c.hid IS NOT NULL AS listed, c.harbour, coalesce(bool_or(l.harbour = c.harbour), false) AS agrees,
                bool_or(l.harbour IS NOT NULL) AS inside
         FROM located l LEFT JOIN codes c ON c.hid = l.hid GROUP BY ALL),
names AS (SELECT hid, harbour AS seen_harbour, row_number() OVER (PARTITION BY hid ORDER BY count(DISTINCT _rid) DESC, harbour) AS r
          FROM located WHERE harbour IS NOT NULL GROUP BY hid, harbour)
""") + """
SELECT e.hid, e.listed, e.harbour, count(*) AS n_fixes, count(*) FILTER (WHERE agrees) AS n_agree,
       count(*) FILTER (WHERE inside AND NOT agrees) AS n_other, count(*) FILTER (WHERE NOT inside) AS n_outside, n.seen_harbour
FROM each e LEFT JOIN names n ON n.hid = e.hid AND n.r = 1 GROUP BY e.hid, e.listed, e.harbour, n.seen_harbour"""

VESSEL_ENCOUNTERS = _with(CLEAN, spike("clean", "flagged"),
                          "kept AS (SELECT *, row_number() OVER () AS _rid FROM flagged WHERE NOT is_outlier)",
                          HARBOUR_EDGES, tag("kept", "zoned", zone=True), f"""
sea AS (SELECT mid, time, lon, lat FROM zoned WHERE harbour IS NULL),
met AS (SELECT a.mid AS mid_a, b.mid AS mid_b, least(a.time, b.time) AS t1, greatest(a.time, b.time) AS t2,
               {HAVERSINE.format(lon1="a.lon", lat1="a.lat", lon2="b.lon", lat2="b.lat")} / 1000 AS km
        FROM sea a JOIN sea b ON a.mid < b.mid AND b.time BETWEEN a.time - INTERVAL 10 MINUTE AND a.time + INTERVAL 10 MINUTE)
""") + """
SELECT mid_a, mid_b, CAST(t1 AS DATE) AS day, min(t1) AS first_time, max(t2) AS last_time, min(km) AS min_distance_km
FROM met WHERE km <= 1 GROUP BY 1, 2, 3"""

TRIP_ARRIVALS = [*ZONED_CLEAN, segment("zoned", "seg"), f"""
places AS (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY {TRACK}, harbour NULLS FIRST) AS place FROM seg),
ends AS (SELECT mid, trip, min(time) AS start_time, max(time) AS end_time, max(place) FILTER (WHERE harbour IS NULL) AS sea
         FROM places GROUP BY mid, trip),
arrivals AS (SELECT e.mid, e.trip, e.start_time, p.time AS arrival, e.end_time
             FROM ends e JOIN places p ON p.mid = e.mid AND p.trip = e.trip AND p.place = e.sea + 1),
landed AS (SELECT DISTINCT s.station_id, a.* FROM stations s JOIN assignments l ON l.vid = s.vid
           JOIN arrivals a ON a.mid = l.mid AND a.arrival BETWEEN l.d1 AND l.d2
            AND s.datel BETWEEN CAST(a.arrival AS DATE) AND CAST(a.end_time AS DATE))
"""]

LANDING_TRIPS = _with(*TRIP_ARRIVALS) + """
SELECT s.station_id, s.vid, s.datel, l.mid, l.trip, l.start_time, l.arrival, l.end_time
FROM stations s LEFT JOIN landed l ON l.station_id = s.station_id"""

CATCH_GRID = _with(*TRIP_ARRIVALS, *LEGS, """
species AS (SELECT DISTINCT c.sid, l.mid, l.trip FROM landed l JOIN catches c ON c.station_id = l.station_id),
of_trip AS (SELECT DISTINCT mid, time, rectime, lon, lat, trip FROM seg),
sailed AS (SELECT g.*, t.trip FROM legs g JOIN (SELECT mid, time, lon, lat, min(trip) AS trip FROM of_trip GROUP BY ALL) t
           ON t.mid = g.mid AND t.time = g.time2 AND t.lon = g.lon2 AND t.lat = g.lat2),
halves AS (SELECT mid, trip, lon, lat, b - a AS us FROM sailed UNION ALL SELECT mid, trip, lon2, lat2, b - a FROM sailed)
""") + """
SELECT s.sid, floor(h.lon / 0.25) * 0.25e0 AS cell_lon, floor(h.lat / 0.125) * 0.125e0 AS cell_lat,
       sum(h.us) / 7.2e9 AS hours, count(DISTINCT (h.mid, h.trip)) AS n_trips
FROM halves h JOIN species s ON s.mid = h.mid AND s.trip = h.trip WHERE h.us > 0 GROUP BY 1, 2, 3"""

FISHING_GROUNDS = "WITH RECURSIVE " + _with(*LEGS_AT_SEA, """
ends AS (SELECT lon, lat, b - a AS us FROM legs UNION ALL SELECT lon2, lat2, b - a FROM legs),
cells AS (SELECT CAST(floor(lon / 0.25) AS INTEGER) AS x, CAST(floor(lat / 0.125) AS INTEGER) AS y, sum(us) AS us
          FROM ends GROUP BY 1, 2 HAVING sum(us) > 0),
busy AS (SELECT * FROM cells c WHERE (SELECT coalesce(sum(us), 0) FROM cells d WHERE d.us > c.us) * 4 < (SELECT sum(us) FROM cells)),
linked AS (SELECT x, y, x AS fx, y AS fy FROM busy
           UNION SELECT b.x, b.y, l.fx, l.fy FROM linked l JOIN busy b ON abs(b.x - l.x) <= 1 AND abs(b.y - l.y) <= 1),
named AS (SELECT x, y, min((fx, fy)) AS f FROM linked GROUP BY x, y)
""").removeprefix("WITH ") + """
SELECT x * 0.25e0 AS cell_lon, y * 0.125e0 AS cell_lat, us / 7.2e9 AS hours, f[1] * 0.25e0 AS ground_lon, f[2] * 0.125e0 AS ground_lat,
       count(*) OVER (PARTITION BY f) AS n_cells, sum(us) OVER (PARTITION BY f) / 7.2e9 AS ground_hours
FROM busy JOIN named USING (x, y)"""

REPLAY_FRAMES = _with(*TRAIL, """
steps AS (SELECT *, lead(time) OVER w AS time2, lead(lon) OVER w AS lon2, lead(lat) OVER w AS lat2
          FROM (SELECT DISTINCT vid, mid, vessel, time, rectime, lon, lat FROM trail WHERE vid IS NOT NULL)
          WINDOW w AS (PARTITION BY vid, mid ORDER BY time, rectime, lon, lat)),
hours AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-08-01 00:00:00+00', TIMESTAMPTZ '2024-11-12 00:00:00+00', INTERVAL 1 HOUR)) AS t)
""") + """
SELECT vid, mid, t AS frame_time, vessel,
       CASE WHEN t = time THEN lon ELSE lon + (lon2 - lon) * (epoch_us(t) - epoch_us(time)) / (epoch_us(time2) - epoch_us(time)) END AS lon,
       CASE WHEN t = time THEN lat ELSE lat + (lat2 - lat) * (epoch_us(t) - epoch_us(time)) / (epoch_us(time2) - epoch_us(time)) END AS lat
FROM steps JOIN hours ON (t = time AND time2 IS DISTINCT FROM time) OR (t > time AND t < time2 AND time2 - time <= INTERVAL 6 HOUR)"""

REFERENCE_SQL = {
    "fishing_grounds": FISHING_GROUNDS,
    "replay_frames": REPLAY_FRAMES,
    "vessel_encounters": VESSEL_ENCOUNTERS,
    "landing_trips": LANDING_TRIPS,
    "catch_grid": CATCH_GRID,
    "vessel_days_at_sea": VESSEL_DAYS_AT_SEA,
    "effort_grid": EFFORT_GRID,
    "reported_harbour_check": REPORTED_HARBOUR_CHECK,
    "dedupe_pings": DEDUPE_PINGS,
    "filter_area": FILTER_AREA,
    "cap_speed": CAP_SPEED,
    "flag_reported_harbour": FLAG_REPORTED_HARBOUR,
    "filter_lookback": FILTER_LOOKBACK,
    "ping_age_days": PING_AGE_DAYS,
    "time_extent": TIME_EXTENT,
    "busiest_transponders": BUSIEST_TRANSPONDERS,
    "ping_cleaning_report": PING_CLEANING_REPORT,
    "read_harbour_polygons": READ_HARBOUR_POLYGONS,
    "read_route_lines": READ_ROUTE_LINES,
    "tag_harbour": TAG_HARBOUR,
    "harbour_zone": HARBOUR_ZONE,
    "harbour_traffic_daily": HARBOUR_TRAFFIC_DAILY,
    "trip_events": TRIP_EVENTS,
    "segment_trips": SEGMENT_TRIPS,
    "keep_recent_trips": KEEP_RECENT_TRIPS,
    "trip_summaries": TRIP_SUMMARIES,
    "harbour_routes": HARBOUR_ROUTES,
    "harbour_visits": HARBOUR_VISITS,
    "vessel_harbour_visits": VESSEL_HARBOUR_VISITS,
    "order_track": ORDER_TRACK,
    "flag_speed_outliers": FLAG_SPEED_OUTLIERS,
    "flag_speed_outliers_sequential": FLAG_SPEED_OUTLIERS_SEQUENTIAL,
    "join_valid_at": JOIN_VALID_AT,
    "vessel_trips": VESSEL_TRIPS,
    "select_fleet_vessels": SELECT_FLEET_VESSELS,
    "build_fleet": BUILD_FLEET,
    "fleet_transponders": FLEET_TRANSPONDERS,
    "flag_foreign_registry": FLAG_FOREIGN_REGISTRY,
    "fleet_identity_gaps": FLEET_IDENTITY_GAPS,
    "overlapping_assignments": OVERLAPPING_ASSIGNMENTS,
    "load_fleet_pings": LOAD_FLEET_PINGS,
    "clean_fleet_pings": CLEAN_FLEET_PINGS,
    "silent_fleet_transponders": SILENT_FLEET_TRANSPONDERS,
    "unmatched_fleet_pings": UNMATCHED_FLEET_PINGS,
    "build_trail": BUILD_TRAIL,
    "active_vessels": ACTIVE_VESSELS,
    "vessel_directory": VESSEL_DIRECTORY,
    "select_trail": SELECT_TRAIL,
    "vessel_paths": VESSEL_PATHS,
    "vessel_trip_paths": VESSEL_TRIP_PATHS,
    "trail_points": TRAIL_POINTS,
    "last_positions": LAST_POSITIONS,
    "last_positions_recomputed": LAST_POSITIONS_RECOMPUTED,
    "map_layers": MAP_LAYERS,
    "refresh_snapshot": BUILD_TRAIL,
    "refresh_trail_stream": BUILD_TRAIL,
    "append_ping_history": APPEND_PING_HISTORY,
    "stream_latest_fix": STREAM_LATEST_FIX,
    "stream_feed_volume": STREAM_FEED_VOLUME,
}
