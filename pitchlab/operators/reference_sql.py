"""DuckDB statements that state independently what the jobs return.

Each statement reads the store's tables as views under their own names (``pitch_feed``,
``teams``, ``games``, ``pitchers``, ``feed_files``). They are written from the report
definitions, not from the Spark code, and the tests compare the two. Jobs whose result is
approximate, learned or open-ended have no statement here.
"""

from __future__ import annotations

from pitchlab.sources.tables import DOUBLE_COLUMNS, FEED_NAMES


def rr(x: str, d: int) -> str:
    """Round to d places: nearer neighbour in double arithmetic, exact ties to even."""
    p = f"{10 ** d}.0"
    lo = f"(floor(({x}) * {p}) / {p})"
    hi = f"(ceil(({x}) * {p}) / {p})"
    return (
        f"(CASE WHEN ({x}) - {lo} < {hi} - ({x}) THEN {lo} "
        f"WHEN {hi} - ({x}) < ({x}) - {lo} THEN {hi} "
        f"WHEN floor(({x}) * {p}) % 2 = 0 THEN {lo} ELSE {hi} END)"
    )


def mean(x: str) -> str:
    """Mean summed as exact decimals."""
    return f"avg(({x})::DECIMAL(30,6))::DOUBLE"


def div(a: str, b: str) -> str:
    return f"(({a})::DOUBLE / nullif(({b})::DOUBLE, 0))"


def strict(cond: str) -> str:
    """Count of rows where cond holds, null if cond is null on any row."""
    return f"(CASE WHEN count({cond}) = count(*) THEN count_if({cond}) END)::BIGINT"


_NAN_TO_NULL = ", ".join(
    f"CASE WHEN isnan(f.{c}) OR isinf(f.{c}) THEN NULL ELSE f.{c} END AS {c}" for c in DOUBLE_COLUMNS
)
_OTHER = ", ".join(
    f"f.{c}" for c in FEED_NAMES if c not in DOUBLE_COLUMNS and c not in ("pitch_id", "Date", "AutoPitchType")
)

# Lookup, prepared rows (``prep``) and report rows (``rep``) shared by the statements.
BASE = f"""
WITH lk AS (SELECT team_code, min(team_name) AS team_name FROM teams GROUP BY team_code),
prep0 AS (
  SELECT f.pitch_id,
         coalesce(lk.team_name, f.PitcherTeam) AS team,
         CASE WHEN f.AutoPitchType IN ('Four-Seam', 'Sinker') THEN 'Fastball' ELSE f.AutoPitchType END AS pitch_type,
         try_strptime(regexp_extract(f.Date, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1), '%Y-%m-%d')::DATE AS game_date,
         {_OTHER}, {_NAN_TO_NULL}
  FROM pitch_feed f LEFT JOIN lk ON f.PitcherTeam = lk.team_code
  WHERE f.AutoPitchType IS NOT NULL AND f.AutoPitchType <> ''
),
prep AS (SELECT pitch_id, team, pitch_type, game_date, {", ".join(c for c in FEED_NAMES if c not in ("pitch_id", "Date", "AutoPitchType"))} FROM prep0),
rep AS (SELECT * FROM prep WHERE game_date IS NOT NULL),
repo AS (SELECT r.*, o.team_name AS opponent FROM rep r LEFT JOIN lk o ON r.BatterTeam = o.team_code)
"""

SWING = "PitchCall IN ('FoulBallNotFieldable', 'FoulBallFieldable', 'StrikeSwinging', 'InPlay')"
STRIKE = "PitchCall IN ('StrikeCalled', 'StrikeSwinging', 'FoulBallNotFieldable', 'FoulBallFieldable', 'InPlay')"
ZONE = "(PlateLocSide >= -1 AND PlateLocSide <= 1 AND PlateLocHeight >= 1.40 AND PlateLocHeight <= 3.6)"
HIT = "PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun')"


def _q(body: str) -> str:
    return BASE + body


def _current(body: str) -> str:
    """Like ``_q``, over the current version of each pitch."""
    return BASE.replace("FROM pitch_feed f LEFT JOIN", "FROM cur f LEFT JOIN").replace(
        "WITH lk AS", """WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY PitchUID
  ORDER BY ingested_at DESC, (coalesce(suffix(source_file, '_verified.csv'), false))::INT DESC, pitch_id DESC) AS rn
  FROM pitch_feed) WHERE rn = 1),
lk AS""", 1) + body


PREPARED_PITCHES = _q("SELECT * FROM prep")

TEAM_NAMES = _q("""SELECT f.pitch_id, f.PitcherTeam, coalesce(lk.team_name, f.PitcherTeam) AS team
FROM pitch_feed f LEFT JOIN lk ON f.PitcherTeam = lk.team_code""")

OPPONENT_NAMES = _q("""SELECT f.pitch_id, f.BatterTeam, lk.team_name AS opponent
FROM pitch_feed f LEFT JOIN lk ON f.BatterTeam = lk.team_code""")

UNTYPED_PITCH_FILTER = """SELECT pitch_id, AutoPitchType FROM pitch_feed
WHERE AutoPitchType IS NOT NULL AND AutoPitchType <> ''"""

FASTBALL_MERGE = """SELECT pitch_id, AutoPitchType,
  CASE WHEN AutoPitchType = 'Four-Seam' OR AutoPitchType = 'Sinker' THEN 'Fastball' ELSE AutoPitchType END AS pitch_type
FROM pitch_feed"""

GAME_DATE_PARSE = """SELECT pitch_id, Date,
  try_strptime(regexp_extract(Date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d')::DATE AS game_date
FROM pitch_feed"""

LIST_TEAMS = _q("""SELECT team, row_number() OVER (ORDER BY first_id)::INT AS position FROM (
  SELECT coalesce(lk.team_name, f.PitcherTeam) AS team, min(f.pitch_id) AS first_id
  FROM pitch_feed f LEFT JOIN lk ON f.PitcherTeam = lk.team_code GROUP BY 1)""")

LIST_PITCHERS = _q("""SELECT team, Pitcher, row_number() OVER (PARTITION BY team ORDER BY first_id)::INT AS position
FROM (SELECT team, Pitcher, min(pitch_id) AS first_id FROM prep GROUP BY team, Pitcher)""")

LIST_PITCH_TYPES = _q("""SELECT team, pitch_type, row_number() OVER (PARTITION BY team ORDER BY first_id)::INT AS position
FROM (SELECT team, pitch_type, min(pitch_id) AS first_id FROM prep GROUP BY team, pitch_type)
UNION ALL SELECT DISTINCT team, 'All', 0 FROM prep""")

PITCH_COUNTS = _q("SELECT team, Pitcher, pitch_type, count(*) AS pitch_count FROM rep GROUP BY ALL")

PITCH_USAGE = _q(f"""SELECT team, Pitcher, pitch_type, pitch_count,
  {rr("pitch_count::DOUBLE / sum(pitch_count) OVER (PARTITION BY team, Pitcher) * 100", 0)} AS usage_pct
FROM (SELECT team, Pitcher, pitch_type, count(*) AS pitch_count FROM rep GROUP BY ALL)""")

PITCH_METRICS = _q(f"""SELECT *, {rr("pitch_count::DOUBLE / sum(pitch_count) OVER (PARTITION BY team, Pitcher) * 100", 0)} AS usage_pct
FROM (SELECT team, Pitcher, pitch_type,
  {rr(mean("RelSpeed"), 1)} AS avg_velocity, {rr("max(RelSpeed)", 1)} AS max_velocity,
  {rr(mean("SpinRate"), 1)} AS avg_spin_rate, {rr("max(SpinRate)", 1)} AS max_spin_rate,
  {rr(mean("InducedVertBreak"), 1)} AS induced_vertical_break, {rr(mean("HorzBreak"), 1)} AS horizontal_break,
  {rr(mean("RelHeight"), 1)} AS release_height, {rr(mean("RelSide"), 1)} AS release_side,
  {rr(mean("VertApprAngle"), 1)} AS vertical_approach_angle, {rr(mean("Extension"), 1)} AS extension,
  {rr(mean("ExitSpeed"), 1)} AS avg_exit_velocity, count(*) AS pitch_count
FROM rep GROUP BY team, Pitcher, pitch_type)""")

PITCH_METRICS_BY_SIDE = _q(f"""SELECT team, Pitcher, BatterSide, pitch_type, pitch_count,
  {rr("pitch_count::DOUBLE / sum(pitch_count) OVER (PARTITION BY team, Pitcher, BatterSide) * 100", 0)} AS usage_pct,
  avg_velocity, avg_spin_rate, avg_exit_velocity
FROM (SELECT team, Pitcher, BatterSide, pitch_type, count(*) AS pitch_count,
  {rr(mean("RelSpeed"), 1)} AS avg_velocity, {rr(mean("SpinRate"), 1)} AS avg_spin_rate,
  {rr(mean("ExitSpeed"), 1)} AS avg_exit_velocity
FROM rep GROUP BY ALL)""")

VELOCITY_TREND_BY_GAME = _q(f"""SELECT team, Pitcher, pitch_type, game_date, count(*) AS pitches,
  {rr(mean("RelSpeed"), 1)} AS avg_velocity, {rr("max(RelSpeed)", 1)} AS max_velocity,
  {rr(mean("SpinRate"), 1)} AS avg_spin_rate
FROM rep GROUP BY ALL""")

VELOCITY_BY_PITCH_COUNT = _q(f"""SELECT team, Pitcher, pitch_type, bucket_start, count(*) AS pitches,
  {mean("RelSpeed")} AS avg_velocity
FROM (SELECT *, (25 * ((row_number() OVER (PARTITION BY team, Pitcher, GameID ORDER BY pitch_id) - 1) // 25) + 1)::INT AS bucket_start FROM rep)
GROUP BY ALL""")

COUNT_STATE_PITCH_MIX = _q(f"""SELECT *, {rr("pitches::DOUBLE / sum(pitches) OVER (PARTITION BY team, Pitcher, Balls, Strikes) * 100", 1)} AS usage_pct
FROM (SELECT team, Pitcher, Balls, Strikes, pitch_type, count(*) AS pitches FROM rep GROUP BY ALL)""")

RELEASE_CONSISTENCY = _q(f"""SELECT team, Pitcher, pitch_type,
  count(*) FILTER (WHERE RelHeight IS NOT NULL AND RelSide IS NOT NULL) AS n,
  {mean("CASE WHEN RelSide IS NOT NULL THEN RelHeight END")} AS mean_release_height,
  {mean("CASE WHEN RelHeight IS NOT NULL THEN RelSide END")} AS mean_release_side,
  stddev_samp(CASE WHEN RelSide IS NOT NULL THEN RelHeight END) AS sd_release_height,
  stddev_samp(CASE WHEN RelHeight IS NOT NULL THEN RelSide END) AS sd_release_side
FROM rep GROUP BY ALL""")

CHART_WINDOW_CLIP = _q("""SELECT pitch_id, PlateLocSide AS x, PlateLocHeight AS y FROM rep
WHERE PlateLocSide BETWEEN -1.8 AND 1.8 AND PlateLocHeight BETWEEN 1 AND 4""")

HIT_FILTER = _q("""SELECT pitch_id, PlayResult, ExitSpeed FROM rep
WHERE (PlayResult IS NULL OR PlayResult NOT IN ('Out', 'Undefined', 'FieldersChoice', 'StolenBase', 'CaughtStealing', 'Sacrifice', 'Error'))
  AND ExitSpeed IS NOT NULL""")

SPRAY_COORDINATES = _q("""SELECT pitch_id, sin(Bearing * pi() / 180) * Distance AS hc_x,
  cos(Bearing * pi() / 180) * Distance AS hc_y FROM rep""")

HIT_TYPE_RANK = _q("""SELECT pitch_id, CASE WHEN PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun') THEN PlayResult END AS hit_type,
  CASE PlayResult WHEN 'Single' THEN 1 WHEN 'Double' THEN 2 WHEN 'Triple' THEN 3 WHEN 'HomeRun' THEN 4 END AS hit_rank
FROM rep""")

_OUTCOME_KEEP = "(PlayResult IS NULL OR PlayResult NOT IN ('CaughtStealing', 'FieldersChoice', 'Error', 'StolenBase', 'Sacrifice', 'Undefined'))"

OUTCOME_ROWS = _q(f"SELECT pitch_id, PlayResult FROM rep WHERE {_OUTCOME_KEEP}")

LOCATION_POINTS = _q("""SELECT pitch_id, team, Pitcher, pitch_type, PlateLocSide, PlateLocHeight FROM rep
WHERE PlateLocSide BETWEEN -1.8 AND 1.8 AND PlateLocHeight BETWEEN 1 AND 4""")

RELEASE_POINTS = _q("""SELECT pitch_id, team, Pitcher, pitch_type, RelSide, RelHeight FROM rep
WHERE RelSide BETWEEN -4 AND 4 AND RelHeight BETWEEN 2 AND 7""")

MOVEMENT_POINTS = _q("""SELECT pitch_id, team, Pitcher, pitch_type, HorzBreak, InducedVertBreak FROM rep
WHERE HorzBreak BETWEEN -30 AND 30 AND InducedVertBreak BETWEEN -30 AND 30""")

OUTCOME_POINTS = _q(f"""SELECT pitch_id, team, Pitcher, pitch_type, PlayResult, PlateLocSide, PlateLocHeight FROM rep
WHERE {_OUTCOME_KEEP} AND PlateLocSide BETWEEN -1.8 AND 1.8 AND PlateLocHeight BETWEEN 1 AND 4""")

_SPRAY = f"""sp AS (SELECT pitch_id, team, Pitcher, Bearing, Distance, PlayResult,
  CASE WHEN PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun') THEN PlayResult END AS hit_type,
  CASE PlayResult WHEN 'Single' THEN 1 WHEN 'Double' THEN 2 WHEN 'Triple' THEN 3 WHEN 'HomeRun' THEN 4 END AS hit_rank,
  sin(Bearing * pi() / 180) * Distance AS hc_x, cos(Bearing * pi() / 180) * Distance AS hc_y,
  {rr("ExitSpeed", 1)} AS exit_speed
FROM rep WHERE (PlayResult IS NULL OR PlayResult NOT IN ('Out', 'Undefined', 'FieldersChoice', 'StolenBase', 'CaughtStealing', 'Sacrifice', 'Error'))
  AND ExitSpeed IS NOT NULL)"""

SPRAY_POINTS = _q(f""", {_SPRAY}
SELECT pitch_id, team, Pitcher, hit_type, hit_rank, hc_x, hc_y, exit_speed FROM sp""")

SPRAY_SECTOR_COUNTS = _q(f""", {_SPRAY}
SELECT team, Pitcher, least(floor((Bearing + 90) / 15), 11)::INT AS sector, count(*) AS hits,
  count_if(hit_type = 'HomeRun') AS home_runs, {mean("Distance")} AS mean_distance
FROM sp WHERE Bearing BETWEEN -90 AND 90 GROUP BY ALL""")

ZONE_GRID_RATES = _q(f"""SELECT pitch_type, floor(PlateLocSide / 0.25)::INT AS cell_x, floor(PlateLocHeight / 0.25)::INT AS cell_y,
  count(*) AS pitches, count_if({SWING}) AS swings, count_if(PitchCall = 'StrikeSwinging') AS whiffs,
  {div("count_if(PitchCall = 'StrikeSwinging')", f"count_if({SWING})")} AS whiff_rate
FROM rep WHERE PlateLocSide IS NOT NULL AND PlateLocHeight IS NOT NULL GROUP BY ALL""")

DAILY_LEAGUE_SUMMARY = _q(f"""SELECT game_date, count(*) AS pitches, count(DISTINCT GameID) AS games,
  count(DISTINCT (team, Pitcher)) AS pitchers, count_if({STRIKE}) AS strikes,
  {rr(div(f"count_if({STRIKE})", "count(*)") + " * 100", 1)} AS strike_pct,
  {rr(mean("CASE WHEN pitch_type = 'Fastball' THEN RelSpeed END"), 1)} AS fastball_velocity
FROM rep GROUP BY game_date""")

_LOC = """loc AS (SELECT team, Pitcher, pitch_type, PlateLocSide AS x, PlateLocHeight AS y FROM rep
WHERE PlateLocSide BETWEEN -1.8 AND 1.8 AND PlateLocHeight BETWEEN 1 AND 4)"""

_BW = """bw AS (SELECT {keys}, count(*) AS n,
  CASE WHEN count(*) >= 2 THEN 1.06 * least(stddev_samp(x), (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / 1.34) * pow(count(*)::DOUBLE, -0.2) END AS hx,
  CASE WHEN count(*) >= 2 THEN 1.06 * least(stddev_samp(y), (quantile_cont(y, 0.75) - quantile_cont(y, 0.25)) / 1.34) * pow(count(*)::DOUBLE, -0.2) END AS hy
FROM loc GROUP BY {keys})"""

DENSITY_BANDWIDTH = _q(f""", {_LOC}, {_BW.format(keys="team, Pitcher, pitch_type")}
SELECT team, Pitcher, pitch_type, n, hx, hy FROM bw""")


def _density(keys: list[str], g: int, cols: str) -> str:
    k = ", ".join(keys)
    on = " AND ".join(f"l.{c} IS NOT DISTINCT FROM b.{c}" for c in keys)
    return _q(f""", {_LOC}, {_BW.format(keys=k)},
grid AS (SELECT i::INT AS i, j::INT AS j, -1.8 + 3.6 * i / {g - 1} AS gx, 1 + 3 * j / {g - 1} AS gy
         FROM range({g}) t1(i), range({g}) t2(j)),
ok AS (SELECT * FROM bw WHERE hx > 0 AND hy > 0),
d AS (SELECT {", ".join("b." + c for c in keys)}, b.n, g.i, g.j, g.gx, g.gy,
        sum(exp(-(pow((g.gx - l.x) / b.hx, 2) + pow((g.gy - l.y) / b.hy, 2)) / 2)) / (2 * pi() * b.n * b.hx * b.hy) AS density
      FROM ok b JOIN loc l ON {on} CROSS JOIN grid g
      GROUP BY {", ".join("b." + c for c in keys)}, b.n, b.hx, b.hy, g.i, g.j, g.gx, g.gy)
SELECT {cols} FROM d""")


LOCATION_DENSITY = _density(["team", "Pitcher", "pitch_type"], 100,
                            "team, Pitcher, pitch_type, i, j, gx, gy, density")
LEAGUE_DENSITY_COARSE = _density(["pitch_type"], 25, "pitch_type, n, i, j, gx, gy, density")

PITCH_NUMBERING = _q("""SELECT pitch_id, team, Pitcher,
  row_number() OVER (PARTITION BY team, Pitcher ORDER BY pitch_id)::INT AS pitch_number FROM rep""")

_LOG = [("velocity", "RelSpeed"), ("induced_vertical_break", "InducedVertBreak"),
        ("horizontal_break", "HorzBreak"), ("spin_rate", "SpinRate"), ("extension", "Extension"),
        ("release_height", "RelHeight"), ("release_side", "RelSide"),
        ("vertical_approach_angle", "VertApprAngle")]

PITCH_LOG = _q(f"""SELECT pitch_id, team, Pitcher,
  row_number() OVER (PARTITION BY team, Pitcher ORDER BY pitch_id)::INT AS pitch_number, pitch_type,
  {", ".join(f"{rr(src, 1)} AS {name}" for name, src in _LOG)} FROM rep""")

PITCH_LOG_UNROUNDED = _q(f"""SELECT pitch_id, team, Pitcher,
  row_number() OVER (PARTITION BY team, Pitcher ORDER BY pitch_id)::INT AS pitch_number, pitch_type,
  {", ".join(f"{src} AS {name}" for name, src in _LOG)} FROM rep""")

PITCHER_APPEARANCES = _q("""SELECT GameID, team, Pitcher, count(*) AS pitches, min(PitchNo) AS first_pitch_no,
  max(PitchNo) AS last_pitch_no, min(Inning) AS first_inning, max(Inning) AS last_inning,
  count(DISTINCT BatterId) AS batters_faced FROM rep GROUP BY ALL""")

PITCH_FLAGS = _q(f"""SELECT pitch_id, {ZONE} AS in_zone, coalesce({SWING}, false) AS is_swing,
  coalesce({STRIKE}, false) AS is_strike,
  CASE WHEN coalesce({SWING}, false) THEN (NOT {ZONE})::INT ELSE 0 END AS chase,
  CASE WHEN coalesce({SWING}, false) THEN ({ZONE})::INT ELSE 0 END AS zone_swing
FROM rep""")

# Season counting line; "x IN S" is false for null x through coalesce.
_SEASON = f"""s AS (SELECT team, Pitcher, count(*) AS pitches,
  count_if(coalesce(PitchCall = 'InPlay', false) OR coalesce(KorBB IN ('Strikeout', 'Walk', 'HitbyPitch'), false)) AS pa,
  count_if((coalesce(PitchCall = 'InPlay', false) OR coalesce(KorBB = 'Strikeout', false))
           AND NOT coalesce(KorBB IN ('Walk', 'HitbyPitch'), false) AND NOT coalesce(PlayResult = 'Sacrifice', false)) AS ab,
  count_if({HIT}) AS hits,
  {strict("PlayResult = 'Single'")} AS singles, {strict("PlayResult = 'Double'")} AS doubles,
  {strict("PlayResult = 'Triple'")} AS triples, {strict("PlayResult = 'HomeRun'")} AS home_runs,
  {strict("KorBB = 'Strikeout'")} AS strikeouts, {strict("KorBB = 'Walk'")} AS walks,
  {strict("PitchCall = 'HitByPitch'")} AS hit_by_pitch, count_if({STRIKE}) AS strikes,
  {strict("PitchCall = 'StrikeSwinging'")} AS whiffs, count_if({SWING}) AS swings,
  {strict("TaggedHitType = 'GroundBall'")} AS ground_balls, {strict("TaggedHitType = 'FlyBall'")} AS fly_balls,
  count_if(TaggedHitType IN ('GroundBall', 'FlyBall', 'Popup', 'LineDrive')) AS balls_in_play,
  {strict("OutsOnPlay = 1 OR KorBB = 'Strikeout'")} AS outs,
  coalesce(sum(CASE WHEN PlayResult <> 'Error' THEN RunsScored END), 0)::BIGINT AS earned_runs
FROM {{src}} GROUP BY {{keys}})"""


def _season(body: str, keys: str = "team, Pitcher", src: str = "rep") -> str:
    return _q(", " + _SEASON.format(keys=keys, src=src).replace("team, Pitcher, count(*)", f"{keys}, count(*)", 1) + "\n" + body)


SEASON_COUNTING_STATS = _season("""SELECT team, Pitcher, pitches, pa, ab, hits, singles, doubles, triples, home_runs,
  strikeouts, walks, hit_by_pitch, strikes, whiffs, swings, ground_balls, fly_balls, balls_in_play FROM s""")

SEASON_RATES = _season(f"""SELECT team, Pitcher,
  {rr(div("swings", "pitches") + " * 100", 1)} AS swing_pct,
  {rr(div("coalesce(whiffs, 0)", "swings") + " * 100", 1)} AS whiff_pct,
  {rr(div("strikes", "pitches") + " * 100", 2)} AS strike_pct,
  {rr(div("coalesce(strikeouts, 0)", "pa") + " * 100", 1)} AS strikeout_pct,
  {rr(div("coalesce(walks, 0)", "ab") + " * 100", 1)} AS walk_pct,
  {rr(div("coalesce(ground_balls, 0)", "balls_in_play") + " * 100", 1)} AS ground_ball_pct,
  {rr(div("coalesce(fly_balls, 0)", "balls_in_play") + " * 100", 1)} AS fly_ball_pct FROM s""")

SEASON_ZONE_STATS = _q(f""", z AS (SELECT team, Pitcher, count(*) AS pitches, count_if({SWING}) AS swings,
  {strict(ZONE)} AS in_zone_count,
  CASE WHEN count(CASE WHEN {SWING} THEN (NOT {ZONE})::INT ELSE 0 END) = count(*)
       THEN sum(CASE WHEN {SWING} THEN (NOT {ZONE})::INT ELSE 0 END) END::BIGINT AS chases,
  coalesce(sum(CASE WHEN {SWING} THEN ({ZONE})::INT ELSE 0 END), 0)::BIGINT AS zone_swings
FROM rep GROUP BY ALL)
SELECT team, Pitcher, in_zone_count, chases, zone_swings,
  {rr(div("coalesce(in_zone_count, 0)", "pitches") + " * 100", 1)} AS zone_pct,
  {rr(div("coalesce(chases, 0)", "swings") + " * 100", 1)} AS chase_pct,
  {rr(div("zone_swings", "coalesce(in_zone_count, 0)") + " * 100", 1)} AS zone_swing_pct FROM z""")

_ERA = "{r} / ({o}::DOUBLE / 3) * 9"

INNINGS_AND_ERA = _season(f"""SELECT team, Pitcher, outs, {rr("outs::DOUBLE / 3", 2)} AS ip, earned_runs,
  {rr("earned_runs::DOUBLE / nullif(outs::DOUBLE / 3, 0) * 9", 2)} AS era FROM s""")

FIRST_PITCH_STATS = _q(f"""SELECT team, Pitcher, count_if(PitchofPA = 1) AS first_pitches,
  count_if(PitchofPA = 1 AND {STRIKE}) AS first_pitch_strikes,
  {rr(div(f"count_if(PitchofPA = 1 AND {STRIKE})", "count_if(PitchofPA = 1)") + " * 100", 1)} AS first_pitch_strike_pct
FROM rep GROUP BY ALL""")

EARNED_RUNS = _q("""SELECT team, Pitcher, coalesce(sum(RunsScored) FILTER (WHERE PlayResult <> 'Error'), 0)::BIGINT AS earned_runs
FROM rep GROUP BY ALL""")

_GAME = f"""g AS (SELECT {{keys}}, count(*) AS pitches,
  count_if(coalesce(PitchCall IN ('InPlay', 'HitByPitch'), false) OR coalesce(KorBB IN ('Strikeout', 'Walk'), false)) AS pa,
  count_if((coalesce(PitchCall = 'InPlay', false) OR coalesce(KorBB = 'Strikeout', false))
           AND NOT coalesce(PitchCall = 'HitByPitch', false) AND NOT coalesce(KorBB = 'Walk', false)
           AND NOT coalesce(PlayResult = 'Sacrifice', false)) AS ab,
  {strict("OutsOnPlay = 1 OR OutsOnPlay = 2 OR KorBB = 'Strikeout'")} AS outs,
  {strict("OutsOnPlay = 1 OR KorBB = 'Strikeout'")} AS season_outs,
  coalesce(sum(CASE WHEN PlayResult <> 'Error' THEN RunsScored END), 0)::BIGINT AS earned_runs,
  count_if({HIT}) AS hits, {strict("KorBB = 'Strikeout'")} AS strikeouts, {strict("KorBB = 'Walk'")} AS walks,
  count_if({SWING}) AS swings, {strict("PitchCall = 'StrikeSwinging'")} AS whiffs, count_if({STRIKE}) AS strikes,
  {strict("PitchofPA = 1")} AS first_pitches, {strict(f"PitchofPA = 1 AND coalesce({STRIKE}, false)")} AS first_pitch_strikes
FROM {{src}} GROUP BY {{keys}})"""

_GAME_KEYS = "team, Pitcher, game_date, opponent"

GAME_LINE = _q(", " + _GAME.format(keys=_GAME_KEYS, src="repo") + f"""
SELECT {_GAME_KEYS}, pitches, pa, ab, outs, {rr("outs::DOUBLE / 3", 2)} AS ip, earned_runs,
  {rr("earned_runs::DOUBLE / nullif(season_outs::DOUBLE / 3, 0) * 9", 2)} AS era, hits, strikeouts, walks FROM g""")

GAME_RATES = _q(", " + _GAME.format(keys=_GAME_KEYS, src="repo") + f"""
SELECT {_GAME_KEYS}, {rr(div("swings", "pitches"), 1)} AS swing_pct,
  {rr(div("coalesce(whiffs, 0)", "swings") + " * 100", 1)} AS whiff_pct,
  {rr(div("strikes", "pitches"), 2)} AS strike_pct,
  {rr(div("coalesce(strikeouts, 0)", "pa") + " * 100", 1)} AS strikeout_pct,
  {rr(div("coalesce(walks, 0)", "ab") + " * 100", 1)} AS walk_pct,
  first_pitches, first_pitch_strikes,
  {rr(div("first_pitch_strikes", "first_pitches") + " * 100", 1)} AS first_pitch_strike_pct FROM g""")

GAME_STATS_BY_GAME_ID = _q(", " + _GAME.format(keys="team, Pitcher, GameID", src="rep") + f""",
sch AS (SELECT GameID, min(game_date) AS scheduled_date FROM games GROUP BY GameID)
SELECT g.team, g.Pitcher, g.GameID, sch.scheduled_date, pitches, pa, ab, outs, {rr("outs::DOUBLE / 3", 2)} AS ip,
  earned_runs, hits FROM g LEFT JOIN sch ON g.GameID = sch.GameID""")


def _corrected(keys: str, src: str) -> str:
    return _q(f""", c AS (SELECT {keys}, count(*) AS pitches,
  count_if(coalesce(PitchCall IN ('InPlay', 'HitByPitch'), false) OR coalesce(KorBB IN ('Strikeout', 'Walk'), false)) AS pa,
  count_if((coalesce(PitchCall = 'InPlay', false) OR coalesce(KorBB = 'Strikeout', false))
           AND NOT coalesce(PitchCall = 'HitByPitch', false) AND NOT coalesce(KorBB = 'Walk', false)
           AND NOT coalesce(PlayResult = 'Sacrifice', false)) AS ab,
  (coalesce(sum(OutsOnPlay), 0) + count_if(KorBB = 'Strikeout'))::BIGINT AS outs,
  coalesce(sum(CASE WHEN PlayResult <> 'Error' THEN RunsScored END), 0)::BIGINT AS earned_runs,
  count_if({SWING}) AS swings, count_if({STRIKE}) AS strikes, {strict("KorBB = 'Walk'")} AS walks,
  count({ZONE}) AS located, count_if({ZONE}) AS loc_in, count_if(NOT {ZONE}) AS loc_out,
  count_if({SWING} AND NOT {ZONE}) AS loc_chase, count_if({SWING} AND {ZONE}) AS loc_zswing
FROM {src} GROUP BY {keys})
SELECT {keys}, pa, ab, outs, {rr("outs::DOUBLE / 3", 2)} AS ip,
  {rr("earned_runs::DOUBLE / nullif(outs::DOUBLE / 3, 0) * 9", 2)} AS era,
  {rr(div("swings", "pitches") + " * 100", 1)} AS swing_pct, {rr(div("strikes", "pitches") + " * 100", 2)} AS strike_pct,
  {rr(div("coalesce(walks, 0)", "pa") + " * 100", 1)} AS walk_pct,
  {rr(div("loc_in", "located") + " * 100", 1)} AS zone_pct, {rr(div("loc_chase", "loc_out") + " * 100", 1)} AS chase_pct,
  {rr(div("loc_zswing", "loc_in") + " * 100", 1)} AS zone_swing_pct FROM c""")


SEASON_STATS_CORRECTED = _corrected("team, Pitcher", "rep")
GAME_STATS_CORRECTED = _corrected(_GAME_KEYS, "repo")

TEAM_SEASON_STATS = _season(f"""SELECT team, pitches, pa, ab, hits, strikeouts, walks, outs, {rr("outs::DOUBLE / 3", 2)} AS ip,
  earned_runs, {rr("earned_runs::DOUBLE / nullif(outs::DOUBLE / 3, 0) * 9", 2)} AS era FROM s""", keys="team")

PLATOON_SPLITS = _season(f"""SELECT team, Pitcher, BatterSide, pitches, pa, ab, hits, strikeouts, walks, swings, whiffs,
  {rr(div("swings", "pitches") + " * 100", 1)} AS swing_pct,
  {rr(div("coalesce(whiffs, 0)", "swings") + " * 100", 1)} AS whiff_pct,
  {rr(div("coalesce(strikeouts, 0)", "pa") + " * 100", 1)} AS strikeout_pct,
  {rr(div("coalesce(walks, 0)", "ab") + " * 100", 1)} AS walk_pct FROM s""", keys="team, Pitcher, BatterSide")

PITCHER_VS_OPPONENT = _season(f"""SELECT team, Pitcher, opponent, pitches, pa, ab, hits, strikeouts, walks, outs,
  {rr("outs::DOUBLE / 3", 2)} AS ip, earned_runs,
  {rr("earned_runs::DOUBLE / nullif(outs::DOUBLE / 3, 0) * 9", 2)} AS era FROM s""",
                              keys="team, Pitcher, opponent", src="repo")

CUMULATIVE_SEASON_LINE = _q(f""", d AS (SELECT team, Pitcher, game_date, count(*) AS p, count_if(KorBB = 'Strikeout') AS k,
  count_if(OutsOnPlay = 1 OR KorBB = 'Strikeout') AS o,
  coalesce(sum(CASE WHEN PlayResult <> 'Error' THEN RunsScored END), 0) AS r FROM rep GROUP BY ALL),
c AS (SELECT team, Pitcher, game_date,
  sum(p) OVER w AS pitches_to_date, sum(k) OVER w AS strikeouts_to_date, sum(o) OVER w AS outs_to_date,
  sum(r) OVER w AS earned_runs_to_date FROM d
  WINDOW w AS (PARTITION BY team, Pitcher ORDER BY game_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT team, Pitcher, game_date, pitches_to_date::BIGINT AS pitches_to_date, strikeouts_to_date::BIGINT AS strikeouts_to_date,
  outs_to_date::BIGINT AS outs_to_date, earned_runs_to_date::BIGINT AS earned_runs_to_date,
  {rr("earned_runs_to_date::DOUBLE / nullif(outs_to_date::DOUBLE / 3, 0) * 9", 2)} AS era_to_date FROM c""")

STRIKEOUT_LEADERS = _q(""", t AS (SELECT team, Pitcher, count_if(KorBB = 'Strikeout') AS strikeouts, count(*) AS pitches
  FROM rep GROUP BY ALL)
SELECT * FROM (SELECT team, Pitcher, strikeouts, pitches, (rank() OVER (ORDER BY strikeouts DESC))::INT AS rank FROM t)
WHERE rank <= 10""")

ROSTER_ATTRIBUTED_LINES = _q(""", st AS (SELECT pitcher_id, roster_from, min(team_code) AS team_code, max(roster_to) AS roster_to
  FROM pitchers GROUP BY pitcher_id, roster_from),
st2 AS (SELECT pitcher_id, roster_from, team_code,
  least(coalesce(roster_to, DATE '9999-12-31'),
        coalesce(lead(roster_from) OVER (PARTITION BY pitcher_id ORDER BY roster_from) - INTERVAL 1 DAY, DATE '9999-12-31'))::DATE AS until
  FROM st)
SELECT r.PitcherId, st2.team_code AS roster_team, count(*) AS pitches, count_if(KorBB = 'Strikeout') AS strikeouts,
  count_if(KorBB = 'Walk') AS walks, count_if(PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun')) AS hits,
  list_sort(list_distinct(list(Pitcher) FILTER (WHERE Pitcher IS NOT NULL))) AS names
FROM rep r LEFT JOIN st2 ON r.PitcherId = st2.pitcher_id AND r.game_date BETWEEN st2.roster_from AND st2.until
WHERE r.PitcherId IS NOT NULL GROUP BY ALL""")

_FULL = f"""a AS (SELECT {{keys}}, count(*) AS pitches,
  count_if(coalesce(PitchCall = 'InPlay', false) OR coalesce(KorBB IN ('Strikeout', 'Walk', 'HitbyPitch'), false)) AS s_pa,
  count_if((coalesce(PitchCall = 'InPlay', false) OR coalesce(KorBB = 'Strikeout', false))
           AND NOT coalesce(KorBB IN ('Walk', 'HitbyPitch'), false) AND NOT coalesce(PlayResult = 'Sacrifice', false)) AS s_ab,
  count_if(coalesce(PitchCall IN ('InPlay', 'HitByPitch'), false) OR coalesce(KorBB IN ('Strikeout', 'Walk'), false)) AS g_pa,
  count_if((coalesce(PitchCall = 'InPlay', false) OR coalesce(KorBB = 'Strikeout', false))
           AND NOT coalesce(PitchCall = 'HitByPitch', false) AND NOT coalesce(KorBB = 'Walk', false)
           AND NOT coalesce(PlayResult = 'Sacrifice', false)) AS g_ab,
  {strict("OutsOnPlay = 1 OR KorBB = 'Strikeout'")} AS s_outs,
  {strict("OutsOnPlay = 1 OR OutsOnPlay = 2 OR KorBB = 'Strikeout'")} AS g_outs,
  coalesce(sum(CASE WHEN PlayResult <> 'Error' THEN RunsScored END), 0)::BIGINT AS earned_runs,
  count_if({HIT}) AS hits,
  {strict("PlayResult = 'Single'")} AS singles, {strict("PlayResult = 'Double'")} AS doubles,
  {strict("PlayResult = 'Triple'")} AS triples, {strict("PlayResult = 'HomeRun'")} AS home_runs,
  {strict("KorBB = 'Strikeout'")} AS strikeouts, {strict("KorBB = 'Walk'")} AS walks,
  {strict("PitchCall = 'HitByPitch'")} AS hit_by_pitch, count_if({STRIKE}) AS strikes,
  {strict("PitchCall = 'StrikeSwinging'")} AS whiffs, count_if({SWING}) AS swings,
  {strict("TaggedHitType = 'GroundBall'")} AS ground_balls, {strict("TaggedHitType = 'FlyBall'")} AS fly_balls,
  count_if(TaggedHitType IN ('GroundBall', 'FlyBall', 'Popup', 'LineDrive')) AS balls_in_play,
  {strict(ZONE)} AS in_zone_count,
  CASE WHEN count(CASE WHEN {SWING} THEN (NOT {ZONE})::INT ELSE 0 END) = count(*)
       THEN sum(CASE WHEN {SWING} THEN (NOT {ZONE})::INT ELSE 0 END) END::BIGINT AS chases,
  coalesce(sum(CASE WHEN {SWING} THEN ({ZONE})::INT ELSE 0 END), 0)::BIGINT AS zone_swings,
  count_if(PitchofPA = 1) AS s_fp, count_if(PitchofPA = 1 AND {STRIKE}) AS s_fps,
  {strict("PitchofPA = 1")} AS g_fp, {strict(f"PitchofPA = 1 AND coalesce({STRIKE}, false)")} AS g_fps
FROM {{src}} GROUP BY {{keys}})"""

_COMMON = f"""hits, singles, doubles, triples, home_runs, strikeouts, walks, hit_by_pitch, strikes, whiffs,
  swings, ground_balls, fly_balls, balls_in_play, in_zone_count, chases, zone_swings"""

_ZONE_RATES = f"""{rr(div("coalesce(in_zone_count, 0)", "pitches") + " * 100", 1)} AS zone_pct,
  {rr(div("coalesce(chases, 0)", "swings") + " * 100", 1)} AS chase_pct,
  {rr(div("zone_swings", "coalesce(in_zone_count, 0)") + " * 100", 1)} AS zone_swing_pct"""

SEASON_STATS = _q(", " + _FULL.format(keys="team, Pitcher", src="rep") + f"""
SELECT team, Pitcher, pitches, s_pa AS pa, s_ab AS ab, {rr("s_outs::DOUBLE / 3", 2)} AS ip, earned_runs,
  {rr("earned_runs::DOUBLE / nullif(s_outs::DOUBLE / 3, 0) * 9", 2)} AS era, {_COMMON},
  {rr(div("swings", "pitches") + " * 100", 1)} AS swing_pct,
  {rr(div("coalesce(whiffs, 0)", "swings") + " * 100", 1)} AS whiff_pct,
  {rr(div("strikes", "pitches") + " * 100", 2)} AS strike_pct,
  {rr(div("coalesce(strikeouts, 0)", "s_pa") + " * 100", 1)} AS strikeout_pct,
  {rr(div("coalesce(walks, 0)", "s_ab") + " * 100", 1)} AS walk_pct,
  {rr(div("coalesce(ground_balls, 0)", "balls_in_play") + " * 100", 1)} AS ground_ball_pct,
  {rr(div("coalesce(fly_balls, 0)", "balls_in_play") + " * 100", 1)} AS fly_ball_pct,
  {_ZONE_RATES}, s_fps AS first_pitch_strikes,
  {rr(div("s_fps", "s_fp") + " * 100", 1)} AS first_pitch_strike_pct FROM a""")

GAME_STATS = _q(", " + _FULL.format(keys=_GAME_KEYS, src="repo") + f"""
SELECT {_GAME_KEYS}, pitches, g_pa AS pa, g_ab AS ab, {rr("g_outs::DOUBLE / 3", 2)} AS ip, earned_runs,
  {rr("earned_runs::DOUBLE / nullif(s_outs::DOUBLE / 3, 0) * 9", 2)} AS era, {_COMMON},
  {rr(div("swings", "pitches"), 1)} AS swing_pct,
  {rr(div("coalesce(whiffs, 0)", "swings") + " * 100", 1)} AS whiff_pct,
  {rr(div("strikes", "pitches"), 2)} AS strike_pct,
  {rr(div("coalesce(strikeouts, 0)", "g_pa") + " * 100", 1)} AS strikeout_pct,
  {rr(div("coalesce(walks, 0)", "g_ab") + " * 100", 1)} AS walk_pct,
  {rr(div("coalesce(ground_balls, 0)", "balls_in_play") + " * 100", 1)} AS ground_ball_pct,
  {rr(div("coalesce(fly_balls, 0)", "balls_in_play") + " * 100", 1)} AS fly_ball_pct,
  {_ZONE_RATES}, g_fps AS first_pitch_strikes, g_fp AS first_pitches,
  {rr(div("g_fps", "g_fp") + " * 100", 1)} AS first_pitch_strike_pct FROM a""")

RELEASE_DRIFT_BY_GAME = _current(""", d AS (SELECT team, Pitcher, game_date, count(*) AS pitches,
  count(RelHeight) AS nh, sum(RelHeight::DECIMAL(30,6)) AS sh, count(RelSide) AS ns, sum(RelSide::DECIMAL(30,6)) AS ss
  FROM rep GROUP BY ALL),
m AS (SELECT *, sh::DOUBLE / nullif(nh, 0) AS release_height, ss::DOUBLE / nullif(ns, 0) AS release_side,
  (sum(sh) OVER w)::DOUBLE / nullif(sum(nh) OVER w, 0) AS season_h,
  (sum(ss) OVER w)::DOUBLE / nullif(sum(ns) OVER w, 0) AS season_s
  FROM d WINDOW w AS (PARTITION BY team, Pitcher))
SELECT team, Pitcher, game_date, pitches, release_height, release_side,
  release_height - season_h AS height_drift, release_side - season_s AS side_drift FROM m""")

# The sums are whole millionths, so that the quotients are the doubles nearest to the exact means.
ROLLING_VELOCITY_ALERT = _current(f""", d AS (SELECT team, Pitcher, game_date, count(*) AS fastballs,
  sum(RelSpeed::DECIMAL(30,6)) AS s FROM rep WHERE pitch_type = 'Fastball' AND RelSpeed IS NOT NULL GROUP BY ALL),
m AS (SELECT team, Pitcher, game_date, fastballs,
  round((sum(s) OVER recent)::DOUBLE * 1e6) / (sum(fastballs) OVER recent * 1e6) AS r,
  round((sum(s) OVER to_date)::DOUBLE * 1e6) / (sum(fastballs) OVER to_date * 1e6) AS t
  FROM d WINDOW recent AS (PARTITION BY team, Pitcher ORDER BY game_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
    to_date AS (PARTITION BY team, Pitcher ORDER BY game_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT team, Pitcher, game_date, fastballs, {rr("r", 1)} AS recent_velocity, {rr("t", 1)} AS season_velocity,
  t - r >= 1.5 AS alert FROM m""")

VELOCITY_BY_INNING = _current(f""", o AS (SELECT rep.*, Inning - min(Inning) OVER (PARTITION BY team, Pitcher, GameID) + 1 AS outing_inning FROM rep)
SELECT team, Pitcher, outing_inning::INT AS outing_inning, count(*) AS fastballs,
  {rr(mean("RelSpeed"), 1)} AS avg_velocity, {rr(mean("SpinRate"), 1)} AS avg_spin_rate
FROM o WHERE pitch_type = 'Fastball' AND Inning IS NOT NULL GROUP BY ALL""")

ZONE_PROFILE_BY_COUNT = _current(f"""SELECT team, Pitcher, Balls, Strikes, count(*) AS pitches,
  count({ZONE}) AS located, count_if({ZONE}) AS in_zone, count_if({SWING} AND NOT {ZONE}) AS chases,
  {rr(div(f"count_if({ZONE})", f"count({ZONE})") + " * 100", 1)} AS zone_pct,
  {rr(div(f"count_if({SWING} AND NOT {ZONE})", f"count_if(NOT {ZONE})") + " * 100", 1)} AS chase_pct
FROM rep GROUP BY ALL""")

TEAM_FILTER = _q("""SELECT pitch_id, team, Pitcher, pitch_type FROM prep
WHERE team = (SELECT team FROM prep ORDER BY pitch_id LIMIT 1)""")

PITCHER_SELECTION = _q(""", first AS (SELECT team, Pitcher FROM prep ORDER BY pitch_id LIMIT 1)
SELECT p.pitch_id, p.team, p.Pitcher, p.pitch_type, p.BatterSide, p.game_date FROM prep p, first f
WHERE p.team = f.team AND p.Pitcher = f.Pitcher AND p.game_date BETWEEN DATE '2024-06-01' AND current_date""")

FIRST_TIME_THROUGH_ORDER = _current(""", pa AS (SELECT team, Pitcher, GameID, BatterId, Inning, TopBottom, PAofInning,
  min(pitch_id) AS first_id, count(*) AS n, count(*) FILTER (WHERE PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun')) AS h,
  count(*) FILTER (WHERE KorBB = 'Strikeout') AS k, count(*) FILTER (WHERE KorBB = 'Walk') AS bb
  FROM rep WHERE BatterId IS NOT NULL AND Inning IS NOT NULL AND PAofInning IS NOT NULL GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY team, Pitcher, GameID, BatterId
  ORDER BY Inning, PAofInning, first_id)::INT AS times_through FROM pa)
SELECT team, Pitcher, times_through, count(*) AS plate_appearances, sum(n)::BIGINT AS pitches,
  sum(h)::BIGINT AS hits, sum(k)::BIGINT AS strikeouts, sum(bb)::BIGINT AS walks FROM t GROUP BY ALL""")

PITCH_SEQUENCING = _current(f""", s AS (SELECT team, Pitcher, pitch_type, PitchofPA,
  lag(pitch_type) OVER w AS previous_type, lag(PitchofPA) OVER w AS previous_place
  FROM rep WHERE Inning IS NOT NULL AND PAofInning IS NOT NULL AND BatterId IS NOT NULL AND GameID IS NOT NULL
  WINDOW w AS (PARTITION BY team, Pitcher, GameID, Inning, TopBottom, PAofInning, BatterId
               ORDER BY PitchofPA ASC NULLS LAST, pitch_id)),
c AS (SELECT team, Pitcher, previous_type, pitch_type, count(*) AS pairs FROM s
  WHERE PitchofPA = previous_place + 1 GROUP BY ALL)
SELECT *, {rr("pairs::DOUBLE / sum(pairs) OVER (PARTITION BY team, Pitcher, previous_type) * 100", 1)} AS share_pct FROM c""")

# --- feed quality -------------------------------------------------------------------------

_FEED_ORDER = "ingested_at DESC, (coalesce(suffix(source_file, '_verified.csv'), false))::INT DESC, pitch_id DESC"

LATEST_PITCH_VERSIONS = f"""SELECT {", ".join(FEED_NAMES)} FROM (
  SELECT *, row_number() OVER (PARTITION BY PitchUID ORDER BY {_FEED_ORDER}) AS rn FROM pitch_feed) WHERE rn = 1"""

_CONTENT = [c for c in FEED_NAMES if c not in ("pitch_id", "source_file", "ingested_at", "PitchUID")]

DUPLICATE_DELIVERY_REPORT = f"""SELECT PitchUID, count(*) AS copies, count(DISTINCT (source_file, ingested_at)) AS deliveries,
  count_if(coalesce(suffix(source_file, '_verified.csv'), false)) AS verified_copies,
  count(DISTINCT ({", ".join("coalesce(" + c + "::VARCHAR, '<null>')" for c in _CONTENT)})) > 1 AS differing
FROM pitch_feed GROUP BY PitchUID HAVING count(*) >= 2"""

_AUDIT_PICK = f"""WITH k AS (SELECT *, coalesce(suffix(source_file, '_verified.csv'), false) AS ver FROM pitch_feed),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY PitchUID ORDER BY ingested_at DESC, pitch_id DESC) AS rn FROM k WHERE ver) WHERE rn = 1),
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY PitchUID ORDER BY ingested_at DESC, pitch_id DESC) AS rn FROM k WHERE NOT ver) WHERE rn = 1)
"""

VERIFIED_CORRECTION_AUDIT = _AUDIT_PICK + "\nUNION ALL\n".join(
    f"SELECT v.PitchUID, '{c}' AS column_name FROM v JOIN u ON v.PitchUID = u.PitchUID "
    f"WHERE v.{c} IS DISTINCT FROM u.{c}"
    for c in _CONTENT
)

DELIVERY_RECONCILIATION = """WITH r AS (SELECT source_file, ingested_at, count(*) AS n FROM pitch_feed GROUP BY ALL)
SELECT f.delivery_id, f.file_name, f.GameID, f.declared_rows, coalesce(r.n, 0)::BIGINT AS received_rows,
  (f.declared_rows - coalesce(r.n, 0))::BIGINT AS missing_rows,
  CASE WHEN f.declared_rows = coalesce(r.n, 0) THEN 'complete' WHEN f.declared_rows > coalesce(r.n, 0) THEN 'short' ELSE 'over' END AS status
FROM feed_files f LEFT JOIN r ON f.file_name = r.source_file AND f.delivered_at = r.ingested_at"""

LATE_DELIVERY_REPORT = """WITH g AS (SELECT GameID, min(first_pitch_at) AS first_pitch_at FROM games GROUP BY GameID)
SELECT f.delivery_id, f.GameID, f.kind, f.delivered_at, g.first_pitch_at,
  (epoch_us(f.delivered_at) - epoch_us(g.first_pitch_at))::DOUBLE / 3600000000 AS lag_hours
FROM feed_files f LEFT JOIN g ON f.GameID = g.GameID"""

ORPHAN_GAME_REPORT = """SELECT GameID, 'unscheduled' AS issue, count(*) AS feed_rows FROM pitch_feed
WHERE GameID IS NOT NULL AND GameID NOT IN (SELECT GameID FROM games) GROUP BY GameID
UNION ALL
SELECT GameID, 'untracked', 0 FROM games WHERE status IN ('Final', 'Completed Early')
  AND GameID NOT IN (SELECT GameID FROM pitch_feed WHERE GameID IS NOT NULL)"""

PITCHER_NAME_CONFLICTS = """WITH p AS (SELECT DISTINCT Pitcher, PitcherId FROM pitch_feed WHERE Pitcher IS NOT NULL AND PitcherId IS NOT NULL)
SELECT 'name_many_ids' AS kind, Pitcher AS name, NULL::BIGINT AS pitcher_id, count(*) AS variants FROM p GROUP BY Pitcher HAVING count(*) >= 2
UNION ALL
SELECT 'id_many_names', NULL, PitcherId, count(*) FROM p GROUP BY PitcherId HAVING count(*) >= 2"""

PITCH_QUARANTINE = """SELECT pitch_id, source_file, ingested_at,
  CASE WHEN try_strptime(regexp_extract(Date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') IS NULL THEN 'bad_date' ELSE 'untyped' END AS reason
FROM pitch_feed
WHERE try_strptime(regexp_extract(Date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') IS NULL
   OR AutoPitchType IS NULL OR AutoPitchType = ''"""


def _zero_counts(sql: str) -> str:
    """Wraps every ``count_if(...)`` in ``coalesce(..., 0)``: DuckDB's count_if is null when
    every tested value is null, while a count of matching rows is 0 there."""
    out, i, token = [], 0, "count_if("
    while True:
        k = sql.find(token, i)
        if k < 0:
            out.append(sql[i:])
            return "".join(out)
        depth, j = 1, k + len(token)
        while depth:
            depth += {"(": 1, ")": -1}.get(sql[j], 0)
            j += 1
        out.append(sql[i:k] + "coalesce(" + sql[k:j] + ", 0)")
        i = j


_VERSION_ORDER = "ingested_at DESC, (coalesce(suffix(source_file, '_verified.csv'), false))::INT DESC, pitch_id DESC"

PITCH_RUN_VALUES = f"""
WITH cur AS (SELECT * FROM pitch_feed QUALIFY row_number() OVER (PARTITION BY PitchUID ORDER BY {_VERSION_ORDER}) = 1),
inn AS (SELECT *, coalesce(RunsScored, 0) AS runs, [Outs, Balls, Strikes]::VARCHAR AS state,
    sum(coalesce(RunsScored, 0)) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS to_come,
    lead([Outs, Balls, Strikes]::VARCHAR) OVER w AS next_state
  FROM cur WINDOW w AS (PARTITION BY GameID, Inning, TopBottom ORDER BY PitchNo, PitchUID)),
e AS (SELECT state, avg(to_come) AS runs FROM inn GROUP BY state),
v AS (SELECT coalesce(t.team_name, i.PitcherTeam) AS team, i.Pitcher,
    CASE WHEN i.AutoPitchType IN ('Four-Seam', 'Sinker') THEN 'Fastball' ELSE i.AutoPitchType END AS pitch_type,
    (i.runs + coalesce(n.runs, 0) - e.runs)::DECIMAL(38, 15) AS value
  FROM inn i JOIN e ON i.state = e.state LEFT JOIN e n ON i.next_state = n.state
  LEFT JOIN (SELECT team_code, min(team_name) AS team_name FROM teams GROUP BY 1) t ON i.PitcherTeam = t.team_code
  WHERE i.AutoPitchType <> ''),
g AS (SELECT team, Pitcher, pitch_type, count(*) AS pitches, sum(value)::DOUBLE AS total FROM v GROUP BY ALL)
SELECT team, Pitcher, pitch_type, pitches, {rr("total", 6)} AS run_value, {rr("total / pitches * 100", 6)} AS run_value_per_100
FROM g"""

_IDENTITY = """ids AS (SELECT lower(trim(pitcher_name)) AS name, lower(trim(team_code)) AS team, min(pitcher_id) AS id
  FROM pitchers GROUP BY ALL HAVING count(DISTINCT pitcher_id) = 1),
latest AS (SELECT pitcher_id, max_by(pitcher_name, roster_from) AS name FROM pitchers GROUP BY ALL),
identified AS (SELECT f.*, coalesce(f.PitcherId, ids.id) AS pitcher_id,
    CASE WHEN f.PitcherId IS NOT NULL THEN 'feed' WHEN ids.id IS NOT NULL THEN 'roster' ELSE 'none' END AS id_source
  FROM {rows} f LEFT JOIN ids ON lower(trim(f.Pitcher)) = ids.name AND lower(trim(f.PitcherTeam)) = ids.team)"""

PITCHER_IDENTITY = f"""WITH {_IDENTITY.format(rows="pitch_feed")}
SELECT pitch_id, i.pitcher_id, coalesce(latest.name, Pitcher) AS pitcher_name, id_source
FROM identified i LEFT JOIN latest ON i.pitcher_id = latest.pitcher_id"""

PITCHER_WORKLOAD = f"""
WITH cur AS (SELECT * FROM pitch_feed QUALIFY row_number() OVER (PARTITION BY PitchUID ORDER BY {_VERSION_ORDER}) = 1),
{_IDENTITY.format(rows="cur")},
sched AS (SELECT GameID, min(game_date) AS game_date FROM games GROUP BY 1),
dated AS (SELECT pitcher_id, coalesce(sched.game_date,
    try_strptime(regexp_extract(Date, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1), '%Y-%m-%d')::DATE) AS day
  FROM identified i LEFT JOIN sched ON i.GameID = sched.GameID),
daily AS (SELECT pitcher_id, day AS game_date, count(*) AS pitches FROM dated
  WHERE pitcher_id IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2)
SELECT d.pitcher_id, d.game_date, d.pitches,
  min(datediff('day', e.game_date, d.game_date) - 1) FILTER (e.game_date < d.game_date)::INT AS rest_days,
  sum(e.pitches) FILTER (e.game_date > d.game_date - 7)::BIGINT AS pitches_7d,
  count(*) FILTER (e.game_date > d.game_date - 7) AS dates_7d
FROM daily d JOIN daily e ON d.pitcher_id = e.pitcher_id AND e.game_date <= d.game_date GROUP BY 1, 2, 3"""

LEAGUE_PERCENTILES = f"""
WITH metrics AS ({PITCH_METRICS}), rates AS ({SEASON_RATES}), corrected AS ({SEASON_STATS_CORRECTED}),
m AS (
  SELECT team, Pitcher, unnest(['fastball_velocity', 'fastball_spin']) AS measure, unnest([avg_velocity, avg_spin_rate]) AS value
  FROM metrics WHERE pitch_type = 'Fastball'
  UNION ALL SELECT team, Pitcher, unnest(['whiff_pct', 'strikeout_pct', 'ground_ball_pct']),
    unnest([whiff_pct, strikeout_pct, ground_ball_pct]) FROM rates
  UNION ALL SELECT team, Pitcher, unnest(['walk_pct', 'chase_pct', 'era']), unnest([walk_pct, chase_pct, era]) FROM corrected
), kept AS (SELECT * FROM m WHERE Pitcher IS NOT NULL AND value IS NOT NULL)
SELECT *, count(*) OVER (PARTITION BY measure) AS pitchers,
  100.0 * (rank() OVER (PARTITION BY measure ORDER BY value) - 1) / nullif(count(*) OVER (PARTITION BY measure) - 1, 0) AS percentile
FROM kept"""


EXPECTED_HITS_ALLOWED = _current(f""", b AS (SELECT team, Pitcher, round_even(ExitSpeed, 0)::INT AS s, round_even(Angle, 0)::INT AS a,
  coalesce({HIT}, false)::INT AS hit FROM rep WHERE PitchCall = 'InPlay' AND ExitSpeed IS NOT NULL AND Angle IS NOT NULL),
c AS (SELECT s, a, count(*) AS n, sum(hit) AS h FROM b GROUP BY ALL),
p AS (SELECT c.s, c.a, sum(o.h)::DOUBLE / sum(o.n) AS chance FROM c JOIN c o ON abs(c.s - o.s) <= 2 AND abs(c.a - o.a) <= 2 GROUP BY ALL)
SELECT team, Pitcher, count(*) AS balls_in_play, sum(hit)::BIGINT AS hits, sum(chance) AS expected_hits
FROM b JOIN p USING (s, a) GROUP BY ALL""")

# Of the texts with which a batter is named, the last by order stands for all.
PREGAME_SCOUTING = _current(f""", g AS (SELECT DISTINCT game_pk, game_date, unnest([home_team, away_team]) AS batting_team FROM games)
SELECT game_pk, batting_team, BatterId, pitch_type, max(Batter) AS batter, count(*) AS pitches, count_if({SWING}) AS swings,
  count_if({SWING} AND NOT {ZONE}) AS chases, count_if(PitchCall = 'StrikeSwinging') AS whiffs, count_if({HIT}) AS hits
FROM g JOIN rep ON rep.BatterTeam = g.batting_team AND rep.game_date < g.game_date WHERE BatterId IS NOT NULL GROUP BY ALL""")

# One report per day over the copies landed until then; a line is listed where it differs from the day before.
STAT_LINE_REVISIONS = """WITH lk AS (SELECT team_code, min(team_name) AS team_name FROM teams GROUP BY team_code),
f AS (SELECT *, (ingested_at AT TIME ZONE 'UTC')::DATE AS landed FROM pitch_feed),
days AS (SELECT DISTINCT landed AS known_on FROM f),
cur AS (SELECT * FROM days JOIN f ON landed <= known_on QUALIFY row_number() OVER (PARTITION BY known_on, PitchUID
  ORDER BY ingested_at DESC, (coalesce(suffix(source_file, '_verified.csv'), false))::INT DESC, pitch_id DESC) = 1),
named AS (SELECT known_on, coalesce(team_name, PitcherTeam) AS team, Pitcher, KorBB, PlayResult, RunsScored,
  try_strptime(regexp_extract(Date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d')::DATE AS game_date
  FROM cur LEFT JOIN lk ON PitcherTeam = team_code WHERE AutoPitchType <> ''),
l AS (SELECT team, Pitcher, game_date, known_on, count(*) AS pitches, count_if(KorBB = 'Strikeout') AS strikeouts,
  count_if(KorBB = 'Walk') AS walks, count_if(PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun')) AS hits,
  coalesce(sum(RunsScored) FILTER (WHERE PlayResult <> 'Error'), 0)::BIGINT AS earned_runs
  FROM named WHERE game_date IS NOT NULL GROUP BY ALL),
every AS (SELECT k.*, days.known_on, coalesce(pitches, 0) AS pitches, coalesce(strikeouts, 0) AS strikeouts, coalesce(walks, 0) AS walks,
  coalesce(hits, 0) AS hits, coalesce(earned_runs, 0) AS earned_runs
  FROM (SELECT DISTINCT team, Pitcher, game_date FROM l) k CROSS JOIN days LEFT JOIN l ON l.known_on = days.known_on
  AND l.team IS NOT DISTINCT FROM k.team AND l.Pitcher IS NOT DISTINCT FROM k.Pitcher AND l.game_date = k.game_date),
moved AS (SELECT * FROM every QUALIFY (pitches, strikeouts, walks, hits, earned_runs) <> lag((pitches, strikeouts, walks, hits, earned_runs),
  1, (0, 0, 0, 0, 0)) OVER (PARTITION BY team, Pitcher, game_date ORDER BY known_on))
SELECT *, (row_number() OVER (PARTITION BY team, Pitcher, game_date ORDER BY known_on) - 1)::INT AS revision FROM moved"""

TRACKING_MISREADS = _current(""", r AS (UNPIVOT (SELECT pitch_id, PitchUID, pitch_type, PitcherThrows, RelSpeed, SpinRate, InducedVertBreak,
  HorzBreak, RelHeight, RelSide, VertApprAngle, Extension FROM rep) ON RelSpeed, SpinRate, InducedVertBreak, HorzBreak, RelHeight,
  RelSide, VertApprAngle, Extension INTO NAME measure VALUE value),
t AS (SELECT *, median(value) OVER (PARTITION BY measure, pitch_type, PitcherThrows) AS typical FROM r),
s AS (SELECT *, median(abs(value - typical)) OVER (PARTITION BY measure, pitch_type, PitcherThrows) AS spread FROM t)
SELECT pitch_id, PitchUID, measure, value, typical, spread FROM s
WHERE spread > 0 AND round(abs(value - typical), 6) > round(10 * spread, 6)""")


def statements() -> dict[str, str]:
    """Query name to DuckDB statement."""
    return {name: _zero_counts(sql) for name, sql in _STATEMENTS.items()}


_STATEMENTS = {
        "prepared_pitches": PREPARED_PITCHES,
        "team_names": TEAM_NAMES,
        "opponent_names": OPPONENT_NAMES,
        "untyped_pitch_filter": UNTYPED_PITCH_FILTER,
        "fastball_merge": FASTBALL_MERGE,
        "game_date_parse": GAME_DATE_PARSE,
        "list_teams": LIST_TEAMS,
        "list_pitchers": LIST_PITCHERS,
        "list_pitch_types": LIST_PITCH_TYPES,
        "pitch_counts": PITCH_COUNTS,
        "pitch_usage": PITCH_USAGE,
        "pitch_metrics": PITCH_METRICS,
        "pitch_metrics_by_side": PITCH_METRICS_BY_SIDE,
        "velocity_trend_by_game": VELOCITY_TREND_BY_GAME,
        "velocity_by_pitch_count": VELOCITY_BY_PITCH_COUNT,
        "count_state_pitch_mix": COUNT_STATE_PITCH_MIX,
        "release_consistency": RELEASE_CONSISTENCY,
        "chart_window_clip": CHART_WINDOW_CLIP,
        "hit_filter": HIT_FILTER,
        "spray_coordinates": SPRAY_COORDINATES,
        "hit_type_rank": HIT_TYPE_RANK,
        "outcome_rows": OUTCOME_ROWS,
        "location_points": LOCATION_POINTS,
        "release_points": RELEASE_POINTS,
        "movement_points": MOVEMENT_POINTS,
        "outcome_points": OUTCOME_POINTS,
        "spray_points": SPRAY_POINTS,
        "spray_sector_counts": SPRAY_SECTOR_COUNTS,
        "zone_grid_rates": ZONE_GRID_RATES,
        "daily_league_summary": DAILY_LEAGUE_SUMMARY,
        "density_bandwidth": DENSITY_BANDWIDTH,
        "location_density": LOCATION_DENSITY,
        "league_density_coarse": LEAGUE_DENSITY_COARSE,
        "pitch_numbering": PITCH_NUMBERING,
        "pitch_log": PITCH_LOG,
        "pitch_log_unrounded": PITCH_LOG_UNROUNDED,
        "pitcher_appearances": PITCHER_APPEARANCES,
        "pitch_flags": PITCH_FLAGS,
        "season_stats": SEASON_STATS,
    "team_filter": TEAM_FILTER,
    "first_time_through_order": FIRST_TIME_THROUGH_ORDER,
    "pitch_sequencing": PITCH_SEQUENCING,
    "pitcher_selection": PITCHER_SELECTION,
    "release_drift_by_game": RELEASE_DRIFT_BY_GAME,
    "velocity_by_inning": VELOCITY_BY_INNING,
    "zone_profile_by_count": ZONE_PROFILE_BY_COUNT,
    "rolling_velocity_alert": ROLLING_VELOCITY_ALERT,
    "game_stats": GAME_STATS,
    "season_counting_stats": SEASON_COUNTING_STATS,
        "season_rates": SEASON_RATES,
        "season_zone_stats": SEASON_ZONE_STATS,
        "innings_and_era": INNINGS_AND_ERA,
        "first_pitch_stats": FIRST_PITCH_STATS,
        "earned_runs": EARNED_RUNS,
        "game_line": GAME_LINE,
        "game_rates": GAME_RATES,
        "season_stats_corrected": SEASON_STATS_CORRECTED,
        "game_stats_corrected": GAME_STATS_CORRECTED,
        "game_stats_by_game_id": GAME_STATS_BY_GAME_ID,
        "team_season_stats": TEAM_SEASON_STATS,
        "platoon_splits": PLATOON_SPLITS,
        "pitcher_vs_opponent": PITCHER_VS_OPPONENT,
        "cumulative_season_line": CUMULATIVE_SEASON_LINE,
        "strikeout_leaders": STRIKEOUT_LEADERS,
        "roster_attributed_lines": ROSTER_ATTRIBUTED_LINES,
        "latest_pitch_versions": LATEST_PITCH_VERSIONS,
        "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT,
        "verified_correction_audit": VERIFIED_CORRECTION_AUDIT,
        "delivery_reconciliation": DELIVERY_RECONCILIATION,
        "late_delivery_report": LATE_DELIVERY_REPORT,
        "orphan_game_report": ORPHAN_GAME_REPORT,
        "pitcher_name_conflicts": PITCHER_NAME_CONFLICTS,
        "pitch_quarantine": PITCH_QUARANTINE,
        "pitch_run_values": PITCH_RUN_VALUES,
        "pitcher_identity": PITCHER_IDENTITY,
        "pitcher_workload": PITCHER_WORKLOAD,
        "league_percentiles": LEAGUE_PERCENTILES,
        "expected_hits_allowed": EXPECTED_HITS_ALLOWED,
        "pregame_scouting": PREGAME_SCOUTING,
        "stat_line_revisions": STAT_LINE_REVISIONS,
        "tracking_misreads": TRACKING_MISREADS,
}
