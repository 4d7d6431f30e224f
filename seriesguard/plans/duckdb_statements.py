"""DuckDB statements that state what the batch queries return, used by the
tests as an independent second implementation. They read the tables as views
named ``readings``, ``responses`` and ``stations``; instants are returned as
UTC timestamps without zone.
"""

from __future__ import annotations

# Clean series: parsed instants, complete rows, first delivery per instant,
# position in time order.
CLEAN_CTE = r"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp,
           '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
      THEN (try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                          ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC')
    END AS ts
  FROM readings
),
complete AS (
  SELECT * FROM parsed
  WHERE ts IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
),
firsts AS (
  SELECT * FROM complete
  QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY batch_id, line_no) = 1
),
clean AS (
  SELECT station_id, ts,
         row_number() OVER (PARTITION BY station_id ORDER BY ts) - 1 AS pos,
         temperature, humidity, pressure, wind_speed, wind_direction, rain_mm, cloud_cover
  FROM firsts
)"""

# Scored series over a CTE named ``series`` (station_id, ts, temperature and
# the range-checked measurements).
SCORED_CTE = r"""
nn AS (
  SELECT *,
    CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS h_,
    CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS p_,
    CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS w_
  FROM series
),
rolled AS (
  SELECT *,
    temperature - lag(temperature) OVER (PARTITION BY station_id ORDER BY ts) AS rate,
    count(temperature) OVER w18 AS n18,
    avg(temperature) OVER w18 AS m18,
    stddev_samp(temperature) OVER w18 AS s18
  FROM nn
  WINDOW w18 AS (PARTITION BY station_id ORDER BY ts ROWS BETWEEN 17 PRECEDING AND CURRENT ROW)
),
st AS (
  SELECT station_id, avg(temperature) AS mean, stddev_samp(temperature) AS std,
    quantile_cont(temperature, 0.25) AS q1, quantile_cont(temperature, 0.75) AS q3,
    round_even(quantile_cont(abs(rate), 0.99) * 100, 0) / 100 AS threshold
  FROM rolled GROUP BY station_id
),
scored AS (
  SELECT r.station_id, r.ts, r.pos, r.temperature,
    coalesce(r.temperature BETWEEN -50 AND 60 AND r.h_ BETWEEN 0 AND 100
             AND r.p_ BETWEEN 870 AND 1085 AND r.w_ >= 0, false) AS valid,
    r.rate,
    CASE WHEN st.std >= 1e-9 THEN (r.temperature - st.mean) / st.std END AS global_z,
    CASE WHEN r.n18 >= 9 THEN r.m18 END AS roll_mean,
    CASE WHEN r.n18 >= 9 THEN r.s18 END AS roll_std,
    CASE WHEN r.n18 >= 9 AND r.s18 >= 1e-9 THEN (r.temperature - r.m18) / r.s18 END AS roll_z,
    st.q1 - 1.5 * (st.q3 - st.q1) AS lower, st.q3 + 1.5 * (st.q3 - st.q1) AS upper,
    st.threshold, st.mean, st.std
  FROM rolled r JOIN st USING (station_id)
),
flagged AS (
  SELECT *,
    coalesce(abs(global_z) > 3, false) AS globalz_anom,
    coalesce(abs(roll_z) > 3, false) AS rollz_anom,
    coalesce(temperature < lower OR temperature > upper, false) AS iqr_anom,
    coalesce(abs(rate) > threshold, false) AS jump_anom
  FROM scored
),
votes AS (
  SELECT *, globalz_anom::INT + rollz_anom::INT + iqr_anom::INT + jump_anom::INT AS rule_votes
  FROM flagged
)"""


def with_clean(body: str) -> str:
    return "WITH " + CLEAN_CTE + "\n" + body


def with_scored(body: str) -> str:
    return "WITH " + CLEAN_CTE + ",\nseries AS (SELECT * FROM clean),\n" + SCORED_CTE + "\n" + body


CLEAN_READINGS_SQL = with_clean("SELECT * FROM clean")

SCORED_READINGS_SQL = with_scored(
    """SELECT station_id, ts, pos, temperature, valid, rate, global_z, roll_mean, roll_std, roll_z,
       globalz_anom, rollz_anom, iqr_anom, jump_anom, rule_votes FROM votes"""
)

# Endpoint pulls: outcome per response, records of the usable ones, and the
# cleaned new rows (first per station and instant by fetch_id, position).
PULLS_CTE = r"""
shaped AS (
  SELECT fetch_id, station_id, requested_at AT TIME ZONE 'UTC' AS requested_at, http_status, limit_requested,
    CASE WHEN http_status <> 200 THEN 'http_error'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
         WHEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.records') = 'ARRAY', false)
           THEN CASE WHEN json_array_length(body, '$.records') = 0 THEN 'empty' ELSE 'ok' END
         WHEN json_type(body) = 'ARRAY'
           THEN CASE WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'ok' END
         ELSE 'malformed' END AS outcome,
    body
  FROM responses
),
scan AS (
  SELECT *,
    CASE WHEN outcome = 'ok' OR outcome = 'empty' THEN
      CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) ELSE json_array_length(body, '$.records') END
    ELSE 0 END::INT AS n_records
  FROM shaped
),
rec_lists AS (
  SELECT fetch_id, station_id,
    CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') ELSE json_extract(body, '$.records[*]') END AS l
  FROM scan WHERE outcome = 'ok'
),
rec_rows AS (
  SELECT fetch_id, station_id, unnest(l) AS r, generate_subscripts(l, 1) - 1 AS pos FROM rec_lists
),
flat AS (
  SELECT fetch_id, pos::INT AS pos, station_id, r->>'timestamp' AS timestamp,
    (r->>'temperature')::DOUBLE AS temperature, (r->>'humidity')::DOUBLE AS humidity,
    (r->>'pressure')::DOUBLE AS pressure, (r->>'wind_speed')::DOUBLE AS wind_speed,
    (r->>'wind_direction')::DOUBLE AS wind_direction, (r->>'rain_mm')::DOUBLE AS rain_mm,
    (r->>'cloud_cover')::DOUBLE AS cloud_cover
  FROM rec_rows
),
pull_complete AS (
  SELECT *,
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(timestamp,
             '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
        THEN (try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                            ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC')
      END AS ts
    FROM flat)
  WHERE ts IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
),
pull_first AS (
  SELECT * FROM pull_complete
  QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY fetch_id, pos) = 1
),
appended AS (
  SELECT p.* FROM pull_first p ANTI JOIN clean c USING (station_id, ts)
),
hist AS (
  SELECT station_id, ts, temperature, humidity, pressure, wind_speed, wind_direction, rain_mm, cloud_cover, true AS stored
  FROM clean
  UNION ALL
  SELECT station_id, ts, temperature, humidity, pressure, wind_speed, wind_direction, rain_mm, cloud_cover, false
  FROM appended
)"""

MEAS = "temperature, humidity, pressure, wind_speed, wind_direction, rain_mm, cloud_cover"


def with_pulls(body: str) -> str:
    return "WITH " + CLEAN_CTE + ",\n" + PULLS_CTE + "\n" + body


def with_history_scored(body: str) -> str:
    series = (
        "series AS (SELECT station_id, ts, row_number() OVER (PARTITION BY station_id ORDER BY ts) - 1 AS pos, "
        + MEAS + " FROM hist)"
    )
    return "WITH " + CLEAN_CTE + ",\n" + PULLS_CTE + ",\n" + series + ",\n" + SCORED_CTE + "\n" + body


HOURLY_CTE = r"""
hourly AS (
  SELECT station_id, date_trunc('hour', ts) AS bucket_start, avg(temperature) AS mean, count(*) AS n_rows
  FROM clean GROUP BY ALL
),
hourly_z AS (
  SELECT *,
    CASE WHEN c6 >= 3 AND s6 >= 1e-9 THEN (mean - m6) / s6 END AS hourly_z
  FROM (
    SELECT *, count(mean) OVER w AS c6, avg(mean) OVER w AS m6, stddev_samp(mean) OVER w AS s6
    FROM hourly
    WINDOW w AS (PARTITION BY station_id ORDER BY bucket_start ROWS BETWEEN 5 PRECEDING AND CURRENT ROW))
)"""


def with_hourly(body: str) -> str:
    return "WITH " + CLEAN_CTE + ",\n" + HOURLY_CTE + "\n" + body


RULE_REPORT_BODY = """SELECT station_id, ts, temperature, rate, roll_z, rule_votes AS votes,
  globalz_anom, rollz_anom, iqr_anom, jump_anom FROM votes WHERE rule_votes >= 1"""

HISTORY_BODY = "SELECT station_id, ts, " + MEAS + " FROM hist"

# Readings read back from CSV: empty timestamp text may come back as NULL.
CSV_HISTORY_SQL = """SELECT station_id, CASE WHEN timestamp = '' THEN NULL ELSE timestamp END AS timestamp,
  temperature, humidity, pressure, wind_speed, wind_direction, rain_mm, cloud_cover, batch_id, line_no
FROM readings"""

STATEMENTS = {
    "clean_readings": CLEAN_READINGS_SQL,
    "mirror_history": CLEAN_READINGS_SQL,
    "parse_timestamps": with_clean("SELECT station_id, batch_id, line_no, timestamp, ts FROM parsed"),
    "drop_incomplete": with_clean("SELECT station_id, batch_id, line_no, ts, temperature FROM complete"),
    "dedupe_first": with_clean("SELECT station_id, ts, batch_id, line_no, temperature FROM firsts"),
    "validate_ranges": with_scored("SELECT station_id, ts, valid FROM votes"),
    "count_out_of_range": with_scored(
        "SELECT station_id, count(*) AS n_rows, count(*) FILTER (WHERE NOT valid) AS n_invalid FROM votes GROUP BY 1"
    ),
    "coverage": with_clean(
        """SELECT station_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
           epoch_us(max(ts)) - epoch_us(min(ts)) AS span_us FROM clean GROUP BY 1"""
    ),
    "cleaning_audit": with_clean(
        """, raw AS (SELECT station_id, count(*) AS n_raw, count(*) FILTER (WHERE ts IS NULL) AS n_no_instant,
             count(*) FILTER (WHERE ts IS NOT NULL AND (temperature IS NULL OR isnan(temperature))) AS n_no_value
           FROM parsed GROUP BY 1),
        inst AS (SELECT station_id, ts, count(*) AS d, count(DISTINCT temperature) AS nd FROM complete GROUP BY 1, 2),
        kept AS (SELECT station_id, sum(d - 1) AS n_duplicate, count(*) AS n_clean,
             count(*) FILTER (WHERE nd >= 2) AS n_conflicting FROM inst GROUP BY 1)
        SELECT r.station_id, n_raw, n_no_instant, n_no_value, coalesce(n_duplicate, 0)::BIGINT AS n_duplicate,
          coalesce(n_clean, 0) AS n_clean, coalesce(n_conflicting, 0) AS n_conflicting
        FROM raw r LEFT JOIN kept k USING (station_id)"""
    ),
    "series_moments": with_clean(
        "SELECT station_id, count(*) AS n_rows, avg(temperature) AS mean, stddev_samp(temperature) AS std FROM clean GROUP BY 1"
    ),
    "iqr_fences": with_clean(
        """SELECT station_id, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
           FROM (SELECT station_id, quantile_cont(temperature, 0.25) AS q1, quantile_cont(temperature, 0.75) AS q3
                 FROM clean GROUP BY 1)"""
    ),
    "step_change": with_scored("SELECT station_id, ts, rate FROM votes"),
    "jump_threshold": with_scored(
        """SELECT station_id, count(rate) AS n_steps,
           round_even(quantile_cont(abs(rate), 0.99) * 100, 0) / 100 AS threshold FROM votes GROUP BY 1"""
    ),
    "rolling_stats": with_scored("SELECT station_id, ts, roll_mean, roll_std FROM votes"),
    "rolling_band": with_scored(
        """SELECT station_id, ts, temperature, roll_mean, roll_mean - 3 * roll_std AS lower,
           roll_mean + 3 * roll_std AS upper FROM votes"""
    ),
    "global_zscore": with_scored("SELECT station_id, ts, global_z, globalz_anom FROM votes"),
    "rolling_zscore": with_scored("SELECT station_id, ts, roll_z, rollz_anom FROM votes"),
    "iqr_outliers": with_scored("SELECT station_id, ts, iqr_anom FROM votes"),
    "sudden_jumps": with_scored("SELECT station_id, ts, rate, threshold, jump_anom FROM votes"),
    "jump_timeline": with_scored(
        "SELECT station_id, ts, rate, threshold, -threshold AS neg_threshold, jump_anom FROM votes"
    ),
    "forest_features": with_scored(
        "SELECT station_id, ts, temperature AS f_temperature, coalesce(rate, 0.0) AS f_rate FROM votes"
    ),
    "score_readings": SCORED_READINGS_SQL,
    "rule_anomaly_report": with_scored(RULE_REPORT_BODY),
    "largest_jumps": with_scored(
        """SELECT station_id, rank::INT AS rank, ts, rate, abs_rate FROM (
             SELECT station_id, ts, rate, abs(rate) AS abs_rate,
               row_number() OVER (PARTITION BY station_id ORDER BY abs(rate) DESC, ts) AS rank
             FROM votes WHERE rate IS NOT NULL) WHERE rank <= 5"""
    ),
    "resample_mean": with_hourly("SELECT station_id, bucket_start, mean, n_rows FROM hourly"),
    "hourly_zscore": with_hourly(
        "SELECT station_id, bucket_start, mean, hourly_z, coalesce(abs(hourly_z) > 3, false) AS hourly_anom FROM hourly_z"
    ),
    "raw_vs_hourly": with_hourly(
        """SELECT station_id, 'raw' AS grain, ts, temperature AS value, NULL::BOOLEAN AS flag FROM clean
           UNION ALL
           SELECT station_id, 'hourly', bucket_start, mean, coalesce(abs(hourly_z) > 3, false) FROM hourly_z"""
    ),
    "noise_profile": with_hourly(
        """, raw_steps AS (SELECT station_id, temperature,
             abs(temperature - lag(temperature) OVER (PARTITION BY station_id ORDER BY ts)) AS st FROM clean),
        hourly_steps AS (SELECT station_id, mean,
             abs(mean - lag(mean) OVER (PARTITION BY station_id ORDER BY bucket_start)) AS st FROM hourly)
        SELECT station_id, 'raw' AS grain, count(*) AS n_values, stddev_samp(temperature) AS std,
               quantile_cont(st, 0.5) AS median_step FROM raw_steps GROUP BY 1
        UNION ALL
        SELECT station_id, 'hourly', count(*), stddev_samp(mean), quantile_cont(st, 0.5) FROM hourly_steps GROUP BY 1"""
    ),
    "hour_of_day_zscore": with_clean(
        """, h AS (SELECT *, hour(ts)::INT AS hour_of_day FROM clean),
        s AS (SELECT station_id, hour_of_day, avg(temperature) AS m, stddev_samp(temperature) AS sd FROM h GROUP BY 1, 2)
        SELECT station_id, ts, hour_of_day, z AS hod_z, coalesce(abs(z) > 3, false) AS hod_anom FROM (
          SELECT h.station_id, h.ts, h.hour_of_day, CASE WHEN s.sd >= 1e-9 THEN (h.temperature - s.m) / s.sd END AS z
          FROM h JOIN s USING (station_id, hour_of_day))"""
    ),
    "value_histogram": with_scored(
        """, rng AS (SELECT station_id, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
              CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi, q1, q3
            FROM (SELECT station_id, min(temperature) AS lo, max(temperature) AS hi,
                    quantile_cont(temperature, 0.25) AS q1, quantile_cont(temperature, 0.75) AS q3
                  FROM votes GROUP BY 1)),
        b AS (SELECT v.station_id, least(floor((v.temperature - r.lo) / ((r.hi - r.lo) / 30)) + 1, 30)::INT AS bin
              FROM votes v JOIN rng r USING (station_id)),
        c AS (SELECT station_id, bin, count(*) AS n FROM b GROUP BY 1, 2),
        grid AS (SELECT station_id, lo, hi, q1, q3, unnest(range(1, 31)) AS bin FROM rng)
        SELECT g.station_id, g.bin::INT AS bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 30) AS "left",
          g.lo + g.bin * ((g.hi - g.lo) / 30) AS "right", coalesce(c.n, 0) AS n,
          g.q1 - 1.5 * (g.q3 - g.q1) AS fence_lo, g.q3 + 1.5 * (g.q3 - g.q1) AS fence_hi
        FROM grid g LEFT JOIN c USING (station_id, bin)"""
    ),
    "station_scorecard": with_scored(
        """, hourly AS (SELECT station_id, date_trunc('hour', ts) AS b, avg(temperature) AS mean FROM clean GROUP BY ALL),
        hz AS (SELECT station_id, count(*) FILTER (WHERE c6 >= 3 AND s6 >= 1e-9 AND abs((mean - m6) / s6) > 3) AS n
               FROM (SELECT *, count(mean) OVER w AS c6, avg(mean) OVER w AS m6, stddev_samp(mean) OVER w AS s6
                     FROM hourly WINDOW w AS (PARTITION BY station_id ORDER BY b ROWS BETWEEN 5 PRECEDING AND CURRENT ROW))
               GROUP BY 1)
        SELECT v.station_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
          count(*) FILTER (WHERE NOT valid) AS n_invalid, any_value(mean) AS mean, any_value(std) AS std,
          any_value(lower) AS lower, any_value(upper) AS upper, any_value(threshold) AS jump_threshold,
          count(*) FILTER (WHERE globalz_anom) AS n_globalz, count(*) FILTER (WHERE rollz_anom) AS n_rollz,
          count(*) FILTER (WHERE iqr_anom) AS n_iqr, count(*) FILTER (WHERE jump_anom) AS n_jump,
          count(*) FILTER (WHERE rule_votes >= 1) AS n_any_rules, count(*) FILTER (WHERE rule_votes >= 2) AS n_high_rules,
          coalesce(any_value(hz.n), 0) AS n_hourly_anom
        FROM votes v LEFT JOIN hz USING (station_id) GROUP BY v.station_id"""
    ),
    "csv_scan": CSV_HISTORY_SQL,
    "object_store_scan": CSV_HISTORY_SQL,
    "endpoint_scan": with_pulls("SELECT fetch_id, station_id, requested_at, http_status, outcome, n_records FROM scan"),
    "flatten_records": with_pulls("SELECT * FROM flat"),
    "station_pull_status": with_pulls(
        """, per AS (SELECT station_id, count(*) AS n_pulls, count(*) FILTER (WHERE outcome = 'ok') AS n_ok,
             count(*) FILTER (WHERE outcome = 'empty') AS n_empty, count(*) FILTER (WHERE outcome = 'malformed') AS n_malformed,
             count(*) FILTER (WHERE outcome = 'http_error') AS n_http_error,
             sum(n_records) FILTER (WHERE outcome = 'ok') AS n_records,
             max(requested_at) FILTER (WHERE outcome = 'ok') AS last_ok_at,
             arg_max(n_records, (requested_at, fetch_id)) FILTER (WHERE outcome = 'ok') AS last_ok_records
           FROM scan GROUP BY 1)
        SELECT s.station_id, coalesce(n_pulls, 0) AS n_pulls, coalesce(n_ok, 0) AS n_ok, coalesce(n_empty, 0) AS n_empty,
          coalesce(n_malformed, 0) AS n_malformed, coalesce(n_http_error, 0) AS n_http_error,
          coalesce(n_records, 0)::BIGINT AS n_records, last_ok_at, last_ok_records::INT AS last_ok_records
        FROM stations s LEFT JOIN per USING (station_id)"""
    ),
    "collect_history": with_pulls(HISTORY_BODY),
    "append_new_readings": with_pulls("SELECT station_id, ts, " + MEAS + " FROM appended"),
    "collect_summary": with_pulls(
        """, h AS (SELECT station_id, count(*) FILTER (WHERE stored) AS n_stored,
             count(*) FILTER (WHERE NOT stored) AS n_appended, count(*) AS n_history,
             min(ts) AS first_ts, max(ts) AS last_ts FROM hist GROUP BY 1),
        p AS (SELECT station_id, count(*) AS n_pulled FROM pull_first GROUP BY 1)
        SELECT station_id, coalesce(n_pulled, 0) AS n_pulled, n_stored, n_appended, n_history, first_ts, last_ts,
          epoch_us(last_ts) - epoch_us(first_ts) AS span_us FROM h LEFT JOIN p USING (station_id)"""
    ),
    "replace_history_latest_pull": with_pulls(
        """, latest AS (SELECT station_id, max(fetch_id) AS fetch_id FROM pull_complete GROUP BY 1)
        SELECT station_id, fetch_id, ts, """ + MEAS + """ FROM pull_complete SEMI JOIN latest USING (station_id, fetch_id)
        QUALIFY row_number() OVER (PARTITION BY station_id, fetch_id, ts ORDER BY pos) = 1"""
    ),
    "load_readings": with_pulls(
        """, latest AS (SELECT station_id, max(fetch_id) AS fetch_id FROM pull_complete GROUP BY 1),
        lp AS (SELECT * FROM pull_complete SEMI JOIN latest USING (station_id, fetch_id)
               QUALIFY row_number() OVER (PARTITION BY station_id, fetch_id, ts ORDER BY pos) = 1),
        extra AS (SELECT * FROM lp WHERE station_id NOT IN (SELECT station_id FROM clean))
        SELECT * FROM clean
        UNION ALL
        SELECT station_id, ts, row_number() OVER (PARTITION BY station_id ORDER BY ts) - 1, """ + MEAS + """ FROM extra"""
    ),
    "replay_pulls_history": with_pulls(
        """, pr AS (SELECT DISTINCT station_id, fetch_id, ts FROM pull_complete),
        pulls AS (SELECT DISTINCT station_id, fetch_id FROM pr),
        credit AS (SELECT station_id, ts, min(fetch_id) AS fetch_id FROM pr ANTI JOIN clean USING (station_id, ts) GROUP BY 1, 2),
        nn AS (SELECT station_id, fetch_id, count(*) AS n FROM credit GROUP BY 1, 2),
        ns AS (SELECT station_id, count(*) AS n_stored FROM clean GROUP BY 1)
        SELECT fetch_id, station_id, coalesce(nn.n, 0) AS n_new,
          coalesce(ns.n_stored, 0) + sum(coalesce(nn.n, 0)) OVER (PARTITION BY station_id ORDER BY fetch_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_history
        FROM pulls LEFT JOIN nn USING (station_id, fetch_id) LEFT JOIN ns USING (station_id)"""
    ),
    "revised_readings": with_pulls(
        """, last AS (SELECT * FROM pull_complete QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY fetch_id DESC, pos DESC) = 1),
        """ + ",\n".join(
            f"""v_{m} AS (SELECT station_id, ts, '{m}' AS measurement, CASE WHEN NOT isnan(c.{m}) THEN c.{m} END AS stored, l.{m} AS served
             FROM clean c JOIN last l USING (station_id, ts) WHERE l.{m} IS NOT NULL AND NOT isnan(l.{m}))"""
            for m in MEAS.split(", ")
        ) + "\nSELECT * FROM (" + " UNION ALL ".join(f"SELECT * FROM v_{m}" for m in MEAS.split(", "))
        + ") WHERE stored IS NULL OR stored <> served"
    ),
    "daily_weather": "WITH " + CLEAN_CTE + """
        SELECT station_id,
          CAST((ts AT TIME ZONE 'UTC') AT TIME ZONE
            (CASE WHEN local_tz IN (SELECT name FROM pg_timezone_names()) THEN local_tz ELSE 'UTC' END) AS DATE) AS day,
          count(*) AS n_readings,
          min(temperature) FILTER (WHERE temperature BETWEEN -50 AND 60) AS temperature_min,
          max(temperature) FILTER (WHERE temperature BETWEEN -50 AND 60) AS temperature_max,
          avg(temperature) FILTER (WHERE temperature BETWEEN -50 AND 60) AS temperature_mean,
          avg(humidity) FILTER (WHERE humidity BETWEEN 0 AND 100) AS humidity_mean,
          avg(pressure) FILTER (WHERE pressure BETWEEN 870 AND 1085) AS pressure_mean,
          max(wind_speed) FILTER (WHERE wind_speed >= 0 AND NOT isnan(wind_speed)) AS wind_speed_max,
          sum(rain_mm) FILTER (WHERE NOT isnan(rain_mm)) AS rain_mm
        FROM clean JOIN stations USING (station_id) GROUP BY 1, 2""",
    "stuck_sensors": "WITH " + CLEAN_CTE + """
        , marked AS (SELECT *, temperature IS DISTINCT FROM lag(temperature) OVER (PARTITION BY station_id ORDER BY ts) AS begins
                     FROM clean),
        runs AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY station_id ORDER BY ts) AS run FROM marked)
        SELECT station_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings, min(temperature) AS temperature
        FROM runs GROUP BY station_id, run HAVING count(*) >= 18""",
    "history_gaps": with_pulls(
        """, steps AS (SELECT station_id, lag(ts) OVER w AS after_ts, ts AS before_ts, epoch_us(ts) - epoch_us(lag(ts) OVER w) AS gap_us
                     FROM hist WINDOW w AS (PARTITION BY station_id ORDER BY ts)),
        usual AS (SELECT station_id, quantile_cont(gap_us::DOUBLE, 0.5) AS interval_us FROM steps GROUP BY 1)
        SELECT station_id, after_ts, before_ts, gap_us, interval_us, (floor(gap_us / interval_us + 0.5) - 1)::BIGINT AS n_missing
        FROM steps JOIN usual USING (station_id) WHERE gap_us > 1.5 * interval_us"""
    ),
    "neighbour_check": with_hourly(
        """, placed AS (SELECT station_id, latitude AS lat, longitude AS lon FROM stations
             WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND station_id IN (SELECT station_id FROM clean)),
        pairs AS (SELECT a.station_id, b.station_id AS other,
             pow(sin(radians(round(abs(a.lat - b.lat), 9)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat))
               * pow(sin(radians(round(least(abs(a.lon - b.lon), 360 - abs(a.lon - b.lon)), 9)) / 2), 2) AS far
             FROM placed a JOIN placed b ON a.station_id <> b.station_id),
        near AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY far, other) <= 5),
        theirs AS (SELECT n.station_id, bucket_start, count(*) AS n_neighbours, median(mean) AS neighbour_median
             FROM near n JOIN hourly h ON h.station_id = n.other GROUP BY ALL),
        compared AS (SELECT h.station_id, h.bucket_start, mean, coalesce(n_neighbours, 0)::INT AS n_neighbours, neighbour_median,
             mean - neighbour_median AS diff
             FROM hourly h SEMI JOIN placed USING (station_id) LEFT JOIN theirs t USING (station_id, bucket_start)),
        scored AS (SELECT *, CASE WHEN stddev_samp(diff) OVER s >= 1e-9 THEN (diff - avg(diff) OVER s) / stddev_samp(diff) OVER s END AS diff_z
             FROM compared WINDOW s AS (PARTITION BY station_id))
        SELECT *, coalesce(abs(diff_z) > 3, false) AS neighbour_anom FROM scored"""
    ),
    "trend_breaks": with_hourly(
        """, placed AS (SELECT station_id, latitude AS lat, longitude AS lon FROM stations
             WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND station_id IN (SELECT station_id FROM clean)),
        pairs AS (SELECT a.station_id, b.station_id AS other,
             pow(sin(radians(round(abs(a.lat - b.lat), 9)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat))
               * pow(sin(radians(round(least(abs(a.lon - b.lon), 360 - abs(a.lon - b.lon)), 9)) / 2), 2) AS far
             FROM placed a JOIN placed b ON a.station_id <> b.station_id),
        near AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY far, other) <= 5),
        apart AS (SELECT n.station_id, n.other, a.bucket_start, a.mean - b.mean AS d
             FROM near n JOIN hourly a ON a.station_id = n.station_id JOIN hourly b ON b.station_id = n.other AND b.bucket_start = a.bucket_start),
        offsets AS (SELECT station_id, bucket_start, d - median(d) OVER (PARTITION BY station_id, other) AS o FROM apart),
        days AS (SELECT station_id, bucket_start::DATE AS day, median(o) AS o FROM offsets GROUP BY 1, 2
             HAVING count(DISTINCT bucket_start) >= 18),
        z AS (SELECT *, (o - avg(o) OVER s) / stddev_samp(o) OVER s AS z FROM days WINDOW s AS (PARTITION BY station_id)
             QUALIFY stddev_samp(o) OVER s >= 1e-9),
        splits AS (SELECT l.station_id, l.day, count(*) FILTER (e.day < l.day) AS k, count(*) FILTER (e.day >= l.day) AS j,
             avg(e.z) FILTER (e.day < l.day) AS a, avg(e.z) FILTER (e.day >= l.day) AS b,
             avg(e.o) FILTER (e.day >= l.day) - avg(e.o) FILTER (e.day < l.day) AS shift
             FROM z l JOIN z e USING (station_id) GROUP BY 1, 2 HAVING k > 0),
        strong AS (SELECT *, k * a * a + j * b * b AS t FROM splits),
        best AS (SELECT *, max(t) OVER (PARTITION BY station_id) AS strength FROM strong)
        SELECT station_id, k + j AS n_days, day AS break_date, shift, strength FROM best WHERE t >= strength * (1 - 1e-9)
        QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY day) = 1"""
    ),
    "grain_recall": "WITH " + CLEAN_CTE + """
        , lengths AS (SELECT unnest([0, 1, 6, 18])::INT AS length),
        placed AS (SELECT station_id, length, ts, pos, pos // 100 AS fault, temperature AS t,
             length > 0 AND pos >= 100 AND pos % 100 < length AND pos // 100 * 100 + length <= count(*) OVER (PARTITION BY station_id, length) AS bad
             FROM clean, lengths),
        faulty AS (SELECT *, date_trunc('hour', ts) AS hour, t + CASE WHEN NOT bad THEN 0 WHEN fault % 2 = 1 THEN 6 ELSE -6 END AS v FROM placed),
        raw AS (SELECT *, CASE WHEN count(v) OVER w >= 9 AND stddev_samp(v) OVER w >= 1e-9
               THEN abs(v - avg(v) OVER w) / stddev_samp(v) OVER w END AS z
             FROM faulty WINDOW w AS (PARTITION BY station_id, length ORDER BY ts ROWS 17 PRECEDING)),
        means AS (SELECT station_id, length, hour, avg(v) AS v FROM faulty GROUP BY ALL),
        hourly AS (SELECT *, CASE WHEN count(v) OVER w >= 3 AND stddev_samp(v) OVER w >= 1e-9
               THEN abs(v - avg(v) OVER w) / stddev_samp(v) OVER w END AS z
             FROM means WINDOW w AS (PARTITION BY station_id, length ORDER BY hour ROWS 5 PRECEDING)),
        alarms AS (SELECT station_id, ceil(count(*) / 100) AS n FROM hourly WHERE length = 0 GROUP BY 1),
        plain AS (SELECT station_id, 'raw' AS grain, z FROM raw WHERE length = 0 AND z IS NOT NULL
             UNION ALL SELECT station_id, 'hourly', z FROM hourly WHERE length = 0 AND z IS NOT NULL),
        limits AS (SELECT station_id, grain, z AS most FROM plain JOIN alarms USING (station_id)
             QUALIFY row_number() OVER (PARTITION BY station_id, grain ORDER BY z DESC) = n),
        seen AS (SELECT station_id, length, fault, 'raw' AS grain, max(z) AS z FROM raw WHERE bad GROUP BY ALL
             UNION ALL SELECT f.station_id, f.length, fault, 'hourly', max(h.z) FROM faulty f JOIN hourly h USING (station_id, length, hour)
             WHERE bad GROUP BY ALL),
        counts AS (SELECT station_id, grain, length, count(*) AS n_faults, count(*) FILTER (z > most + 1e-9) AS n_found
             FROM seen LEFT JOIN limits USING (station_id, grain) GROUP BY ALL)
        SELECT station_id, grain, length, coalesce(n_faults, 0) AS n_faults, coalesce(n_found, 0) AS n_found, n_found / n_faults AS recall
        FROM (SELECT station_id, grain, length FROM alarms, lengths, (SELECT unnest(['raw', 'hourly']) AS grain) WHERE length > 0)
        LEFT JOIN counts USING (station_id, grain, length)""",
    "history_rule_report": with_history_scored(RULE_REPORT_BODY),
}
