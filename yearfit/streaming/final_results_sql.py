"""DuckDB reference queries for the output of the streaming jobs once all input has been processed."""

from yearfit.sources.tables_sql import (
    DEPLOYED_MODEL_CTE,
    LINES_CTE,
    MODEL_CTE,
    SONGS_CTE,
    LATEST_REPORTS_CTE,
    cells,
    complete,
    dense_counts_cte,
    limited,
    prediction,
)

_EVENTS_CTE = "events AS (SELECT DISTINCT ON (event_id) * FROM song_feed)"

STREAM_LANDING_PROFILE = f"""WITH {LINES_CTE}
SELECT landed_at::DATE AS landed_on, count(y) AS n, count(error) AS n_rejected, avg(y) AS mean,
    stddev_samp(y) AS stddev, min(y) AS min, max(y) AS max
FROM train_parsed GROUP BY landed_on"""

STREAM_YEAR_COUNTS = f"""WITH {LATEST_REPORTS_CTE}, {dense_counts_cte("SELECT release_year AS bin FROM winners")}
SELECT bin, n FROM counts"""

STREAM_FIT_OLS = f"""WITH RECURSIVE {LINES_CTE}, {MODEL_CTE}
SELECT pos, weight, (SELECT count(*) FROM train) AS n_train FROM weights"""

STREAM_SCORE_FEED = f"""WITH {DEPLOYED_MODEL_CTE}, {_EVENTS_CTE}
SELECT event_id, song_id, model_id, {limited("raw")} AS prediction
FROM (
    SELECT *, {prediction("weights")} AS raw
    FROM events LEFT JOIN deployments ON active_from <= coalesce(sent_at, arrived_at)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY active_from DESC, model_id DESC) = 1)"""

STREAM_DELAYED_ERROR = f"""WITH {DEPLOYED_MODEL_CTE}, {_EVENTS_CTE},
scored AS (SELECT song_id, sent_at, {prediction("weights")} AS raw FROM events JOIN deployed ON true),
reports AS (SELECT DISTINCT ON (report_id) * FROM year_reports)
SELECT sent_at::DATE AS sent_on, count(*) AS n_pairs, avg(abs(release_year - {limited("raw")})) AS mae
FROM scored JOIN reports USING (song_id)
WHERE raw IS NOT NULL AND release_year IS NOT NULL AND reported_at BETWEEN sent_at AND sent_at + INTERVAL 168 HOUR
GROUP BY sent_on"""

STREAM_FEATURE_DRIFT = f"""WITH {SONGS_CTE}, {_EVENTS_CTE},
training AS (
    SELECT pos, avg(value) AS centre, nullif(stddev_samp(value), 0) AS spread
    FROM {cells("train", "features")} GROUP BY pos),
windowed AS (
    SELECT sent_at::DATE - unnest(range(7))::INT AS window_start, features
    FROM events WHERE sent_at IS NOT NULL AND {complete("features")})
SELECT window_start, pos, count(*) AS n, avg(value) AS mean, (avg(value) - centre) / spread AS shift
FROM (SELECT window_start, (generate_subscripts(features, 1) - 1)::INT AS pos, unnest(features) AS value FROM windowed)
    LEFT JOIN training USING (pos)
GROUP BY window_start, pos, centre, spread"""
