"""Equivalent DuckDB SQL for the exact (non-bootstrap) jobs in ``errors``."""

from yearfit.sources.tables_sql import SCORED_CTE, SONGS_CTE, dense_counts_cte, limited

_WITH_SCORED = f"WITH RECURSIVE {SONGS_CTE}, {SCORED_CTE}"

COMPARE_PREDICTION_RULES = _WITH_SCORED + "\nUNION ALL".join(
    f"""
SELECT '{rule}' AS rule, count(*) AS n, avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse, median(miss) AS median_error
FROM (SELECT abs(y - {prediction_sql}) AS miss FROM scored)"""
    for rule, prediction_sql in {
        "mean": "(SELECT avg(y) FROM train)",
        "median": "(SELECT median(y) FROM train)",
        "ols": "prediction",
        "rounded": "round(prediction)",
        "clamped": limited("prediction"),
    }.items()
)

ERROR_BY_PERIOD = f"""{_WITH_SCORED}
SELECT level, period, count(*) AS n, avg(abs(prediction - y)) AS mae, avg(prediction - y) AS bias,
    avg(abs({limited("prediction")} - y)) AS mae_clamped
FROM (
    SELECT y, prediction, unnest(['year', 'decade', 'all']) AS level, unnest([y, 10 * floor(y / 10), 0])::INT AS period
    FROM scored)
GROUP BY level, period"""

ERROR_BY_ARTIST = f"""{_WITH_SCORED}
SELECT artist_id, count(*) AS n, avg(abs(prediction - y)) AS mae, avg(prediction - y) AS bias,
    sum(abs(prediction - y)) / (SELECT nullif(sum(abs(prediction - y)), 0) FROM scored) AS error_share
FROM scored WHERE artist_id IS NOT NULL GROUP BY artist_id"""

RESIDUAL_HISTOGRAM = f"""{_WITH_SCORED}, {dense_counts_cte("SELECT round(prediction)::BIGINT - y AS bin FROM scored")}
SELECT bin, n, sum(n) OVER (ORDER BY bin) / sum(n) OVER () AS cumulative_share FROM counts"""

WORST_PREDICTIONS = f"""{_WITH_SCORED}
SELECT decade, (row_number() OVER (PARTITION BY decade ORDER BY round(abs_error, 6) DESC, id))::INT AS rank,
    id AS song_id, y AS release_year, prediction, abs_error
FROM (SELECT *, (10 * floor(y / 10))::INT AS decade, abs(y - prediction) AS abs_error FROM scored)
QUALIFY rank <= 10"""

CALIBRATION_BY_DECILE = f"""{_WITH_SCORED},
placed AS (SELECT *, row_number() OVER (ORDER BY round(prediction, 6), id) - 1 AS place FROM scored)
SELECT (10 * place // (SELECT count(*) FROM test) + 1)::INT AS decile, count(*) AS n,
    min(prediction) AS min_prediction, max(prediction) AS max_prediction, avg(prediction) AS mean_prediction,
    avg(y) AS mean_year, avg(abs(y - prediction)) AS mae
FROM placed GROUP BY decile"""
