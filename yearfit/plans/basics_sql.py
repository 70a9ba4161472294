"""Equivalent DuckDB SQL for the jobs in ``basics``."""

from yearfit.plans.design_sql import GRAM_MATRIX
from yearfit.sources.tables_sql import SCORED_CTE, SONGS_CTE, dense_counts_cte, limited

_TICK_LABEL_SQL = "CASE WHEN bin % 10 = 0 THEN bin::VARCHAR ELSE '' END AS tick"

ROW_COUNT = f"WITH {SONGS_CTE} SELECT count(*) AS n FROM train"
COLUMN_MEAN = f"WITH {SONGS_CTE} SELECT avg(y) AS mean FROM train"
COLUMN_STDDEV = f"WITH {SONGS_CTE} SELECT stddev_samp(y) AS stddev FROM train"
COLUMN_RANGE = f"WITH {SONGS_CTE} SELECT min(y) AS min, max(y) AS max FROM train"
COLUMN_DOT = f"WITH {SONGS_CTE} SELECT sum(x[1] * x[2]) AS dot FROM train"
PROFILE = f"""WITH {SONGS_CTE}
SELECT count(*) AS n, avg(y) AS mean, stddev_samp(y) AS stddev, min(y) AS min, max(y) AS max, sum(x[1] * x[2]) AS dot
FROM train"""

VALUE_COUNTS = "SELECT release_year::BIGINT AS bin, count(*) AS n FROM song_summaries WHERE bin NOT NULL GROUP BY bin"
DENSE_HISTOGRAM = f"""WITH {dense_counts_cte("SELECT release_year AS bin FROM song_summaries")}
SELECT bin, n, {_TICK_LABEL_SQL} FROM counts"""
TICK_LABELS = f"SELECT bin, {_TICK_LABEL_SQL} FROM ({VALUE_COUNTS})"

ADD_INTERCEPT = (
    f"WITH {SONGS_CTE} SELECT id AS song_id, y AS label, x AS features FROM train"
)
MATRIX_BLOCK = f"SELECT * FROM ({GRAM_MATRIX}) WHERE i < 4 AND j < 4"

PREDICT = f"WITH RECURSIVE {SONGS_CTE}, {SCORED_CTE} SELECT id AS song_id, y AS label, prediction FROM scored"
ROUND_PREDICTION = (
    f"SELECT song_id, round(prediction)::BIGINT AS rounded FROM ({PREDICT})"
)
CLAMP = f"SELECT song_id, {limited('prediction')} AS clamped FROM ({PREDICT})"
HEAD = f"{PREDICT} ORDER BY song_id LIMIT 4"
MEAN_ABSOLUTE_ERROR = (
    f"SELECT count(*) AS n, avg(abs(label - prediction)) AS mae FROM ({PREDICT})"
)
