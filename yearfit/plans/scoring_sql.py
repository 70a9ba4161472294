"""Equivalent DuckDB SQL for the jobs in ``scoring``."""

from yearfit.sources.tables_sql import (
    DEPLOYED_MODEL_CTE,
    MODEL_CTE,
    SONGS_CTE,
    complete,
    limited,
    prediction,
)

PREDICT_WITH_SAVED_MODEL = f"""WITH {DEPLOYED_MODEL_CTE}
SELECT song_id, model_id, prediction, round({limited("prediction")})::INT AS predicted_year
FROM (SELECT *, {prediction("weights")} AS prediction FROM test_songs LEFT JOIN deployed ON true)"""

COMPARE_SAVED_MODELS = f"""WITH {SONGS_CTE},
checked AS (SELECT *, {complete("weights", 91)} AS sound FROM saved_models)
SELECT model_id, sound, count(y) AS n, avg(abs(y - prediction)) AS mae,
    avg(abs(y - {limited("prediction")})) AS mae_clamped
FROM (SELECT *, {prediction("weights")} AS prediction FROM checked LEFT JOIN test ON sound) GROUP BY model_id, sound"""

FILL_MISSING_YEARS = f"""WITH RECURSIVE {SONGS_CTE}, {MODEL_CTE}
SELECT song_id, coalesce(release_year, round({limited("prediction")})::INT) AS release_year,
    CASE WHEN release_year IS NOT NULL THEN 'given' WHEN prediction IS NOT NULL THEN 'predicted' ELSE 'unknown' END
        AS origin
FROM (SELECT *, {prediction("(SELECT w FROM model)")} AS prediction FROM train_songs)"""
