"""Equivalent DuckDB SQL for ``refresh``: the same model, fitted from scratch."""

from yearfit.sources.tables_sql import MODEL_CTE, LATEST_REPORTS_CTE, complete

REFRESH_MODEL = f"""WITH RECURSIVE {LATEST_REPORTS_CTE},
analyses AS (
    FROM song_feed WHERE song_id IS NOT NULL AND sent_at IS NOT NULL AND {complete("features")}
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY sent_at DESC, event_id DESC) = 1),
latest AS (
    SELECT song_id AS id, coalesce(analyses.features, songs.features) AS features,
        if(report_id IS NULL, songs.release_year, winners.release_year) AS y
    FROM train_songs songs FULL JOIN analyses USING (song_id) LEFT JOIN winners USING (song_id)),
train AS (SELECT id, y, features || [1.0::DOUBLE] AS x FROM latest WHERE y IS NOT NULL AND {complete("features")}),
{MODEL_CTE}
SELECT pos, weight, (SELECT count(*) FROM train) AS n_train FROM weights"""
