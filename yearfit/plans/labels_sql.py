"""Equivalent DuckDB SQL for the merge in ``labels``."""

from yearfit.sources.tables_sql import LATEST_REPORTS_CTE

MERGE_YEAR_REPORTS = f"""WITH {LATEST_REPORTS_CTE}
SELECT song_id, if(report_id IS NULL, songs.release_year, winners.release_year) AS release_year, report_id,
    CASE
        WHEN songs.song_id IS NULL THEN 'inserted'
        WHEN report_id IS NOT NULL AND winners.release_year IS DISTINCT FROM songs.release_year THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM train_songs songs FULL JOIN winners USING (song_id)"""
