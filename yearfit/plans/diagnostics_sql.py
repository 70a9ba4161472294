"""Equivalent DuckDB SQL for ``diagnostics.explain_predictions``."""

from yearfit.sources.tables_sql import MODEL_CTE, SONGS_CTE, Z_SCALES_CTE, cells

EXPLAIN_PREDICTIONS = f"""WITH RECURSIVE {SONGS_CTE}, {MODEL_CTE}, {Z_SCALES_CTE},
parts AS (
    SELECT id, pos, weight * (value - mean) AS contribution
    FROM {cells("test", "features")} JOIN stats USING (pos) JOIN weights USING (pos))
SELECT id AS song_id, (row_number() OVER (PARTITION BY id ORDER BY abs(contribution) DESC, pos))::INT AS rank,
    pos, contribution
FROM parts QUALIFY rank <= 3"""
