"""Equivalent DuckDB SQL for the OLS fits in ``fitting``."""

from yearfit.sources.tables_sql import MODEL_CTE, SONGS_CTE

FIT_OLS = f"WITH RECURSIVE {SONGS_CTE}, {MODEL_CTE} SELECT pos, weight FROM weights"

FIT_OLS_SCALED = f"""WITH RECURSIVE {SONGS_CTE}, {MODEL_CTE}
SELECT pos, sqrt(total) AS norm, weight * sqrt(total) AS weight FROM weights JOIN products ON i = pos AND j = pos"""
