"""Equivalent DuckDB SQL for the jobs in ``ingest``."""

from yearfit.sources.tables_sql import LINES_CTE

INGEST_SONG_FILES = f"""WITH {LINES_CTE}
SELECT side, file_name, count(*) AS n_lines, count(y) AS n_loaded, count(error) AS n_rejected,
    min(y) AS min_year, max(y) AS max_year
FROM (SELECT 'train' AS side, * FROM train_parsed UNION ALL SELECT 'test', * FROM test_parsed)
GROUP BY side, file_name"""

PARSE_LABELED = f"WITH {LINES_CTE} SELECT id AS line_id, y AS release_year, features, error FROM train_parsed"
