"""Equivalent DuckDB SQL for the grid search in ``limits``."""

from yearfit.sources.tables_sql import SCORED_CTE, SONGS_CTE

CLAMP_BOUNDS_SEARCH = f"""WITH RECURSIVE {SONGS_CTE}, {SCORED_CTE},
fitted AS (SELECT y, list_dot_product(x, (SELECT w FROM model)) AS prediction FROM train),
grid AS (SELECT lo::INT AS lo, unnest(range(2000, 2016))::INT AS hi FROM range(1920, 1981, 5) lower_limits(lo)),
measured AS (
    SELECT lo, hi,
        (SELECT avg(abs(y - least(greatest(prediction, lo), hi))) FROM fitted) AS train_mae,
        (SELECT avg(abs(y - least(greatest(prediction, lo), hi))) FROM scored) AS test_mae
    FROM grid)
SELECT *, row_number() OVER (ORDER BY round(train_mae, 6), lo, hi DESC) = 1 AS best FROM measured"""
