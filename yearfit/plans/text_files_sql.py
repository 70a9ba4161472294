"""Equivalent DuckDB SQL for the jobs in ``text_files``."""

from yearfit.sources.tables_sql import (
    LINES_CTE,
    SCORED_CTE,
    cells,
    dense_counts_cte,
    limited,
)

PROFILE_TRAINING_FILE = f"""WITH {LINES_CTE}
SELECT count(y) AS n, count(error) AS n_rejected, avg(y) AS mean, stddev_samp(y) AS stddev,
    min(y) AS min, max(y) AS max, sum(features[1] * features[2]) AS dot
FROM train_parsed"""

YEAR_HISTOGRAM = f"""WITH {LINES_CTE}, {dense_counts_cte("SELECT y AS bin FROM train")}
SELECT bin, n, CASE WHEN bin % 10 = 0 THEN bin::VARCHAR ELSE '' END AS tick FROM counts"""

NORMAL_EQUATIONS = f"""WITH {LINES_CTE}
SELECT a.pos AS i, b.pos AS j, fsum(a.value * b.value) AS value
FROM {cells("train", "[y::DOUBLE] || x")} a JOIN {cells("train", "x")} b USING (id) GROUP BY i, j"""

EVALUATE_OLS = f"""WITH RECURSIVE {LINES_CTE}, {SCORED_CTE}
SELECT (SELECT count(*) FROM train) AS n_train, count(*) AS n_test,
    (SELECT count(error) FROM train_parsed) + (SELECT count(error) FROM test_parsed) AS n_rejected,
    avg(abs(y - prediction)) AS mae
FROM scored"""

# OLS predictions are invariant to column scaling, so this query reuses the unscaled model.
EVALUATE_OLS_SCALED = f"""WITH RECURSIVE {LINES_CTE}, {SCORED_CTE}
SELECT (SELECT count(*) FROM train) AS n_train, count(*) AS n_test,
    count(*) FILTER (prediction < 1930) AS n_raised, count(*) FILTER (prediction > 2010) AS n_lowered,
    avg(abs(y - {limited("prediction")})) AS mae
FROM scored"""

PAIR_PREDICTIONS = f"""WITH RECURSIVE {LINES_CTE}, {SCORED_CTE}
SELECT id AS line_id, y AS release_year, prediction, round(prediction)::BIGINT AS rounded,
    {limited("prediction")} AS clamped, abs(y - prediction) AS abs_error
FROM scored"""

FULL_REPORT = f"""WITH RECURSIVE {LINES_CTE}, {SCORED_CTE}, {dense_counts_cte("SELECT y AS bin FROM train")},
preview AS (SELECT row_number() OVER (ORDER BY id) - 1 AS i, prediction FROM scored QUALIFY i < 4),
report(section, i, j, value) AS (
    SELECT 'n', 0, 0, count(*)::DOUBLE FROM train
    UNION ALL SELECT 'mean', 0, 0, avg(y) FROM train
    UNION ALL SELECT 'stddev', 0, 0, stddev_samp(y) FROM train
    UNION ALL SELECT 'histogram', bin, 0, n FROM counts
    UNION ALL SELECT 'dot', 0, 0, total FROM products WHERE i = 0 AND j = 1
    UNION ALL SELECT 'xty', i, 0, total FROM products WHERE i < 4 AND j = 91
    UNION ALL SELECT 'gram', i, j, total FROM products WHERE i < 4 AND j < 4
    UNION ALL SELECT 'weight', pos, 0, weight FROM weights WHERE pos < 4
    UNION ALL SELECT 'prediction', i, 0, prediction FROM preview
    UNION ALL SELECT 'rounded', i, 0, round(prediction) FROM preview
    UNION ALL SELECT 'mae', 0, 0, avg(abs(y - prediction)) FROM scored
    UNION ALL SELECT 'mae_scaled', 0, 0, avg(abs(y - {limited("prediction")})) FROM scored)
SELECT section, i::INT AS i, j::INT AS j, value FROM report"""
