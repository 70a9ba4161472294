"""Equivalent DuckDB SQL for the exact jobs in ``profiling``."""

from yearfit.sources.tables_sql import SONGS_CTE, Z_SCALES_CTE, cells

_FEATURE_VALUES = cells("train", "features")
_FEATURES_WITH_YEAR = "features || [y::DOUBLE]"

FEATURE_STATS = f"WITH {SONGS_CTE} SELECT pos, avg(value) AS mean, stddev_samp(value) AS stddev FROM {_FEATURE_VALUES} GROUP BY pos"

SUMMARY_COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, count(v) AS n, count(*) - count(raw) AS n_null,
    count(raw) - count(v) AS n_not_finite, count(DISTINCT v) AS n_distinct, avg(v) AS mean,
    stddev_samp(v) AS stddev, stddev_pop(v) AS stddev_pop, min(v) AS min, max(v) AS max
FROM (SELECT {name}::DOUBLE AS raw, if(isfinite(raw), raw, NULL) AS v FROM song_summaries)"""
    for name in (
        "release_year",
        "duration_ms",
        "tempo_bpm",
        "loudness_db",
        "hiss_ratio",
    )
)

FEATURE_HISTOGRAMS = f"""WITH {SONGS_CTE},
ranges AS (SELECT pos, min(value) AS lo, max(value) AS hi FROM {_FEATURE_VALUES} GROUP BY pos),
binned AS (
    SELECT id, pos, if(hi > lo, least(floor((value - lo) / (hi - lo) * 50), 49), 0)::INT AS bin
    FROM {_FEATURE_VALUES} JOIN ranges USING (pos))
SELECT pos, bin, lo, hi, count(id) AS n
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN binned USING (pos, bin) GROUP BY ALL"""

FEATURE_TRENDS_BY_YEAR = f"""WITH {SONGS_CTE}
SELECT y AS release_year, pos, count(*) AS n, avg(value) AS mean,
    sum(sum(value)) OVER nearby / sum(count(*)) OVER nearby AS smoothed_mean
FROM {_FEATURE_VALUES} GROUP BY y, pos
WINDOW nearby AS (PARTITION BY pos ORDER BY y::BIGINT RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING)"""

FEATURE_CORRELATIONS = f"""WITH {SONGS_CTE}
SELECT a.pos AS i, b.pos AS j, covar_samp(a.value, b.value) AS covariance,
    if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
FROM {cells("train", _FEATURES_WITH_YEAR)} a JOIN {cells("train", _FEATURES_WITH_YEAR)} b ON a.id = b.id AND a.pos < b.pos
GROUP BY i, j HAVING count(*) > 1"""

FEATURE_RANK_CORRELATIONS = f"""WITH {SONGS_CTE},
ranked AS (
    SELECT pos,
        rank() OVER (PARTITION BY pos ORDER BY value) + (count(*) OVER (PARTITION BY pos, value) - 1) / 2 AS a,
        rank() OVER (PARTITION BY pos ORDER BY y) + (count(*) OVER (PARTITION BY pos, y) - 1) / 2 AS b
    FROM {_FEATURE_VALUES})
SELECT pos, if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS spearman FROM ranked GROUP BY pos"""

FEATURE_QUARTILES = f"""WITH {SONGS_CTE}
SELECT pos, quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
    median(abs(value - centre)) AS mad
FROM (SELECT *, median(value) OVER (PARTITION BY pos) AS centre FROM {_FEATURE_VALUES}) GROUP BY pos"""

TRAIN_TEST_DRIFT = f"""WITH {SONGS_CTE},
pooled AS (
    SELECT pos, value, 1 AS a, 0 AS b FROM {cells("train", _FEATURES_WITH_YEAR)}
    UNION ALL SELECT pos, value, 0, 1 FROM {cells("test", _FEATURES_WITH_YEAR)}),
gaps AS (
    SELECT *, sum(a) OVER upto / sum(a) OVER whole - sum(b) OVER upto / sum(b) OVER whole AS gap
    FROM pooled WINDOW whole AS (PARTITION BY pos), upto AS (PARTITION BY pos ORDER BY value))
SELECT pos, avg(value) FILTER (a = 1) AS train_mean, avg(value) FILTER (b = 1) AS test_mean, max(abs(gap)) AS ks
FROM gaps GROUP BY pos HAVING sum(a) > 0 AND sum(b) > 0"""

OUTLIER_SONGS = f"""WITH {SONGS_CTE}, {Z_SCALES_CTE}
SELECT id AS song_id, count(*)::INT AS n_extreme,
    first(pos ORDER BY abs(z) DESC, pos) AS worst_pos, first(z ORDER BY abs(z) DESC, pos) AS worst_z
FROM (SELECT id, pos, (value - mean) / deviation AS z FROM {_FEATURE_VALUES} JOIN stats USING (pos))
WHERE abs(z) > 6 GROUP BY id"""
