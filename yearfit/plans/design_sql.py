"""Equivalent DuckDB SQL for the jobs in ``design``."""

from yearfit.sources.tables_sql import SONGS_CTE, Z_SCALES_CTE, cells, complete

SELECT_LABELED = """
SELECT song_id, release_year AS label,
    list_transform([duration_ms, tempo_bpm, loudness_db, hiss_ratio, 1], lambda v: if(isfinite(v), v, NULL))
        AS features,
    label IS NOT NULL AND list_count(features) = 5 AS complete
FROM song_summaries"""

FEATURE_WIDTH = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*) AS n, count(*) - count(features) AS n_null,
    min(len(features))::INT AS min_width, max(len(features))::INT AS max_width,
    count(*) FILTER (len(features) <> 90) AS n_wrong_width,
    count(*) FILTER (len(features) = 90 AND NOT {complete("features")}) AS n_bad_value,
    count(*) FILTER ({complete("features")}) AS n_complete
FROM {name}"""
    for name in ("train_songs", "test_songs", "song_feed")
)

FEATURE_LABEL_MOMENTS = f"WITH {SONGS_CTE} SELECT pos, fsum(y * value) AS value FROM {cells('train', 'x')} GROUP BY pos"

GRAM_MATRIX = f"""WITH {SONGS_CTE}
SELECT a.pos AS i, b.pos AS j, fsum(a.value * b.value) AS value
FROM {cells("train", "x")} a JOIN {cells("train", "x")} b USING (id) GROUP BY i, j"""

COLUMN_NORMS = f"WITH {SONGS_CTE} SELECT pos, sqrt(sum(value * value)) AS value FROM {cells('train', 'x')} GROUP BY pos"

SCALE_COLUMNS = f"""WITH {SONGS_CTE}, norms(pos, norm) AS ({COLUMN_NORMS})
SELECT side, id AS song_id, y AS release_year, list(value / coalesce(nullif(norm, 0), 1) ORDER BY pos) AS scaled
FROM (SELECT 'train' AS side, * FROM {cells("train", "x")} UNION ALL SELECT 'test', * FROM {cells("test", "x")})
    LEFT JOIN norms USING (pos)
GROUP BY side, id, y"""

STANDARDIZE = f"""WITH {SONGS_CTE}, {Z_SCALES_CTE}
SELECT side, id AS song_id, y AS release_year, list((value - mean) / deviation ORDER BY pos) AS z
FROM (SELECT 'train' AS side, * FROM {cells("train", "features")}
      UNION ALL SELECT 'test', * FROM {cells("test", "features")}) JOIN stats USING (pos)
GROUP BY side, id, y"""
