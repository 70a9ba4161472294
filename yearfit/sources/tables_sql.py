"""Shared DuckDB common table expressions (CTEs) used to build the jobs' reference queries.

A reference query expresses a job's expected output as simply as possible. The tests compare each job against it.
"""


def complete(column: str, width: int = 90) -> str:
    """Build a predicate that checks a list has exactly ``width`` values, all finite. It never evaluates to null."""
    return f"coalesce(len({column}) = {width} AND len(list_filter({column}, lambda v: isfinite(v))) = {width}, false)"


def valid_songs_cte(split: str) -> str:
    """Build the ``train`` or ``test`` CTE: valid songs with ``id``, the year ``y`` and the design matrix row ``x``."""
    return f"""{split} AS (
    SELECT song_id AS id, artist_id, release_year AS y, features, features || [1.0::DOUBLE] AS x
    FROM {split}_songs WHERE release_year IS NOT NULL AND {complete("features")})"""


def parsed_lines_cte(split: str) -> str:
    """Build the CTEs ``<split>_parsed`` (all lines, with ``error``) and ``<split>`` (valid lines, in song form)."""
    return rf"""{split}_fields AS (
    SELECT *, list_transform(string_split(coalesce(raw_line, ''), ','),
                             lambda field: regexp_replace(field, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS fields
    FROM {split}_lines),
{split}_checked AS (
    SELECT *, CASE
        WHEN fields = [''] THEN 'blank'
        WHEN len(fields) <> 91 THEN 'width'
        WHEN NOT regexp_full_match(fields[1], '[+-]?[0-9]+') OR TRY_CAST(fields[1] AS INTEGER) IS NULL THEN 'year'
        WHEN len(list_filter(fields[2:], lambda field: isfinite(TRY_CAST(field AS DOUBLE))
            AND regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) < 90 THEN 'feature'
        END AS error
    FROM {split}_fields),
{split}_parsed AS MATERIALIZED (
    SELECT line_id AS id, file_name, landed_at, error,
        CASE WHEN error IS NULL THEN TRY_CAST(fields[1] AS INTEGER) END AS y,
        CASE WHEN error IS NULL THEN TRY_CAST(fields[2:] AS DOUBLE[]) END AS features
    FROM {split}_checked),
{split} AS (SELECT *, features || [1.0::DOUBLE] AS x FROM {split}_parsed WHERE error IS NULL)"""


def cells(table: str, vector: str) -> str:
    """Build a subquery that unnests a list into one row per element: ``id, y, pos, value``."""
    return f"(SELECT id, y, (generate_subscripts({vector}, 1) - 1)::INT AS pos, unnest({vector}) AS value FROM {table})"


def dense_counts_cte(query: str) -> str:
    """Build the ``counts`` CTE: ``bin, n`` for every integer in the range of the query's ``bin`` column."""
    return f"""binned AS ({query}),
counts AS (
    SELECT grid.bin, count(binned.bin) AS n
    FROM (SELECT unnest(generate_series(min(bin), max(bin))) AS bin FROM binned) grid LEFT JOIN binned USING (bin)
    GROUP BY grid.bin)"""


def prediction(weights: str) -> str:
    """Build the expression for a valid model's prediction from ``features``; null if that vector is incomplete."""
    return f"CASE WHEN {complete('features')} THEN list_dot_product(features || [1.0::DOUBLE], {weights}) END"


def limited(value: str) -> str:
    """Build an expression that clamps a prediction to the plausible year range, preserving nulls."""
    return (
        f"CASE WHEN {value} IS NOT NULL THEN least(greatest({value}, 1930), 2010) END"
    )


SONGS_CTE = f"{valid_songs_cte('train')},\n{valid_songs_cte('test')}"
LINES_CTE = f"{parsed_lines_cte('train')},\n{parsed_lines_cte('test')}"

# ``stats``: the mean and z-score scale of each training feature.
Z_SCALES_CTE = f"""stats AS (
    SELECT pos, avg(value) AS mean, CASE WHEN min(value) < max(value) THEN stddev_samp(value) ELSE 1 END AS deviation
    FROM {cells("train", "features")} GROUP BY pos)"""

# ``model``: the least-squares weights ``w`` fitted on ``train``, by Gauss-Jordan elimination of [X'X | X'y].
# X'X is positive definite, so no pivoting is needed. The statement must start with WITH RECURSIVE.
MODEL_CTE = f"""products AS (
    SELECT a.pos AS i, b.pos AS j, fsum(a.value * b.value) AS total
    FROM {cells("train", "x")} a JOIN {cells("train", "x || [y::DOUBLE]")} b USING (id) GROUP BY ALL),
elimination(step, i, entries) AS (
    SELECT 0, i, list(total ORDER BY j) FROM products GROUP BY i
    UNION ALL
    SELECT own.step + 1, own.i, list_transform(list_zip(own.entries, lead.entries), lambda pair: CASE
        WHEN own.i = own.step THEN pair[1] / lead.entries[own.step + 1]
        ELSE pair[1] - pair[2] * own.entries[own.step + 1] / lead.entries[own.step + 1] END)
    FROM elimination own JOIN elimination lead ON lead.i = own.step),
weights AS MATERIALIZED (SELECT i AS pos, entries[-1] AS weight FROM elimination WHERE step = len(entries) - 1),
model AS (SELECT list(weight ORDER BY pos) AS w FROM weights)"""

# ``scored``: the ``test`` rows with their ``prediction``.
SCORED_CTE = f"""{MODEL_CTE},
scored AS (SELECT *, list_dot_product(x, (SELECT w FROM model)) AS prediction FROM test)"""

# ``deployments``: the valid saved models that have been deployed; ``deployed``: the latest one, if any.
DEPLOYED_MODEL_CTE = f"""deployments AS (FROM saved_models WHERE active_from IS NOT NULL AND {complete("weights", 91)}),
deployed AS (FROM deployments ORDER BY active_from DESC, model_id DESC LIMIT 1)"""

# ``winners``: the latest report for each song.
LATEST_REPORTS_CTE = """winners AS (
    FROM year_reports WHERE song_id IS NOT NULL AND reported_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY reported_at DESC, report_id DESC) = 1)"""
