"""Test the pipeline on injected cases, and every query and stage on edge-case and empty tables. Data is synthetic."""

import pytest

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm import brute_force, made_up
from yearfit.llm import queries
from yearfit.session import checkpoint

QUERIES = {
    queries.personal_data: "documents",
    queries.language_model_scores: "documents",
    queries.embedding_duplicates: "embeddings",
    queries.token_file_checksums: "documents",
    queries.text_duplicates: "documents",
    queries.languages: "documents",
    queries.byte_bpe_digests: "documents",
    queries.secrets: "documents",
    queries.url_verdicts: "pages",
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    """Write tables with nulls in every column, duplicate rows and IDs, and names that clash with operator columns."""
    texts = [*made_up.EDGE_CASE_TEXTS, made_up.random_text(40, 1)]
    documents = [
        (n, text, ["en", "de", None][n % 3], None, None) for n, text in enumerate(texts)
    ]
    embeddings = [
        (1, [1.0, 0.0], None),
        (2, None, 1),
        (None, [1.0, 0.1], 1),
        (3, [1.0, 0.1], 2),
    ]
    pages = [(1, None, None), (None, "http://a.net/", "<title>A</title>"), (2, "", "")]
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"),
        made_up.CONFLICTING_COLUMN_NAMES,
        documents=[
            *documents,
            *documents[:5],
            (3, "another text", "en", "s", 1),
            (None,) * 5,
        ],
        benchmark=[
            (1, texts[-1]),
            (1, texts[-1]),
            (None, texts[-1]),
            (2, None),
            (3, ""),
        ],
        embeddings=embeddings * 2,
        pages=pages * 2,
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_row_per_edge_case_row(spark, odd_dir, query):
    ids = [
        next(iter(row.values())) for row in made_up.read_rows(odd_dir, QUERIES[query])
    ]
    assert sorted(
        (row[0] for row in collect_rows(query(spark, odd_dir))), key=str
    ) == sorted(ids, key=str)


def test_benchmark_leaks_reports_duplicate_and_null_ids_once(spark, odd_dir):
    leaks = [row[:2] for row in collect_rows(queries.benchmark_leaks(spark, odd_dir))]
    assert sorted(leaks, key=str) == [
        (len(made_up.EDGE_CASE_TEXTS), 1),
        (len(made_up.EDGE_CASE_TEXTS), None),
    ]


@pytest.mark.parametrize(
    "query", [*QUERIES, queries.benchmark_leaks, corpus_pipeline.run]
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert not query(spark, empty_dir).collect()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, odd_dir, name, stage):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    result = stage(spark, docs, odd_dir)
    if name == "byte_bpe":
        assert [row.decodes_to_text for row in result.collect()] == [
            True
        ] * docs.count()
    else:
        assert result.dtypes == docs.dtypes
        assert (
            set()
            < set(collect_rows(result.drop("n_chars")))
            <= set(collect_rows(docs.drop("n_chars")))
        )


def test_each_stage_affects_only_its_injected_cases(spark, tmp_path):
    benchmark_text = made_up.random_text(30, 99)
    clean_texts = [made_up.random_text(150, seed) for seed in range(20)]
    injected = {
        100: "1234 5678 !!!",
        101: clean_texts[0],
        102: made_up.replace_random_words(clean_texts[1], 2, 0),
        103: f"{made_up.random_text(100, 50)} {benchmark_text} {made_up.random_text(100, 51)}",
        104: f"{made_up.random_text(100, 52)} jo@mail.example.com",
    }
    rows = [
        (doc_id, text, "xx", "web", len(text))
        for doc_id, text in [*enumerate(clean_texts), *injected.items()]
    ]
    data_dir = made_up.write_tables(
        tmp_path, documents=rows, benchmark=[(1, benchmark_text)]
    )
    docs, affected_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_rows, docs = set(collect_rows(docs)), checkpoint(
            stage(spark, docs, data_dir)
        )
        affected_ids.append(
            sorted(row[0] for row in input_rows - set(collect_rows(docs)))
        )
    assert affected_ids == [[100], [101, 102], [103], [104]]
    redacted = f"{made_up.random_text(100, 52)} [EMAIL]"
    assert max(collect_rows(docs)) == (104, redacted, "xx", "web", len(redacted))

    encoded = {
        doc_id: brute_force.byte_bpe().encode_ordinary(text)
        for doc_id, text, *_ in collect_rows(docs)
    }
    expected = [
        (doc_id, len(token_ids), token_ids, True)
        for doc_id, token_ids in sorted(encoded.items())
    ]
    assert sorted(collect_rows(corpus_pipeline.run(spark, data_dir))) == expected
