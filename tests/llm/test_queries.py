"""Tests for the corpus queries and pipeline on full, edge-case and empty tables."""

import math
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

import corpus_pipeline
from lodgelex.llm import queries
from lodgelex.llm.backoff import score_documents
from lodgelex.llm.corpus import stage
from lodgelex.llm.pii import detect_pii
from tests.helpers import row_multiset
from tests.llm.corpora import COLLIDING_NAMES

TABLES = ("documents", "labels", "benchmark")

# Synthetic test rows. Omitted columns are null.
EDGE_CASE_ROWS = {
    "documents": [
        {},
        {},
        {"text": "no id"},
        {"doc_id": -1},
        {"doc_id": -2, "text": "", "source": "", "lang": "", "n_chars": -1},
        {"doc_id": -3, "text": " \t\r\n"},
        *[{"doc_id": -4, "text": "The same row, CC BY, twice: a@b.example"}] * 2,
        {"doc_id": -4, "text": "Another text under that id"},
        {"doc_id": -(2**63), "text": "\x00 İ ẞ 😀 \ufeff 10.0.0.1"},
        {"doc_id": 2**63 - 1, "text": "very long " * 100_000 + "x" * 100_000},
    ],
    "labels": [
        {},
        {"toxic": 1, "quality": 1},
        {"doc_id": -1, "toxic": 0, "quality": 0},
        {"doc_id": -2},
        *({"doc_id": -4, "toxic": label, "quality": label} for label in (0, 0, 1)),
    ],
    "benchmark": [{}, {"item_id": -1, "text": "?!"}, *[{"text": "No id"}] * 2],
}

# Output grain of each query: one row per input row, per distinct (id, text) pair, or per id.
RESULT_GRAIN = {
    queries.mix_sources: "row",
    queries.exact_duplicates: "id and text",
    queries.toxicity_scores: "row",
    queries.quality_scores: "row",
    queries.language_model_scores: "row",
    queries.benchmark_contamination: "row",
    queries.near_duplicates: "id",
    queries.personal_data: "row",
    queries.license_notices: "id and text",
    queries.shard_documents: "row",
}


@pytest.fixture(scope="module")
def no_documents(data_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_documents")
    for name in TABLES:
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(table[:0], data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_documents(data_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_documents")
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        for column in COLLIDING_NAMES:
            table = table.append_column(column, pa.repeat("decoy", len(table)))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
    ],
    ids=["exact", "benchmark", "near"],
)
def test_queries_match_reference_sql(spark, medium_dir, query, statement):
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{medium_dir}/{name}.parquet')"
        )
    assert row_multiset(query(spark, medium_dir)) == Counter(
        connection.execute(statement).fetchall()
    )


@pytest.mark.parametrize(
    ("query", "column", "rare"),
    [(queries.toxicity_scores, "toxic", 1), (queries.quality_scores, "quality", 0)],
)
def test_classifiers_meet_holdout_recall_and_false_positive_targets(
    spark, data_root, query, column, rare
):
    data_dir = data_root / "sf0.1"
    labels = spark.read.parquet(str(data_dir / "labels.parquet"))
    holdout_df = query(spark, str(data_dir)).filter("held_out").join(labels, "doc_id")
    confusion = row_multiset(holdout_df, f"{column} = {rare}", f"predicted = {rare}")
    assert confusion[True, True] >= 0.9 * (
        confusion[True, True] + confusion[True, False]
    )
    assert confusion[False, True] <= 0.01 * confusion[False, False]


@pytest.mark.parametrize(("query", "grain"), RESULT_GRAIN.items())
def test_queries_preserve_all_documents_on_edge_case_input(
    spark, odd_documents, query, grain
):
    docs = pq.read_table(f"{odd_documents}/documents.parquet").to_pylist()
    rows = [(row["doc_id"], row["text"]) for row in docs]
    expected = {
        "row": [doc_id for doc_id, _ in rows],
        "id and text": [doc_id for doc_id, _ in set(rows)],
        "id": {doc_id for doc_id, _ in rows} - {None},
    }
    result = query(spark, odd_documents).collect()
    assert Counter(row.doc_id for row in result) == Counter(expected[grain])
    assert not any("decoy" in row for row in result)
    assert all(
        math.isfinite(value)
        for row in result
        for value in row
        if isinstance(value, float)
    )


@pytest.mark.parametrize("query", [*RESULT_GRAIN, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, no_documents, query):
    assert query(spark, no_documents).collect() == []


@pytest.mark.parametrize(
    "operator",
    [score_documents, lambda docs: detect_pii(docs).findings],
    ids=["numbered blocks", "numbered rows"],
)
def test_task_retries_do_not_change_results(spark, data_root, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost executor, made up for the test")

    docs = spark.read.parquet(
        str(data_root / "sf0.001" / "documents.parquet")
    ).repartition(2)
    baseline_df = operator(docs)
    retried_df = operator(docs.mapInArrow(fail_first_attempt, docs.schema))
    assert row_multiset(retried_df, "to_json(struct(*))") == row_multiset(
        baseline_df, "to_json(struct(*))"
    )


def test_each_stage_processes_output_of_previous_stage(spark, medium_dir):
    source_rows = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    passage = pq.read_table(f"{medium_dir}/benchmark.parquet")["text"][0].as_py()
    # Synthetic test documents.
    clean_text = " ".join(f"plain{i}" for i in range(30_000))
    injected_texts = {
        -1: "you stupid idiot, you worthless clown",
        -3: clean_text,
        -2: f"{clean_text} once more",
        -4: f"As the test says: {passage}",
        -5: None,
        -6: "",
        None: "no id",
    }
    rows = source_rows + [
        {"doc_id": i, "text": text} for i, text in [*injected_texts.items(), (-6, "")]
    ]
    colliding_columns = dict.fromkeys(COLLIDING_NAMES, 0)
    docs = spark.createDataFrame(
        pa.Table.from_pylist([row | colliding_columns for row in rows])
    )

    columns, ids_by_stage = docs.columns, []
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(run_stage(spark, docs, medium_dir))
        ids_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    assert [[ids[i] for i in injected_texts] for ids in ids_by_stage[:3]] == [
        [0, 1, 1, 1, 1, 2, 1],
        [0, 1, 0, 1, 1, 1, 1],
        [0, 1, 0, 0, 1, 1, 1],
    ]
    assert ids_by_stage[0] > ids_by_stage[1] > ids_by_stage[2] and ids_by_stage[
        2
    ].total() > 0.75 * len(source_rows)
    assert (
        set(ids_by_stage[3]) < set(ids_by_stage[2])
        and 1 < max(ids_by_stage[3].values()) <= 3
    )
    assert ids_by_stage[4] == ids_by_stage[3]
