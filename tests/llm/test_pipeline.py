"""Test the pipeline end to end, and its stages and the other document operators on edge-case inputs."""

from collections import Counter
from hashlib import sha1

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgersift.llm.licenses import scan_licenses
from ledgersift.llm.passages import remove_repeated_passages, find_repeated_passages
from ledgersift.llm.quality import assess
from ledgersift.llm.toxicity import fit_toxicity
from ledgersift.sources.tabular import create_local_df
from tests.llm.corpus import make_prose

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = make_prose("item", 30)
# Not a real credential.
FAKE_TOKEN = sha1(b"made up").hexdigest()
CONFLICTING_COLUMNS = "row count size verdict scan kept score findings matches text_key lot copies removed _lane a.b".split()

EDGE_CASE_ROWS = [
    (1, make_prose(1, 80), "en", "web", 5),
    (1, make_prose(1, 80), "en", "web", 5),
    (2, make_prose(1, 80), None, None, None),
    (3, None, None, "web", None),
    (4, "", "en", None, 0),
    (5, make_prose(5, 30_000), "en", "books", 1),
    (6, None, "en", "web", 0),
    (6, f"{make_prose(6, 40)} {BENCHMARK_ITEM}", "en", "web", 0),
    (None, make_prose(1, 80), None, None, None),
    (None, BENCHMARK_ITEM, None, None, None),
]
ALL_IDS = [row[0] for row in EDGE_CASE_ROWS]
DISTINCT_IDS = [1, 2, 3, 4, 5, 6, None, None]


def make_edge_case_df(spark, rows):
    return create_local_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own"))
    )


def score_toxicity(docs):
    return fit_toxicity(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic")).score(
        docs
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_pipeline_output_reflects_every_stage(spark, folder):
    texts = {doc_id: make_prose(doc_id, 100) for doc_id in range(12)}
    texts[12] = f'{make_prose(12, 100)} token = "{FAKE_TOKEN}"'
    dropped_texts = [
        make_prose(0, 100),
        make_prose(1, 99) + " changed",
        "buy $$$ now " * 30,
        f"{make_prose(20, 70)} {BENCHMARK_ITEM}",
        None,
    ]
    indexed_texts = enumerate([*texts.values(), *dropped_texts])
    rows = [
        (doc_id, text, "en", "rare" if doc_id > 11 else "common", len(text or ""))
        for doc_id, text in indexed_texts
    ]
    create_local_df(spark, rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")

    output_rows = corpus_pipeline.run_pipeline(spark, folder).collect()
    texts[12] = texts[12].replace(FAKE_TOKEN, "[REDACTED]")
    assert all(
        row.text == texts[row.doc_id] and row.n_chars == len(row.text)
        for row in output_rows
    )
    assert sorted(row.epoch for row in output_rows if row.doc_id == 12) == [0, 1, 2]
    assert Counter(row.source for row in output_rows) == {"common": 10, "rare": 3}


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [1, 1, 2, 5, 6, None, None]),
        ("near_duplicates", [1, 3, 4, 5, 6, None, None]),
        ("decontamination", [1, 1, 2, 3, 4, 5, 6, None]),
        ("secret_scan", ALL_IDS),
    ],
)
def test_stage_preserves_schema_and_values_of_retained_rows(spark, folder, name, kept):
    docs = make_edge_case_df(spark, EDGE_CASE_ROWS)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in rows) == Counter(kept)
    assert set(rows) <= set(docs.collect())


def test_mixing_upsamples_edge_case_rows_by_source(spark, folder):
    mixed_df = corpus_pipeline.mix_sources(
        spark, make_edge_case_df(spark, EDGE_CASE_ROWS), folder
    )
    assert mixed_df.columns[5:] == [*CONFLICTING_COLUMNS, "epoch"]
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        ALL_IDS * 3
    ) - Counter([5, 5])


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, make_edge_case_df(spark, []), folder
        ).collect()
        == []
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(
    ("operator", "replaced", "ids"),
    [
        (assess, "kept", ALL_IDS),
        (scan_licenses, "matches", ALL_IDS),
        (score_toxicity, "score", ALL_IDS),
        (
            lambda docs: remove_repeated_passages(docs, find_repeated_passages(docs)),
            None,
            DISTINCT_IDS,
        ),
    ],
    ids=["quality", "licenses", "toxicity", "passages"],
)
def test_operator_overwrites_only_its_output_columns(
    spark, rows, operator, replaced, ids
):
    result = operator(make_edge_case_df(spark, rows)).collect()
    assert Counter(row.doc_id for row in result) == Counter(ids if rows else [])
    assert all(
        (row[name] == "own") == (name != replaced)
        for row in result
        for name in CONFLICTING_COLUMNS
    )
