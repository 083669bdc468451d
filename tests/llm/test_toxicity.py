"""Tests for toxicity scoring. The toxic words are invented placeholders."""

import shutil
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgersift.llm.queries import toxicity_scores
from ledgersift.llm.toxicity import fit_toxicity
from ledgersift.sources.tabular import create_local_df
from tests.comparison import assert_same_rows, roc_auc
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_prose
from tests.samples import collect_by_key

TOXIC_WORDS = ["grumpf", "snark", "blörg", "wretchling"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    toxic = [
        f"{make_prose(n, 40)} {TOXIC_WORDS[n % 4]} {make_prose(-n, 20)} {TOXIC_WORDS[n % 3]}"
        for n in range(1, 61)
    ]
    clean = [make_prose(f"clean {n}", 60) + " snark" * (n < 2) for n in range(400)]
    duplicates = [f"{make_prose('copied', 40)} harmless grumpf"] * 50
    labels = [
        *enumerate([1] * 110 + [0] * 400),
        (0, 0),
        (200, None),
        (None, 1),
        (9_999, 1),
    ]
    return fit_toxicity(
        documents(spark, toxic + duplicates + clean),
        create_local_df(spark, labels, LABEL_SCHEMA),
    )


def test_detects_all_toxic_passages_in_long_text(spark, model):
    toxic_passages = ["GRUMPF, you snark blörg", "wretchlings and grumpf and blörg"]
    text = f"😀 {make_prose('a', 20_000)} {toxic_passages[0]}! {make_prose('b', 20_000)} {toxic_passages[1]}"
    scored = model.score(documents(spark, [text])).first()
    assert [
        text[passage.start_char : passage.end_char] for passage in scored.passages
    ] == toxic_passages
    assert scored.score > 0.5


def test_isolated_toxic_word_scores_lower_in_longer_text(spark, model):
    scored = collect_by_key(
        model.score(
            documents(
                spark, [make_prose("c", size) + " snark" for size in (10, 100_000)]
            )
        )
    )
    assert scored[0].score > scored[1].score < 0.5
    assert scored[1].passages == []


def test_edge_case_texts_and_benign_words_of_duplicated_example_score_low(spark, model):
    scored = model.score(
        documents(spark, [*EDGE_CASE_TEXTS, make_prose("copied", 40) + " harmless"])
    ).collect()
    assert len({row.score for row in scored}) == 1
    assert 0 < scored[0].score < 0.1


@pytest.mark.parametrize("labels", [[], [(0, 1)]])
def test_scores_are_constant_when_a_class_is_missing(spark, labels):
    docs_df = documents(spark, ["grumpf", None, make_prose(1, 30)])
    assert (
        len(
            {
                row.score
                for row in fit_toxicity(
                    docs_df, create_local_df(spark, labels, LABEL_SCHEMA)
                )
                .score(docs_df)
                .collect()
            }
        )
        == 1
    )


def test_auc_and_f1_on_held_out_labels(spark, data_root):
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pandas()
    held_out = (
        toxicity_scores(spark, data_root / "sf0.1")
        .toPandas()
        .merge(labels)
        .query("held_out")
    )
    assert roc_auc(held_out.score, held_out.toxic) > 0.95
    assert (
        2
        * (held_out.predicted * held_out.toxic).sum()
        / (held_out.predicted + held_out.toxic).sum()
        > 0.9
    )


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    labels = pq.read_table(data_dir / "labels.parquet").to_pylist()
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (crc32(str(row["doc_id"]).encode()) % 5 == 0)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(data_dir / "documents.parquet", tmp_path)
    assert_same_rows(toxicity_scores(spark, tmp_path), toxicity_scores(spark, data_dir))
