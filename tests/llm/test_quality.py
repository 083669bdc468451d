import pytest

from ledgersift.llm.quality import RULES, QualityRule, assess
from ledgersift.llm.queries import quality_verdicts, read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_data_folder,
    run_reference_sql,
    make_prose,
    words,
)
from tests.samples import collect_by_key

# Synthetic low-quality texts, each written to violate exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": make_prose(1, 9),
    "repeated_phrases": f"{make_prose(2, 39)} a bb cc dd ee a bb cc dd ee",
    "word_length": " ".join(word * 4 for word in words(3, 20)),
    "symbols": make_prose(4, 20) + " #$%",
    "digits": " ".join(f"the {i * 7919}" for i in range(1, 40)),
    "shouting": make_prose(5, 20).upper(),
    "few_stop_words": " ".join(words(6, 60)),
    "repeated_lines": "\n".join(
        ["the home"] * 2 + [make_prose(7, 60)] + ["the home"] * 2
    ),
    "short_lines": make_prose(8, 60).replace(" ", "\n"),
    "bullet_lines": "\n".join(f" - {make_prose(line, 9)}" for line in range(8)),
    "ellipsis_lines": "\n".join(f"{make_prose(line, 9)}..." for line in range(8)),
}
TEXT_AT_REPETITION_LIMIT = f"{make_prose(2, 40)} a bb cc dd ee a bb cc dd ee"


def test_verdicts_match_reference_sql_without_shuffle_or_python_udfs(
    spark, data_root, tmp_path
):
    data_dir = make_data_folder(
        data_root,
        tmp_path,
        [
            *LOW_QUALITY_TEXTS.values(),
            TEXT_AT_REPETITION_LIMIT,
            "a a a a a",
            "a a a a a a b",
        ],
    )
    verdicts_df = quality_verdicts(spark, data_dir)
    assert_same_rows(verdicts_df, run_reference_sql("quality_verdicts", data_dir))
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in ("Exchange", "Python", "Arrow") if node in plan]


def test_each_rule_rejects_only_its_low_quality_example(spark):
    rows_by_id = collect_by_key(
        assess(
            documents(
                spark, [*LOW_QUALITY_TEXTS.values(), TEXT_AT_REPETITION_LIMIT, None]
            )
        )
    )
    assert [
        rows_by_id[doc_id].broken_rules for doc_id in range(len(LOW_QUALITY_TEXTS))
    ] == [[rule.name] for rule in RULES]
    boundary_row = rows_by_id[len(LOW_QUALITY_TEXTS)]
    null_row = rows_by_id[len(LOW_QUALITY_TEXTS) + 1]
    assert (boundary_row.n_words, boundary_row.n_repeat_words, boundary_row.kept) == (
        50,
        10,
        True,
    )
    assert (null_row.n_words, null_row.broken_rules, null_row.kept) == (
        0,
        ["too_short"],
        False,
    )


def test_rules_are_configurable(spark):
    docs = documents(spark, ["one two", "one two three"])
    assert [
        row.kept
        for row in sorted(
            assess(docs, [QualityRule("long", "n_words", at_most=2)]).collect()
        )
    ] == [True, False]
    assert all(row.kept for row in assess(docs, []).collect())
    with pytest.raises(ValueError, match="n_vowels"):
        QualityRule("vowels", "n_vowels")


def test_verdicts_agree_with_quality_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    labelled_pdf = (
        quality_verdicts(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (
        labelled_pdf.kept[
            (labelled_pdf.quality == 1) & ~labelled_pdf.base_failed
        ].mean()
        > 0.99
    )
    assert labelled_pdf.kept[labelled_pdf.quality == 0].mean() < 0.05
