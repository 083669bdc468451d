from ledgersift.llm.license_templates import TEMPLATES, LicenseTemplate
from ledgersift.llm.licenses import build_rare_word_postings, scan_licenses
from ledgersift.llm.queries import license_labels
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_data_folder, run_reference_sql, make_prose
from tests.samples import collect_by_key

MIT_GRANT_TEXT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files"
)


def find_license_matches(spark, texts, templates=TEMPLATES) -> list[list[tuple]]:
    rows_by_id = collect_by_key(scan_licenses(documents(spark, texts), templates))
    return [
        [(match.label, match.start_word) for match in rows_by_id[doc_id].matches]
        for doc_id in range(len(texts))
    ]


def test_base_phrases_match_reference_sql(spark, data_root, tmp_path):
    edge_cases = [
        "CC-BY cc_by cc\nby, cc cc by by",
        "cc",
        "by cc",
        "all rights all rights reserved reserved",
        "all rights reservedé ALL RIGHTS RESERVED general publİc license",
        "GNU Lesser General Public License",
        "cc by " * 2_000,
        make_prose(1, 30_000) + " all rights reserved",
    ]
    data_dir = make_data_folder(data_root, tmp_path, edge_cases)
    expected = run_reference_sql("base_license_phrases", data_dir)
    labelled_df = license_labels(spark, data_dir)
    actual = labelled_df.toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    for row in actual.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0.8 <= row["score"] <= 1 if row["labels"] else row["score"] == 0
    plan = labelled_df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in ("Exchange", "Python", "Arrow") if node in plan]


def test_every_template_matches_at_expected_offset(spark):
    results = find_license_matches(
        spark,
        [
            f"{make_prose(1, 7)}. {template.text.upper()}! {make_prose(2, 5)}"
            for template in TEMPLATES
        ],
    )
    assert all(
        (template.label, 7) in matches for template, matches in zip(TEMPLATES, results)
    )


def test_matching_tolerates_edits_only_outside_key_phrases(spark):
    # Synthetic variants of a real license notice.
    reworded = MIT_GRANT_TEXT.replace("any person", "anyone").replace(
        "software", "library"
    )
    padded = MIT_GRANT_TEXT.replace("a copy", "a lawful digital copy")
    key_phrase_edited = MIT_GRANT_TEXT.replace("free of charge", "for a charge")
    reordered = "Permission is hereby granted, free of charge, " + " ".join(
        reversed(MIT_GRANT_TEXT.split()[7:])
    )
    results = find_license_matches(
        spark,
        [
            reworded,
            padded,
            key_phrase_edited,
            reordered,
            "Licensed under the Apache License, Version 1.1",
        ],
    )
    assert results == [[("mit", 0)], [("mit", 0)], [], [], []]


def test_templates_are_indexed_by_rarest_words(spark):
    template = LicenseTemplate("own", "the rare and the rarer")
    frequencies = {"the": 90, "and": 50, "rare": 2, "rarer": 1}
    assert build_rare_word_postings([template], frequencies) == {
        "rarer": [(0, 4)],
        "rare": [(0, 1)],
        "and": [(0, 2)],
    }
    assert find_license_matches(
        spark, ["It is WTFPL.", None], [LicenseTemplate("own", "wtfpl")]
    ) == [[("own", 2)], []]
