"""Tests for reading and writing files. All file contents are synthetic."""

import csv
import gzip
import io

import pytest
from ledgersift.plans.dataset import SCHEMAS
from ledgersift.plans.scoring import score_branch_lists
from ledgersift.sources import files, headers
from ledgersift.sources.account_lists import parse_account_lists
from ledgersift.sources.inputs import read_alerts, read_roster, read_transfers
from ledgersift.sources.tabular import (
    list_data_files,
    create_local_df,
    read_table,
    write_csv,
)
from tests.comparison import run_reference_sql
from tests.samples import collect_by_key

MINIMAL_HEADER = "from_acct,to_acct,to_acct_type,txn_amt,txn_date,txn_time,channel_type"


def write_text_file(directory, text, name="input.csv"):
    (directory / name).write_bytes(text.encode())
    return directory / name


def test_csv_round_trip_preserves_special_characters_and_row_order(spark, tmp_path):
    notes = [
        "007",
        " padded ",
        "a,b",
        'say "hi"',
        "back\\",
        "two\nlines",
        "cr\rlf\r\n.",
        "#1",
        "\U0001f381",
        None,
    ]
    rows = [(f"{i:02d}", note) for i, note in enumerate(notes)]
    write_csv(
        create_local_df(spark, rows, "id string, note string").repartition(3),
        tmp_path / "out",
        order_by=["id"],
    )
    assert [tuple(row) for row in read_table(spark, tmp_path / "out").collect()] == rows


def test_resolves_columns_by_name_across_different_headers(spark, tmp_path):
    write_text_file(
        tmp_path,
        f"\ufeff{MINIMAL_HEADER}\r\n007,b,01,5,3.0,09:05:00,02\r\n",
        "first file.csv",
    )
    reordered_csv = "extra,channel_type,txn_time,txn_date,txn_amt,to_acct_type,to_acct,from_acct\nx,03,,4,6,02,d,c\n"
    (tmp_path / "second.csv.gz").write_bytes(gzip.compress(reordered_csv.encode()))
    write_text_file(tmp_path, "", "empty.csv")
    transfers_df = read_transfers(spark, tmp_path).select(
        "from_acct", "txn_date", "channel_type", "currency_type"
    )
    assert sorted(map(tuple, transfers_df.collect())) == [
        ("007", 3, "02", None),
        ("c", 4, "03", None),
    ]


@pytest.mark.parametrize("is_packed", [False, True])
def test_reads_headers_of_many_files_on_executors(
    spark, tmp_path, monkeypatch, configure, is_packed
):
    write_text_file(tmp_path, '\ufeff\r\n"two\r\nlines","a,b"\r\n1,2\r\n', "a file.csv")
    write_text_file(tmp_path, "\n\n", "blank.csv")
    (tmp_path / "compressed.csv.gz").write_bytes(gzip.compress(b"x,y\n\xff,2\n"))
    write_text_file(tmp_path, "acct,note\n" + "k,many rows\n" * 300_000, "long.csv")
    if is_packed:
        configure("spark.sql.files.openCostInBytes", 0)
        configure("spark.sql.files.maxPartitionBytes", "1m")
    opened_on_driver = []
    read_lines = files.read_lines
    monkeypatch.setattr(
        files,
        "read_lines",
        lambda spark, path: opened_on_driver.append(path) or read_lines(spark, path),
    )
    monkeypatch.setattr(headers, "_FEW_FILES", 0)

    paths = list_data_files(spark, tmp_path)
    expected = [("two\nlines", "a,b"), (), ("x", "y"), ("acct", "note")]
    assert headers.read_headers(spark, tmp_path, paths) == dict(zip(paths, expected))
    assert is_packed or opened_on_driver == [paths[1]]


def test_error_names_missing_required_column(spark, tmp_path):
    with pytest.raises(
        ValueError, match="lacks the required columns \\['channel_type'\\]"
    ):
        read_transfers(
            spark,
            write_text_file(tmp_path, MINIMAL_HEADER.removesuffix(",channel_type")),
        )


@pytest.mark.parametrize("day", ["", "soon"])
def test_invalid_txn_date_raises_even_when_not_selected(spark, tmp_path, day):
    transfers_df = read_transfers(
        spark, write_text_file(tmp_path, f"{MINIMAL_HEADER}\na,b,01,5,{day},,02\n")
    )
    with pytest.raises(Exception, match="missing or unreadable txn_date"):
        transfers_df.select("from_acct").collect()


@pytest.mark.parametrize(
    ("reader", "header", "expected"),
    [
        (read_alerts, "alert_key,acct", "second"),
        (read_alerts, "alert_key,Acct", "first"),
        (read_alerts, "ACCT,acct", "second"),
        (read_roster, "acct_id,acct", "first"),
        (read_roster, "ACCT,acct", "first"),
        (read_roster, "a.note, ACCT ", "second"),
    ],
)
def test_resolves_account_column(spark, tmp_path, reader, header, expected):
    assert (
        reader(spark, write_text_file(tmp_path, f"{header}\nfirst,second\n"))
        .first()
        .acct
        == expected
    )


@pytest.mark.parametrize(
    ("reader", "header"), [(read_alerts, "Acct"), (read_roster, "alert_key")]
)
def test_rejects_list_without_account_column(spark, tmp_path, reader, header):
    with pytest.raises(ValueError, match="no column named"):
        reader(spark, write_text_file(tmp_path, f"{header}\nx\n"))


def parse_with_python(file_id, list_type, body):
    buffer = io.StringIO((body or "").removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(buffer) if record] or [[]]
    if list_type == "alert":
        key_indices = [
            header.index(name) for name in ("acct", "alert_key") if name in header
        ]
    else:
        key_indices = [
            i
            for i, name in enumerate(header)
            if name.strip().lower() in ("acct", "acct_id")
        ]
    if not key_indices:
        return [(file_id, 0, list_type, None, None, "rejected")]
    keys = (
        "".join(record[key_indices[0] : key_indices[0] + 1]).strip() or None
        for record in records
    )
    return [
        (file_id, record_no, list_type, header[key_indices[0]], key, "ok")
        for record_no, key in enumerate(keys, 1)
    ]


def test_account_list_parsing_matches_python_csv_module(spark, bank):
    bodies = [
        '\n\r\n"no,te","acct"\r\n"x\r\n""y""","k""1"\r\nshort\r\n\r\n,""\r\n , k2 ',
        'acct\n""\n \n',
        "acct\n",
        "\n",
        'note,acct\n"' + 'long "" ,\n' * 5_000 + '",k\n',
    ]
    synthetic_files = [
        (-i, list_type, body)
        for i, body in enumerate(bodies)
        for list_type in ("alert", "roster")
    ]
    list_files_df = bank.table("list_files").union(
        create_local_df(spark, synthetic_files, SCHEMAS["list_files"])
    )
    expected = [
        row for file in list_files_df.collect() for row in parse_with_python(*file)
    ]
    assert sorted(map(tuple, parse_account_lists(list_files_df).collect())) == sorted(
        expected
    )


def test_branch_list_scores_match_account_scores(spark, bank):
    records = [
        row
        for file in bank.table("list_files").collect()
        for row in parse_with_python(*file)
        if row[1]
    ]
    latest_scores = (
        run_reference_sql("labelled_scores", bank.folder)
        .to_pandas()
        .query("is_newest")
        .set_index("acct_id")
        .probability
    )
    scored = {
        (row.file_id, row.record_no): row
        for row in score_branch_lists(spark, bank.folder).collect()
    }
    assert len(scored) == len(records)
    assert len({row.probability for row in scored.values() if row.is_imputed}) == 1
    for file_id, record_no, _, _, key, _ in records:
        row = scored[file_id, record_no]
        assert row.is_imputed == (None if key is None else key not in latest_scores)
        assert row.is_imputed or row.probability == pytest.approx(
            latest_scores.get(key, 0.0)
        )


def test_malformed_list_does_not_affect_other_lists(spark):
    rows = [
        (1, "alert", 'acct\n"open\nx,"\n"'),
        (2, "alert", '"'),
        (3, "alert", "acct\nfine"),
    ]
    parsed = collect_by_key(
        parse_account_lists(create_local_df(spark, rows, SCHEMAS["list_files"]))
    )
    assert parsed[3].acct_id == "fine"
