"""Helpers for building small test inputs. All accounts, transfers and corrupted values are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgersift.plans.dataset import SCHEMAS
from ledgersift.sources.inputs import TRANSFER_COLUMNS
from ledgersift.sources.tabular import create_local_df


def transfer(payer, payee, amount="100", day=1, time="12:00:00", **other) -> dict:
    """Build a raw transfer row, using defaults for unspecified columns."""
    defaults = {
        "from_acct_type": "01",
        "to_acct_type": "01",
        "currency_type": "TWD",
        "channel_type": "01",
    }
    values = {
        "from_acct": payer,
        "to_acct": payee,
        "txn_amt": amount,
        "txn_date": day,
        "txn_time": time,
    }
    return (
        dict.fromkeys(TRANSFER_COLUMNS) | defaults | values | {"load_day": day} | other
    )


def create_raw_transfers_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_local_df(spark, [row.values() for row in rows], SCHEMAS["transfers"])


def create_alerts_df(
    spark: SparkSession, accounts: Iterable[str], day: int = 1
) -> DataFrame:
    return create_local_df(
        spark, [(account, day, day) for account in accounts], SCHEMAS["alerts"]
    )


def write_transfers_parquet(directory: Path, name: str, rows: list[dict]) -> None:
    """Write transfers to a single Parquet file."""
    schema = pa.schema(
        {
            column: pa.int32() if data_type == "int" else pa.string()
            for column, data_type in TRANSFER_COLUMNS.items()
        }
    )
    directory.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), directory / f"{name}.parquet")


def collect_by_key(df: DataFrame) -> dict:
    """Collect a DataFrame into a dict of rows keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def _build_edge_case_transfers() -> list[dict]:
    amounts = [
        "1e999",
        "-0",
        ".5",
        "5.",
        " +7 ",
        "0x10",
        "Infinity",
        "1e-3",
        "12\n",
        "-0.00001",
        None,
        "",
    ]
    times = [
        "24:00:00",
        "99:99:99",
        "1:2:3",
        "23:59:60",
        "05:59:59.999999",
        "12:00:00.1234567",
        "12:00:00\n",
        None,
    ]
    hot_key_transfers = [
        transfer(
            "hub",
            f"client{n % 400}",
            str(n % 97 + n / 8),
            1 + n % 3,
            f"{n % 24}:{n % 59}:00",
        )
        for n in range(2_200)
    ]
    return [
        *(
            transfer("amounts", f"amount{i}", amount)
            for i, amount in enumerate(amounts)
        ),
        *(transfer("times", f"time{i}", time=time) for i, time in enumerate(times)),
        *(
            transfer("channels", "other", channel_type=code)
            for code in ("unk", "01 ", "1", "NA", None, "-1", "08")
        ),
        *hot_key_transfers,
        *[transfer("hub", "payroll", "50", 2, "09:00:00")] * 60,
        *(transfer(f"client{n}", "hub", "9", 2, f"{n}:30:00") for n in range(20)),
        transfer(None, None),
        transfer("\u3000", " ", load_day=120),
        transfer("only-self", "\tonly-self"),
        transfer("\U0001f600", "\uff5e"),
        transfer("Mixed", "mixed", memo=""),
        transfer("Mixed", "mixed", memo=None),
        transfer("Mixed", "mixed", memo=None, load_day=120),
        transfer("spring", "forward", day=67, time="02:30:00"),
        transfer("spring", "forward", day=68, time="02:29:59"),
        transfer("ping", "pong", "70", 5, "10:00:00"),
        transfer("pong", "ping", "70.0", 6, "10:00:00", load_day=120),
        transfer("pong", "ping", "7e1", 6, "10:00:00.000001"),
        transfer("pong", "ping", "70", 5, "10:00:00"),
        transfer("burst", "a", day=9, time="10:00:00"),
        transfer("burst", "a", day=9, time="11:00:00"),
        transfer("burst", "a", day=9, time="10:30:00", load_day=120),
        transfer("burst", "a", day=9, time="11:30:00.000001"),
    ]


def _build_edge_case_rows() -> dict[str, list]:
    return {
        "transfers": [row.values() for row in _build_edge_case_transfers()],
        "alerts": [
            ("hub", 3, 4),
            (" ping", None, 40),
            ("pong", 9, 100),
            ("pong", 6, 150),
            ("MIXED", 1, 1),
            ("", 1, 1),
        ],
        "roster": [
            ("hub", 7, ""),
            (None, 7, "x"),
            (" ", None, None),
            ("MIXED", 1, 'a "b",\nc'),
            ("Mixed", 0, None),
        ]
        + [("time7", 0, None)] * 40,
        "list_files": [(10**9, "other", 'ACCT_ID,note\n,x\n" hub",y\nHUB\n')],
        "opening_balances": [
            (-1, " hub", "TWD", "9e4"),
            (-2, "hub", "TWD", "12d"),
            (-3, "saver", None, "-5"),
        ],
        "risk_models": [
            (0, "no trees", [], None, '{"best_threshold": "0.1"}'),
            (-1, "broken", ["x"], 3, "{"),
        ],
        "tree_nodes": [
            (-1, 1, 1, "first_txn", 1_580_000_000.0, 0.25),
            (-1, 1, 3, None, None, 1.5),
            (-1, 2, 2, None, None, 9.0),
            (-1, 3, 1, "txn_count", None, 0.0),
            (-1, 3, 2, "x", -1.0, 0.5),
            (-1, 3, 5, None, 4.0, -2.0),
            (-1, 7, 1, None, None, -0.5),
        ],
    }


def write_edge_case_dataset(source_dir: Path, target_dir: Path) -> Path:
    """Copy a dataset, adding edge cases, malformed models, and a hot-key account with a third of the rows."""
    for name, rows in _build_edge_case_rows().items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in rows], table.schema
        )
        combined = pa.concat_tables([table, edge_cases])
        pq.write_table(
            combined.sort_by("load_day") if name == "transfers" else combined,
            target_dir / f"{name}.parquet",
        )
    return target_dir
