"""Reading the extraction tool's database files, built here from made-up rows."""

import datetime as dt
import sqlite3
from decimal import Decimal as D

import pytest

from spendlens.sources import sqlite


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("databases")
    for name, n in (("a.db", 5000), ("b.sqlite", 3), ("empty.db", 0)):
        with sqlite3.connect(folder / name) as con:
            con.execute("CREATE TABLE invoices (filename TEXT, vendor TEXT, date TEXT, total_amount REAL, extracted_at TEXT)")
            con.execute(
                "CREATE TABLE line_items (line_id INTEGER, filename TEXT, description TEXT, category TEXT, "
                "quantity REAL, unit_price REAL, total_price REAL)"
            )
            rows = [(f"{name}-{i}", None if i % 7 else "Acmé", "2024-01-02", i / 10, "2024-01-03 04:05:06") for i in range(n)]
            con.executemany("INSERT INTO invoices VALUES (?, ?, ?, ?, ?)", rows)
            con.executemany("INSERT INTO line_items VALUES (?, ?, 'x', NULL, 1, NULL, 0.1)", [(i, r[0]) for i, r in enumerate(rows)])
            # Rowids with gaps, as after deletions.
            con.execute("DELETE FROM line_items WHERE line_id BETWEEN 10 AND 4000")
        con.close()
    return str(folder)


@pytest.mark.parametrize("share", [1 << 27, 10_000])
def test_every_row_is_read_once(spark, folder, share):
    t = sqlite.read_database_files(spark, folder, share)
    rows = {r.filename: r for r in t.invoices.collect()}
    assert len(rows) == t.invoices.count() == 5003
    assert rows["a.db-7"].total_amount == D("0.7") and rows["a.db-7"].vendor == "Acmé" and rows["a.db-8"].vendor is None
    assert rows["b.sqlite-2"].extracted_at == dt.datetime(2024, 1, 3, 4, 5, 6)
    assert rows["b.sqlite-2"].invoice_date == dt.date(2024, 1, 2)
    assert t.line_items.count() == 10 + 999 + 3


def test_the_driver_opens_no_database(folder, monkeypatch):
    monkeypatch.setattr(sqlite, "_connect", None)
    reader = sqlite._Reader(None, {"table": "invoices", "path": folder, "bytesPerPartition": 100_000})
    shares = [(p.path[-4:], p.index, p.shares) for p in reader.partitions()]
    assert shares[-1] == ("y.db", 0, 1) and len([s for s in shares if s[0] == "a.db"]) == shares[0][2] > 1
