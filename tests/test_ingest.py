"""Ingest of hand-made export lines, including dirty files."""

import datetime as dt

from candlewick.sources import bar_lines, quality

HEADER = ("timeOpen;timeClose;timeHigh;timeLow;name;open;high;low;close;volume;marketCap;"
          "circulatingSupply;timestamp")


def _line(day, close, volume=100, key=None, name="1"):
    d = f"2024-01-{day:02d}"
    key = key if key is not None else f'"{d}T23:59:59.999Z"'
    high, low = (close + 1, close - 1) if isinstance(close, (int, float)) else (close, close)
    return (f'"{d}T00:00:00.000Z";{key};"{d}T12:00:00.000Z";"{d}T03:00:00.000Z";"{name}";'
            f'{close};{high};{low};{close};{volume};1000;10;"{d}T23:59:59.999Z"')


def _tables(spark):
    files = {
        # BOM, CRLF endings and a trailing empty line
        "Alpha/2024/a.csv": ["\ufeff" + HEADER + "\r", _line(2, 11) + "\r", _line(1, 10) + "\r", ""],
        # a revision with a later path: its value for day 2 wins; abc and inf are not numbers
        "Alpha/2024/a_rev.csv": [HEADER, _line(2, 12), _line(3, "abc"), _line(4, "inf")],
        # reordered columns and no timeClose: keyed on timestamp
        "Alpha/b.csv": ["timestamp;close;open;volume",
                        '"2024-01-05T23:59:59.999Z";15;14;7', '"2024-01-05T23:59:59.999Z";16;14;7'],
        # a bad key beside a good timestamp is dropped
        "Alpha/c.csv": [HEADER, _line(6, 20, key='"2024-02-30T23:59:59.999Z"'),
                        _line(7, 21, key='"not a date"')],
        "Alpha/notes.txt": ["# made-up notes for the test"],
        "Alpha/none.csv": ["open;close", "1;2"],
        "Alpha/empty.csv": [HEADER],
        "Stray/x.csv": [HEADER, _line(1, 99)],
    }
    lines, listing = [], []
    for path, rows in files.items():
        folder = path.split("/")[0]
        listing.append((path, folder, dt.datetime(2024, 2, 1) + dt.timedelta(hours=len(listing))))
        for i, text in enumerate(rows):
            lines.append((path, i + 1, text))
    assets = spark.createDataFrame([("ALP", "Alpha"), ("GHO", "Ghost")], "asset string, folder string")
    file_df = spark.createDataFrame(listing, "path string, folder string, modified_at timestamp")
    line_df = spark.createDataFrame(lines, "path string, line_no int, text string")
    return assets, file_df, line_df


def test_ingest_keeps_one_winning_bar_per_key(spark):
    assets, files, lines = _tables(spark)
    bars = {r["ts"].day: r for r in bar_lines.ingest(assets, files, lines).collect()}
    assert sorted(bars) == [1, 2, 3, 4, 5]
    assert bars[2]["close"] == 12.0
    assert bars[3]["close"] is None and bars[4]["close"] is None
    assert bars[5]["close"] == 16.0 and bars[5]["high"] is None
    assert bars[1]["volume"] == 100.0


def test_lines_stay_where_they_are_to_meet_their_file(spark, monkeypatch):
    plan = lambda: bar_lines.parse_lines(*_tables(spark))._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
    assert "BroadcastHashJoin" in plan()
    sent = sorted(map(str, bar_lines.parse_lines(*_tables(spark)).collect()))
    monkeypatch.setattr(bar_lines, "SENT_LAYOUTS", 0)
    assert "SortMergeJoin" in plan() and sorted(map(str, bar_lines.parse_lines(*_tables(spark)).collect())) == sent


def test_file_audit_statuses_and_counts(spark):
    assets, files, lines = _tables(spark)
    audit = {r["path"]: r for r in bar_lines.audit(assets, files, lines).collect()}
    assert audit["Alpha/notes.txt"]["status"] == "not_csv"
    assert audit["Alpha/none.csv"]["status"] == "no_time_column"
    assert audit["Alpha/empty.csv"]["status"] == "header_only"
    assert audit["Stray/x.csv"]["status"] == "not_catalogued"
    a = audit["Alpha/2024/a.csv"]
    assert (a["status"], a["key_column"], a["data_lines"], a["kept"], a["superseded"]) == (
        "read", "timeClose", 2, 2, 1)
    b = audit["Alpha/b.csv"]
    assert (b["key_column"], b["data_lines"], b["superseded"]) == ("timestamp", 2, 1)
    c = audit["Alpha/c.csv"]
    assert (c["bad_key"], c["kept"]) == (2, 0)


def test_quality_reports(spark):
    assets, files, lines = _tables(spark)
    bars = bar_lines.ingest(assets, files, lines)
    q = quality.bar_quality(bars).collect()[0]
    assert q["bars"] == 5 and q["null_close"] == 2 and q["max_gap_seconds"] == 86400
    parsed = bar_lines.parse_lines(assets, files, lines)
    conflicts = {r["ts"].day: r for r in quality.conflicting_versions(parsed).collect()}
    assert set(conflicts) == {2, 5} and conflicts[2]["win_path"] == "Alpha/2024/a_rev.csv"
