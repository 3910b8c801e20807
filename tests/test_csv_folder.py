"""Reading price exports from a real folder tree."""

from candlewick.plans.ingest import ingest_csv_folder

HEADER = "timeClose;open;high;low;close;volume"


def _row(day, close):
    return f'"2024-01-{day:02d}T23:59:59.999Z";{close};{close};{close};{close};5'


def _tree(root):
    """Made-up exports under names that file readers like to misread."""
    files = {
        "Alpha [1]/2024/a b%20c=[x]+.csv": [HEADER, "", _row(1, 10), _row(2, 11)],
        "Alpha [1]/_late.csv": [HEADER, _row(2, 12)],
        "Alpha [1]/.old/part.csv": [HEADER, _row(3, 13), ""],
        "Alpha [1]/notes.txt": [HEADER, _row(4, 99)],
        "000001/x.csv": [HEADER] + [_row(day, day) for day in range(1, 29)],
        "Stray/x.csv": [HEADER, _row(5, 99)],
    }
    for path, lines in files.items():
        file = root / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes("\n".join(lines).encode())


def _catalogue(spark):
    return spark.createDataFrame([("ALPHA", "Alpha [1]"), ("000001", "000001"), ("GONE", "Gone")],
                                 "asset string, folder string")


def test_folder_tree_becomes_the_bar_table(spark, tmp_path):
    _tree(tmp_path / "data")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")  # cuts the long file into many blocks
    try:
        bars = ingest_csv_folder(spark, _catalogue(spark), str(tmp_path / "data"), str(tmp_path / "out"))
        got = {(r.asset, r.ts.day): (r.close, r.src_path, r.src_line) for r in bars.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {("000001", day): (float(day), "000001/x.csv", day + 1) for day in range(1, 29)}
    expected |= {("ALPHA", 1): (10.0, "Alpha [1]/2024/a b%20c=[x]+.csv", 3),
                 ("ALPHA", 2): (12.0, "Alpha [1]/_late.csv", 2),
                 ("ALPHA", 3): (13.0, "Alpha [1]/.old/part.csv", 2)}
    assert got == expected


def test_folder_without_any_file_gives_an_empty_table(spark, tmp_path):
    (tmp_path / "data").mkdir()
    assert ingest_csv_folder(spark, _catalogue(spark), str(tmp_path / "data"), str(tmp_path / "out")).isEmpty()
