"""Report files are told apart by their first bytes and named by ticker and year."""

from marketlake.sources.file_heads import read_file_heads
from marketlake.sources.files import named_reports, read_report_files


def test_reports_by_signature(spark, tmp_path):
    bodies = {"2023_a.pdf": b"%PDF-1.7 x", "2022.pdf": b" %PDF", "2021.pdf": b"", "undated.pdf": b"%PDF"}
    (tmp_path / "AAAA").mkdir()
    for name, body in bodies.items():
        (tmp_path / "AAAA" / name).write_bytes(body)
    table = spark.createDataFrame([(f"r/AAAA/{n}", len(b), bytearray(b[:4])) for n, b in bodies.items()], "path string, length bigint, head binary")
    for found in (named_reports(table), read_report_files(spark, str(tmp_path))):
        assert [(r.ticker, r.fiscal_year, r.length) for r in found.collect()] == [("AAAA", 2023, 10)]


def test_large_files_are_not_loaded(spark, tmp_path):
    for ticker in ("AAAA", "BBBB"):
        (tmp_path / ticker / "old").mkdir(parents=True)
        with open(tmp_path / ticker / "old" / "2020.pdf", "wb") as f:  # takes no room on disk, but wouldn't fit in memory
            f.write(b"%PDF-1.4")
            f.truncate(200 << 30)
    (tmp_path / "notes 100%.txt").write_bytes(b"ab")
    for folder in (str(tmp_path), f"file://{tmp_path}"):
        got = {(r.path.removeprefix(str(tmp_path)), r.length, bytes(r.head)) for r in read_file_heads(spark, folder, 6).collect()}
        assert got == {("/AAAA/old/2020.pdf", 200 << 30, b"%PDF-1"), ("/BBBB/old/2020.pdf", 200 << 30, b"%PDF-1"), ("/notes 100%.txt", 2, b"ab")}
    assert read_report_files(spark, str(tmp_path)).count() == 2
    (tmp_path / "empty").mkdir()
    assert read_file_heads(spark, str(tmp_path / "empty")).count() == 0
