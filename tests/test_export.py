import datetime as dt

from shoplens import schemas
from shoplens.operators.report import ordered_report
from shoplens.sinks import export


def test_csv_round_trip_keeps_quotes_commas_spaces_and_nulls(spark, workdir):
    # made-up medium labels that stress CSV quoting
    rows = [(dt.date(2024, 2, 1), 'a,"b"', 12345678.9, 3, 2, 1.5),
            (dt.date(2024, 2, 1), "  padded  ", None, 0, 1, 0.0),
            (dt.date(2024, 1, 1), "", 0.1, 1, 1, 1.0),
            (dt.date(2024, 1, 1), "line\nbreak", 2.0, 1, 3, 0.33)]
    report = spark.createDataFrame(rows, schemas.REPORT)
    path = f"{workdir}/export"
    export.export_csv(export.report_as_text(ordered_report(report)), path)
    export.export_csv(export.report_as_text(ordered_report(report)), path)  # replaces the first
    assert spark.read.text(path).where("value LIKE 'report_month,%'").count() <= spark.read.text(path).count() // 2
    got = [tuple(r) for r in export.read_exported_lines(spark, path).collect()]
    assert sorted(got, key=repr) == sorted([
        ("2024-02-01", 'a,"b"', "12345678.90", "3", "2", "1.50"),
        ("2024-02-01", "  padded  ", None, "0", "1", "0.00"),
        ("2024-01-01", "", "0.10", "1", "1", "1.00"),
        ("2024-01-01", "line\nbreak", "2.00", "1", "3", "0.33"),
    ], key=repr)


def test_single_file_export(spark, workdir):
    rows = [(dt.date(2024, 1, 1), f"m{i}", float(i), i, 1, 1.0) for i in range(20)]
    path = f"{workdir}/single"
    export.export_csv(export.report_as_text(ordered_report(spark.createDataFrame(rows, schemas.REPORT))),
                      path, single_file=True)
    from shoplens.sinks.fs import FileSystem

    files = [n for n in FileSystem(spark, path).list_names(path) if n.endswith(".csv")]
    assert len(files) == 1
    text = spark.read.text(f"{path}/{files[0]}").collect()
    assert text[0][0].startswith("report_month,traffic_source_medium")
    assert [r[0].split(",")[1] for r in text[1:4]] == ["m19", "m18", "m17"]
