"""Raw export files: decoding, header mapping, validation, ingest and per-folder reports.

The export lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from stockwise import jobs
from stockwise.config import ReportConfig
from stockwise.jobs import folder_reports
from stockwise.sources import exports as ex

SALES_HDR = "Código Prod/Serv|Nome Prod/Serv|Marca|Quantidade|Data Emissão NF|Nr.NF|Vlr.Total"
STOCK_HDR = "Código Produto|Nome do Produto|Marca|Qtde Disponível|Inativo|Depósito"
ORDER_HDR = "Nr.OC|Cód.Pr.Sv.|Produto/Sv.|Situação|Em Trânsito|Qtde Pedida|Dt.Emissão"
LOTS_HDR_BLANK_DATE = "Código Produto|Nome do Produto|Marca|Lote|Validade|S|Depósito|"

FILES = {
    ("f1", ex.SOURCE_FILES["sales"]): [
        SALES_HDR,
        "a1|Ação|Acme|10|05/01/2024|NF1|10,00\r",
        " A1 |Ação|Acme|5|10/02/2024|NF2|5,00",
        "B2|Beta|Bolt|7|01/03/2024|NF3|7,00|extra",
        "B2|Beta|nan|2|01/03/2024|NF4|2,00",
    ],
    ("f1", ex.SOURCE_FILES["stock"]): [STOCK_HDR, "A1|ALFA|ACME|3|Não|CD", "B2|BETA|BOLT|1| SIM |CD"],
    ("f1", ex.SOURCE_FILES["lots"]): [LOTS_HDR_BLANK_DATE, "A1|Alfa lote||L1|01/01/2026|4|CD|05/03/24"],
    ("f2", ex.SOURCE_FILES["sales"]): [SALES_HDR],
    ("f2", ex.SOURCE_FILES["stock"]): [STOCK_HDR, "A1|ALFA|ACME|3|Não|CD"],
    ("f3", ex.SOURCE_FILES["sales"]): [SALES_HDR, "A1|Alfa|Acme|1|05/01/2024|NF9|1,00"],
    ("f3", ex.SOURCE_FILES["stock"]): ["Código Produto|Nome do Produto|Marca|Inativo", "A1|ALFA|ACME|Não"],
    ("f4", ex.SOURCE_FILES["sales"]): [SALES_HDR, "A1|Alfa|Acme|4|05/01/2024|NF9|4,00"],
    ("f4", ex.SOURCE_FILES["stock"]): [STOCK_HDR, "A1|ALFA|ACME|9|Não|CD"],
    ("f4", ex.SOURCE_FILES["orders"]): [ORDER_HDR, "100|A1|Alfa|Pendente|Sim|5|01/12/2024"],
}


def lines_df(spark, files=FILES):
    rows = []
    n = 0
    for (folder, name), lines in files.items():
        for i, text in enumerate(lines, 1):
            rows.append((n, folder, name, i, bytearray(text.encode("latin-1"))))
            n += 1
    return spark.createDataFrame(rows, "src_order long, folder string, file_name string, line_no long, payload binary")


def test_read_export_flags_malformed_and_round_trips(spark):
    r = ex.read_export(lines_df(spark)).filter((F.col("folder") == "f1") & F.col("file_name").startswith("TI-PBI_V"))
    rows = {x.line_no: x for x in r.collect()}
    assert rows[2].fields[1] == "Ação" and rows[2].fields[6] == "10,00"
    assert rows[4].malformed and rows[4].field_count == 8
    assert not rows[2].malformed and not rows[3].malformed
    assert rows[3].fields[0] == " A1 "
    joined = "|".join("" if f is None else f for f in rows[3].fields)
    assert joined == FILES[("f1", ex.SOURCE_FILES["sales"])][2]


def test_map_headers_and_positional_date(spark):
    m = ex.map_headers(lines_df(spark)).filter(F.col("folder") == "f1").collect()
    lots = {x.position: (x.header, x.column) for x in m if x.file_name == ex.SOURCE_FILES["lots"]}
    assert lots[8] == ("", "last_purchase_date") and lots[4] == ("Lote", None) and lots[6] == ("S", "lot_qty")
    p = {x.folder: (x.date_position, x.date_header) for x in ex.positional_column(lines_df(spark)).collect()}
    assert p == {"f1": (8, "")}


def test_default_columns(spark):
    d = {(x.folder, x.source, x.column) for x in ex.default_columns(lines_df(spark)).collect()}
    assert ("f3", "stock", "on_hand") in d
    assert not any(f == "f1" and s == "lots" and c == "last_purchase_date" for f, s, c in d)


def test_validate_inputs(spark):
    v = {(x.folder, x.source): x for x in ex.validate_inputs(lines_df(spark)).collect()}
    assert len(v) == 16
    assert v[("f1", "sales")].passed and v[("f1", "orders")].passed and not v[("f1", "orders")].present
    assert not v[("f2", "sales")].passed and v[("f2", "sales")].data_rows == 0
    assert v[("f3", "stock")].missing == ["Qtde Disponível"] and not v[("f3", "stock")].passed
    assert {r.folder for r in ex.passing_folders(ex.validate_inputs(lines_df(spark))).collect()} == {"f1", "f4"}


def test_ingest_counts_rows_plus_malformed(spark):
    rows, q = ex.ingest_sales(lines_df(spark))
    got = {(r.folder, r.line_no): r for r in rows.collect()}
    assert (("f1", 4) not in got) and got[("f1", 2)].product_code == "A1" and got[("f1", 3)].product_code == "A1"
    assert got[("f1", 5)].brand is None and got[("f1", 2)].invoice_date == dt.date(2024, 1, 5)
    qc = {(r.folder, r.file_name): (r.data_lines, r.malformed_lines) for r in q.collect()}
    assert qc[("f1", ex.SOURCE_FILES["sales"])] == (4, 1)
    per_file = rows.groupBy("folder").count().collect()
    for r in per_file:
        data, bad = qc[(r.folder, ex.SOURCE_FILES["sales"])]
        assert r["count"] + bad == data
    lots, _ = ex.ingest_lots(lines_df(spark))
    lot = lots.collect()[0]
    assert lot.last_purchase_date == dt.date(2024, 3, 5) and lot.lot_qty == 4 and lot.brand is None
    stock, _ = ex.ingest_stock(lines_df(spark))
    f3 = [r for r in stock.collect() if r.folder == "f3"][0]
    assert f3.on_hand is None
    assert [r.inactive for r in stock.collect() if r.folder == "f1" and r.product_code == "B2"] == [True]


def test_folder_reports_keep_folders_apart(spark):
    report, validation, quarantine = folder_reports(lines_df(spark), ReportConfig(as_of=dt.date(2024, 12, 15)))
    rows = report.collect()
    assert {r.folder for r in rows} == {"f1", "f4"}
    f1 = {r.product_code: r for r in rows if r.folder == "f1"}
    assert f1["A1"].total_qty == 15 and f1["A1"].product_name == "Alfa lote" and f1["A1"].brand == "Acme"
    assert f1["B2"].total_qty == 2 and f1["B2"].inactive
    f4 = [r for r in rows if r.folder == "f4"]
    assert len(f4) == 1 and f4[0].po_number == "100" and f4[0].incoming == 1 and f4[0].abc_qty == "C"


def test_read_export_files_from_disk(spark, tmp_path):
    folder = tmp_path / "exp_a"
    folder.mkdir()
    (folder / ex.SOURCE_FILES["stock"]).write_bytes((STOCK_HDR + "\r\nA1|ALFA|ACME|3|Não|CD\r\n").encode("latin-1"))
    lines = ex.read_export_files(spark, str(tmp_path / "*" / "*.txt"))
    got = sorted((r.folder, r.line_no) for r in lines.collect())
    assert got == [("exp_a", 1), ("exp_a", 2)]
    stock, _ = ex.ingest_stock(lines)
    r = stock.collect()[0]
    assert (r.product_code, r.on_hand, r.inactive, r.product_name) == ("A1", 3, False, "ALFA")
    assert os.path.exists(folder)


def test_require_passing_fails_clearly(spark):
    import pytest

    v = ex.validate_inputs(lines_df(spark))
    ex.require_passing(v, "f1")
    with pytest.raises(ValueError, match="holds no data lines"):
        ex.require_passing(v, "f2")
    with pytest.raises(ValueError, match="lacks columns Qtde Disponível"):
        ex.require_passing(v, "f3")
    with pytest.raises(ValueError, match="is missing"):
        ex.require_passing(v, "nowhere")


def test_lines_of_split_files_are_numbered_exactly(spark, tmp_path):
    folder = tmp_path / "exp + a"
    folder.mkdir()
    texts = {"a.txt": [f"line {i} " + "x" * (i % 37) for i in range(3000)], "b.txt": ["é|", "", "last\r"], "c.txt": []}
    for name, rows in texts.items():
        (folder / name).write_bytes("\n".join(rows).encode("latin-1"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        got = ex.read_export_files(spark, str(folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r.folder for r in got} == {"exp + a"} and len(got) == 3003
    assert all(bytes(r.payload).decode("latin-1") == texts[r.file_name][r.line_no - 1] for r in got)
    assert len({(r.file_name, r.line_no) for r in got}) == 3003


def _directory(tmp_path, folder: str) -> str:
    out = tmp_path / folder
    out.mkdir()
    for (f, name), lines in FILES.items():
        if f == folder:
            (out / name).write_bytes("".join(line + "\n" for line in lines).encode("latin-1"))
    (out / "notes.txt").write_text("not an export")
    return str(out)


def test_report_from_directory(spark, tmp_path):
    import pytest

    rows = {r.product_code: r for r in jobs.report_from_directory(spark, _directory(tmp_path, "f1")).collect()}
    assert rows["A1"].total_qty == 15 and rows["A1"].lot_count == 1 and rows["A1"].po_number is None
    assert rows["B2"].total_qty == 2 and len(rows) == 2 and "folder" not in rows["A1"]
    with pytest.raises(ValueError, match="sales file TI-PBI_VendasProdutos.txt holds no data lines"):
        jobs.report_from_directory(spark, _directory(tmp_path, "f2"))
    with pytest.raises(ValueError, match="stock file CF_TI-PBI_Estoque.txt lacks columns Qtde Disponível"):
        jobs.report_from_directory(spark, _directory(tmp_path, "f3"))
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError, match="holds none of the export files"):
        jobs.report_from_directory(spark, str(tmp_path / "empty"))


def test_file_names_are_not_taken_line_by_line(spark, tmp_path):
    (tmp_path / "a b+c.txt").write_bytes(b"h\n1\n2\n")
    lines = ex.read_export_files(spark, str(tmp_path / "*.txt"))
    assert sorted((r.file_name, r.line_no, bytes(r.payload)) for r in lines.collect()) == [
        ("a b+c.txt", 1, b"h"), ("a b+c.txt", 2, b"1"), ("a b+c.txt", 3, b"2")
    ]
    assert "regexp_extract" not in lines._jdf.queryExecution().optimizedPlan().toString()
