"""Raw export files: decoding, header mapping, validation and typed ingest.

Export files are pipe-delimited ISO-8859-1 text with a header line. They reach
Spark as a line table (``folder``, ``file_name``, ``line_no``, ``payload``
bytes), either from Parquet or from the files themselves through
``read_export_files``, which splits large files. Every step is a column
expression or an aggregation on (folder, file): a file's header is joined back to
its data lines by key, so no file is ever parsed in one task. Headers are written
once before that join, so Spark knows their size when it chooses how to join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.functions import (
    clean_brand,
    inactive_flag,
    is_open_status,
    lenient_int,
    normalize_key,
    parse_lots_date,
    parse_sales_date,
    transit_flag,
)
from stockwise.functions.flags import OPEN_STATUSES
from stockwise.session import materialize

ENCODING = "ISO-8859-1"

# Export file name of each source.
SOURCE_FILES = {
    "sales": "TI-PBI_VendasProdutos.txt",
    "stock": "CF_TI-PBI_Estoque.txt",
    "orders": "TI-PBI_ItensOrdensCompras.txt",
    "lots": "TI-PBI_EstoqueLote.txt",
}

# Raw header -> canonical column, per source. Matching is exact.
HEADER_MAP = {
    "sales": {
        "Código Prod/Serv": "product_code",
        "Nome Prod/Serv": "product_name",
        "Marca": "brand",
        "Quantidade": "qty",
        "Data Emissão NF": "invoice_date",
    },
    "stock": {
        "Código Produto": "product_code",
        "Nome do Produto": "product_name",
        "Marca": "brand",
        "Qtde Disponível": "on_hand",
        "Inativo": "inactive",
    },
    "orders": {
        "Cód.Pr.Sv.": "product_code",
        "Produto/Sv.": "product_name",
        "Nr.OC": "po_number",
        "Situação": "status",
        "Em Trânsito": "in_transit",
    },
    "lots": {
        "Código Produto": "product_code",
        "Nome do Produto": "product_name",
        "Marca": "brand",
        "Validade": "expiry",
        "S": "lot_qty",
        "Data Última Compra": "last_purchase_date",
    },
}
# Header of the ordered quantity on order lines, read when present.
ORDERED_QTY_HEADER = "Qtde Pedida"

# Headers a file must carry to pass validation, in reporting order.
REQUIRED_HEADERS = {
    "sales": ("Código Prod/Serv", "Quantidade", "Data Emissão NF", "Marca"),
    "stock": ("Código Produto", "Qtde Disponível", "Inativo", "Marca"),
    "orders": ("Situação", "Cód.Pr.Sv.", "Nr.OC", "Em Trânsito"),
    "lots": ("Código Produto", "Validade", "S"),
}
# Sources without which no report can be made.
REQUIRED_SOURCES = ("sales", "stock")

LOT_DATE_HEADER = "Data Última Compra"
# 1-based column that holds the lots purchase date when no header names it.
LOT_DATE_POSITION = 8


def _str_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _source_of(file_name: Column) -> Column:
    expr = F.lit(None).cast("string")
    for source, name in SOURCE_FILES.items():
        expr = F.when(file_name == name, F.lit(source)).otherwise(expr)
    return expr


def decoded_text(payload: Column) -> Column:
    """The line's text: ISO-8859-1 decoded, one trailing carriage return removed."""
    return F.regexp_replace(F.decode(payload, ENCODING), r"\r\z", "")


def split_fields(text: Column) -> Column:
    """Fields split on '|' (no escape), empty trailing fields kept."""
    return F.split(text, r"\|", -1)


def read_export_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Line table of raw export files on any Spark path: folder, file_name, line_no, payload.

    Large files are read in blocks by several tasks. Lines are written once with the block
    they came from and their place in it; the line counts of the blocks before it in the
    file then give each line its exact number.
    """
    raw = spark.read.option("lineSep", "\n").text(paths)
    placed = raw.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").cast("binary").alias("payload"),
    )
    lines = materialize(placed)
    blocks = lines.groupBy("_file", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    # File paths come URL-encoded, but with their plus signs as they are.
    name = F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B")))
    blocks = blocks.select(
        "_file",
        "_block",
        F.regexp_extract(name, r"([^/]+)/[^/]+$", 1).alias("folder"),
        F.regexp_extract(name, r"([^/]+)$", 1).alias("file_name"),
        (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"),
    )
    # Names are taken once per block, and written out the blocks are known to be few: the lines stay where they are.
    located = lines.join(materialize(blocks), ["_file", "_block"])
    return located.select("folder", "file_name", (F.col("_row") + F.col("_shift")).alias("line_no"), "payload")


def read_directory(spark: SparkSession, directory: str) -> DataFrame:
    """Line table of the export files in one directory, whose name stands in ``folder``; other files are not read."""
    reader = spark.read.option("pathGlobFilter", "{" + ",".join(SOURCE_FILES.values()) + "}")
    # Listing the files first, as a directory without any would give a frame without rows and no message.
    if reader.format("binaryFile").load(directory).select("path").isEmpty():
        raise FileNotFoundError(f"{directory} holds none of the export files {', '.join(SOURCE_FILES.values())}")
    lines = read_export_files(spark, [f"{directory.rstrip('/')}/*"])
    return lines.where(F.col("file_name").isin(*SOURCE_FILES.values())).withColumn("folder", F.lit(directory))


def export_headers(lines: DataFrame) -> DataFrame:
    """One row per (folder, file_name) with its header line split into raw fields."""
    h = lines.filter(F.col("line_no") == 1).select(
        "folder", "file_name", split_fields(decoded_text(F.col("payload"))).alias("header")
    )
    return h.withColumn("source", _source_of(F.col("file_name")))


def data_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every line after the first of its file: its fields as written (_raw), its file's header, and malformed.

    A line is malformed when its field count differs from its file's header.
    """
    headers = export_headers(lines) if headers is None else headers
    data = lines.where(F.col("line_no") > 1).select(
        "folder", "file_name", "line_no", split_fields(decoded_text(F.col("payload"))).alias("_raw")
    )
    out = data.join(headers.select("folder", "file_name", "header"), ["folder", "file_name"], "left")
    return out.withColumn("malformed", F.coalesce(F.size("_raw") != F.size("header"), F.lit(True)))


def _fields() -> Column:
    """The fields of a data line, empty ones as null."""
    return F.transform("_raw", lambda x: F.when(x != "", x)).alias("fields")


def read_export(lines: DataFrame) -> DataFrame:
    """One row per data line: fields (empty as null), field count and a malformed flag."""
    count = F.size("_raw").cast("bigint")
    return data_lines(lines).select("folder", "file_name", "line_no", _fields(), count.alias("field_count"), "malformed")


def _header_lookup(source: Column, header: Column) -> Column:
    expr = F.lit(None).cast("string")
    for src, mapping in HEADER_MAP.items():
        m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
        expr = F.when(source == src, F.try_element_at(m, header)).otherwise(expr)
    return expr


def lot_date_position(header: Column) -> Column:
    """1-based position of the lots purchase-date column: by header, else the 8th, else null."""
    named = F.array_position(header, LOT_DATE_HEADER)
    return F.when(named > 0, named).when(F.size(header) >= LOT_DATE_POSITION, F.lit(LOT_DATE_POSITION)).cast("bigint")


def map_headers(lines: DataFrame) -> DataFrame:
    """One row per header field: position, header text and canonical column (null if unknown)."""
    h = export_headers(lines)
    no_named_date = ~F.array_contains("header", LOT_DATE_HEADER)
    ex = h.select("folder", "file_name", "source", no_named_date.alias("_pos_date"), F.posexplode("header").alias("p", "header"))
    pos = (F.col("p") + 1).cast("bigint")
    column = F.when(
        (F.col("source") == "lots") & F.col("_pos_date") & (pos == LOT_DATE_POSITION), F.lit("last_purchase_date")
    ).otherwise(_header_lookup(F.col("source"), F.col("header")))
    return ex.select("folder", "file_name", pos.alias("position"), "header", column.alias("column"))


def positional_column(lines: DataFrame) -> DataFrame:
    """Per folder with a lots file: position and header text of its purchase-date column."""
    h = export_headers(lines).filter(F.col("file_name") == SOURCE_FILES["lots"])
    p = lot_date_position(F.col("header"))
    return h.select(
        "folder",
        p.alias("date_position"),
        F.when(p.isNotNull(), F.try_element_at("header", p.cast("int"))).alias("date_header"),
    )


def supplied_columns(source: Column, header: Column) -> Column:
    """Canonical columns a header supplies, the lots positional date included."""
    mapped = F.filter(F.transform(header, lambda x: _header_lookup(source, x)), lambda x: x.isNotNull())
    lots_date = F.when((source == "lots") & lot_date_position(header).isNotNull(), _str_array(["last_purchase_date"]))
    return F.array_distinct(F.concat(mapped, F.coalesce(lots_date, _str_array([]))))


def _canonical(source: Column) -> Column:
    expr = _str_array([])
    for src, mapping in HEADER_MAP.items():
        expr = F.when(source == src, _str_array(list(mapping.values()))).otherwise(expr)
    return expr


def default_columns(lines: DataFrame) -> DataFrame:
    """Per present export file, the canonical columns its header lacks (parsed as null)."""
    h = export_headers(lines).filter(F.col("source").isNotNull())
    missing = F.array_except(_canonical(F.col("source")), supplied_columns(F.col("source"), F.col("header")))
    return h.select("folder", "source", F.explode(missing).alias("column"))


def file_stats(lines: DataFrame) -> DataFrame:
    """Per (folder, file): source, line count, data-line count and header fields."""
    g = lines.groupBy("folder", "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line_no") > 1).alias("data_rows"),
        F.min_by("payload", "line_no").alias("_hdr"),
    )
    return g.select(
        "folder",
        "file_name",
        _source_of(F.col("file_name")).alias("source"),
        "lines",
        F.col("data_rows").cast("bigint").alias("data_rows"),
        split_fields(decoded_text(F.col("_hdr"))).alias("header"),
    )


def validate_inputs(lines: DataFrame) -> DataFrame:
    """Per folder and source: presence, data rows, missing required headers and a pass flag.

    Sales and stock must be present, non-empty and complete; orders and lots only
    need complete headers, so an absent file passes.
    """
    stats = file_stats(lines).filter(F.col("source").isNotNull())
    folders = lines.select("folder").distinct()
    grid = folders.select("folder", F.explode(_str_array(list(SOURCE_FILES))).alias("source"))
    v = grid.join(stats.drop("file_name"), ["folder", "source"], "left")
    present = F.coalesce(F.col("lines") > 0, F.lit(False))
    required = F.lit(None).cast("array<string>")
    for src, names in REQUIRED_HEADERS.items():
        required = F.when(F.col("source") == src, _str_array(names)).otherwise(required)
    missing = F.when(present, F.filter(required, lambda x: ~F.array_contains(F.col("header"), x))).otherwise(
        _str_array([])
    )
    data_rows = F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint")
    strict = F.col("source").isin(*REQUIRED_SOURCES)
    passed = F.when(strict, present & (data_rows > 0) & (F.size(missing) == 0)).otherwise(F.size(missing) == 0)
    return v.select(
        "folder", "source", present.alias("present"), data_rows.alias("data_rows"), missing.alias("missing"),
        passed.alias("passed"),
    )


def require_passing(validation: DataFrame, folder: str) -> None:
    """Raise a clear error when ``folder``'s sales or stock file does not pass validation.

    Only the folder's (at most four) validation rows reach the Spark driver.
    """
    rows = validation.filter((F.col("folder") == folder) & F.col("source").isin(*REQUIRED_SOURCES)).collect()
    problems = []
    for src in REQUIRED_SOURCES:
        row = next((r for r in rows if r.source == src), None)
        if row is None or not row.present:
            problems.append(f"{src} file {SOURCE_FILES[src]} is missing")
        elif row.data_rows == 0:
            problems.append(f"{src} file {SOURCE_FILES[src]} holds no data lines")
        elif row.missing:
            problems.append(f"{src} file {SOURCE_FILES[src]} lacks columns {', '.join(row.missing)}")
    if problems:
        raise ValueError(f"folder {folder!r} cannot be reported: " + "; ".join(problems))


def passing_folders(validation: DataFrame) -> DataFrame:
    """Folders whose required sources all pass."""
    req = validation.filter(F.col("source").isin(*REQUIRED_SOURCES))
    g = req.groupBy("folder").agg(F.bool_and("passed").alias("ok"), F.count(F.lit(1)).alias("n"))
    return g.filter(F.col("ok") & (F.col("n") == len(REQUIRED_SOURCES))).select("folder")


def _parsed_lines(lines: DataFrame, source: str, headers: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Well-formed data lines of one source with their file's header, and per-file malformed counts."""
    parsed = data_lines(lines.where(F.col("file_name") == SOURCE_FILES[source]), headers)
    quarantine = parsed.groupBy("folder", "file_name").agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if("malformed").cast("bigint").alias("malformed_lines")
    )
    good = parsed.where(~F.col("malformed"))
    return good.select("folder", "file_name", "line_no", "header", _fields()), quarantine


def _field(header_name: str) -> Column:
    p = F.array_position("header", header_name)
    return F.when(p > 0, F.try_element_at("fields", p.cast("int")))


def _has_header(header_name: str) -> Column:
    return F.array_position("header", header_name) > 0


def ingest_sales(lines: DataFrame, headers: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed invoice lines of every sales file and the per-file malformed counts."""
    good, q = _parsed_lines(lines, "sales", headers)
    h = {v: k for k, v in HEADER_MAP["sales"].items()}
    rows = good.select(
        "folder",
        "line_no",
        normalize_key(_field(h["product_code"])).alias("product_code"),
        _field(h["product_name"]).alias("product_name"),
        clean_brand(_field(h["brand"])).alias("brand"),
        lenient_int(_field(h["qty"])).alias("qty"),
        parse_sales_date(_field(h["invoice_date"])).alias("invoice_date"),
    )
    return rows, q


def ingest_stock(lines: DataFrame, headers: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed stock rows; on_hand is null when the file has no on-hand column."""
    good, q = _parsed_lines(lines, "stock", headers)
    h = {v: k for k, v in HEADER_MAP["stock"].items()}
    rows = good.select(
        "folder",
        "line_no",
        normalize_key(_field(h["product_code"])).alias("product_code"),
        _field(h["product_name"]).alias("product_name"),
        clean_brand(_field(h["brand"])).alias("brand"),
        F.when(_has_header(h["on_hand"]), lenient_int(_field(h["on_hand"]))).alias("on_hand"),
        inactive_flag(_field(h["inactive"])).alias("inactive"),
    )
    return rows, q


def ingest_orders(lines: DataFrame, headers: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed purchase-order lines, open or not, with the ordered quantity when present."""
    good, q = _parsed_lines(lines, "orders", headers)
    h = {v: k for k, v in HEADER_MAP["orders"].items()}
    rows = good.select(
        "folder",
        "line_no",
        _field(h["po_number"]).alias("po_number"),
        normalize_key(_field(h["product_code"])).alias("product_code"),
        _field(h["product_name"]).alias("product_name"),
        _field(h["status"]).alias("status"),
        transit_flag(_field(h["in_transit"])).alias("in_transit"),
        lenient_int(_field(ORDERED_QTY_HEADER)).alias("ordered_qty"),
    )
    return rows, q


def ingest_lots(lines: DataFrame, headers: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed lot rows; the purchase date comes from its named column, else the 8th."""
    good, q = _parsed_lines(lines, "lots", headers)
    h = {v: k for k, v in HEADER_MAP["lots"].items()}
    p = lot_date_position(F.col("header"))
    date_text = F.when(p.isNotNull(), F.try_element_at("fields", p.cast("int")))
    rows = good.select(
        "folder",
        "line_no",
        normalize_key(_field(h["product_code"])).alias("product_code"),
        _field(h["product_name"]).alias("product_name"),
        clean_brand(_field(h["brand"])).alias("brand"),
        _field(h["expiry"]).alias("expiry"),
        lenient_int(_field(h["lot_qty"])).alias("lot_qty"),
        parse_lots_date(date_text).alias("last_purchase_date"),
        date_text.alias("purchase_text"),
    )
    return rows, q


def typed_from_exports(lines: DataFrame, statuses: tuple[str, ...] = OPEN_STATUSES):
    """Typed report inputs of every folder, scoped by ``folder``; line_no is the row order.

    Returns (sales, stock, orders, lots, quarantine) where quarantine holds the
    malformed-line count of every file.
    """
    headers = materialize(export_headers(lines))
    sales, qs = ingest_sales(lines, headers)
    stock, qk = ingest_stock(lines, headers)
    orders, qo = ingest_orders(lines, headers)
    lots, ql = ingest_lots(lines, headers)
    sales = sales.select(
        "folder", F.col("line_no").alias("src_order"), "product_code", "brand", "qty", "invoice_date",
        F.lit(None).cast("decimal(18,2)").alias("amount"),
    )
    stock = stock.select(
        "folder", F.col("line_no").alias("src_order"), "product_code", "product_name", "brand", "on_hand", "inactive"
    )
    orders = orders.select(
        "folder", F.col("line_no").alias("src_order"), "product_code", "po_number", "status",
        is_open_status("status", statuses).alias("open"), "in_transit", "ordered_qty",
    )
    lots = lots.select(
        "folder", F.col("line_no").alias("src_order"), "product_code", "product_name", "brand", "expiry", "lot_qty",
        "last_purchase_date", "purchase_text",
    )
    quarantine = qs.unionByName(qk).unionByName(qo).unionByName(ql)
    return sales, stock, orders, lots, quarantine
