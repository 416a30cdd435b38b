"""The report as the buying team reads it: Portuguese headers, fixed order, labelled flags.

Flags become ``Sim``/``Não`` (in transit, buy) and ``Ativo``/``Inativo``; the
displayed average shows ``-`` when no month sold. Month columns are headed by
their label (``January, 2024``). Columns absent from the input are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.config import ReportConfig
from stockwise.functions import month_column

# Report column -> sheet header, in sheet order (month columns go after the ABC classes).
HEAD = (
    ("product_code", "Código Produto"),
    ("product_name", "Nome Produto"),
    ("brand", "Marca"),
    ("inactive", "Inativo"),
    ("in_transit", "Em Trânsito"),
    ("lot_count", "Qtd. Lotes"),
    ("expiry", "Validade"),
    ("po_number", "Ordem de Compra"),
    ("incoming", "Qtd a Receber"),
    ("balance", "Saldo Total"),
    ("cover_months", "Tempo de Estoque"),
    ("buy", "Comprar(S/N)"),
    ("reorder_qty", "Unidade de Compra"),
    ("last_purchase_date", "Data Última Compra"),
    ("abc_qty", "ABC Qtd"),
    ("abc_value", "ABC Valor"),
    ("abc_brand", "ABC MARCA Qtd"),
)
TAIL = (("active_month_avg", "Media"), ("total_qty", "Total"), ("on_hand", "Qtde Disponível"))


def _yes_no(c: str):
    return F.when(F.col(c), F.lit("Sim")).otherwise(F.lit("Não"))


LABELS = {
    "inactive": lambda c: F.when(F.col(c), F.lit("Inativo")).otherwise(F.lit("Ativo")),
    "in_transit": _yes_no,
    "buy": _yes_no,
    "active_month_avg": lambda c: F.coalesce(F.col(c).cast("string"), F.lit("-")),
}


def sheet_headers(cfg: ReportConfig) -> list[tuple[str, str]]:
    months = [(month_column(m), m.strftime("%B, %Y")) for m in cfg.window]
    return [*HEAD, *months, *TAIL]


def report_layout(report: DataFrame, cfg: ReportConfig) -> DataFrame:
    cols = []
    for name, header in sheet_headers(cfg):
        if name not in report.columns:
            continue
        expr = LABELS[name](name) if name in LABELS else F.col(name)
        cols.append(expr.alias(header))
    return report.select(*cols)
