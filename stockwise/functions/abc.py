"""ABC (Pareto) class cuts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwise.functions.text import _col

# ABC presets: name -> (A cut, B cut); a share up to the A cut is A, up to the B cut is B.
ABC_PRESETS = {
    "geral": (0.20, 0.75),
    "marca_valor": (0.35, 0.75),
    "marca": (0.10, 0.20),
}
# Cuts that any unknown preset name gets.
OTHER_PRESET = (0.0, 1.0)


def preset_cuts(preset: str) -> tuple[float, float]:
    return ABC_PRESETS.get(preset, OTHER_PRESET)


def abc_class(share: Column | str, preset: str = "geral") -> Column:
    """'A' if share <= a, 'B' if share <= b, else 'C'; cuts are inclusive, null stays null."""
    a, b = preset_cuts(preset)
    s = _col(share)
    return F.when(s.isNull(), F.lit(None).cast("string")).when(s <= a, "A").when(s <= b, "B").otherwise("C")
