"""Writing records as fixed-width lines, the inverse of cutting them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.layout import Layout
from feedlake.operators.members import MEMBER
from feedlake.session import checkpoint
from feedlake.sinks.layers import write_layer

# Signs that would end a line early or get lost when it is read.
FRAMING = "[\\n\\r\\x{FEFF}]"


def _texts(rows: DataFrame, layout: Layout) -> dict[str, Column]:
    """The text of each field, '' for nulls and for fields that ``rows`` doesn't have."""
    kinds = dict(rows.dtypes)
    text = lambda name: F.date_format(name, "yyyy-MM-dd") if kinds[name] == "date" else F.col(name).cast("string")
    return {f.name: F.coalesce(text(f.name), F.lit("")) if f.name in kinds else F.lit("") for f in layout.fields}


def fixed_width_line(rows: DataFrame, layout: Layout) -> Column:
    """The line that ``layout`` cuts back into the fields of a row, if ``misfits`` names none of them."""
    texts, parts, end = _texts(rows, layout), [], 0
    for f in sorted(layout.fields, key=lambda f: f.position):
        if f.position <= end:
            raise ValueError(f"layout {layout.layout_id}: field {f.name} overlaps another, so no line can hold both")
        parts += [F.lit(" " * (f.position - end - 1)), F.rpad(texts[f.name], f.length, " ")]
        end = f.position + f.length - 1
    return F.concat(*parts)


def misfits(rows: DataFrame, layout: Layout) -> Column:
    """Names of the fields whose value would not come back from a line.

    They are longer than their field, begin or end with a space, or hold a line
    feed, a carriage return or a byte-order mark.
    """
    texts = _texts(rows, layout)
    wrong = lambda f: (F.length(texts[f.name]) > f.length) | texts[f.name].rlike(FRAMING) | (F.trim(texts[f.name]) != texts[f.name])
    return F.array_compact(F.array(*(F.when(wrong(f), F.lit(f.name)) for f in layout.fields)))


@dataclass(frozen=True)
class OutboundFiles:
    """What a write returned: one ``value`` for each member written, and the ``fields`` at fault of the others."""

    lines: DataFrame
    set_aside: DataFrame


def write_outbound_files(state: DataFrame, layout: Layout, path: str) -> OutboundFiles:
    """Write member records as text files under ``path``, in one folder for each sender.

    Files lie in ``path/files/client_name=<sender>``; nothing is cut off.  Members
    with a value that doesn't fit are listed in ``path/set_aside`` instead, with the
    names of the fields at fault.  Earlier files there are replaced.
    """
    rows = checkpoint(state.select(*MEMBER, misfits(state, layout).alias("fields"), fixed_width_line(state, layout).alias("value")))
    lines = rows.where(F.size("fields") == 0).select(*MEMBER, "value")
    lines.select("client_name", "value").write.mode("overwrite").partitionBy("client_name").text(f"{path}/files")
    return OutboundFiles(lines, write_layer(rows.where(F.size("fields") > 0).select(*MEMBER, "fields"), f"{path}/set_aside"))
