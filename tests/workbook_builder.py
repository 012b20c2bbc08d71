"""Helpers for building minimal ``.xlsx`` files in tests."""

import io
import zipfile
from string import ascii_uppercase
from xml.sax.saxutils import escape

_OPENXML_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_OPENXML_BASE_URL}/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = f"{_OPENXML_BASE_URL}/officeDocument/2006/relationships"
_COLUMN_LETTERS = [*ascii_uppercase, *(f"A{letter}" for letter in ascii_uppercase)]

HEADER = ["codigo_proforma", "monto_pagado"]


class Cell(str):
    """Raw cell XML: everything between the cell reference attribute and the closing tag."""


def build_workbook(rows, sheet_name="pagos", *, shared=True, from_1904=False) -> bytes:
    """Build a workbook with ``rows`` of text, numbers, ``None`` or ``Cell`` on its second sheet."""
    shared_strings = []

    def render_cell_content(value) -> str:
        if isinstance(value, Cell):
            return value
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        text_xml = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return f' t="inlineStr"><is>{text_xml}</is>'
        shared_strings.append(f"<si>{text_xml}</si>")
        return f' t="s"><v>{len(shared_strings) - 1}</v>'

    def render_row(row_number, values) -> str:
        non_null_cells = (
            (column, value)
            for column, value in zip(_COLUMN_LETTERS, values)
            if value is not None
        )
        cells_xml = "".join(
            f'<c r="{column}{row_number}"{render_cell_content(value)}</c>'
            for column, value in non_null_cells
        )
        return f'<row r="{row_number}">{cells_xml}</row>'

    rows_xml = "".join(
        render_row(row_number, values) for row_number, values in enumerate(rows, 1)
    )
    parts = {
        "_rels/.rels": _links(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            f'<sheets><sheet name="notas" r:id="r0"/><sheet name="{sheet_name}" r:id="r1"/></sheets>'
            "</workbook>"
        ),
        "xl/_rels/workbook.xml.rels": _links(
            ("worksheet", "worksheets/sheet2.xml"),
            ("worksheet", "/xl/worksheets/sheet1.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData/></worksheet>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, xml in parts.items():
            package.writestr(name, xml)
    return buffer.getvalue()


def _links(*relationships: tuple[str, str]) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return f'<Relationships xmlns="{_OPENXML_BASE_URL}/package/2006/relationships">{relationships_xml}</Relationships>'
