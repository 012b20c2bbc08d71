import html
import io
import re
import zipfile
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from duebook.plans.stages import REJECTED_WORKBOOKS
from duebook.schemas import PAYMENT_SHEET_SCHEMA
from duebook.sources import workbooks
from tests.support import (
    make_raw_df,
    reference_parse_amount,
    reference_parse_date,
    collect_rows,
)
from tests.workbook_builder import HEADER, Cell, build_workbook


@pytest.fixture
def decode(spark):
    def decode_contents(*contents):
        files = [
            {"archivo": f"f{n}", "contenido": content}
            for n, content in enumerate(contents)
        ]
        return workbooks.decode_workbooks(make_raw_df(spark, "libros_pagos", files))

    return decode_contents


def test_each_file_gets_first_matching_validation_status(decode):
    header = [" Monto_Pagado ", None, " ", "Nota", "CODIGO_PROFORMA"]
    valid_file = build_workbook([header, [1], [], [""], [" "]])
    # The corrupt files are synthetic test data.
    corrupt_files = [
        valid_file[:-30],
        b"",
        build_workbook([HEADER, [Cell("><v>1</x>")]]),
    ]
    decoded = decode(
        valid_file,
        build_workbook([HEADER]),
        build_workbook([["x"], [1]]),
        build_workbook([HEADER], "Pagos"),
        *corrupt_files,
    )
    assert [
        row[1:] for row in collect_rows(decoded.checks.drop("archivo", "recibido_en"))
    ] == [
        ("valido", 2, "monto_pagado,nota,codigo_proforma", ""),
        ("valido", 0, "codigo_proforma,monto_pagado", ""),
        ("faltan_columnas", 1, "x", "codigo_proforma,monto_pagado"),
        ("sin_hoja", None, None, None),
        *[("ilegible", None, None, None)] * 3,
    ]
    assert collect_rows(decoded.payments, "libro_id", "fila") == [(1, 2), (1, 5)]


@pytest.mark.parametrize("shared", [True, False])
def test_text_is_preserved_across_cell_encodings(decode, shared):
    rich_text = "<r><t>a </t></r><r><rPr><b/></rPr><t>b</t></r><rPh><t>guide</t></rPh>"
    cases = [
        (" ñ <&>\n😀 ", " ñ <&>\n😀 "),
        ("a_x000D_b", "a\rb"),
        (Cell(f' t="inlineStr"><is>{rich_text}</is>'), "a b"),
        (Cell(' t="str"><f>A1</f><v>formula</v>'), "formula"),
        (Cell("><v>1.23456789E+11</v>"), "123456789000"),
        (41207.0, "41207"),
        (1.5, "1.5"),
        (Cell(' t="e"><v>#N/A</v>'), None),
        ("", None),
    ]
    decoded = decode(
        build_workbook([HEADER, *([cell, 1] for cell, _ in cases)], shared=shared)
    )
    actual = [
        code for _, code in collect_rows(decoded.payments, "fila", "codigo_proforma")
    ]
    assert actual == [expected for _, expected in cases]


def test_parses_dates_and_amounts_from_numeric_and_text_cells(decode):
    header = [*HEADER, "fecha_pago"]
    rows = [
        ["C", Cell("><v>2.6749999999999998</v>"), 45658.99],
        ["C", Cell("><f>1+1</f><v>2</v>"), " 04/03/2025"],
        ["C", " -1.005", 59],
        ["C", "1,000", 60],
        ["C", 1e30, 1e30],
        ["C", None, "45658"],
    ]
    decoded = decode(
        build_workbook([header, *rows]),
        build_workbook([header, ["C", 1, 0]], from_1904=True),
    )
    parsed_rows = collect_rows(
        decoded.payments, "libro_id", "fila", "monto_pagado", "fecha_pago"
    )
    assert [row[2:] for row in parsed_rows] == [
        (2.68, "2025-01-01"),
        (2, "2025-03-04"),
        (-1.01, "1900-02-28"),
        *[(None, None)] * 3,
        (1, "1904-01-01"),
    ]


def test_columns_resolve_to_first_matching_header(decode):
    empty_cells = [None] * 26
    header = [
        "tipo_item",
        "monto_pagado",
        "Monto_Pagado",
        *empty_cells,
        "codigo_proforma",
    ]
    decoded = decode(build_workbook([header, ["deposito", 1, 2, *empty_cells, "C1"]]))
    columns = ("codigo_proforma", "monto_pagado", "tipo_item", "moneda")
    assert collect_rows(decoded.payments, *columns) == [("C1", 1, None, None)]


def test_large_sheet_is_fully_read_and_validated_once(decode):
    decoded = decode(
        build_workbook([HEADER, *(["C", row_number] for row_number in range(2, 1203))])
    )
    assert collect_rows(decoded.checks, "n_filas") == [(1201,)]
    assert collect_rows(decoded.payments, "fila", "monto_pagado") == [
        (n, n) for n in range(2, 1203)
    ]


def test_keeps_only_latest_valid_version_per_path(spark):
    versions = [
        ("a", "2025-01-02", build_workbook([HEADER, ["tied, lower id", 1]])),
        ("a", "2025-01-02", build_workbook([HEADER, ["current", 1]])),
        ("a", "2025-01-01", build_workbook([HEADER, ["older", 1]])),
        ("a", "2025-01-03", b"not a workbook"),
        ("b", "2025-01-01", build_workbook([HEADER, ["emptied", 1]])),
        ("b", "2025-01-02", build_workbook([HEADER])),
    ]
    files = [
        dict(zip(("archivo", "recibido_en", "contenido"), version))
        for version in versions
    ]
    decoded = workbooks.decode_workbooks(make_raw_df(spark, "libros_pagos", files))
    assert collect_rows(decoded.current_payments, "codigo_proforma") == [("current",)]


def test_empty_input_returns_no_payments(decode):
    assert decode().current_payments.collect() == []


def test_corruption_at_end_of_large_sheet_discards_all_its_rows(decode):
    rows = [HEADER, *(["C1", n] for n in range(1200))]
    # The malformed cell is synthetic test data.
    decoded = decode(build_workbook([*rows, [Cell("><v>1</x>")]]), build_workbook(rows))
    assert collect_rows(decoded.checks, "estado", "n_filas") == [
        ("ilegible", None),
        ("valido", 1200),
    ]
    assert collect_rows(decoded.payments.groupBy("archivo").count()) == [("f1", 1200)]


def read_with_regex(content):
    """Yield payment rows using a minimal regex parser independent of the library's reader."""
    package = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: package.read(name).decode() for name in package.namelist()}
    sheet_match = re.search(r'name="pagos"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"])
    if not sheet_match:
        return
    target_match = re.search(
        rf'Id="{sheet_match[1]}"[^>]*Target="(.*?)"',
        parts["xl/_rels/workbook.xml.rels"],
    )
    from_1904 = 'date1904="1"' in parts["xl/workbook.xml"]
    epoch = date(1904, 1, 1) if from_1904 else date(1899, 12, 30)

    def extract_text(xml):
        return html.unescape(re.sub(r"<f>.*?</f>|<[^>]*>", "", xml))

    shared_strings = re.findall(
        r"(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    cells = re.findall(
        r'(?s)<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>', parts[f"xl/{target_match[1]}"]
    )
    header, rows = {}, {}
    for column, row_number, attributes, xml in cells:
        value = extract_text(
            shared_strings[int(extract_text(xml))] if 't="s"' in attributes else xml
        )
        if row_number == "1":
            header[column] = value.strip().lower()
        elif value:
            if header.get(column) == "fecha_pago" and "t=" not in attributes:
                value = str(epoch + timedelta(int(float(value))))
            rows.setdefault(int(row_number), {})[header.get(column)] = value
    has_item_columns = {"tipo_item", "codigo_item"} <= set(header.values())
    for row_number, row in rows.items() if set(HEADER) <= set(header.values()) else ():
        yield {
            name: row.get(name)
            for name in PAYMENT_SHEET_SCHEMA
            if has_item_columns or "item" not in name
        } | {
            "fila": row_number,
            "fecha_pago": reference_parse_date(row.get("fecha_pago")),
            "monto_pagado": reference_parse_amount(row.get("monto_pagado")),
        }
