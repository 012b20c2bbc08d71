"""Extract the cells of one sheet from ``.xlsx`` bytes. Runs inside Spark tasks.

Spark has no Excel source, and column functions cannot parse zipped XML. This module only
extracts cells; ``workbooks`` validates the headers and casts the values in Spark.
"""

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from itertools import chain
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

Cells = dict[int, str | Decimal]

# Schema of a sheet chunk. Each row holds text and numeric values aligned with the headers in row 1.
# Only the last chunk has the row count and indicates whether the whole sheet was readable.
_ROW_FIELDS = {
    "fila": pa.int32(),
    "textos": pa.list_(pa.string()),
    "numeros": pa.list_(pa.float64()),
}
CHUNK_FIELDS = {
    "pieza": pa.int32(),
    "ultima": pa.bool_(),
    "legible": pa.bool_(),
    "titulos": pa.list_(pa.string()),
    "n_filas": pa.int64(),
    "desde_1904": pa.bool_(),
    "filas": pa.list_(pa.struct(_ROW_FIELDS)),
}
_ROWS_PER_CHUNK = 500

# OOXML escape sequence for characters that XML cannot preserve, such as a carriage return.
_ESCAPE_PATTERN = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def iter_sheet_chunks(content: bytes, sheet_name: str) -> Iterator[dict]:
    """Yield a sheet as ``CHUNK_FIELDS`` records. A missing sheet yields one chunk without headers."""
    chunk_index = 0
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            sheet = _open_sheet(package, sheet_name)
            for chunk in _chunk_rows(*sheet) if sheet else [{"ultima": True}]:
                yield {"pieza": chunk_index, "legible": True, **chunk}
                chunk_index += 1
    except MemoryError:
        raise
    except Exception:
        # A corrupt file can raise almost any exception from the zip, zlib and XML layers.
        yield {"pieza": chunk_index, "legible": False, "ultima": True}


def _chunk_rows(rows: Iterator[tuple[int, Cells]], from_1904: bool) -> Iterator[dict]:
    row_number, header = next(rows, (1, {}))
    if row_number != 1:
        rows, header = chain([(row_number, header)], rows), {}
    columns = sorted(header)
    metadata = {
        "titulos": [_format_cell(header[column]) for column in columns],
        "desde_1904": from_1904,
    }
    buffer, row_count = [], 0
    for row_count, (row_number, cells) in enumerate(rows, 1):
        if len(buffer) == _ROWS_PER_CHUNK:
            yield {"filas": buffer, "ultima": False, **metadata}
            buffer = []
        buffer.append(_build_row(row_number, cells, columns))
    yield {"filas": buffer, "ultima": True, "n_filas": row_count, **metadata}


def _build_row(row_number: int, cells: Cells, columns: list[int]) -> dict:
    values = [cells.get(column) for column in columns]
    return {
        "fila": row_number,
        "textos": [_format_cell(value) for value in values],
        "numeros": [
            float(value) if isinstance(value, Decimal) else None for value in values
        ],
    }


def _open_sheet(
    package: zipfile.ZipFile, sheet_name: str
) -> tuple[Iterator[tuple[int, Cells]], bool] | None:
    """Return a sheet's numbered non-empty rows and whether it uses the 1904 date system."""
    workbook_path = _find_part_by_type(
        _read_relationships(package, ""), "officeDocument"
    )
    workbook = ElementTree.fromstring(package.read(workbook_path))
    namespace = workbook.tag.removesuffix("workbook")
    sheets = {sheet.get("name"): sheet for sheet in workbook.find(f"{namespace}sheets")}
    if sheet_name not in sheets:
        _verify_unparsed_parts(package)
        return None
    parts = _read_relationships(package, workbook_path)
    strings_path = _find_part_by_type(parts, "sharedStrings")
    string_items = (
        _iter_elements(package, strings_path, f"{namespace}si") if strings_path else ()
    )
    shared_strings = [_extract_text(item, namespace) for item in string_items]
    (rel_id,) = (
        value for name, value in sheets[sheet_name].items() if name.endswith("}id")
    )
    _verify_unparsed_parts(package, workbook_path, strings_path, parts[rel_id][1])

    def iter_rows() -> Iterator[tuple[int, Cells]]:
        row_number = 0
        for row in _iter_elements(package, parts[rel_id][1], f"{namespace}row"):
            previous_number = row_number
            row_number = int(row.get("r", row_number + 1))
            if row_number <= previous_number:
                raise ValueError("The rows of a sheet must be in order.")
            if cells := _parse_cells(row, namespace, shared_strings):
                yield row_number, cells

    date1904_flags = [
        props.get("date1904") for props in workbook.iter(f"{namespace}workbookPr")
    ]
    return iter_rows(), bool({"1", "true"}.intersection(date1904_flags))


def _verify_unparsed_parts(package: zipfile.ZipFile, *parsed_paths: str | None) -> None:
    """Read each unparsed part to verify its checksum. Parsing already verifies the other parts."""
    for path in set(package.namelist()).difference(parsed_paths):
        with package.open(path) as part:
            while part.read(1 << 20):
                continue


def _format_cell(value: str | Decimal | None) -> str | None:
    """Format a cell as text. Whole numbers have no decimal point or exponent."""
    if isinstance(value, Decimal):
        return str(int(value)) if value == int(value) else repr(float(value))
    return value


def _read_relationships(
    package: zipfile.ZipFile, source_part: str
) -> dict[str, tuple[str, str]]:
    """Map each relationship id of ``source_part`` to the type and path of its target part."""
    folder, name = posixpath.split(source_part)
    rels = ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.get("Id"): (
            posixpath.basename(rel.get("Type")),
            posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/"),
        )
        for rel in rels
    }


def _find_part_by_type(parts: dict[str, tuple[str, str]], part_type: str) -> str | None:
    return dict(parts.values()).get(part_type)


def _iter_elements(package: zipfile.ZipFile, path: str, tag: str) -> Iterator[Element]:
    """Stream the elements with the given tag, without building the part's full XML tree."""
    with package.open(path) as part:
        for _, element in ElementTree.iterparse(part):
            if element.tag == tag:
                yield element
                element.clear()


def _unescape(text: str) -> str:
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _extract_text(item: Element, namespace: str) -> str:
    """Concatenate an item's plain text and rich text runs, excluding phonetic guides."""
    elements = (item, *item.findall(f"{namespace}r"))
    return _unescape(
        "".join(element.findtext(f"{namespace}t", "") for element in elements)
    )


def _parse_cells(row: Element, namespace: str, shared: list[str]) -> Cells:
    cells, column = {}, 0
    for cell in row.findall(f"{namespace}c"):
        letters = cell.get("r", "").rstrip("0123456789")
        column = 0 if letters else column + 1
        for letter in letters:
            column = column * 26 + ord(letter) - ord("A") + 1
        if (value := _parse_cell_value(cell, namespace, shared)) != "":
            cells[column] = value
    return cells


def _parse_cell_value(
    cell: Element, namespace: str, shared: list[str]
) -> str | Decimal:
    """Return a cell's value or cached formula result, or an empty string for blanks and errors."""
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(f"{namespace}v")
    if cell_type == "inlineStr":
        return "".join(
            _extract_text(item, namespace) for item in cell.findall(f"{namespace}is")
        )
    if not raw_value or cell_type == "e":
        return ""
    if cell_type == "s":
        return shared[int(raw_value)]
    if cell_type == "n":
        return Decimal(raw_value) if math.isfinite(float(raw_value)) else ""
    if cell_type == "b":
        return "FALSE" if raw_value == "0" else "TRUE"
    return _unescape(raw_value)
