"""Parse the cells of a workbook's active sheet as strings. This part of the import runs on the executors."""

import io
import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")


class ActiveSheet:
    """Reader for the active sheet of an XLSX workbook."""

    def __init__(self, content: bytes) -> None:
        self._archive = ZipFile(io.BytesIO(content))
        workbook = fromstring(self._archive.read("xl/workbook.xml"))
        relationships = list(
            fromstring(self._archive.read("xl/_rels/workbook.xml.rels"))
        )
        parts = {
            rel.get("Id"): posixpath.join("/xl", rel.get("Target")).lstrip("/")
            for rel in relationships
        }

        view = workbook.find("{*}bookViews/{*}workbookView")
        settings = workbook.find("{*}workbookPr")
        sheet = workbook.findall("{*}sheets/{*}sheet")[
            0 if view is None else int(view.get("activeTab", 0))
        ]
        self._part = parts[
            next(value for name, value in sheet.items() if name.endswith("}id"))
        ]
        uses_1904_epoch = settings is not None and settings.get("date1904") in (
            "1",
            "true",
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        string_parts = [
            parts[rel.get("Id")]
            for rel in relationships
            if rel.get("Type").endswith("/sharedStrings")
        ]
        self._shared = [
            _extract_text(item)
            for part in string_parts
            for item in self._elements(part, "si")
        ]

    def rows(self) -> Iterator[dict[int, str]]:
        """Yield each row's non-empty cells by column index, starting at row 1. Omitted rows yield an empty dict."""
        row_number = 0
        for row in self._elements(self._part, "row"):
            prev_row_number, row_number = row_number, int(row.get("r", row_number + 1))
            yield from ({} for _ in range(row_number - prev_row_number - 1))
            cells, index = {}, -1
            for cell in row:
                index = (
                    _column_index(cell.get("r")) if "r" in cell.attrib else index + 1
                )
                if value := self._value(cell):
                    cells[index] = value
            yield cells

    def as_time(self, cell: str) -> str:
        """Convert an Excel serial date to an ISO 8601 timestamp. Non-numeric values are returned unchanged."""
        try:
            return (
                self._day_zero + timedelta(milliseconds=round(float(cell) * 86_400_000))
            ).isoformat()
        except ValueError:
            return cell

    def _elements(self, part: str, tag_name: str) -> Iterator[Element]:
        suffix = "}" + tag_name
        with self._archive.open(part) as stream:
            for _, element in iterparse(stream):
                if element.tag.endswith(suffix):
                    yield element
                    element.clear()

    def _value(self, cell: Element) -> str | None:
        for child in cell:
            if child.tag.endswith("}is"):
                return _extract_text(child)
            if child.tag.endswith("}v") and child.text:
                match cell.get("t"):
                    case "s":
                        return self._shared[int(child.text)]
                    case "b":
                        return "true" if child.text == "1" else "false"
                    case "e":
                        return None
                return child.text
        return None


def _extract_text(item: Element) -> str:
    """Extract the text of a string item, concatenating rich text runs and skipping phonetic hints."""
    nodes = [
        node
        for child in item
        for node in (child if child.tag.endswith("}r") else [child])
    ]
    text = "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(cell_ref: str) -> int:
    index = 0
    for letter in cell_ref.rstrip("0123456789"):
        index = 26 * index + ord(letter) - ord("A") + 1
    return index - 1
