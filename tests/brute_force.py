"""Slow and simple single-machine versions of what the jobs compute, to test them against."""

import io
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from tests.awkward_data import BOM, read_rows


def split_records(text: str, separator: str = ";") -> list[list[str]]:
    return list(_iter_records(text, separator))


def _iter_records(text: str, separator: str) -> Iterator[list[str]]:
    """Read delimited text one field at a time."""
    mark = re.escape(separator)
    field = re.compile(rf'(?:"((?:[^"]|"")*)"|([^{mark}\r\n]*))({mark}|\r?\n|\Z)')
    record, position = [], 0
    while position < len(text) or record:
        match = field.match(text, position)
        quoted, bare, ending = match.groups()
        position = match.end()
        if bare == "" and not record and ending != separator:
            continue
        record.append(bare if quoted is None else quoted.replace('""', '"'))
        if ending != separator:
            yield record
            record = []


def pad_or_truncate(record: list[str], width: int) -> list[str | None]:
    return [value or None for value in (record + [""] * width)[:width]]


@dataclass
class RawFile:
    path: str
    content: bytes
    modified: datetime | None = None
    ignore_case: bool = False

    @property
    def dataset(self) -> str | None:
        return [None, *self.path.split("/")][-2]

    @property
    def is_drop(self) -> bool:
        return self.path.endswith((".csv", ".zip"))

    @cached_property
    def extracted(self) -> tuple[str, str | None, bytes | None]:
        """The outcome of unpacking, the member's name and the payload."""
        fold = str.lower if self.ignore_case else str
        if not fold(self.path).endswith(".zip"):
            return "landed", None, self.content
        try:
            archive = zipfile.ZipFile(io.BytesIO(self.content))
            members = [
                name for name in archive.namelist() if fold(name).endswith(".csv")
            ]
            return (
                ("landed", members[0], archive.read(members[0]))
                if members
                else ("no_csv", None, None)
            )
        except zipfile.BadZipFile:
            return "broken", None, None

    @property
    def payload(self) -> bytes:
        return self.extracted[2] or b""

    @cached_property
    def records(self) -> list[list[str]]:
        return split_records(self.payload.removeprefix(BOM).decode(errors="replace"))

    @property
    def header(self) -> list[str]:
        return next(
            _iter_records(self.payload.removeprefix(BOM).decode(errors="replace"), ";")
        )

    @property
    def status(self) -> str:
        if self.extracted[0] == "no_csv":
            return "skipped"
        return (
            "readable"
            if self.payload.removeprefix(BOM).strip(b"\r\n")
            else "unreadable"
        )

    def fitted_records(self) -> list[list[str | None]]:
        return [
            pad_or_truncate(record, len(self.records[0])) for record in self.records[1:]
        ]

    def as_registry(self) -> tuple[str, str, list[str], list[list[str | None]]]:
        """The separator, encoding, names and rows under the registry's rules."""
        first_line = self.content.split(b"\n")[0]
        separator = ([mark for mark in "|;\t," if mark.encode() in first_line] or "|")[
            0
        ]
        encoding = (
            "utf-8"
            if self.content.decode(errors="ignore").encode() == self.content
            else "latin1"
        )
        header, *records = split_records(
            self.content.removeprefix(BOM).decode(encoding), separator
        ) or [[]]
        kept = [
            pad_or_truncate(record, len(header))
            for record in records
            if len(record) <= len(header)
        ]
        rows = [
            [None if value in ("NA", "N/A", "null") else value for value in record]
            for record in kept
        ]
        return (
            separator,
            encoding,
            [name.strip().lower().replace(" ", "_") for name in header],
            rows,
        )


def load_raw_files(data_dir: str, ignore_case: bool = False) -> list[RawFile]:
    rows = read_rows(data_dir, "archivos_raw")
    return [
        RawFile(row["ruta"], row["contenido"], row["modificado"], ignore_case)
        for row in rows
    ]


def filter_readable_csvs(files: list[RawFile]) -> list[RawFile]:
    return [file for file in files if file.is_drop and file.status == "readable"]


def filter_staged_csvs(files: list[RawFile]) -> list[RawFile]:
    drops = filter_readable_csvs(files)
    replaced = {
        file.path.removesuffix(".csv") + ".zip"
        for file in drops
        if file.path.endswith(".csv")
    }
    return [file for file in drops if file.path not in replaced]


def filter_registry_files(files: list[RawFile]) -> list[RawFile]:
    return [
        file for file in files if file.dataset == "sii" and file.path.endswith(".txt")
    ]


def edit_distance(left: str, right: str, limit: int) -> int:
    """The Levenshtein distance, or some number above ``limit`` once it is certain to exceed it."""
    previous = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        current = [i]
        for j, b in enumerate(right, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (a != b))
            )
        if min(current) > limit:
            return limit + 1
        previous = current
    return previous[-1]


def pagerank(
    bids: list[tuple[str, int, bool]], damping: float, iterations: int
) -> list[tuple[int, float, int]]:
    """Each supplier's score and the number of suppliers it has beaten, from the explicit links."""
    suppliers = {supplier for _, supplier, _ in bids}
    winners: dict[str, list[int]] = {}
    for tender, supplier, won in bids:
        if won:
            winners.setdefault(tender, []).append(supplier)
    targets = {supplier: [] for supplier in suppliers}
    for tender, supplier, won in bids:
        if not won:
            targets[supplier] += winners.get(tender, [])
    scores = dict.fromkeys(suppliers, 1 / len(suppliers))
    for _ in range(iterations):
        received = dict.fromkeys(suppliers, 0.0)
        for supplier, linked in targets.items():
            for target in linked or suppliers:
                received[target] += scores[supplier] / len(linked or suppliers)
        scores = {
            supplier: (1 - damping) / len(suppliers) + damping * received[supplier]
            for supplier in suppliers
        }
    return [
        (s, scores[s], sum(s in linked for linked in targets.values()))
        for s in suppliers
    ]
