"""Parse the header line that defines a CSV file's schema."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

# Bureau field names used by the jobs, and the name prefixes that identify credit attributes.
MEMBER_FIELD = "Member UUID"
SCORE_FIELD = "VANTAGE_V3_SCORE"
DATE_FIELD = "TRADE_DATE"
PIN_FIELD = "ENCRYPTED_PIN"
ATTRIBUTE_PREFIXES = ("tv_", "pv12_")

_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+),'


def quote_csv_field(name: str) -> str:
    """Quote ``name`` as a CSV field, escaping embedded quotes."""
    return '"' + name.replace('"', '""') + '"'


@dataclass(frozen=True)
class Header:
    """A CSV header of optionally quoted column names. Lookups are case-insensitive and return the first match.

    If the quoting is malformed, the line is split on every comma.
    """

    text: str

    @classmethod
    def literal(cls, text: str) -> Header:
        """Build a header by splitting ``text`` on every comma, treating quotes as literal characters."""
        return cls(
            ",".join(
                quote_csv_field(name) if '"' in name else name
                for name in text.split(",")
            )
        )

    @cached_property
    def is_record(self) -> bool:
        """Whether the header has valid CSV quoting."""
        return (
            '"' not in self.text
            or re.fullmatch(f"(?:{_CSV_FIELD_PATTERN})*", f"{self.text},") is not None
        )

    @property
    def _spellings(self) -> list[str]:
        has_quoted_fields = '"' in self.text and self.is_record
        return (
            re.findall(_CSV_FIELD_PATTERN, f"{self.text},")
            if has_quoted_fields
            else self.text.split(",")
        )

    @cached_property
    def names(self) -> list[str]:
        """The unquoted column names, in their original case and order."""
        return [
            (
                name[1:-1].replace('""', '"')
                if self.is_record and name.startswith('"')
                else name
            )
            for name in self._spellings
        ]

    @cached_property
    def positions(self) -> dict[str, int]:
        """A mapping from each lowercase column name to its 1-based position."""
        positions: dict[str, int] = {}
        for position, name in enumerate(self.names, 1):
            positions.setdefault(name.lower(), position)
        return positions

    def position(self, name: str) -> int | None:
        """Return the 1-based position of the field ``name``, or None if it is missing."""
        return self.positions.get(name.lower())

    def indexes(self, names: Iterable[str]) -> list[int]:
        """Return the 0-based index of each field in ``names``, with -1 for missing fields."""
        return [(self.position(name) or 0) - 1 for name in names]

    def only(self, positions: Iterable[int]) -> Header:
        """Return a header with only the fields at the 1-based ``positions``, preserving their raw text."""
        raw_names = self._spellings
        return Header(",".join(raw_names[position - 1] for position in positions))

    @property
    def attributes(self) -> list[str]:
        """The lowercase credit attribute names, in header order."""
        return [name for name in self.positions if name.startswith(ATTRIBUTE_PREFIXES)]
