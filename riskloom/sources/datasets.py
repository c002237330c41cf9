"""Definitions of the two modelling datasets and their column roles."""

from __future__ import annotations

from dataclasses import dataclass

from riskloom.sources.schemas import TABLE_SCHEMAS

LABEL = "defaulted"


@dataclass(frozen=True)
class Dataset:
    """A labelled table. String features are categorical; all other features are numerical."""

    name: str
    row_id: str
    other_ids: tuple[str, ...] = ()

    @property
    def content(self) -> list[str]:
        """All columns except the row ID, which only records the row's position in its source file."""
        return [name for name in TABLE_SCHEMAS[self.name] if name != self.row_id]

    @property
    def features(self) -> list[str]:
        return [name for name in self.content if name not in (*self.other_ids, LABEL)]

    @property
    def numerical(self) -> list[str]:
        return [
            name for name in self.features if TABLE_SCHEMAS[self.name][name] != "string"
        ]

    @property
    def categorical(self) -> list[str]:
        return [
            name for name in self.features if TABLE_SCHEMAS[self.name][name] == "string"
        ]

    @property
    def roles(self) -> dict[str, str]:
        return {
            **dict.fromkeys((self.row_id, *self.other_ids), "identifier"),
            **dict.fromkeys(self.numerical, "numerical"),
            **dict.fromkeys(self.categorical, "categorical"),
            LABEL: "target",
        }


LOAN_HISTORY = Dataset("loan_history", "record_id", ("applicant_id",))
CREDIT_CASES = Dataset("credit_cases", "case_id")
