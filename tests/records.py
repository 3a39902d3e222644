"""Builders for small raw records used across tests (all made up for the tests)."""

from __future__ import annotations


def record(record_id: str, fields: dict[int, str], width: int = 27) -> str:
    """A tab-separated record with the given fields set and the rest empty."""
    parts = [""] * width
    parts[0] = record_id
    for index, text in fields.items():
        parts[index] = text
    return "\t".join(parts)


def mentions_record(record_id: str, person_mentions: str) -> str:
    return record(record_id, {12: person_mentions})
