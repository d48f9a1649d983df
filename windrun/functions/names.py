"""Helpers for quoting column names in SQL expressions."""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def join_quoted_names(names: Iterable[str]) -> str:
    """Quote each name and join them with commas."""
    return ", ".join(map(quoted, names))
