"""Quoting and escaping for SQL identifiers and string literals."""

from __future__ import annotations


def quoted(*parts: str) -> str:
    """Build a qualified name, escaping and backtick-quoting each part as a single identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_string(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
