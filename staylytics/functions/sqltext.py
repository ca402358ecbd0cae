"""Helpers that build Spark SQL expression text.

Wide operators (hundreds of generated columns) are expressed as one SQL
expression string per clause instead of hundreds of Column objects: the
text is parsed once inside the JVM, while each Python Column call is a
separate round trip, which makes building a wide plan take seconds.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """Back-quoted column name."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Single-quoted SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def inline_structs(rows: list[list[tuple[str, str]]]) -> str:
    """``inline(array(struct(expr AS name, ...), ...))`` from (expr, name) lists."""
    structs = ", ".join("struct(" + ", ".join(f"{expr} AS {ident(name)}" for expr, name in row) + ")"
                        for row in rows)
    return f"inline(array({structs}))"
