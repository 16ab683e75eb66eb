"""Composition of the declarative SQL statements that restate each model.

Every model registers its SELECT under its own name together with the models it
reads. ``statement`` prepends the needed models as common table expressions, so
each statement runs on its own against the five raw tables.
"""

from __future__ import annotations

_MODELS: dict[str, tuple[tuple[str, ...], str]] = {}

# Padding stripped from raw text in SQL: space and no-break space.
PAD = "(' ' || chr(160))"


def model(name: str, body: str, *reads: str) -> str:
    """Register the SELECT of a model that other statements may read by name."""
    _MODELS[name] = (tuple(reads), body.strip())
    return body


def _order(names) -> list[str]:
    seen: list[str] = []

    def visit(n: str) -> None:
        if n in seen:
            return
        for dep in _MODELS[n][0]:
            visit(dep)
        seen.append(n)

    for n in names:
        visit(n)
    return seen


def statement(final: str, *reads: str) -> str:
    """A complete SQL statement: the needed models as CTEs, then ``final``."""
    names = _order(reads)
    if not names:
        return final.strip()
    ctes = ",\n".join(f"{n} AS (\n{_MODELS[n][1]}\n)" for n in names)
    final = final.strip()
    if final[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{final[5:]}"
    return f"WITH {ctes}\n{final}"


def model_statement(name: str) -> str:
    """The statement that returns a registered model as is."""
    return statement(f"SELECT * FROM {name}", name)
