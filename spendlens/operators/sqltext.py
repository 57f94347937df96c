"""DuckDB statements of what the jobs return, used to test them independently.

Each job module registers the tables it computes as named SQL views over the raw
tables (``register_view``) and builds its checking statements with
``statement``, which prepends the views a statement needs, in dependency order,
as one ``WITH`` clause. The helpers below write the per-value rules (trimming,
title case, locale numbers, day-first dates, half-up division) in DuckDB SQL.

DuckDB divides decimals in floating point, so exact half-up division works on
scaled integers: for non-negative a and positive b, round(a / b) = (2a + b) // 2b.
"""

from __future__ import annotations

_VIEWS: dict[str, tuple[str, tuple[str, ...]]] = {}

# White space trimmed from both ends of text (space, tab, newline, CR, FF, VT).
_WS = "[ \\t\\n\\r\\f\\v]"


def register_view(name: str, body: str, deps: tuple[str, ...] = ()) -> str:
    _VIEWS[name] = (body, tuple(deps))
    return name


def statement(select: str, needs: tuple[str, ...]) -> str:
    """``WITH <needed views> <select>``; views are emitted after their dependencies."""
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for d in _VIEWS[n][1]:
            visit(d)
        order.append(n)

    for n in needs:
        visit(n)
    if not order:
        return select.strip()
    ctes = ",\n".join(f"{n} AS (\n{_VIEWS[n][0]}\n)" for n in order)
    return f"WITH {ctes}\n{select}"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def initcap(x: str) -> str:
    return (
        f"array_to_string(list_transform(string_split(lower({x}), ' '), "
        f"lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ')"
    )


def blank(x: str) -> str:
    return f"({x} IS NULL OR {trim(x)} = '')"


def locale_decimal(x: str, p: int, s: int) -> str:
    return f"TRY_CAST(replace(replace({trim(x)}, '.', ''), ',', '.') AS DECIMAL({p},{s}))"


def locale_percent(x: str) -> str:
    inner = f"TRY_CAST(replace(replace(replace({trim(x)}, '%', ''), '.', ''), ',', '.') AS DECIMAL(30,12))"
    return f"TRY_CAST({inner} * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(13,9))"


def day_first(x: str) -> str:
    t = trim(x)
    parts = f"string_split({t}, '/')"
    iso = f"{parts}[3] || '-' || lpad({parts}[2], 2, '0') || '-' || lpad({parts}[1], 2, '0')"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN TRY_CAST({iso} AS DATE) END"


def month_id(d: str) -> str:
    return f"CAST(year({d}) * 100 + month({d}) AS BIGINT)"


def scaled(x: str, digits: int) -> str:
    """A decimal with at most ``digits`` places as an integer count of 10^-digits."""
    return f"CAST(CAST({x} AS DECIMAL(38,{digits})) * {10 ** digits} AS HUGEINT)"


def half_up_div(a: str, b: str, extra: int) -> str:
    """round_half_up(a * 10^extra / b) for integers a, b (b non-zero); sign-aware."""
    k = 10 ** extra
    return (
        f"(sign({a}) * sign({b}) * ((2 * abs({a}) * {k} + abs({b})) // (2 * abs({b}))))"
    )


def unscale(i: str, digits: int, p: int) -> str:
    """An integer count of 10^-digits back to DECIMAL(p, digits)."""
    return (
        f"CAST(CAST({i} AS DECIMAL({p - digits},0)) * CAST({10 ** -digits:.{digits}f} AS DECIMAL({digits + 1},{digits})) "
        f"AS DECIMAL({p},{digits}))"
    )
