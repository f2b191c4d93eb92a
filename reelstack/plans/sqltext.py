"""Fragments for the DuckDB reference SQL kept beside each query.

The reference SQL states each query's result independently of Spark; tests run it
in DuckDB over the same tables and compare.  These helpers spell the shared rules
(numeral parsing, exact half-away-from-zero rounding) once.
"""

NUMERAL = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$"


def num(x: str) -> str:
    """Whole number from text, as in the silver cleaning rules."""
    return (f"(CASE WHEN regexp_matches({x}, '{NUMERAL}') THEN TRY_CAST(TRY_CAST("
            f"regexp_extract({x}, '{NUMERAL}', 1) AS DECIMAL(38,0)) AS BIGINT) END)")


def ratio(num_expr: str, den_expr: str, scale: int, units: int = 0) -> str:
    """round(num/den, scale) half away from zero, exactly; num has at most `units` decimals."""
    n = f"CAST(({num_expr}) * {10 ** units} AS HUGEINT)"
    d = f"(CAST({den_expr} AS HUGEINT) * {10 ** units})"
    q = f"({n} * {10 ** scale})"
    return (f"(CASE WHEN {d} > 0 THEN CAST(sign({q}) * ((abs({q}) * 2 + {d}) // (2 * {d})) AS DOUBLE)"
            f" / {float(10 ** scale)} END)")


def mean(col: str, scale: int, units: int = 0) -> str:
    """Exact mean of a column with at most `units` decimals, rounded half away from zero."""
    return ratio(f"sum(CAST({col} AS DECIMAL(38,{units})))", f"count({col})", scale, units)


def exact_mean(col: str, units: int = 0) -> str:
    return f"CAST(sum(CAST({col} AS DECIMAL(38,{units}))) AS DOUBLE) / nullif(count({col}), 0)"


def genre_names(col: str) -> str:
    """List of names in a catalogue genre array text (single quotes swapped for JSON)."""
    return (f"(CASE WHEN ltrim({col}) LIKE '[%' THEN list_transform(json_transform("
            f"TRY_CAST(replace({col}, '''', '\"') AS JSON), '[{{\"name\":\"VARCHAR\"}}]'), lambda x: x.name) END)")
