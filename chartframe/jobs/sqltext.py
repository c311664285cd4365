"""Small SQL text helpers for the expected-result queries that sit beside the jobs."""


def rounded(expr: str) -> str:
    """SQL for 'cut to 12 significant digits, then round to 6 decimals'."""
    return f"round(CAST(printf('%.12g', {expr}) AS DOUBLE), 6)"


def key(expr: str) -> str:
    """SQL for a category key: text, null as '(empty)'."""
    return f"coalesce(CAST({expr} AS VARCHAR), '(empty)')"


def month(expr: str) -> str:
    return f"strftime(date_trunc('month', {expr}), '%Y-%m-%d')"


def quarter(expr: str) -> str:
    return f"strftime(date_trunc('quarter', {expr}), '%Y-%m-%d')"
