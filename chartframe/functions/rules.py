"""Name and value rules that decide how a column is charted.

All rules are case-insensitive regular expressions in Java syntax, applied with
``rlike`` (a search anywhere in the text, not a full match).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of columns that are averaged, never added up.
AVERAGE_NAME = (
    r"(?i)(avg|average|mean|rate|ratio|pct|percent|price|score|rating|age|temp|duration|latency|weight|"
    r"height|margin|discount|length|stay|elapsed|wait|delay|speed|humidity|pressure|voltage)"
)

# Names of columns that are added up.
ADDITIVE_NAME = (
    r"(?i)(amount|total|revenue|sales|income|expense|cost|spend|profit|loss|qty|quantity|units|volume|count|"
    r"number_of|^num_|^n_|clicks|views|visits|orders|sessions|impressions|downloads|bytes|hours|minutes|"
    r"planned|actual|budget|forecast)"
)

# Whole words for quantities that accumulate over time (rain, tickets, energy ...).
ACCUMULATED_NAME = (
    r"(?i)(^|[_\s.-])(rain(fall)?|precip\w*|snow(fall)?|passengers|tickets|cases|deaths|errors|requests|"
    r"transactions|items|calls|messages|kwh|mwh|energy|consumption|usage|emissions)([_\s.-]|$)"
)

# Identifier-like names.
ID_NAME = r"(?i)(^|[_\s-])(id|uuid|guid|key|code|ref|reference|number|no)$"

# Year-like names.
YEAR_NAME = r"(?i)(^|[_\s-])(year|yr)$"

# Time columns that mark an end rather than a start; line charts prefer the others.
LATE_NAME = (
    r"(?i)(^|[_\s.-])(end|ended|finish|finished|stop|stopped|close|closed|return|returned|update|updated|"
    r"modified|expire|expires|expiry|due|delivered|completed)([_\s.-]|$)"
)

# A number written with an optional currency or percent sign, sign, parentheses or separators.
_SYMBOL = r"[$€£¥%]"
NUMBER_WITH_SYMBOLS = (
    r"^\s*[-+(]?\s*" + _SYMBOL + r"?\s*[-+]?\d[\d,.\s]*\s*" + _SYMBOL + r"?\s*\)?\s*$"
)
# Text that carries one of the symbols or a thousands comma.
HAS_SYMBOL = r"[$€£¥%,]"

# Codes that stand for "missing" when they are the minimum (negative) or maximum (positive).
MISSING_CODES = (-9999999, -999999, -99999, -9999, -999, 999, 9999, 99999, 999999, 9999999)

# Limits of the profiler and the views.
EXACT_DISTINCT_ROW_LIMIT = 2_000_000
CUBE_CELL_LIMIT = 5_000
LINE_ROW_LIMIT = 20_000
SCATTER_POINTS = 2_000
SPLIT_GROUPS = 8
COLOUR_GROUPS = 6
TOP_VALUES = 12


def default_aggregate(name: Column) -> Column:
    """'avg' or 'sum' for a numeric column, decided by its name alone."""
    return (
        F.when(name.rlike(AVERAGE_NAME), F.lit("avg"))
        .when(name.rlike(ADDITIVE_NAME) | name.rlike(ACCUMULATED_NAME), F.lit("sum"))
        .otherwise(F.lit("avg"))
    )


def default_aggregate_of(name: str) -> str:
    """Python form of :func:`default_aggregate` for plan building on the driver."""
    import re

    def search(pattern: str) -> bool:
        return re.search(pattern.replace("(?i)", ""), name, re.IGNORECASE) is not None

    if search(AVERAGE_NAME):
        return "avg"
    if search(ADDITIVE_NAME) or search(ACCUMULATED_NAME):
        return "sum"
    return "avg"
