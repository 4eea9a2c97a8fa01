"""Text rewrites of single cells, used by the listing cleaner and the telemetry repairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space, wherever it is trimmed or a line is tested for being blank: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITE_SPACE = r"[ \t\n\r\f\u000B]"
_EDGE_WS = rf"^{WHITE_SPACE}+|{WHITE_SPACE}+\z"


def trim_ws(c: Column) -> Column:
    """Strip white space at both ends, tabs included (Spark's `trim` strips only spaces)."""
    return F.regexp_replace(c, _EDGE_WS, "")


def blank_placeholders(c: Column, token: str = "--") -> Column:
    """Delete every occurrence of the placeholder token; a lone '-' stays."""
    return F.replace(c, F.lit(token), F.lit(""))


def strip_units(
    c: Column, units: list[str] | tuple[str, ...] = ("in", "seats", "gal", "RPM"), whole_token: bool = False
) -> Column:
    """Delete ' <unit>' wherever a digit directly precedes it (case-sensitive).

    By default a unit also matches the start of a longer word ('2 inches' -> '2ches'), as
    the original cleaner did; `whole_token=True` removes it only when no letter or digit
    follows.
    """
    alternatives = "|".join(_quote_regex(u) for u in units)
    tail = r"(?![\p{L}\p{N}])" if whole_token else ""
    return F.regexp_replace(c, rf"(?<=[0-9]) (?:{alternatives}){tail}", "")


def encode_booleans(c: Column, whole_token: bool = False) -> Column:
    """Replace every 'false', then every 'true', in any letter case, by '0' and '1'.

    By default this also rewrites inside words ('Trueno' -> '1no'); `whole_token=True`
    rewrites only whole words.
    """
    edge = r"(?<![\p{L}\p{N}])" if whole_token else ""
    tail = r"(?![\p{L}\p{N}])" if whole_token else ""
    once = F.regexp_replace(c, rf"(?i){edge}false{tail}", "0")
    return F.regexp_replace(once, rf"(?i){edge}true{tail}", "1")


def split_measure(c: Column, sep: str) -> tuple[Column, Column]:
    """Split a text such as '177 hp @ 5750' into (magnitude, engine speed).

    Double quotes and commas are removed first. Anything but exactly two parts gives two NULLs.
    """
    cleaned = F.translate(c, '",', "")
    parts = F.split(cleaned, _quote_regex(sep), -1)
    two = F.size(parts) == F.lit(2)
    return F.when(two, F.get(parts, 0)), F.when(two, F.get(parts, 1))


def canonicalize(c: Column, synonyms: dict[str, list[str]]) -> Column:
    """Map listed spellings to canonical values by exact match; others and NULL pass through."""
    out = None
    for canonical, spellings in synonyms.items():
        cond = c.isin(*spellings)
        out = F.when(cond, F.lit(canonical)) if out is None else out.when(cond, F.lit(canonical))
    return c if out is None else out.otherwise(c)


def _quote_regex(text: str) -> str:
    return "".join("\\" + ch if not (ch.isalnum() or ch == " ") else ch for ch in text)
