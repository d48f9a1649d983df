"""Name normalization and text truncation."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ELLIPSIS = "..."


def normalize_name(name: str) -> Column:
    """Lowercase a team name, strip punctuation and normalize whitespace. Accents are preserved."""
    cleaned = rf"regexp_replace(lower({name}), r'(?U)[^\p{{L}}\p{{N}}_\s]', '')"
    return F.expr(rf"trim(regexp_replace({cleaned}, r'(?U)\s+', ' '))")


def truncate_text(text: str, width: int) -> Column:
    """Truncate text to at most `width` characters, including a trailing ellipsis if truncated."""
    truncated = f"concat(left({text}, {width - len(ELLIPSIS)}), '{ELLIPSIS}')"
    return F.expr(f"IF(length({text}) > {width}, {truncated}, {text})")


def fold_name(name: str) -> Column:
    """Apply `normalize_name`, then remove spaces and accents."""
    return F.translate(
        F.replace(normalize_name(name), F.lit(" ")), *_build_accent_mapping()
    )


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return accented characters and their base characters for `translate`. Spark lacks Unicode decomposition."""
    mapping = {}
    for character in filter(
        unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
    ):
        parts = [
            part
            for part in unicodedata.normalize("NFD", character)
            if unicodedata.category(part)[0] != "M"
        ]
        if len(parts) == 1 and parts != [character]:
            mapping[character] = parts[0]
    return "".join(mapping), "".join(mapping.values())
