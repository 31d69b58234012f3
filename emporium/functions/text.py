"""Text normalisation for ids, labels, zips and free-text names."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by ``clean_text``: ASCII letters, digits, the space, and these
# accented letters.  Everything else (underscores, apostrophes, other accents,
# tabs, combining marks) is deleted.  Note that lower-case a-acute and the
# upper-case tilde and cedilla letters are not in the list.
CLEAN_TEXT_ACCENTS = "ÁÉÍÓÚÂÊÔÀéíóúâêôàãõçñ"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing space characters (not tabs or other blanks)."""
    return F.trim(_col(c))


def normalize_id(c) -> Column:
    """Business id as stored in silver: lower-cased, spaces trimmed."""
    return F.trim(F.lower(_col(c)))


def normalize_label(c) -> Column:
    """Status, type, city or state label: upper-cased, spaces trimmed."""
    return F.trim(F.upper(_col(c)))


def normalize_zip(c) -> Column:
    """Zip prefix: spaces trimmed only; no padding, so '1310' stays '1310'."""
    return F.trim(_col(c))


def clean_text_pattern(allowed_accents: str = CLEAN_TEXT_ACCENTS) -> str:
    """Regular expression matching every character that ``clean_text`` deletes."""
    return "[^A-Za-z0-9 " + allowed_accents + "]"


def clean_text(c, allowed_accents: str = CLEAN_TEXT_ACCENTS) -> Column:
    """Delete characters outside the whitelist, then upper-case and trim spaces.

    Accents are not folded: a decomposed 'a' plus combining tilde loses the mark,
    while the composed letter is kept.
    """
    return F.trim(F.upper(F.regexp_replace(_col(c), clean_text_pattern(allowed_accents), "")))


@cache
def _accented_letters() -> tuple[str, str]:
    """All lower-case letters that Unicode composes of a letter and marks, and those letters."""
    pairs = [(chr(i), unicodedata.normalize("NFD", chr(i))) for i in range(0xC0, 0x2000)]
    found = [(c, parts[0]) for c, parts in pairs if c == c.lower() and len(parts) > 1 and unicodedata.category(parts[0])[0] == "L"
             and all(unicodedata.category(mark) == "Mn" for mark in parts[1:])]
    return "".join(c for c, _ in found), "".join(base for _, base in found)


def plain_letters(c) -> Column:
    """Text in lower case without accents, whether they are part of a letter or follow it as a mark."""
    return F.regexp_replace(F.translate(F.lower(_col(c)), *_accented_letters()), r"\p{Mn}+", "")
