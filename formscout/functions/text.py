"""Text tests on extracted document pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The form looked for, and the phrase that also appears on glossaries.
TITLE = "Summary of Benefits and Coverage"
GLOSSARY = "Glossary of Health Coverage and Medical Terms"
# The stricter phrase used when judging retried downloads.
TITLE_WITH_SUFFIX = "Summary of Benefits and Coverage (SBC)"
# Pages are joined with a form feed so that a phrase cannot span two pages.
PAGE_SEPARATOR = "\f"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def first_pages_text(pages: Column | str, max_pages: int = 3) -> Column:
    """The first ``max_pages`` pages joined by a form feed, lower-cased."""
    return F.lower(F.array_join(F.slice(_c(pages), 1, max_pages), PAGE_SEPARATOR))


def phrase_match(pages: Column | str, phrase: str = TITLE, exclude: str | None = None,
                 max_pages: int = 3) -> Column:
    """True when the first pages contain ``phrase`` ignoring case, and not ``exclude``.

    A plain substring test: white space is not normalised, so a phrase broken by a
    line break or a double space does not match.
    """
    text = first_pages_text(pages, max_pages)
    hit = F.instr(text, phrase.lower()) > 0
    if exclude:
        hit = hit & ~(F.instr(text, exclude.lower()) > 0)
    return hit


# ASCII white space (space, tab, line feed, vertical tab, form feed, carriage return).
SPACE_RUN = r"[ \t\n\x0B\f\r]+"


def collapse_space(text: Column) -> Column:
    """``text`` with every run of white space replaced by one space."""
    return F.regexp_replace(text, SPACE_RUN, " ")


def first_page_with(pages: Column | str, phrase: str = TITLE, max_pages: int = 3) -> Column:
    """Number (from 1) of the first of the first ``max_pages`` pages that contains
    ``phrase`` ignoring case once runs of white space are collapsed on both sides;
    null when none does. Pages are tested one by one, so the phrase never spans two."""
    needle = " ".join(phrase.lower().split())

    def test(p: Column) -> Column:
        return F.coalesce(F.instr(collapse_space(F.lower(p)), needle) > 0, F.lit(False))

    found = F.array_position(F.transform(F.slice(_c(pages), 1, max_pages), test), F.lit(True))
    return F.when(found > 0, found.cast("int"))


_GAP = r"[\t\n\x0B\f\r \x{85}\p{Z}]*"
_DATE = r"([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})"
COVERAGE_PERIOD = f"(?i)coverage period{_GAP}:?{_GAP}{_DATE}{_GAP}[-\u2013]{_GAP}{_DATE}(?![0-9])"


def coverage_period(pages: Column | str, max_pages: int = 3) -> tuple[Column, Column]:
    """First and last day of the coverage period that the first pages name, such as
    'Coverage Period: 1/1/2021 - 12/31/2021'. The first such place counts; both days are
    null without one, or if either date does not exist."""
    places = F.transform(F.slice(_c(pages), 1, max_pages), lambda p: F.regexp_extract(p, COVERAGE_PERIOD, 0))
    place = F.get(F.filter(places, lambda p: p != ""), 0)
    first, last = (F.try_to_date(F.regexp_extract(place, COVERAGE_PERIOD, k), "M/d/yyyy") for k in (1, 2))
    exist = (F.year(first) > 0) & (F.year(last) > 0)
    return F.when(exist, first), F.when(exist, last)


def term_flag(pages: Column | str, term: str = TITLE_WITH_SUFFIX, case_sensitive: bool = True) -> Column:
    """True if any page contains ``term``; null pages or elements give false."""
    needle = term if case_sensitive else term.lower()

    def test(p: Column) -> Column:
        hay = p if case_sensitive else F.lower(p)
        return F.coalesce(F.instr(hay, needle) > 0, F.lit(False))

    return F.coalesce(F.exists(_c(pages), test), F.lit(False))


def value_has_term(value: Column, dtype, term: str, case_sensitive: bool = True) -> Column:
    """Substring test on a string column or on nested arrays of strings.

    Any other type, and null, gives false.
    """
    from pyspark.sql import types as T

    needle = term if case_sensitive else term.lower()
    if isinstance(dtype, T.StringType):
        hay = value if case_sensitive else F.lower(value)
        return F.coalesce(F.instr(hay, needle) > 0, F.lit(False))
    if isinstance(dtype, T.ArrayType):
        return F.coalesce(
            F.exists(value, lambda e: value_has_term(e, dtype.elementType, term, case_sensitive)),
            F.lit(False))
    return F.lit(False)
