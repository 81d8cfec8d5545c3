"""Text expressions: white space, title case and company-name normalisation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal-form suffixes stripped from company names, each tried once, in this
# order, and only when it follows a space at the very end of the name.
COMPANY_SUFFIXES = ["LLC", "INC", "INC.", "CO", "COMPANY", "CORPORATION", "CORP", "LP", "LTD"]

# White-space characters stripped from both ends of text: ASCII space, tab,
# line breaks, vertical tab, form feed, the information separators, next line,
# no-break space and the Unicode space separators.
WHITESPACE = (" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003"
              "\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def strip_ws(col: Column) -> Column:
    """Remove white space of any kind from both ends.

    The plain ``trim`` (ASCII space) is fast; the full character set is only
    applied when the first or last character is still white space.
    """
    spaced = F.trim(col)
    chars = list(WHITESPACE)
    needs = F.substring(spaced, 1, 1).isin(*chars) | F.right(spaced, F.lit(1)).isin(*chars)
    return F.when(needs, F.btrim(spaced, F.lit(WHITESPACE))).otherwise(spaced)


def collapse_spaces(col: Column) -> Column:
    """Collapse every run of white space to one space and strip the ends."""
    return strip_ws(F.regexp_replace(col, r"(?U)\s+", " "))


def title_case(col: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower the rest.

    ``initcap`` only starts a word after a space, so ``o'brien-smith`` would
    keep ``brien`` and ``smith`` lower case. Here the text is split into runs
    of letters and runs of anything else, and each letter run is capitalised.
    """
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cap = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r))
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cap, ""))


def remove_company_suffixes(upper_name: Column) -> Column:
    """Apply the suffix list once, in order, to an upper-cased name.

    Each step strips its suffix only at the very end of the current text, so
    ``X CO LLC`` loses ``LLC`` and then ``CO``.
    """
    name = upper_name
    for suffix in COMPANY_SUFFIXES:
        name = F.regexp_replace(name, " " + re.escape(suffix) + r"\z", "")
    return name


def normalize_operator_name(col: Column) -> Column:
    """Canonical company name: trim, upper, drop suffixes, title case, tidy.

    ``X CO LLC`` becomes ``X``; ``X LLC CO`` becomes ``X Llc`` because each
    suffix is tried only once; an empty result becomes ``Unknown``.
    """
    upper = F.upper(strip_ws(F.coalesce(col, F.lit(""))))
    cleaned = collapse_spaces(title_case(remove_company_suffixes(upper)))
    return F.when(cleaned == "", F.lit("Unknown")).otherwise(cleaned)


def repair_notes(repairs: list[tuple[str | Column, str, str, str]]) -> Column:
    """One text for each kind of repair that was made, from (count, field, what was found, what was done)."""
    notes = []
    for count, field, found, done in repairs:
        count = F.col(count) if isinstance(count, str) else count
        notes.append(F.when(count > 0, F.concat(F.lit(f"{field}: "), count.cast("string"), F.lit(f" {found}, {done}"))))
    return F.array_compact(F.array(*notes))
