"""Normalization of manually entered names: whitespace, parentheses and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from commonpot.functions import ColumnOrName, as_column

# The code points with Unicode's White_Space property. Spark's `trim` removes only ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Substrings of a fund name that identify a regional (multi-country) scheme.
REGIONAL_MARKERS = ("RhPF", "ESAHF", "AP-RHPF")

# Labels follow spreadsheet tab naming limits so that slices can be exported as tabs.
MAX_LABEL_LENGTH = 31
FORBIDDEN_LABEL_CHARS = "[]:*?/\\"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def comparison_form(text: ColumnOrName) -> Column:
    """Lowercase a name and normalize its whitespace, preserving accents and punctuation."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def words(*texts: ColumnOrName) -> Column:
    """Tokenize strings in any script into an array of lowercase words, skipping null inputs."""
    return F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *texts)), F.lit(r"[\p{L}\p{M}]+"), 0
    )


def drop_parentheticals(name: ColumnOrName) -> Column:
    """Remove each single-line `(...)` and the whitespace before it: `A (x) B` becomes `A B`."""
    # Scan whitespace runs and unclosed parentheses only once; `$1` restores the unclosed ones.
    return F.regexp_replace(
        name, r"(?U)(?<!\s)\s*+\([^)\n]*+\)|(\([^)\n]*[^)\s])", "$1"
    )


def before_parenthesis(name: ColumnOrName) -> Column:
    """Return the substring before the first `(`: `A (x) B` becomes `A `."""
    return F.substring_index(name, "(", 1)


def is_regional(name: ColumnOrName) -> Column:
    """Check whether a fund name contains a regional marker (case-sensitive); false for null."""
    return F.coalesce(as_column(name).rlike("|".join(REGIONAL_MARKERS)), F.lit(False))


def regional_scheme(name: ColumnOrName) -> Column:
    """Extract the text in a regional fund's first parentheses, or return an empty string."""
    return F.when(
        is_regional(name), F.regexp_extract(name, r"\(([^)]*)\)", 1)
    ).otherwise("")


def slice_label(mechanism: str, name: ColumnOrName, *, clean: bool = True) -> Column:
    """Build a slice label such as `CBPF_Haiti`. Labels are truncated, so they may collide."""
    label = F.concat(F.lit(f"{mechanism}_"), name)
    if clean:
        label = F.translate(label, FORBIDDEN_LABEL_CHARS, "")
    return F.substring(label, 1, MAX_LABEL_LENGTH)


def concat_distinct_names(name: ColumnOrName, separator: str = "; ") -> Column:
    """Concatenate a group's distinct fund or country names in sorted order; null if none."""
    names = F.sort_array(F.collect_set(name))
    return F.when(F.size(names) > 0, F.array_join(names, separator))
