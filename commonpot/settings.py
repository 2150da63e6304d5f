"""Report scope and the labels used in published tables."""

from dataclasses import dataclass
from datetime import date

# Report labels for the country funds, the global fund and a table's total row.
COUNTRY_FUNDS = "CBPF"
GLOBAL_FUND = "CERF"
TOTAL = "TOTAL"

# Extraction date of the stored feeds, and the default as-of date for age calculations.
SNAPSHOT_DATE = date(2026, 9, 30)

ATTRIBUTION_CAVEAT = (
    "A pooled fund mixes the money of all its donors. Projects are shown because their fund "
    "received the donor's money; none of them can be credited to that donor."
)


@dataclass(frozen=True)
class Scope:
    """The donor and year that a report covers.

    Attributes:
        donor: The donor's name in the country-fund feeds.
        global_donor: The same donor's name in the global-fund feeds.
        year: The report year.
        donor_label: The donor's abbreviation in table and metric names.
    """

    donor: str = "United States"
    global_donor: str = "United States of America"
    year: int = 2026
    donor_label: str = "USG"


DEFAULT_SCOPE = Scope()
