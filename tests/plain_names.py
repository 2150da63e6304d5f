"""Pure-Python reference implementation of name normalization and matching."""

import re

from tests.helpers import stored


def strip_parentheticals(name: str) -> str:
    return re.sub(r"\s*\([^)\n]*\)", "", name)


def dictionary(data_dir: str, alias_kind: str) -> dict[str, str]:
    aliases = stored(data_dir, "name_aliases")
    return {
        row["alias_name"]: row["canonical"]
        for row in aliases
        if row["alias_kind"] == alias_kind
    }


def resolve_country(fund_name: str | None, data_dir: str) -> str:
    cleaned_name = strip_parentheticals(fund_name or "").strip()
    return dictionary(data_dir, "country").get(cleaned_name, cleaned_name)


def edit_distance(source: str, target: str) -> int:
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        current_row = [i]
        for j, target_char in enumerate(target):
            substitution_cost = previous_row[j] + (source_char != target_char)
            current_row.append(
                min(substitution_cost, previous_row[j + 1] + 1, current_row[j] + 1)
            )
        previous_row = current_row
    return previous_row[-1]
