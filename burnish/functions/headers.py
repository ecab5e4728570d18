"""Column name normalization and deduplication, for table schemas and for headers stored in array columns."""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from burnish.functions.text import SPACE_CLASS, fold, string_array


def clean_name(name: str) -> str:
    """Normalize a name to snake_case and remove symbols, e.g. "Sign-Up Date?" becomes sign_up_date."""
    words = re.split(r"[\s-]+", name.strip().lower())
    return "".join(
        character
        for character in "_".join(words)
        if character.isalnum() or character == "_"
    )


def unique_names(names: Sequence[str]) -> list[str]:
    """Add suffixes to duplicate names. The n-th occurrence becomes name_n, with n incremented on collision."""
    used_names = set(names)
    occurrences = Counter()
    result = []
    for name in names:
        occurrences[name] += 1
        if occurrences[name] > 1:
            candidates = (
                f"{name}_{n}"
                for n in range(occurrences[name], occurrences[name] + len(names))
            )
            name = next(
                candidate for candidate in candidates if candidate not in used_names
            )
            used_names.add(name)
        result.append(name)
    return result


def clean_header(header: Column) -> Column:
    """Apply the `clean_name` rules to each element of an array column."""

    def normalize(name: Column) -> Column:
        return F.regexp_replace(
            F.regexp_replace(fold(name), f"[{SPACE_CLASS}-]+", "_"),
            r"[^\p{L}\p{N}_]",
            "",
        )

    return F.transform(header, normalize)


def unique_header(header: Column) -> Column:
    """Apply the `unique_names` rules to an array column. Pass a projected column, as it is evaluated for each name."""

    def append_name(acc: Column, name: Column) -> Column:
        occurrence = F.size(
            F.filter(F.slice(header, 1, F.size(acc) + 1), lambda x: x == name)
        )
        candidates = F.transform(
            F.sequence(occurrence, occurrence + F.size(header)),
            lambda n: F.concat(name, F.lit("_"), n),
        )
        unused_names = F.array_except(candidates, F.concat(header, acc))
        return F.array_append(
            acc, F.when(occurrence == 1, name).otherwise(F.get(unused_names, 0))
        )

    has_duplicates = F.size(F.array_distinct(header)) < F.size(header)
    return F.when(
        has_duplicates, F.aggregate(header, string_array([]), append_name)
    ).otherwise(header)
