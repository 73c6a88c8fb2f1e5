"""Column expressions for BNF drug codes: 15-character codes whose prefixes form a hierarchy."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring

from rxspark.functions import ColumnOrName, column

# Prefix length of each hierarchy level, from broadest to most specific.
LEVEL_PREFIX_LENGTHS = {
    "chapter": 2,
    "section": 4,
    "para": 6,
    "subpara": 7,
    "chemical": 9,
    "product": 11,
    "presentation": 15,
}

# Characters 10 and 11 of a generic drug's code.
GENERIC_MARKER = "AA"

# Longer prefix lists are matched with set lookups instead of one predicate per prefix.
MAX_PUSHDOWN_PREFIXES = 32


def truncate_to_level(level: str, code: ColumnOrName = "bnf_code") -> Column:
    """Truncate a code to the given hierarchy level. The presentation level returns the full code."""
    return (
        column(code)
        if level == "presentation"
        else substring(code, 1, LEVEL_PREFIX_LENGTHS[level])
    )


def starts_with_any(prefixes: Iterable[str], code: ColumnOrName = "bnf_code") -> Column:
    """Check whether a code starts with any of the prefixes, which may be duplicated or overlap.

    A short list produces a predicate that can be pushed down to Parquet to skip row groups.
    """
    code = column(code)
    minimal_prefixes: list[str] = []
    for prefix in sorted(prefixes):
        if not minimal_prefixes or not prefix.startswith(minimal_prefixes[-1]):
            minimal_prefixes.append(prefix)
    if len(minimal_prefixes) <= MAX_PUSHDOWN_PREFIXES:
        predicates = [code.startswith(prefix) for prefix in minimal_prefixes]
    else:
        lengths = sorted({len(prefix) for prefix in minimal_prefixes})
        predicates = [
            substring(code, 1, n).isin([p for p in minimal_prefixes if len(p) == n])
            for n in lengths
        ]
    return reduce(operator.or_, predicates) if predicates else lit(False)


def is_well_formed(code: ColumnOrName = "bnf_code") -> Column:
    """Check whether a code is exactly 15 uppercase letters or digits."""
    return column(code).rlike(r"^[A-Z0-9]{15}\z")


def is_generic(code: ColumnOrName = "bnf_code") -> Column:
    """Check whether a code is well formed and has the generic marker."""
    return column(code).rlike(rf"^[A-Z0-9]{{9}}{GENERIC_MARKER}[A-Z0-9]{{4}}\z")


def generic_equivalent(code: ColumnOrName = "bnf_code") -> Column:
    """Return the generic code with the same chemical, strength and form as a branded code."""
    strength_and_form = substring(code, -2, 2)
    return concat(
        truncate_to_level("chemical", code),
        lit(GENERIC_MARKER),
        strength_and_form,
        strength_and_form,
    )
