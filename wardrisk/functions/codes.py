"""ASCII case-insensitive matching of diagnosis codes, with no other normalization.

Codes are compared with every case variant of a prefix (``K85``, ``k85``) instead of being upper-cased. This keeps
the predicate on the raw column, which allows Parquet predicate pushdown and avoids Unicode case mapping.
"""

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import expr

from wardrisk.functions.sql_text import any_of, literal, quoted
from wardrisk.studies.definition import CodeRule, CodeSet


def match_code_set(
    codes: CodeSet, code: str = "icd_code", version: str = "icd_version"
) -> Column:
    """Return a predicate that is true for diagnoses in ``codes`` and false or null otherwise."""
    include_sql = any_of(_match_rule(rule, code, version) for rule in codes.rules)
    if not codes.unless:
        return expr(include_sql)
    exclude_sql = any_of(_match_rule(rule, code, version) for rule in codes.unless)
    return expr(f"{include_sql} AND {exclude_sql} IS NOT TRUE")


def _match_rule(rule: CodeRule, code: str, version: str) -> str:
    template = "{} = {}" if rule.exact else "startswith({}, {})"
    code_match = any_of(
        template.format(quoted(code), literal(variant))
        for variant in _case_variants(rule.code)
    )
    return (
        code_match
        if rule.version is None
        else f"({quoted(version)} = {literal(rule.version)} AND {code_match})"
    )


def _case_variants(code: str) -> list[str]:
    char_variants = [
        {char.upper(), char.lower()} if char.isascii() else {char} for char in code
    ]
    return sorted("".join(chars) for chars in product(*char_variants))
