"""Column expressions that classify bill outcomes in transcripts and compute outcome metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    octet_length,
    substring_index,
    when,
)

from plenaria import labels
from plenaria.functions.text import contains_pattern, text_before

# The approval keyword, followed by the remaining outcome patterns in priority order.
_APPROVAL_KEYWORD = "aprovado"
_STATUS_PATTERNS = (
    (r"em\s+votação[^\n]*aprovado", labels.APPROVED),
    (r"rejeitado", labels.REJECTED),
    (r"encaminhad[oa]s?\s+(?:para|à|às)\s+(?:comiss[ãõ]|ccj)", labels.REFERRED),
    (r"em\s+discuss[ãa]o", labels.DISCUSSING),
)
_STATUS_BY_RULE = (
    labels.APPROVED,
    *(status for _, status in _STATUS_PATTERNS),
    labels.UNIDENTIFIED,
)


def match_outcome_rule(context: Column, bill_id: Column) -> Column:
    """Return the number of the first rule that matches the lowercased context of a mention.

    Rule 1 matches "aprovado" anywhere after the bill id, rules 2 to 5 are ``_STATUS_PATTERNS``, and
    rule 6 is the fallback. The rules are keyword-based and ignore grammar such as negation:
    "não foi aprovado" matches rule 1.
    """
    bytes_before_first_id = octet_length(text_before(context, bill_id))
    bytes_after_last_approval = octet_length(
        substring_index(context, _APPROVAL_KEYWORD, -1)
    )
    rule_expr = when(
        bytes_before_first_id + bytes_after_last_approval < octet_length(context), 1
    )
    for rule_no, (pattern, _) in enumerate(_STATUS_PATTERNS, start=2):
        rule_expr = rule_expr.when(context.rlike("(?U)" + pattern), rule_no)
    return rule_expr.otherwise(len(_STATUS_BY_RULE))


def status_of_rule(rule_no: Column) -> Column:
    """Map a rule number from ``match_outcome_rule`` to its status label."""
    return element_at(lit(list(_STATUS_BY_RULE)), rule_no)


def is_approved(status: Column | str = "status") -> Column:
    """Check whether a stored status is an approval, including manually entered variants."""
    return contains_pattern(status, _APPROVAL_KEYWORD)


def is_complete() -> Column:
    """Check that neither ``status`` nor ``attendees`` holds its placeholder value."""
    return ~(
        col("status").eqNullSafe(labels.UNIDENTIFIED)
        | col("attendees").eqNullSafe(labels.NO_ROLL_CALL)
    )


def percentage(
    numerator: str, denominator: str, if_empty: float | None = None
) -> Column:
    """Return the count ``numerator`` as an unrounded percentage of the count ``denominator``."""
    return when(
        col(denominator) > 0, col(numerator) * 100.0 / col(denominator)
    ).otherwise(if_empty)
