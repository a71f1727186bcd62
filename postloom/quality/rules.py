"""Apply declarative validation rules to every row of a DataFrame in one pass, without a shuffle."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    substring,
    when,
)

from postloom.functions.columns import (
    ColumnOrName,
    any_of,
    built_once,
    concat_matching_names,
)
from postloom.functions.formats import mask_secret
from postloom.operators.costly import with_pushdown_barrier
from postloom.quality.checks import Check, one_of

OUTCOMES = "outcomes"

# Violations truncate the failing value to this many code points. The source row is unchanged.
MAX_QUOTED_LENGTH = 100


@dataclass(frozen=True)
class Rule:
    """A named check on one field. Values of `secret` fields are always masked in violations."""

    name: str
    field: str
    check: Check
    secret: bool = False

    def outcome(self) -> Column:
        """Return the result in a checked DataFrame: true (pass), false (fail) or null (skipped)."""
        return col(f"{OUTCOMES}.`{self.name}`")

    def shown_value(self) -> Column:
        """Return the field value to report in a violation: masked if secret, else truncated."""
        text = col(self.field).cast("string")
        return (
            mask_secret(text) if self.secret else substring(text, 1, MAX_QUOTED_LENGTH)
        )


class RuleSet:
    """A collection of rules that are evaluated together."""

    def __init__(self, *rules: Rule):
        names = [rule.name for rule in rules]
        if not names or len(set(names)) < len(names):
            raise ValueError(
                f"A rule set needs rules with names of their own, not {names}"
            )
        self.rules = rules

    def __add__(self, other: "RuleSet") -> "RuleSet":
        return RuleSet(*self.rules, *other.rules)

    @classmethod
    def selected_by(
        cls, discriminator: str, rules_by_value: Mapping[str, Sequence[Rule]]
    ) -> "RuleSet":
        """Build a rule set in which the `discriminator` column selects the rules for each row."""
        return cls(
            *(
                Rule(
                    f"{value}_{rule.name}",
                    rule.field,
                    rule.check.only_if(one_of(value).on(discriminator)),
                    rule.secret,
                )
                for value, rules in rules_by_value.items()
                for rule in rules
            )
        )

    def check(self, df: DataFrame) -> DataFrame:
        """Evaluate the rules and add per-rule `outcomes`, sorted `failed_fields` and `is_valid`."""
        evaluated_df = with_pushdown_barrier(
            df.withColumn(OUTCOMES, self._outcomes()), OUTCOMES
        )
        failed_fields = self._failed_fields()
        return evaluated_df.withColumns(
            {"failed_fields": failed_fields, "is_valid": failed_fields == ""}
        )

    def violations(self, checked_df: DataFrame, *keep_columns: str) -> DataFrame:
        """Return one row per input row and failed rule, identified by `keep_columns`."""
        entries = [
            when(
                ~rule.outcome(),
                struct(
                    *map(
                        lit,
                        (rule.name, rule.field, rule.check.code, rule.check.message),
                    ),
                    rule.shown_value(),
                ),
            )
            for rule in self.rules
        ]
        violation = inline(array_compact(array(*entries)))
        return checked_df.filter("NOT is_valid").select(
            *keep_columns,
            violation.alias(
                "rule", "field", "error_code", "error_message", "raw_value"
            ),
        )

    def summary(self, checked_df: DataFrame) -> DataFrame:
        """Count checked and failed rows per rule, with overall counts under the name 'all'."""

        def count_outcomes(name: str, code: str | None, outcome: Column) -> Column:
            return struct(lit(name), lit(code), count(outcome), count_if(~outcome))

        rule_counts = [
            count_outcomes(rule.name, rule.check.code, rule.outcome())
            for rule in self.rules
        ]
        totals_df = checked_df.agg(
            array(*rule_counts, count_outcomes("all", None, col("is_valid"))).alias(
                "all"
            )
        )
        return totals_df.select(
            inline("all").alias("rule", "error_code", "checked_rows", "failed_rows")
        )

    @built_once
    def _outcomes(self) -> Column:
        return struct(*(rule.check(rule.field).alias(rule.name) for rule in self.rules))

    @built_once
    def _failed_fields(self) -> Column:
        failures_by_field = defaultdict(list)
        for rule in self.rules:
            failures_by_field[rule.field].append(~rule.outcome())
        return concat_matching_names(
            {field: any_of(failures) for field, failures in failures_by_field.items()}
        )


def valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the validation columns."""
    return checked_df.filter("is_valid").drop(OUTCOMES, "failed_fields", "is_valid")


def rejected_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with all original columns and `failed_fields`."""
    return checked_df.filter("NOT is_valid").drop(OUTCOMES, "is_valid")


def filter_valid_items(items: ColumnOrName, check: Check) -> Column:
    """Remove the items that fail `check`, to clean an array instead of rejecting it."""
    return F.filter(items, lambda item: coalesce(check(item), lit(True)))


def unknown_values(
    groups_df: DataFrame, allowed_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the rows of `groups_df` whose `join_key` has no match in `allowed_df`.

    Aggregate the input to one row per key first, so that a hot key can't skew the join. This uses
    a left outer join because Spark would push an anti join down below that aggregation.
    """
    allowed_keys_df = allowed_df.select(join_key, lit(True).alias("_known")).distinct()
    return (
        groups_df.join(allowed_keys_df, join_key, "left")
        .filter(isnull("_known"))
        .drop("_known")
    )
