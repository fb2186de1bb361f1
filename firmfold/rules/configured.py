"""User-defined rules loaded from a config table, so that rules can be added without changing any job."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from firmfold.functions.literals import create_literal_df, sql_name, sql_string_literal
from firmfold.functions.patterns import (
    MATCH_ALL,
    MALFORMED,
    TOO_SLOW,
    Anchor,
    CompiledPattern,
    escape_regex,
    compile_pattern,
)
from firmfold.functions.text import is_populated, trim_sql, trim_whitespace
from firmfold.operators.grouping import latest
from firmfold.operators.reshape import get_attribute_columns
from firmfold.rules.grading import FAIL, PASS, Rule, evaluate_rules
from firmfold.runtime import collect_at_most

# Each rule is compiled into the query plan, so the rule table must stay small.
MAX_RULES = 5000
SPOT_CHECK_SIZE = 20

RELATIONS = ("<", "=", ">")


def _rule_filter_sql(rule: Row) -> str:
    return f"rule = {sql_string_literal(rule.rule_id)}"


class RuleBook:
    """Applies a rule table to one sheet. ``bad_rules`` maps the unusable rules found so far to the reason."""

    def __init__(self, sheet: DataFrame, rules_df: DataFrame):
        self.sheet = sheet
        self.spark = sheet.sparkSession
        self.columns = set(get_attribute_columns(sheet))
        self.bad_rules: dict[str, str] = {}
        self._rules = sorted(
            collect_at_most(rules_df, MAX_RULES, "rules"), key=lambda rule: rule.rule_id
        )

    def family(self, name: str) -> list[Row]:
        """Return the config rows for a rule family, sorted by ``rule_id``."""
        return [rule for rule in self._rules if rule.family == name]

    def _applicable(self, family: str) -> list[Row]:
        return [
            rule for rule in self.family(family) if rule.column_name in self.columns
        ]

    def pattern(
        self,
        rule_id: str,
        pattern: str | None,
        anchor: Anchor,
        column: str,
        input_sql: str = "text",
        any_case: bool = False,
    ) -> CompiledPattern | None:
        """Compile a rule's regex, defaulting to match-all. If malformed or too slow, record why and return None.

        ``input_sql`` selects the strings the regex will run on, using the derived columns from ``evaluate_rules``.
        """
        compiled = (
            MATCH_ALL
            if pattern is None
            else compile_pattern(self.spark, pattern, anchor, any_case)
        )
        if compiled and compiled.keeps_time(
            lambda: evaluate_rules(self.sheet, [Rule(column, {})]).selectExpr(input_sql)
        ):
            return compiled
        self.bad_rules[rule_id] = TOO_SLOW if compiled else MALFORMED
        return None

    def url_formats(self) -> DataFrame:
        """Evaluate the 'url' rules per cell. ``wrong_kind`` flags a personal LinkedIn profile given for a company."""
        rules = [
            Rule(
                rule.column_name,
                {pattern.matches("url", _rule_filter_sql(rule)): PASS},
                rule_id=rule.rule_id,
            )
            for rule in self._applicable("url")
            if rule.pattern is not None
            and (
                pattern := self.pattern(
                    rule.rule_id, rule.pattern, "whole", rule.column_name, "url"
                )
            )
        ]
        is_personal_profile = F.expr(
            "column_name = 'linkedin_url' AND contains(url, '/in/')"
        )
        return evaluate_rules(self.sheet, rules).withColumn(
            "wrong_kind", is_personal_profile
        )

    def url_spot_check(self, sample_size: int = SPOT_CHECK_SIZE) -> DataFrame:
        """Return the count and first URL per 'url' rule and status, using each rule's first ``sample_size`` cells."""
        return (
            limit_rows_per_key(self.url_formats(), ["rule"], sample_size)
            .groupBy("rule", "status")
            .agg(
                F.count("*").cast("int").alias("hits"),
                F.min("row_no").alias("row_no"),
                F.min_by("url", "row_no").alias("url"),
            )
        )

    def list_formats(self) -> DataFrame:
        """Evaluate the 'list' rules per cell. ``parts`` holds the cell split on the rule's separator."""
        rules = []
        for rule in self._applicable("list"):
            parts_sql = "array(text)"
            if rule.item_separator:
                split_sql = f"split(text, {sql_string_literal(escape_regex(rule.item_separator))})"
                parts_sql = f"array_remove(transform({split_sql}, piece -> {trim_sql('piece')}), '')"
            pattern = self.pattern(
                rule.rule_id,
                rule.pattern,
                "whole",
                rule.column_name,
                f"explode({parts_sql})",
            )
            if pattern is None:
                continue
            valid_sql = f"size(parts) >= {rule.min_count or 0} AND {pattern.match_all('parts', _rule_filter_sql(rule))}"
            rules.append(
                Rule(
                    rule.column_name,
                    {valid_sql: PASS},
                    rule_id=rule.rule_id,
                    details={"parts": parts_sql},
                )
            )
        return evaluate_rules(self.sheet, rules, {"parts": "array<string>"})

    def boundary_samples(self) -> DataFrame:
        """For each 'sample' rule, count the cells whose first number meets its condition and return the first match."""
        rules = [
            Rule(
                rule.column_name,
                {f"number {rule.relation} double('{rule.bound!r}')": PASS},
                rule_id=rule.rule_id,
            )
            for rule in self._applicable("sample")
            if rule.relation in RELATIONS
            and rule.bound is not None
            and not math.isnan(rule.bound)
        ]
        matches_df = (
            evaluate_rules(self.sheet, rules)
            .filter(F.col("status") == PASS)
            .groupBy(F.col("rule").alias("rule_id"))
            .agg(
                F.count("*").alias("matches"),
                F.min(F.struct("row_no", "name", F.col("text").alias("cell"))).alias(
                    "first"
                ),
            )
        )
        return (
            self._listed("sample")
            .join(matches_df, "rule_id", "left")
            .selectExpr(
                "rule_id",
                "coalesce(obstacle, IF(matches IS NULL, 'no_sample', 'found')) AS outcome",
                "coalesce(matches, 0) AS matches",
                "first.*",
            )
        )

    def custom_outcomes(self) -> DataFrame:
        """For each 'custom' rule, count the cells that match its selector and how many fully match its pattern."""
        rules, invalid_rule_ids = [], []
        for rule in self._applicable("custom"):
            patterns = [
                self.pattern(rule.rule_id, rule.selector, "anywhere", rule.column_name),
                self.pattern(rule.rule_id, rule.pattern, "whole", rule.column_name),
            ]
            if all(patterns):
                selected_sql, valid_sql = (
                    pattern.matches("text", _rule_filter_sql(rule))
                    for pattern in patterns
                )
                rules.append(
                    Rule(
                        rule.column_name,
                        {f"NOT {selected_sql}": None, valid_sql: PASS},
                        rule_id=rule.rule_id,
                    )
                )
            else:
                invalid_rule_ids.append(rule.rule_id)
        status = F.col("status")
        counts_df = (
            evaluate_rules(self.sheet, rules)
            .groupBy(F.col("rule").alias("rule_id"))
            .agg(
                F.count(status).alias("selected"),
                F.count_if(status == PASS).alias("passed"),
                F.count_if(status == FAIL).alias("failed"),
                F.min(F.when(status.isNotNull(), F.col("row_no"))).alias(
                    "first_selected_row"
                ),
                F.min(F.when(status == FAIL, F.col("row_no"))).alias(
                    "first_failed_row"
                ),
            )
        )
        joined_df = self._listed("custom", invalid_rule_ids).join(
            counts_df, "rule_id", "left"
        )
        outcome_sql = "CASE WHEN selected = 0 THEN 'no_sample' WHEN failed > 0 THEN 'fail' ELSE 'pass' END"
        return joined_df.fillna(0, ["selected", "passed", "failed"]).selectExpr(
            "rule_id",
            f"coalesce(obstacle, {outcome_sql}) AS outcome",
            *counts_df.columns[1:],
        )

    def _listed(self, family: str, invalid_rule_ids: Sequence[str] = ()) -> DataFrame:
        """Return one row per rule in a family, with its skip reason, if any, in ``obstacle``."""
        skip_reasons = dict.fromkeys(invalid_rule_ids, "bad_rule")
        skip_reasons |= {
            r.rule_id: "missing_column"
            for r in self.family(family)
            if r.column_name not in self.columns
        }
        rows = [
            {"rule_id": rule.rule_id, "obstacle": skip_reasons.get(rule.rule_id)}
            for rule in self.family(family)
        ]
        return create_literal_df(self.spark, rows, "rule_id: string, obstacle: string")

    def namesake_outcomes(self) -> DataFrame:
        """For each 'namesake' rule, check that the companies whose names match its selector are distinguishable.

        A column varies within a group if its min and max differ, which avoids a distinct count.
        """
        rules = self.family("namesake")
        compare_columns = sorted(
            {name for rule in rules for name in rule.compare_columns or ()}
            & self.columns
        )
        match_exprs = [
            f"IF({selector.matches('name')}, {sql_string_literal(rule.rule_id)}, NULL)"
            for rule in rules
            if rule.selector is not None
            and (
                selector := self.pattern(
                    rule.rule_id,
                    rule.selector,
                    "anywhere",
                    "name",
                    "cell",
                    any_case=True,
                )
            )
        ]
        required_columns = map(
            sql_name, dict.fromkeys(["company_id", "row_no", "name", *compare_columns])
        )
        latest_df = latest(
            self.sheet.selectExpr(*required_columns), ["company_id"], "row_no"
        )
        matching_rule_ids = F.expr(
            f"array_compact(CAST(array({', '.join(match_exprs)}) AS ARRAY<STRING>))"
        )
        populated_cells = [
            F.when(is_populated(trim_whitespace(name)), F.col(sql_name(name)))
            for name in compare_columns
        ]
        varying_names = F.array(
            *(
                F.when(F.min(cell) != F.max(cell), name)
                for name, cell in zip(compare_columns, populated_cells)
            )
        )
        groups_df = (
            latest_df.withColumn("rule_id", F.explode(matching_rule_ids))
            .groupBy("rule_id")
            .agg(
                F.count("*").alias("matches"),
                F.count_distinct("name").alias("distinct_names"),
                F.array_compact(varying_names.cast("array<string>")).alias("varying"),
            )
        )
        settings = [
            {
                "rule_id": rule.rule_id,
                "fewest": 2 if rule.min_count is None else rule.min_count,
                "compared": rule.compare_columns or [],
                "lacks_column": not self.columns.issuperset(rule.compare_columns or ()),
            }
            for rule in rules
        ]
        settings_df = create_literal_df(
            self.spark,
            settings,
            "rule_id: string, fewest: int, compared: array<string>, lacks_column: boolean",
        )
        counts_df = settings_df.join(groups_df, "rule_id", "left").withColumn(
            "varying_columns", F.array_size(F.array_intersect("compared", "varying"))
        )
        outcome = (
            F.when(F.col("matches") < F.col("fewest"), "too_few")
            .when(F.col("distinct_names") < F.col("matches"), "duplicate_names")
            .when(F.col("lacks_column"), "missing_column")
            .when(F.col("varying_columns") == 0, "no_difference")
            .otherwise("pass")
        )
        return counts_df.fillna(0).select(
            "rule_id",
            "matches",
            "distinct_names",
            "varying_columns",
            outcome.alias("outcome"),
        )


def limit_rows_per_key(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Keep the first ``limit`` rows per key, ordered by ``row_no``, and add their 1-based rank as ``place``.

    Spark applies the limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("row_no"))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)
