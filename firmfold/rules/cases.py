"""Acceptance cases that verify the rules return the expected status for real samples from the sheet.

Each case is a row in a config table. It specifies a ``family``, a ``rule``, the ``column_name`` to test
and the ``expected`` status of its first matching sample. A sample must pass every filter that is set:

``selector``      the trimmed cell contains a match for this regex
``first_cells``   the cell is among the first N populated cells of its column
``seek``          the sample has the expected status
``measure``       a value of this measure (see ``MEASURE_EXPRESSIONS``) satisfies ``relation`` against ``bound``,
                  or, for ``between``, lies between ``bound`` and ``upper_bound``
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from firmfold.functions.literals import (
    typed_literal,
    create_literal_df,
    sql_array,
    sql_string_literal,
)
from firmfold.functions.numbers import (
    FULL_NUMBER_PATTERN,
    extract_numbers,
    extract_years,
)
from firmfold.functions.patterns import CompiledPattern
from firmfold.functions.text import is_populated, trim_whitespace, trim_columns
from firmfold.operators.grouping import with_columns_evaluated_once
from firmfold.operators.links import PROBE_FLAGS, cell_url, with_probe_flags
from firmfold.operators.profiling import find_extreme_rows
from firmfold.operators.reshape import explode_populated_cells, explode_sheet_cells
from firmfold.rules.configured import MAX_RULES, RuleBook, limit_rows_per_key
from firmfold.rules.grading import FAIL, PASS, WARNING, evaluate_rules
from firmfold.rules.standard import (
    CELL_FAMILIES,
    NUMBER_SUM,
    ZERO_LIKE,
    evaluate_private_companies,
    evaluate_recent_events,
    filter_private_companies,
)
from firmfold.runtime import collect_at_most

# SQL expression for each measure, returning an array of numeric values for a cell.
MEASURE_EXPRESSIONS = {
    "first": "slice(numbers, 1, 1)",
    "any": "numbers",
    "sum": f"IF(size(numbers) > 0, array({NUMBER_SUM}), NULL)",
    "years": "years",
    "text_length": "array(length(cell))",
    "zero_like": f"array(int({ZERO_LIKE}))",
}

# Allowed signs of (value - bound) for each comparison operator.
OPERATOR_SIGNS = {
    "<": [-1],
    "<=": [-1, 0],
    "=": [0],
    "!=": [-1, 1],
    ">=": [0, 1],
    ">": [1],
    "between": [0, 1],
}
TOLERANCE = 1e-9

# Inferred cell types that are compatible with each declared type.
ALLOWED_KINDS = {
    "text": ("text",),
    "integer": ("integer",),
    "number": ("integer", "decimal"),
    "boolean": ("boolean",),
}

# URL probe flags that map to FAIL. All other flags map to PASS.
FAILING_FLAGS = ("broken", "timed_out", "restricted")

VERDICTS = ("passed", "failed", "skipped")

_MATCHES_SCHEMA = "case_id: string, row_no: bigint, status: string"
_SETTINGS_SCHEMA = (
    "case_id: string, family: string, rule: string, subject: string, column_name: string, expected: string,"
    " measure: string, relation: string, bound: double, upper_bound: double, seek: boolean, last_row: bigint,"
    " obstacle: string"
)


def _get_declared_types(case: Row) -> list[Row]:
    return [
        entry
        for entry in case.types or ()
        if entry and entry.column_name and entry.type in ALLOWED_KINDS
    ]


def _clear_namesake_conditions(case: Row) -> Row:
    """Clear the sample filters of a namesake case, since namesake rules are evaluated per group and have no cell."""
    fields_to_clear = (
        ("selector", "first_cells", "seek", "measure")
        if case.family == "namesake_rules"
        else ()
    )
    return Row(**case.asDict() | dict.fromkeys(fields_to_clear))


def _get_case_columns(case: Row) -> set[str]:
    declared_types = _get_declared_types(case) if case.family == "types" else ()
    return {case.column_name, *(entry.column_name for entry in declared_types)}


def _get_case_subject(case: Row) -> str:
    """Return the join key that links a case to its samples within its family."""
    if case.family == "types":
        return case.case_id
    if case.family in ("column_extremes", "url_probe_outcomes", "recency_rules"):
        return f"{case.rule} {case.column_name}"
    return case.column_name if case.family == "private" else case.rule


def _listed(
    df: DataFrame, subject_sql: str = "rule", status_sql: str = "status"
) -> DataFrame:
    return df.selectExpr(
        f"{subject_sql} AS subject", "row_no", "cell", f"string({status_sql}) AS status"
    )


def _build_type_samples(sheet_df: DataFrame, cases: Sequence[Row]) -> DataFrame:
    """Return records that are 'mistyped' or 'unpopulated' in any declared column, or 'well_typed' in all of them."""
    columns = sorted(
        {entry.column_name for case in cases for entry in _get_declared_types(case)}
        & set(sheet_df.columns)
    )

    def infer_type(text: Column) -> Column:
        non_numeric_type = F.when(
            F.lower(text).isin("true", "false"), "boolean"
        ).otherwise("text")
        numeric_type = F.when(text.contains("."), "decimal").otherwise("integer")
        return F.when(
            is_populated(text),
            F.when(text.rlike(FULL_NUMBER_PATTERN), numeric_type).otherwise(
                non_numeric_type
            ),
        )

    def build_status_sql(case: Row) -> str:
        type_checks = [
            f"kinds[{sql_string_literal(entry.column_name)}] IN ({', '.join(map(repr, ALLOWED_KINDS[entry.type]))})"
            for entry in _get_declared_types(case)
        ] or ["true"]
        return {
            "mistyped": f"IF(NOT ({' AND '.join(type_checks)}), '{FAIL}', NULL)",
            "unpopulated": f"IF({' OR '.join(f'isnull({check})' for check in type_checks)}, '{FAIL}', NULL)",
            "well_typed": f"IF({' AND '.join(type_checks)}, '{PASS}', NULL)",
        }.get(case.rule, "string(NULL)")

    inferred_types = F.map_from_arrays(
        typed_literal(columns, "array<string>"),
        F.transform(trim_columns(columns), infer_type),
    )
    evaluated_df = with_columns_evaluated_once(
        with_columns_evaluated_once(sheet_df, kinds=inferred_types),
        statuses=F.expr(f"array({', '.join(map(build_status_sql, cases))})"),
    )
    cells_df = explode_sheet_cells(
        evaluated_df, [case.column_name for case in cases], "statuses"
    )
    case_ids = typed_literal([case.case_id for case in cases], "array<string>")
    samples_df = _listed(
        cells_df.withColumn("case_ids", case_ids),
        "case_ids[position]",
        "statuses[position]",
    )
    return samples_df.filter("status IS NOT NULL")


def _build_family_samples(
    family: str,
    cases: Sequence[Row],
    rule_book: RuleBook,
    probes_df: DataFrame,
    year: int,
    company: str | None,
) -> DataFrame | None:
    """Return a family's samples (``subject``, ``row_no``, ``cell``, ``status``), or None for an unknown family."""
    sheet_df = rule_book.sheet
    columns = sorted({case.column_name for case in cases})
    match family:
        case "private":
            return _listed(
                explode_sheet_cells(
                    filter_private_companies(sheet_df, company), columns
                ),
                "column_name",
                f"'{PASS}'",
            )
        case "private_company_rules":
            return _listed(
                evaluate_private_companies(
                    filter_private_companies(sheet_df, company), year
                )
            )
        case "types":
            return _build_type_samples(sheet_df, cases)
        case "url_format_rules":
            return _listed(rule_book.url_formats())
        case "list_format_rules":
            return _listed(rule_book.list_formats())
        case "namesake_rules":
            groups_df = rule_book.namesake_outcomes().filter(
                "outcome NOT IN ('too_few', 'missing_column')"
            )
            padded_df = groups_df.selectExpr(
                "*", "bigint(NULL) AS row_no", "string(NULL) AS cell"
            )
            return _listed(
                padded_df, "rule_id", f"IF(outcome = 'pass', '{PASS}', '{FAIL}')"
            )
        case "recency_rules":
            events_df = evaluate_recent_events(
                sheet_df, year - 1, F.expr(sql_array(columns)).alias("own_cells")
            )
            cells_df = events_df.select(
                "*",
                F.explode(F.map_from_arrays(F.lit(columns), "own_cells")).alias(
                    "name", "cell"
                ),
            )
            return _listed(cells_df, "concat(rule, ' ', name)")
        case "column_extremes":
            # Safe to broadcast: there are only two extremes per column.
            extremes_df = F.broadcast(
                find_extreme_rows(sheet_df, columns).select(
                    "position", "row_no", "direction"
                )
            )
            cells_df = explode_sheet_cells(sheet_df, columns).join(
                extremes_df, ["position", "row_no"]
            )
            return _listed(cells_df, "concat(direction, ' ', column_name)", f"'{PASS}'")
        case "url_probe_outcomes":
            urls_df = explode_populated_cells(sheet_df, columns).select(
                "row_no", "column_name", "cell", cell_url().alias("url")
            )
            flags_df = with_probe_flags(urls_df, probes_df).unpivot(
                urls_df.columns, list(PROBE_FLAGS), "flag", "holds"
            )
            status_sql = f"IF(flag IN {FAILING_FLAGS}, '{FAIL}', '{PASS}')"
            return _listed(
                flags_df.filter("holds"), "concat(flag, ' ', column_name)", status_sql
            )
    return (
        _listed(evaluate_rules(sheet_df, CELL_FAMILIES[family], this_year=year))
        if family in CELL_FAMILIES
        else None
    )


def _get_row_cutoffs(
    sheet_df: DataFrame, cases: Sequence[Row]
) -> dict[tuple[str, int], int]:
    """Map each (column, ``first_cells``) pair to the highest ``row_no`` among the column's first N populated cells."""
    limits = sorted({case.first_cells for case in cases if (case.first_cells or 0) > 0})
    if not limits:
        return {}
    cells_df = explode_populated_cells(
        sheet_df, sorted({case.column_name for case in cases if case.first_cells})
    )
    ranked_df = limit_rows_per_key(
        cells_df.select("column_name", "row_no"), ["column_name"], limits[-1]
    )
    within_limit_df = ranked_df.withColumn("size", F.explode(F.lit(limits))).filter(
        "place <= size"
    )
    cutoffs_df = within_limit_df.groupBy("column_name", "size").max("row_no")
    return {(column, limit): row_no for column, limit, row_no in cutoffs_df.collect()}


def _meets_measure(measures: Sequence[str]) -> Column:
    def compare_to_bound(value: Column, bound_col: str) -> Column:
        difference = value - F.col(bound_col)
        return (
            F.when(F.abs(difference) <= TOLERANCE, 0)
            .otherwise(F.signum(difference))
            .cast("int")
        )

    def satisfies_relation(value: Column) -> Column:
        allowed_signs = typed_literal(OPERATOR_SIGNS, "map<string, array<int>>")[
            F.col("relation")
        ]
        within_upper_bound = (F.col("relation") != "between") | (
            compare_to_bound(value, "upper_bound") <= 0
        )
        return (
            F.array_contains(allowed_signs, compare_to_bound(value, "bound"))
            & within_upper_bound
        )

    if not measures:
        return F.isnull("measure")
    measure_branches = " ".join(
        f"WHEN '{name}' THEN {name}_figures" for name in measures
    )
    return F.isnull("measure") | F.exists(
        F.expr(f"CASE measure {measure_branches} END"), satisfies_relation
    )


def _add_measure_values(samples_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add the trimmed ``text`` and a column of values per measure. Only the requested measures are computed."""
    parsed_df = samples_df.withColumn("text", trim_whitespace("cell")).withColumns(
        {
            "lowered": F.lower("text"),
            "numbers": extract_numbers("text"),
            "years": extract_years("text"),
        }
    )
    measure_cols = {
        f"{name}_figures": F.expr(MEASURE_EXPRESSIONS[name]).cast("array<double>")
        for name in measures
    }
    return (
        with_columns_evaluated_once(parsed_df, **measure_cols)
        if measure_cols
        else parsed_df
    )


def _match_samples(
    samples_df: DataFrame,
    cases: Sequence[Row],
    settings_df: DataFrame,
    selectors: Mapping[str, CompiledPattern | None],
) -> DataFrame:
    """For each case in one family, return the ``row_no`` and ``status`` of the samples that pass all its filters.

    Measures are computed once per sample and shared across cases. Only this family's measures and selectors run.
    """
    measures = sorted({case.measure for case in cases} & set(MEASURE_EXPRESSIONS))
    joined_df = _add_measure_values(samples_df.dropna(subset="status"), measures).join(
        settings_df, ["family", "subject"]
    )
    is_reachable_warning = F.expr(
        f"family = 'url_probe_outcomes' AND rule = 'reachable' AND expected = '{WARNING}'"
    )
    candidates_df = joined_df.withColumn(
        "status", F.when(is_reachable_warning, WARNING).otherwise(F.col("status"))
    )
    patterns_by_filter = {
        f"case_id = {sql_string_literal(case.case_id)}": pattern
        for case in cases
        if (pattern := selectors.get(case.case_id))
    }
    selector_branches = "".join(
        f" WHEN {case_filter} THEN {pattern.matches('text', case_filter)}"
        for case_filter, pattern in patterns_by_filter.items()
    )
    is_match = (
        F.expr(
            f"CASE{selector_branches} ELSE true END" if selector_branches else "true"
        )
        & (
            F.isnull("last_row")
            | ((F.col("row_no") <= F.col("last_row")) & is_populated("text"))
        )
        & F.expr("seek IS NOT TRUE OR status = expected")
        & _meets_measure(measures)
    )
    return (
        with_columns_evaluated_once(candidates_df, met=is_match)
        .filter("met")
        .select("case_id", "row_no", "status")
    )


def _get_first_matches(matches_df: DataFrame) -> DataFrame:
    """Return each case's first ``sample``. Pre-aggregates by status because ``min`` over a struct requires a sort."""
    first_by_status_df = matches_df.groupBy(
        "case_id", "status", F.isnull("row_no")
    ).agg(F.min("row_no").alias("row_no"))
    return first_by_status_df.groupBy("case_id").agg(
        F.min(F.struct("row_no", "status")).alias("sample")
    )


def evaluate_cases(
    rule_book: RuleBook,
    cases_df: DataFrame,
    probes_df: DataFrame,
    this_year: int,
    company: str | None = None,
) -> DataFrame:
    """Return one row per case with its first sample's ``row_no`` and ``actual`` status, and the ``verdict``.

    Samples in the 'column_extremes' and 'private' families always have status PASS. A URL's status comes from its
    probe flag, except that a reachable URL gets WARNING when the case expects it. Private company cases are limited
    to ``company`` if given. Skipped cases include a ``reason``: no sample, an invalid selector or a missing column.
    """
    cases = list(
        map(_clear_namesake_conditions, collect_at_most(cases_df, MAX_RULES, "cases"))
    )
    skip_reasons = {
        case.case_id: "missing_column"
        for case in cases
        if not _get_case_columns(case).issubset(rule_book.sheet.columns)
    }
    selectors = {
        case.case_id: rule_book.pattern(
            case.case_id, case.selector, "anywhere", case.column_name
        )
        for case in cases
        if case.selector is not None and case.case_id not in skip_reasons
    }
    skip_reasons |= {
        case_id: "bad_selector"
        for case_id, pattern in selectors.items()
        if pattern is None
    }
    runnable_cases = [case for case in cases if case.case_id not in skip_reasons]
    row_cutoffs = _get_row_cutoffs(rule_book.sheet, runnable_cases)

    def build_settings_row(case: Row) -> dict:
        last_row = (
            None
            if case.first_cells is None
            else row_cutoffs.get((case.column_name, case.first_cells), -(2**63))
        )
        return case.asDict() | {
            "subject": _get_case_subject(case),
            "last_row": last_row,
            "obstacle": skip_reasons.get(case.case_id),
        }

    settings_df = create_literal_df(
        rule_book.spark, list(map(build_settings_row, cases)), _SETTINGS_SCHEMA
    )
    runnable_settings_df = F.broadcast(settings_df.filter("obstacle IS NULL"))
    match_dfs = [create_literal_df(rule_book.spark, [], _MATCHES_SCHEMA)]
    for family in sorted({case.family for case in runnable_cases}):
        family_cases = [case for case in runnable_cases if case.family == family]
        if (
            samples_df := _build_family_samples(
                family, family_cases, rule_book, probes_df, this_year, company
            )
        ) is not None:
            match_dfs.append(
                _match_samples(
                    samples_df.withColumn("family", F.lit(family)),
                    family_cases,
                    runnable_settings_df,
                    selectors,
                )
            )

    first_matches_df = _get_first_matches(reduce(DataFrame.union, match_dfs))
    return settings_df.join(first_matches_df, "case_id", "left").selectExpr(
        *(
            "case_id",
            "family",
            "rule",
            "column_name",
            "expected",
            "sample.row_no",
            "sample.status AS actual",
        ),
        "IF(sample IS NULL, 'skipped', IF(sample.status = expected, 'passed', 'failed')) AS verdict",
        "IF(sample IS NULL, coalesce(obstacle, 'no_sample'), NULL) AS reason",
    )
