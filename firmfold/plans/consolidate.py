"""Jobs that consolidate candidate rows into one validated profile per company and export the results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.errors import InputError
from firmfold.functions.json_text import format_iso_timestamp
from firmfold.functions.literals import typed_literal, create_literal_df
from firmfold.functions.providers import provider_rank
from firmfold.functions.text import file_name, null_to_empty
from firmfold.model import CONTENT_COLUMNS, PROVIDERS
from firmfold.operators.export_contract import validate_company_ids, gate_verdicts
from firmfold.operators.golden import (
    METHOD_REVIEW,
    METHOD_RULE,
    get_candidate_companies,
    build_golden_record,
)
from firmfold.operators.grouping import (
    with_columns_evaluated_once,
    narrowed,
    number_rows,
)
from firmfold.operators.refill import AnswerSource, repair_invalid_rows
from firmfold.operators.reshape import (
    normalize_export_rows,
    get_latest_export_rows,
    nest_rows,
    wide_values,
)
from firmfold.operators.review import apply_review_picks
from firmfold.operators.row_contract import nested_issue_messages
from firmfold.operators.strict import with_strict_errors
from firmfold.plans.publish import publish
from firmfold.runtime import (
    cached,
    run_concurrently,
    read_with_split_size,
    stage_as_parquet,
)
from firmfold.sinks.documents import file_rows, build_validation_struct
from firmfold.sinks.exports import write_json, write_long_csv, write_wide
from firmfold.sinks.folder import Transaction, OutputFolder, Snapshot
from firmfold.sources.csv_files import read_long_csv
from firmfold.sources.payloads import parse_payloads, explode_payload_rows
from firmfold.sources.tables import LONG_SPLIT_BYTES

METHOD_EXPORT = "export"
ALL_EXPORTS = ("long_json", "long_csv", "wide")

# Profiles are large (one nested row per attribute), so limit how many go into a row group.
PROFILES_PER_ROW_GROUP = 1000

_COMPANY_COLUMNS = ("company_id", "company_name", "generated_at")
_RUN_HEADER_SCHEMA = (
    "consolidation_method: string, strict_validation: boolean, row_count_target: bigint, record_count: bigint,"
    " total_validation_errors: bigint, row_issues: bigint"
)


def assign_company_ids(companies: DataFrame, first_id: int = 1) -> DataFrame:
    """Add a sequential ``company_id``, ordered by file name and then by company name."""
    return number_rows(
        companies, [file_name("company_name"), "company_name"], "company_id", first_id
    )


def nest_profiles(
    selected_df: DataFrame, catalog: Catalog, strict: bool = False
) -> DataFrame:
    """Return one row per company with its selected ``rows``, contract ``issues`` and, if ``strict``, ``errors``."""
    key_columns = [name for name in _COMPANY_COLUMNS if name in selected_df.columns]
    extra_columns = [
        name for name in ("repaired", "method") if name in selected_df.columns
    ]
    no_errors = F.array().cast("array<string>")
    validated_df = (
        with_strict_errors(selected_df, catalog)
        if strict
        else selected_df.withColumn("errors", no_errors)
    )
    column_names = typed_literal(catalog.columns, "array<string>")

    def build_error_detail(row: Column, position: Column) -> Column:
        entry = F.struct(
            row["sr_no"],
            column_names[position].alias("column_name"),
            row["errors"],
            row["value"],
        )
        return F.when(F.size(row["errors"]) > 0, entry)

    return with_columns_evaluated_once(
        nest_rows(validated_df, key_columns, catalog, [*extra_columns, "errors"]),
        issues=nested_issue_messages(F.col("rows"), catalog),
        errors=F.array_compact(F.transform("rows", build_error_detail)),
    )


def _explode_profile_rows(profiles_df: DataFrame) -> DataFrame:
    return profiles_df.select(
        *(name for name in _COMPANY_COLUMNS if name in profiles_df.columns),
        F.inline("rows"),
    )


def read_profiles(outputs: Snapshot) -> DataFrame:
    """Read a job's 'profiles' table in small splits, because publishing sorts all the wide records in each task."""
    return read_with_split_size(
        outputs.spark,
        outputs.path("profiles"),
        outputs.table("profiles").schema,
        LONG_SPLIT_BYTES,
    )


def read_profile_rows(outputs: Snapshot) -> DataFrame:
    """Read a job's 'profiles' table in long format, marking rows that satisfy the row contract as ``valid``."""
    return _explode_profile_rows(outputs.table("profiles")).withColumn(
        "valid", F.isnull("fault") & ~F.col("gap")
    )


def _write_long_json(txn: Transaction, profiles_df: DataFrame) -> None:
    documents_df = profiles_df.select(
        "company_name",
        format_iso_timestamp("generated_at").alias("generated_at"),
        (F.size("errors") == 0).alias("is_valid"),
        F.size("errors").alias("error_count"),
        "errors",
        build_validation_struct("during_consolidation", "issues").alias("validation"),
        file_rows("rows").alias("rows"),
    )
    write_json(documents_df, txn.new_path("long_json"))


def _write_run_header(
    txn: Transaction,
    profiles_df: DataFrame,
    catalog: Catalog,
    method: str,
    strict: bool,
) -> None:
    totals_df = profiles_df.selectExpr(
        "count(*) AS record_count",
        "coalesce(sum(size(errors.sr_no)), 0) AS total_validation_errors",
        "coalesce(sum(size(issues)), 0) AS row_issues",
    )
    header = {
        "consolidation_method": method,
        "strict_validation": strict,
        "row_count_target": len(catalog),
    }
    header |= totals_df.first().asDict()
    write_json(
        create_literal_df(txn.spark, [header], _RUN_HEADER_SCHEMA),
        txn.new_path("run_header"),
    )
    txn.report.update(header)


def _write_long_csv(txn: Transaction, profiles_df: DataFrame, catalog: Catalog) -> None:
    path = txn.new_path("long_csv")
    write_long_csv(
        _explode_profile_rows(profiles_df).withColumn(
            "id", F.col("sr_no").cast("string")
        ),
        path,
    )
    txn.report["export_checks"] = gate_verdicts(
        read_long_csv(txn.spark, path, own=True), catalog
    )


def export_profiles(
    txn: Transaction,
    selected_df: DataFrame,
    catalog: Catalog,
    method: str = METHOD_RULE,
    strict: bool = False,
    exports: Sequence[str] = ALL_EXPORTS,
) -> None:
    """Write the selected rows to the 'profiles' table, along with the 'run_header' and the requested exports.

    The shuffle that groups rows by company also sorts the companies, so every export is ordered by company_id,
    or by name if there are no ids. The long CSV is read back and validated. The report sets ``passed`` if
    there are no row issues and no failed checks. All outputs are written even if validation fails.
    """
    sort_column = (
        "company_id" if "company_id" in selected_df.columns else "company_name"
    )
    nested_df = nest_profiles(
        selected_df.repartitionByRange(sort_column), catalog, strict
    )
    if "wide" in exports:
        nested_df = nested_df.withColumn("attribute_values", wide_values(catalog))
    report = txn.report
    report.update(
        export_checks={}, bad_patterns=catalog.bad_patterns() if strict else {}
    )
    with cached(nested_df.sortWithinPartitions(sort_column)) as profiles_df:
        writers = {
            "long_json": lambda: _write_long_json(txn, profiles_df),
            "long_csv": lambda: _write_long_csv(txn, profiles_df, catalog),
            "wide": lambda: write_wide(profiles_df, catalog, txn),
        }
        _write_run_header(txn, profiles_df, catalog, method, strict)
        run_concurrently(
            txn.spark,
            lambda: txn.replace(
                "profiles", profiles_df, row_group_rows=PROFILES_PER_ROW_GROUP
            ),
            *(writers[name] for name in exports),
        )
    report["passed"] = report["row_issues"] == 0 and all(
        report["export_checks"].values()
    )


def _validate_method(method: str, reviews: DataFrame | None) -> None:
    if method not in (METHOD_RULE, METHOD_REVIEW) or (
        method == METHOD_REVIEW and reviews is None
    ):
        raise InputError(
            f"the method must be '{METHOD_RULE}', or '{METHOD_REVIEW}' together with reviews"
        )


def consolidate(
    specs: DataFrame,
    candidates: DataFrame,
    output: str,
    *,
    answers: AnswerSource | None = None,
    reviews: DataFrame | None = None,
    method: str = METHOD_RULE,
    strict: bool = False,
    first_id: int = 1,
    repair_provider: str = PROVIDERS[0],
    exports: Sequence[str] = ALL_EXPORTS,
    target: str | None = None,
) -> OutputFolder:
    """Select the best row per company and attribute, then validate and export the result.

    The 'llm' method applies complete ``reviews`` and falls back to rule-based selection per company.
    If ``answers`` is given, invalid rows are repaired. If ``target`` is given, the wide records are also published.
    """
    _validate_method(method, reviews)
    catalog = Catalog.checked(specs)
    companies = get_candidate_companies(candidates)
    if target or "wide" in exports:
        companies = assign_company_ids(companies, first_id)
    selected_df = build_golden_record(candidates, catalog, companies)
    if method == METHOD_REVIEW:
        selected_df = apply_review_picks(selected_df, reviews, catalog)
    if answers is not None:
        selected_df = repair_invalid_rows(
            selected_df, answers, catalog, repair_provider
        )
    folder = OutputFolder(catalog.spark, output)
    with folder.commit() as txn:
        export_profiles(txn, selected_df, catalog, method, strict, exports)
    if target:
        publish(read_profiles(folder), None, catalog, target)
    return folder


def consolidate_and_publish(
    specs: DataFrame,
    candidates: DataFrame,
    payload_files: DataFrame,
    target: str,
    first_id: int = 1,
) -> OutputFolder:
    """Publish the golden record and the current payload files without writing any exports."""
    catalog = Catalog.checked(specs)
    golden_df = build_golden_record(
        candidates,
        catalog,
        assign_company_ids(get_candidate_companies(candidates), first_id),
    )
    return publish(
        nest_rows(golden_df, _COMPANY_COLUMNS, catalog), payload_files, catalog, target
    )


def consolidate_payloads(
    specs: DataFrame,
    files: DataFrame,
    output: str,
    *,
    answers: AnswerSource | None = None,
    reviews: DataFrame | None = None,
    method: str = METHOD_RULE,
    strict: bool = False,
    first_id: int = 1,
    providers: Sequence[str] = PROVIDERS,
    repair_provider: str = PROVIDERS[0],
    exports: Sequence[str] = ALL_EXPORTS,
    target: str | None = None,
) -> OutputFolder:
    """Like ``consolidate``, but read payload files from earlier runs. Unreadable and empty files go to 'rejected'.

    Arrival order is defined by provider, then path, then position in the file. If there are no row issues
    but the long CSV fails its checks, the export is rerun using ``reviews``. If ``target`` is given, the
    payloads and wide records are published together, regardless of the validation result.
    """
    _validate_method(method, reviews)
    catalog = Catalog.checked(specs)
    payloads_df = stage_as_parquet(
        parse_payloads(files).select(
            "path", "readable", "company_name", "provider", "generated_at", "rows"
        )
    )
    readable_df = payloads_df.filter("readable")
    rows_df = explode_payload_rows(readable_df).withColumns(
        {"rank": provider_rank(providers), "row_id": F.col("row_pos")}
    )
    golden_df = build_golden_record(
        rows_df,
        catalog,
        assign_company_ids(get_candidate_companies(readable_df), first_id),
        ("rank", "path", "row_id"),
    )
    folder = OutputFolder(catalog.spark, output)
    with folder.commit() as txn:

        def run_export(selection_method: str) -> None:
            selected_df = (
                apply_review_picks(golden_df, reviews, catalog)
                if selection_method == METHOD_REVIEW
                else golden_df
            )
            repaired_df = (
                selected_df
                if answers is None
                else repair_invalid_rows(selected_df, answers, catalog, repair_provider)
            )
            export_profiles(
                txn, repaired_df, catalog, selection_method, strict, exports
            )

        rejected_df = payloads_df.filter("NOT readable").select("path")
        run_concurrently(
            catalog.spark,
            lambda: run_export(method),
            lambda: txn.replace("rejected", rejected_df),
        )
        if (
            method == METHOD_RULE
            and reviews is not None
            and not (txn.report["passed"] or txn.report["row_issues"])
        ):
            run_export(METHOD_REVIEW)
    if target:
        publish(read_profiles(folder), files, catalog, target)
    return folder


def repair_export(
    specs: DataFrame,
    export_df: DataFrame,
    candidates: DataFrame,
    reviews: DataFrame,
    output: str,
    first_id: int = 1,
) -> OutputFolder:
    """Rewrite an export, keeping companies whose ids are valid and rebuilding the rest by review or rule.

    The report contains the export check results from before and after the repair.
    """
    catalog = Catalog.checked(specs)
    latest_df, checks_before = run_concurrently(
        catalog.spark,
        lambda: stage_as_parquet(
            get_latest_export_rows(normalize_export_rows(export_df), CONTENT_COLUMNS)
        ),
        lambda: gate_verdicts(export_df, catalog),
    )
    id_checks_df = validate_company_ids(latest_df, catalog).withColumn(
        "generated_at", F.lit(None).cast("timestamp_ntz")
    )
    companies = assign_company_ids(id_checks_df, first_id)
    valid_df = (
        catalog.join(latest_df)
        .join(companies.filter("passed"), "company_name")
        .select(
            *_COMPANY_COLUMNS,
            "sr_no",
            *(null_to_empty(name).alias(name) for name in CONTENT_COLUMNS),
            F.lit(METHOD_EXPORT).alias("method"),
        )
    )
    failed_companies_df = companies.filter("NOT passed").select(*_COMPANY_COLUMNS)
    candidates, reviews = (
        narrowed(df, failed_companies_df, ["company_name"])
        for df in (candidates, reviews)
    )
    rebuilt_df = apply_review_picks(
        build_golden_record(candidates, catalog, failed_companies_df), reviews, catalog
    )
    folder = OutputFolder(catalog.spark, output)
    with folder.commit() as txn:
        export_profiles(txn, valid_df.unionByName(rebuilt_df), catalog, METHOD_REVIEW)
        txn.report["export_checks_before"] = checks_before
    return folder
