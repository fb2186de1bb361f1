"""Run a batch job and print its report. The exit status is 1 if the job's checks failed, 2 if it couldn't start."""

import json
import pkgutil
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from firmfold.catalog import Catalog
from firmfold.errors import InputError
from firmfold.model import PROVIDERS
from firmfold.operators.golden import METHOD_REVIEW, METHOD_RULE
from firmfold.plans import sheets
from firmfold.plans.audit import audit_published
from firmfold.plans.calls import run_provider_calls
from firmfold.plans.collect import collect_payloads
from firmfold.plans.consolidate import consolidate, consolidate_payloads
from firmfold.plans.links import audit_links
from firmfold.plans.publish import PAYLOAD_TABLE, WIDE_TABLE, register_published_tables
from firmfold.plans.refresh import refresh_published
from firmfold.plans.research import collect_with_retries, research
from firmfold.session import session_builder
from firmfold.sinks.folder import OutputFolder
from firmfold.sources.csv_files import read_flat_sheet
from firmfold.sources.journal import Recording
from firmfold.sources.payloads import read_payload_folder
from firmfold.sources.probes import CALLS_PER_HOST
from firmfold.sources.tables import read_sheet, read_table
from firmfold.sources.uploads import (
    parse_company_lists,
    parse_spec_files,
    read_uploads,
    spec_records,
)

_OPTIONS = {
    "specs": {
        "help": "an attribute sheet, JSON or delimited, to use instead of the table"
    },
    "companies": {"help": "a JSON company list to use instead of the table"},
    "sheet": {"help": "a flat sheet as CSV to use instead of the table"},
    "input": {"required": True, "help": "the file or folder to read"},
    "providers": {
        "default": ",".join(PROVIDERS),
        "help": "comma-separated, in order of precedence",
    },
    "method": {
        "choices": (METHOD_RULE, METHOD_REVIEW),
        "default": METHOD_RULE,
        "help": "choose rows by rule or by review",
    },
    "retry-limit": {
        "type": int,
        "default": 1,
        "help": "how often to ask again for failing attributes",
    },
    "redo-by-review": {
        "action": "store_true",
        "help": "follow the reviews if the export fails its checks",
    },
    "strict": {
        "action": "store_true",
        "help": "also check lengths, patterns and types",
    },
    "first-id": {"type": int, "default": 1, "help": "the first company_id"},
    "target": {
        "help": "the folder of the published tables; without it nothing is published"
    },
    "repair-provider": {
        "default": PROVIDERS[0],
        "help": "whose answers repair the rows that fail",
    },
    "published": {"required": True, "help": "the folder of the published tables"},
    "store": {
        "required": True,
        "help": "the folder that keeps the outcome of every fetch",
    },
    "year": {"type": int, "help": "the year that counts as the present"},
    "client": {
        "help": "a live client, as module:function; without one the recorded replies are replayed"
    },
    "calls-per-second": {
        "type": float,
        "help": "the most calls that each provider gets",
    },
    "attempts": {
        "type": int,
        "default": 3,
        "help": "how often to try a call that fails",
    },
    "calls-per-host": {
        "type": int,
        "default": CALLS_PER_HOST,
        "help": "the most fetches from one host at once",
    },
    "payload-table": {
        "default": PAYLOAD_TABLE,
        "help": "the SQL name of the published payloads",
    },
    "wide-table": {
        "default": WIDE_TABLE,
        "help": "the SQL name of the published records",
    },
}


class _Jobs:
    """Loads the inputs named in the command-line arguments and runs each job."""

    def __init__(self, spark: SparkSession, given: Namespace):
        self.spark = spark
        self.given = given

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.given.tables, name)

    def _specs(self) -> DataFrame:
        if self.given.specs:
            return spec_records(
                parse_spec_files(read_uploads(self.spark, self.given.specs))
            )
        return self._table("attribute_specs")

    def _companies(self) -> DataFrame:
        if not self.given.companies:
            return self._table("company_list")
        companies_df = parse_company_lists(
            read_uploads(self.spark, self.given.companies)
        )
        if invalid_row := companies_df.filter("problem IS NOT NULL").first():
            raise InputError(f"{invalid_row.path}: {invalid_row.problem}")
        return companies_df

    def _collect_inputs(self, recorded: bool = True) -> tuple[DataFrame, ...]:
        response_tables = ("provider_responses", "refill_answers") if recorded else ()
        return self._specs(), self._companies(), *map(self._table, response_tables)

    def _consolidation(self) -> dict:
        args = self.given
        reviews = (
            self._table("review_responses")
            if args.method == METHOD_REVIEW or args.redo_by_review
            else None
        )
        return {
            "target": args.target,
            "strict": args.strict,
            "first_id": args.first_id,
            "reviews": reviews,
        }

    def _repairing(self) -> dict:
        args = self.given
        return {
            "answers": self._table("refill_answers"),
            "repair_provider": args.repair_provider,
            "method": args.method,
        }

    def _sheet(self) -> DataFrame:
        if self.given.sheet:
            return read_flat_sheet(
                self.spark, self.given.sheet, Catalog.checked(self._specs())
            )
        return read_sheet(self.spark, self.given.tables)

    def research(self) -> OutputFolder:
        """collect, retry, consolidate, export and publish"""
        retry_options = {
            "providers": self.given.providers,
            "retry_limit": self.given.retry_limit,
        }
        return research(
            *self._collect_inputs(),
            self.given.output,
            **retry_options,
            **self._consolidation(),
        )

    def call(self) -> OutputFolder:
        """make all provider calls of a run, or those that the journal in the output folder lacks"""
        args, (specs, companies, *recorded) = self.given, self._collect_inputs(
            recorded=not self.given.client
        )
        client = (
            pkgutil.resolve_name(args.client) if args.client else Recording(*recorded)
        )
        limits = {"calls_per_second": args.calls_per_second, "attempts": args.attempts}
        return run_provider_calls(
            specs,
            companies,
            args.output,
            client,
            args.providers,
            args.retry_limit,
            **limits,
        )

    def collect(self) -> OutputFolder:
        """turn provider replies into checked payloads"""
        return collect_payloads(
            *self._collect_inputs(), self.given.output, self.given.providers
        )

    def retry(self) -> OutputFolder:
        """collect, and ask again for what fails, keeping a log"""
        return collect_with_retries(
            *self._collect_inputs(),
            self.given.output,
            self.given.providers,
            self.given.retry_limit,
        )

    def consolidate(self) -> OutputFolder:
        """choose the best candidate rows and export them"""
        inputs = self._specs(), self._table("candidate_rows"), self.given.output
        return consolidate(*inputs, **self._repairing(), **self._consolidation())

    def consolidate_payloads(self) -> OutputFolder:
        """the same, from a folder of payload files"""
        inputs = (
            self._specs(),
            read_payload_folder(self.spark, self.given.input),
            self.given.output,
        )
        return consolidate_payloads(
            *inputs, **self._repairing(), **self._consolidation()
        )

    def refresh(self) -> OutputFolder:
        """consolidate into a published table, whose companies keep their ids"""
        inputs = self._specs(), self._table("candidate_rows"), self.given.output
        return refresh_published(
            *inputs, self.given.published, self._table("refill_answers")
        )

    def audit_published(self) -> OutputFolder:
        """give the published tables SQL names, and check each record against its payloads"""
        catalog = Catalog.checked(self._specs())
        table_names = (self.given.payload_table, self.given.wide_table)
        register_published_tables(catalog, self.given.published, *table_names)
        return audit_published(catalog, *table_names, self.given.output)

    def format_sheet(self) -> OutputFolder:
        """turn a long CSV export into the flat sheet"""
        return sheets.format_flat_sheet(
            self.given.input, Catalog.checked(self._specs()), self.given.output
        )

    def import_wide(self) -> OutputFolder:
        """turn wide CSV files into numbered records"""
        uploads = read_uploads(self.spark, self.given.input)
        return sheets.import_wide_csv(
            uploads,
            Catalog.checked(self._specs()),
            self.given.output,
            self.given.first_id,
        )

    def report_quality(self) -> OutputFolder:
        """run all quality rules over the flat sheet"""
        return sheets.report_quality(
            self._sheet(),
            self._table("sheet_rules"),
            self.given.output,
            self.given.year,
        )

    def report_uploads(self) -> OutputFolder:
        """run all quality rules over each of many CSV sheets"""
        inputs = (
            read_uploads(self.spark, self.given.input),
            self._specs(),
            self._table("sheet_rules"),
        )
        return sheets.report_uploaded_sheets(
            *inputs, self.given.output, self.given.year
        )

    def audit_links(self) -> OutputFolder:
        """fetch the sheet's new links and report each record's link health"""
        options = {
            "history": self._table("url_probes"),
            "calls_per_host": self.given.calls_per_host,
        }
        return audit_links(
            self._sheet(), self.given.store, self.given.output, **options
        )


_COMMANDS = {
    _Jobs.research: [
        "specs",
        "companies",
        "providers",
        "retry-limit",
        "method",
        "strict",
        "first-id",
        "target",
    ],
    _Jobs.call: [
        "specs",
        "companies",
        "providers",
        "retry-limit",
        "client",
        "calls-per-second",
        "attempts",
    ],
    _Jobs.collect: ["specs", "companies", "providers"],
    _Jobs.retry: ["specs", "companies", "providers", "retry-limit"],
    _Jobs.consolidate: [
        "specs",
        "method",
        "repair-provider",
        "strict",
        "first-id",
        "target",
    ],
    _Jobs.consolidate_payloads: [
        "input",
        "specs",
        "method",
        "redo-by-review",
        "repair-provider",
        "strict",
        "first-id",
        "target",
    ],
    _Jobs.refresh: ["specs", "published"],
    _Jobs.audit_published: ["specs", "published", "payload-table", "wide-table"],
    _Jobs.format_sheet: ["input", "specs"],
    _Jobs.import_wide: ["input", "specs", "first-id"],
    _Jobs.report_quality: ["sheet", "specs", "year"],
    _Jobs.report_uploads: ["input", "specs", "year"],
    _Jobs.audit_links: ["sheet", "specs", "store", "calls-per-host"],
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="firmfold", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__
        )
        subparser.set_defaults(job=job, redo_by_review=False)
        subparser.add_argument(
            "--tables", default=".", help="the folder of the input tables"
        )
        subparser.add_argument("--output", required=True, help="the output folder")
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Parse the arguments, run the selected job and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        outputs = args.job(_Jobs(spark or session_builder().getOrCreate(), args))
    except InputError as error:
        print(error, file=sys.stderr)
        return 2
    paths = {name: outputs.path(name) for name in outputs if outputs.paths(name)}
    print(json.dumps({**outputs.report, "outputs": paths}, indent=2))
    return 0 if outputs.report.get("passed", True) else 1
