"""Build provider requests and convert the responses to the input table schemas.

Functions that take a client forward ``journal`` and ``limits`` to ``journal.send_requests``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmfold.catalog import Catalog
from firmfold.model import HEADERS, NOT_FOUND
from firmfold.operators.collection import CALL_KEYS
from firmfold.operators.payloads import build_expected_calls
from firmfold.operators.refill import AnswerSource
from firmfold.sinks.documents import build_review_requests
from firmfold.sinks.folder import OutputFolder
from firmfold.sources.journal import Client, send_requests
from firmfold.sources.tables import SCHEMAS


def _build_profile_prompt(catalog: Catalog) -> Column:
    header = (
        "ID",
        "Category",
        "Parameter",
        "Description",
        "Content",
        "A/C",
        "Fewest items",
        "Most items",
    )
    rows = [
        (
            a.sr_no,
            a.category,
            a.parameter,
            a.description,
            a.content_type,
            a.ac,
            a.minimum_element,
            a.maximum_element,
        )
        for a in catalog.attributes
    ]
    table = "\n".join(
        "\t".join("" if cell is None else str(cell) for cell in row)
        for row in [header, *rows]
    )
    instructions = (
        f"\nReply with one markdown table and nothing else. Its columns are: {', '.join(HEADERS.values())}.\n"
        "Give each attribute below exactly one line of plain text. An Atomic attribute takes one value;"
        f" a Composite one takes values separated by ';'. Write '{NOT_FOUND}' where you have no value.\n\n{table}"
    )
    return F.concat(
        F.lit("Profile this company: "), "company_name", F.lit(instructions)
    )


def build_profile_requests(
    company_list: DataFrame, catalog: Catalog, providers: str | Sequence[str]
) -> DataFrame:
    """Build one full-profile ``request`` per company and provider."""
    return build_expected_calls(company_list, providers).withColumn(
        "request", _build_profile_prompt(catalog)
    )


def build_refill_requests(worklist: DataFrame, catalog: Catalog) -> DataFrame:
    """Add a single-attribute ``request`` to each row of a refill worklist."""
    prompt_fields = {
        "Company": "company_name",
        "ID": "sr_no",
        "Attribute": "spec_parameter",
        "Category": "spec_category",
        "Meaning": "description",
        "Kind": "spec_ac",
        "Type": "data_type",
        "Nullability": "nullability",
        "Pattern": "pattern",
        "Minimum": "minimum_element",
        "Maximum": "maximum_element",
        "Issues with your last answer": "own_issues",
    }
    instructions = f"Reply with this one attribute's value as plain text, or with '{NOT_FOUND}'. Separate items by ';'."
    request = F.concat_ws(
        "\n",
        F.lit(instructions),
        *(F.concat(F.lit(f"{label}: "), name) for label, name in prompt_fields.items()),
    )
    catalog_columns = [
        name for name in prompt_fields.values() if name not in worklist.columns
    ]
    return catalog.join(worklist, *catalog_columns).select(
        *worklist.columns, request.alias("request")
    )


def request_profiles(
    client: Client,
    company_list: DataFrame,
    catalog: Catalog,
    providers: str | Sequence[str],
    journal: str | None = None,
    **limits,
) -> DataFrame:
    """Request each company's full profile from each provider and return the calls, with ``sr_no`` set to 0."""

    def add_profile_prompt(calls: DataFrame) -> DataFrame:
        return calls.withColumn("request", _build_profile_prompt(catalog))

    requests = build_expected_calls(company_list, providers).selectExpr(
        *CALL_KEYS, "0L AS sr_no", "string(NULL) AS request"
    )
    return send_requests(
        requests, client, journal, wording=add_profile_prompt, **limits
    )


def request_attributes(
    client: Client,
    questions: DataFrame,
    catalog: Catalog,
    stage: str,
    journal: str | None = None,
    **limits,
) -> DataFrame:
    """Deduplicate a stage's questions by company, provider and attribute, send them and return the calls."""

    def add_refill_prompt(calls: DataFrame) -> DataFrame:
        return build_refill_requests(
            calls.withColumnRenamed("request", "own_issues"), catalog
        ).drop("own_issues")

    requests = questions.groupBy(*CALL_KEYS, "sr_no").agg(
        F.min("own_issues").alias("request")
    )
    return send_requests(requests, client, journal, stage, add_refill_prompt, **limits)


def calls_to_responses(calls: DataFrame) -> DataFrame:
    """Convert profile calls to the provider responses schema."""
    return calls.withColumnRenamed("call_id", "response_id").to(
        StructType.fromDDL(SCHEMAS["provider_responses"])
    )


def calls_to_answers(calls: DataFrame, stage: str) -> DataFrame:
    """Convert attribute calls to refill answers. Failed calls keep their ``error``; jobs treat them as unanswered."""
    return calls.withColumn("stage", F.lit(stage)).selectExpr(
        *(
            "call_id AS answer_id",
            "company_name",
            "provider",
            "string(sr_no) AS sr_no",
            "stage",
        ),
        *("received_at AS answered_at", "body AS answer", "error"),
    )


def fetch_responses(
    client: Client,
    company_list: DataFrame,
    catalog: Catalog,
    providers: str | Sequence[str],
    journal: str | None = None,
    **limits,
) -> DataFrame:
    """Eagerly request each company's profile and return the results as provider responses."""
    return calls_to_responses(
        request_profiles(client, company_list, catalog, providers, journal, **limits)
    )


def make_answer_fetcher(
    client: Client,
    catalog: Catalog,
    record: str | None = None,
    journal: str | None = None,
    **limits,
) -> AnswerSource:
    """Return an ``AnswerSource`` that fetches answers on demand, once per distinct question.

    If ``record`` is an output folder path, newly sent calls are appended to its 'refill_calls' table, and
    failures are counted under 'failed_calls' in its report.
    """

    def fetch_answers(stage: str, questions: DataFrame) -> DataFrame:
        calls = request_attributes(client, questions, catalog, stage, journal, **limits)
        if record:
            with OutputFolder(catalog.spark, record).commit() as txn:
                txn.append(
                    "refill_calls", calls_to_answers(calls.filter("NOT reused"), stage)
                )
                failed_count = calls.filter("error IS NOT NULL").count()
                txn.report["failed_calls"] = (
                    txn.report.get("failed_calls", 0) + failed_count
                )
        return calls_to_answers(calls, stage)

    return fetch_answers


def fetch_reviews(
    client: Client,
    candidates: DataFrame,
    provider: str,
    journal: str | None = None,
    **limits,
) -> DataFrame:
    """Eagerly request a review of the candidates per run and company. Later runs get higher review ids."""
    instructions = (
        "Of the rows below, pick the most informative one for each ID and copy it unchanged."
        " Reply with JSON of the same shape and nothing else.\n"
    )
    requests = build_review_requests(candidates).withColumns(
        {
            "provider": F.lit(provider),
            "request": F.concat(F.lit(instructions), "request"),
        }
    )
    return (
        send_requests(requests, client, journal, "review", **limits)
        .drop("request")
        .withColumnRenamed("call_id", "review_id")
    )
