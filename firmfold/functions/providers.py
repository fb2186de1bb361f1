"""Helpers for normalizing and ranking provider names and deriving source labels and payload paths."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmfold.errors import InputError
from firmfold.functions.literals import typed_literal
from firmfold.functions.text import file_name, trim_whitespace
from firmfold.model import PROVIDERS


def parse_providers(names: str | Sequence[str]) -> tuple[str, ...]:
    """Parse a list or comma-separated string into trimmed, lowercased, deduplicated provider names."""
    raw_names = names.split(",") if isinstance(names, str) else names
    providers = tuple(
        dict.fromkeys(filter(None, (name.strip().lower() for name in raw_names)))
    )
    if not providers:
        raise InputError("at least one provider is needed")
    return providers


def provider_key() -> Column:
    """Return the ``provider`` column trimmed and lowercased, as it appears in requests."""
    return F.lower(trim_whitespace("provider"))


def provider_rank(providers: Sequence[str] = PROVIDERS) -> Column:
    """Return the index of the exact ``provider`` value in ``providers``. Unlisted providers rank last."""
    ranks = typed_literal(
        {provider: rank for rank, provider in enumerate(providers)}, "map<string,int>"
    )
    return F.coalesce(ranks[F.col("provider")], F.lit(len(providers)))


def api_source(provider: Column) -> Column:
    """Return the source label for rows from a provider's API."""
    return F.concat(provider, F.lit("_api"))


def source_label(providers: Sequence[str] = PROVIDERS) -> Column:
    """Return ``api_source`` for a provider in ``providers`` (case-insensitive), otherwise the provider unchanged."""
    provider_lower = F.lower("provider")
    return F.when(
        provider_lower.isin(*providers), api_source(provider_lower)
    ).otherwise(F.col("provider"))


def payload_path() -> Column:
    """Build the payload file path from the ``company_name`` and ``provider`` columns."""
    return F.concat(
        F.lit("provider_json/"),
        file_name(F.concat_ws("__", "company_name", "provider")),
    )
