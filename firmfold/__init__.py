"""Consolidate company data from multiple providers into one validated profile per company, using Spark."""

from firmfold.catalog import Catalog
from firmfold.errors import InputError
from firmfold.sinks.folder import OutputFolder

__all__ = ["Catalog", "InputError", "OutputFolder"]
