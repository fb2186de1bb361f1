"""The active attribute sheet, which defines a profile's attributes and their constraints."""

import re
import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from firmfold.errors import InputError
from firmfold.functions.literals import typed_literal
from firmfold.functions.patterns import (
    MALFORMED,
    TOO_SLOW,
    CompiledPattern,
    compile_pattern,
)
from firmfold.functions.text import WHITE_SPACE, parse_id
from firmfold.model import OPTIONAL_COLUMNS
from firmfold.operators.specs import with_spec_issues
from firmfold.runtime import collect_at_most, repartition_evenly

# Every attribute is a column of the wide record, so the sheet is a schema rather than data.
MAX_ATTRIBUTES = 4096
MAX_REPORTED_ISSUES = 20

# Placeholders that sheet authors use for "no pattern".
EMPTY_PATTERN_VALUES = ("", "[]", "N/A")


@dataclass(frozen=True)
class Attribute:
    """One row of the attribute sheet."""

    sr_no: int
    column_name: str
    parameter: str = ""
    category: str = ""
    ac: str = "Atomic"
    data_type: str = ""
    nullability: str = ""
    regex_pattern: str = ""
    description: str = ""
    content_type: str = ""
    minimum_element: int | None = None
    maximum_element: int | None = None

    @classmethod
    def from_row(cls, row: Row) -> "Attribute":
        field_names = {field.name for field in fields(cls)}
        values = {
            name: value
            for name, value in row.asDict().items()
            if name in field_names and value is not None
        }
        return cls(**{"parameter": row.column_name, **values, "sr_no": int(row.sr_no)})

    @property
    def required(self) -> bool:
        return "not null" in self.nullability.lower()

    @property
    def composite(self) -> bool:
        return self.ac.strip().lower() == "composite"

    @property
    def wants_integer(self) -> bool:
        return "INTEGER" in self.data_type.upper()

    @property
    def wants_decimal(self) -> bool:
        return "DECIMAL" in self.data_type.upper()

    @property
    def pattern(self) -> str | None:
        """The regex with surrounding whitespace and backticks stripped, or None if there is no pattern."""
        text = self.regex_pattern.strip(WHITE_SPACE).strip("`")
        return None if text in EMPTY_PATTERN_VALUES else text

    @property
    def members(self) -> list[str] | None:
        """The allowed values of an enum pattern such as ``^(A|B)$``, or None for other patterns."""
        match = re.fullmatch(r"\^\(([^)]*)\)\$", self.pattern or "")
        return match and [
            member
            for part in match[1].split("|")
            if (member := part.strip(WHITE_SPACE))
        ]


# Attribute fields that can be joined to rows. Label columns are prefixed to avoid colliding with the rows' own.
_ATTRIBUTE_FIELDS = {
    "sr_no": pa.int64(),
    "column_name": pa.string(),
    "spec_category": pa.string(),
    "spec_ac": pa.string(),
    "spec_parameter": pa.string(),
    "data_type": pa.string(),
    "nullability": pa.string(),
    "description": pa.string(),
    "pattern": pa.string(),
    "required": pa.bool_(),
    "composite": pa.bool_(),
    "wants_integer": pa.bool_(),
    "wants_decimal": pa.bool_(),
    "minimum_element": pa.int64(),
    "maximum_element": pa.int64(),
    "members": pa.list_(pa.string()),
}

LABEL_COLUMNS = ("spec_category", "spec_ac", "spec_parameter")


def aliased_label_columns() -> list[Column]:
    """Return the joined ``LABEL_COLUMNS`` aliased to ``category``, ``ac`` and ``parameter``."""
    return [F.col(label).alias(label.removeprefix("spec_")) for label in LABEL_COLUMNS]


def with_sr_no(df: DataFrame) -> DataFrame:
    """Add an ``sr_no`` column parsed from ``id``, unless the column already exists."""
    return df if "sr_no" in df.columns else df.withColumn("sr_no", parse_id("id"))


class Catalog:
    """Attribute definitions sorted by sr_no. Capped at ``MAX_ATTRIBUTES``, so they are safe to broadcast."""

    def __init__(self, spark: SparkSession, attributes: Sequence[Attribute]):
        if not 0 < len(attributes) <= MAX_ATTRIBUTES:
            raise InputError(
                f"an attribute sheet needs 1 to {MAX_ATTRIBUTES} attributes"
            )
        self.spark = spark
        self.attributes = sorted(attributes, key=lambda attribute: attribute.sr_no)
        self.sr_nos = [attribute.sr_no for attribute in self.attributes]
        self.columns = [attribute.column_name for attribute in self.attributes]
        self._too_slow: set[int] = set()

    @classmethod
    def of(cls, specs: DataFrame) -> "Catalog":
        """Build a catalog from a sheet that is already known to be valid."""
        rows = collect_at_most(specs, MAX_ATTRIBUTES, "attributes")
        return cls(specs.sparkSession, [Attribute.from_row(row) for row in rows])

    @classmethod
    def checked(cls, specs: DataFrame) -> "Catalog":
        """Validate a sheet and build its catalog. Raise an ``InputError`` listing the issues if it is invalid."""
        numbered_df = specs.limit(MAX_ATTRIBUTES + 1).withColumns(
            {
                "sr_no": F.col("sr_no").try_cast("bigint"),
                "record_no": F.monotonically_increasing_id(),
            }
        )
        rows = collect_at_most(
            with_spec_issues(numbered_df), MAX_ATTRIBUTES, "attributes"
        )
        issues = sorted(
            f"{row.column_name} ({row.sr_no}): {issue}"
            for row in rows
            for issue in row.issues
        )
        if issues:
            raise InputError(
                f"the attribute sheet has {len(issues)} issues: "
                + "; ".join(issues[:MAX_REPORTED_ISSUES])
            )
        return cls(specs.sparkSession, [Attribute.from_row(row) for row in rows])

    def __len__(self) -> int:
        return len(self.attributes)

    @cached_property
    def column_of_header(self) -> dict[str, str]:
        """Mapping of trimmed, lowercase headers to sheet columns: by column name, else by the first matching label."""
        by_label = {
            attribute.parameter.lower(): attribute.column_name
            for attribute in reversed(self.attributes)
        }
        return by_label | {
            name.lower(): name for name in (*OPTIONAL_COLUMNS, *self.columns)
        }

    @cached_property
    def _distinct_patterns(self) -> list[str]:
        return sorted(
            {attribute.pattern for attribute in self.attributes if attribute.pattern}
        )

    @cached_property
    def patterns(self) -> dict[int, CompiledPattern]:
        """The valid patterns keyed by ``pattern_no``, compiled to match at the start of a value."""
        compiled = (
            compile_pattern(self.spark, pattern, "start")
            for pattern in self._distinct_patterns
        )
        return {
            pattern_no: pattern
            for pattern_no, pattern in enumerate(compiled)
            if pattern
        }

    def patterns_for(
        self, get_texts: Callable[[], DataFrame]
    ) -> dict[int, CompiledPattern]:
        """Return the ``patterns`` that don't time out on the ``text`` of the rows with their ``pattern_no``."""

        def make_text_loader(pattern_no: int) -> Callable[[], DataFrame]:
            return (
                lambda: get_texts()
                .filter(F.col("pattern_no") == pattern_no)
                .select("text")
            )

        usable = {
            pattern_no: pattern
            for pattern_no, pattern in self.patterns.items()
            if pattern.keeps_time(make_text_loader(pattern_no))
        }
        for pattern_no in self.patterns.keys() - usable.keys():
            self._too_slow.add(pattern_no)
            warnings.warn(
                f"the pattern {self._distinct_patterns[pattern_no]} takes too long and is not applied"
            )
        return usable

    def bad_patterns(self) -> dict[str, str]:
        """Return the reason for each skipped pattern, keyed by column name."""
        reasons = dict.fromkeys([*self.patterns, None]) | dict.fromkeys(
            self._too_slow, TOO_SLOW
        )
        by_column = {
            attr.column_name: reasons.get(self.pattern_no(attr), MALFORMED)
            for attr in self.attributes
        }
        return {column: reason for column, reason in by_column.items() if reason}

    def pattern_no(self, attribute: Attribute) -> int | None:
        """Return the index of the attribute's pattern, which is shared by all attributes with that pattern."""
        return (
            self._distinct_patterns.index(attribute.pattern)
            if attribute.pattern
            else None
        )

    @cached_property
    def _table(self) -> DataFrame:
        columns = {
            name: pa.array(
                [
                    getattr(attribute, name.removeprefix("spec_"))
                    for attribute in self.attributes
                ],
                dtype,
            )
            for name, dtype in _ATTRIBUTE_FIELDS.items()
        }
        columns["position"] = pa.array(range(len(self)), pa.int32())
        columns["pattern_no"] = pa.array(
            map(self.pattern_no, self.attributes), pa.int32()
        )
        return self.spark.createDataFrame(pa.table(columns))

    def frame(self, *columns: str) -> DataFrame:
        """Select the given columns, one row per attribute. ``position`` (0-based) and ``pattern_no`` are available."""
        return self._table.selectExpr(*columns)

    def join(
        self, df: DataFrame, *columns: str, on: str = "sr_no", how: str = "inner"
    ) -> DataFrame:
        """Broadcast-join attribute columns to ``df``, avoiding a shuffle. An inner join drops unknown attributes."""
        return df.join(F.broadcast(self.frame(on, *columns)), on, how)

    def known_rows(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return the rows whose id matches an attribute, adding ``sr_no`` and the given attribute columns."""
        # A non-nullable join key avoids the join's null filter, which would parse every id a second time.
        return self.join(with_sr_no(df).fillna(-1, "sr_no"), *columns)

    def knows_sql(self, sr_no_sql: str) -> str:
        """Return a SQL predicate that checks whether an expression is a known attribute number; false for null."""
        return f"coalesce({sr_no_sql} IN ({', '.join(f'{n}L' for n in self.sr_nos)}), false)"

    def knows(self) -> Column:
        """Check whether the ``sr_no`` column is a known attribute number; false for null."""
        return F.expr(self.knows_sql("sr_no"))

    def all_sr_nos(self) -> Column:
        """Return an array literal of all attribute numbers."""
        return typed_literal(self.sr_nos, "array<bigint>")

    def grid(self, keys_df: DataFrame) -> DataFrame:
        """Expand each row of ``keys_df`` to one row per attribute. The input rows are expected to be distinct."""
        return repartition_evenly(keys_df).withColumn(
            "sr_no", F.explode(self.all_sr_nos())
        )
