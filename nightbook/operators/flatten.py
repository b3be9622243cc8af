"""Flatten exported JSON documents into records with string columns.

Each document is parsed once, in the task that reads it, against the schema declared by its ``FeedLayout``.
Each element of the records array is kept as a variant and cast separately. The cast is permissive at the
field level: a malformed value nulls only that field, not the whole file.
"""

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from nightbook.functions.json_values import quote_long_numbers, to_scalar_strings
from nightbook.operators.staging import ACCOUNT_STAGING, HOLDING_STAGING, StagingSpec
from nightbook.schemas import ACCOUNT_FIELDS, FLAG, TEXT, build_schema
from nightbook.session import set_if_unset

# Spark's parser stops after the first JSON value. Forcing it to read up to a random sentinel key,
# which no document can contain, detects trailing content.
_END_MARKER = f"end_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_flawed",
}


@dataclass(frozen=True)
class FeedLayout:
    """JSON paths to the records and fields in a feed's documents. Paths are dot-separated and match exactly.

    Without ``parent_fields``, each element of the array at ``records_path`` is a record. With
    them, each element is a parent whose ``children`` are the records and inherit those fields.
    """

    kind: str
    staging: StagingSpec
    fields: Mapping[str, str]
    parent_fields: Mapping[str, str] = field(default_factory=dict)
    records_path: str = "data.attributes.total.children"

    @property
    def position_columns(self) -> list[str]:
        """Names of the columns that hold a record's 1-based position in its document."""
        return ["parent_no", "child_no"] if self.parent_fields else ["record_no"]

    def with_paths(self, paths: Mapping[str, str]) -> "FeedLayout":
        """Return a copy with the given field paths overridden, e.g. for a firm's custom keys."""
        unknown_fields = paths.keys() - self.fields.keys() - self.parent_fields.keys()
        if unknown_fields:
            raise ValueError(
                f"{self.kind} records have no field {', '.join(sorted(unknown_fields))}"
            )
        return replace(
            self,
            fields={name: paths.get(name, path) for name, path in self.fields.items()},
            parent_fields={
                name: paths.get(name, path) for name, path in self.parent_fields.items()
            },
        )

    def only(self, field_names: Collection[str]) -> "FeedLayout":
        """Return a copy with the record fields pruned to ``field_names``."""
        return replace(
            self,
            fields={
                name: self.fields[name] for name in field_names if name in self.fields
            },
        )


# JSON paths of the fields in the exports. Most follow the pattern "columns.<field name>".
ACCOUNT_LAYOUT = FeedLayout(
    "accounts",
    ACCOUNT_STAGING,
    fields={name: f"columns.{name}" for name in ACCOUNT_FIELDS}
    | {
        "entity_id": "entity_id",
        "account_name": "name",
        "relationship": "columns.top_level_owner",
        "inception_date": "columns.inception_event_date",
        "account_value": "columns.value",
    },
)
HOLDING_LAYOUT = FeedLayout(
    "holdings",
    HOLDING_STAGING,
    fields={
        "as_of_date": "columns.holding_end_date",
        "entity_id": "entity_id",
        "security_name": "name",
        "cusip": "columns.cusip",
        "symbol": "columns.symbol",
        "asset_class": "columns.asset_class",
        "strategy": "columns.strategy",
        "quantity": "columns.shares",
        "price": "columns.price_per_share",
        "notional": "columns.value",
        "purchase_date": "columns.purchase_date",
    },
    parent_fields={"account_number": "name"},
)
LAYOUTS = (ACCOUNT_LAYOUT, HOLDING_LAYOUT)


def parse_documents(documents_df: DataFrame, layout: FeedLayout) -> DataFrame:
    """Replace ``file_text`` with ``readable`` (true for valid JSON) and ``elements`` (the records array).

    A document can be any size that fits in a task. If a single element exceeds the 128 MB variant limit,
    the job fails so that the document is not mistaken for a malformed or empty one.
    """
    # JSON allows duplicate keys (the last value is used), but Spark's parser rejects them by default.
    set_if_unset(
        documents_df.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    )
    text = F.col("file_text")
    path = layout.records_path

    def build_document_schema(element_type: DataType) -> StructType:
        return reduce(
            lambda acc, key: build_schema(**{key: acc}),
            path.split(".")[::-1],
            ArrayType(element_type),
        )

    wrapped_json = F.concat(
        F.lit(f'{{"{_END_MARKER}":['),
        quote_long_numbers(text),
        F.lit(f',{{"{_END_MARKER}":true}}]}}'),
    )
    schema = build_schema(
        **{
            _END_MARKER: ArrayType(
                build_document_schema(VariantType()).add(_END_MARKER, FLAG)
            )
        },
        _flawed=TEXT,
    )
    values = F.col("_parsed")[_END_MARKER]
    matches_schema = (
        F.isnull("_parsed._flawed")
        & (F.size(values) == 2)
        & F.get(values, 1)[_END_MARKER]
    )
    is_readable = F.when(matches_schema, True).otherwise(_is_valid_json(text))

    has_array = _get_nested_field(
        F.from_json(text, build_document_schema(TEXT), _STRICT_JSON_OPTIONS), path
    ).isNotNull()
    size_error = F.when(
        has_array, F.raise_error(f"an element of {path} is too large to parse")
    )
    elements = F.when(
        F.col("readable"),
        F.coalesce(_get_nested_field(F.get(values, 0), path), size_error),
    )
    parsed_df = documents_df.withColumn(
        "_parsed", F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
    )
    parsed_df = parsed_df.withColumn("readable", is_readable).withColumn(
        "elements", elements
    )
    return parsed_df.drop("file_text", "_parsed")


def record_count(layout: FeedLayout) -> Column:
    """Return the number of records in the ``elements`` of a parsed document."""
    if not layout.parent_fields:
        return F.zeroifnull(F.array_size("elements")).cast("bigint")

    def add_child_count(acc: Column, parent: Column) -> Column:
        children = parent.try_cast(build_schema(children=ArrayType(StructType())))[
            "children"
        ]
        return acc + F.zeroifnull(F.array_size(children))

    return F.zeroifnull(F.aggregate("elements", F.lit(0), add_child_count)).cast(
        "bigint"
    )


def explode_records(
    parsed_df: DataFrame,
    layout: FeedLayout,
    record_type: DataType,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode parsed documents into one row per record, cast to ``record_type``.

    Adds ``record``, the layout's position columns and, for nested layouts, ``parent``. With
    ``keep_empty``, a document or parent without records yields a row whose last position column is null.
    """
    position_columns = layout.position_columns
    # Use posexplode_outer: for plain posexplode, Spark adds a filter that parses each document again.
    df = parsed_df.select(
        "*", F.posexplode_outer("elements").alias(position_columns[0], "_element")
    )
    if layout.parent_fields:
        parent_type = _build_variant_schema(layout.parent_fields.values()).add(
            "children", ArrayType(record_type)
        )
        df = df.withColumn("_element", F.col("_element").try_cast(parent_type))
        df = df.withColumn("parent", F.col("_element").dropFields("children"))
        df = df.select(
            "*",
            F.posexplode_outer("_element.children").alias(
                position_columns[1], "record"
            ),
        )
    else:
        df = df.withColumn("record", F.col("_element").try_cast(record_type))
    df = df.withColumns({name: F.col(name) + 1 for name in position_columns}).drop(
        "elements", "_element"
    )
    return df if keep_empty else df.filter(F.isnotnull(position_columns[-1]))


def flatten(documents_df: DataFrame, layout: FeedLayout) -> DataFrame:
    """Flatten documents into one row of string columns per record, keeping duplicates and invalid keys.

    Other input columns are passed through. A malformed document yields no rows.
    """
    return extract_text_records(parse_documents(documents_df, layout), layout).drop(
        "readable"
    )


def extract_text_records(
    parsed_df: DataFrame, layout: FeedLayout, keep_empty: bool = False
) -> DataFrame:
    """Apply ``explode_records`` and extract each of the layout's fields as a string column."""
    record_type = _build_variant_schema(layout.fields.values())
    return _select_text_fields(
        explode_records(parsed_df, layout, record_type, keep_empty), layout
    )


def extract_sequenced_records(
    parsed_df: DataFrame, layout: FeedLayout, keep_empty_when: Column | None = None
) -> DataFrame:
    """Like ``extract_text_records``, with a ``_sequence`` that increments by one per record within a document.

    Every document yields at least one row. ``keep_empty_when`` selects which placeholder rows to keep, e.g. those
    for a document's first and last parents. Placeholder rows contain no record and have a null ``_sequence``.
    """
    record_type = _build_variant_schema(layout.fields.values())
    position_columns = layout.position_columns
    is_record = F.isnotnull(position_columns[-1])
    keep_empty_when = (
        F.coalesce(position_columns[0], F.lit(1)) == 1
        if keep_empty_when is None
        else keep_empty_when
    )
    records_df = explode_records(
        parsed_df, layout, record_type, keep_empty=True
    ).filter(is_record | keep_empty_when)
    # A single task explodes each document in order, so ID differences within it are stable across retries.
    records_df = records_df.withColumn("_sequence", F.monotonically_increasing_id())
    return _select_text_fields(records_df, layout).withColumn(
        "_sequence", F.when(is_record, F.col("_sequence"))
    )


def flatten_accounts(
    documents_df: DataFrame, paths: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per account in each document; ``paths`` overrides the default field paths."""
    return flatten(documents_df, ACCOUNT_LAYOUT.with_paths(paths or {}))


def flatten_holdings(
    documents_df: DataFrame, paths: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per account and security; accounts without securities yield no rows."""
    return flatten(documents_df, HOLDING_LAYOUT.with_paths(paths or {}))


def _select_text_fields(records_df: DataFrame, layout: FeedLayout) -> DataFrame:
    field_values = {
        name: _get_nested_field(F.col(struct_name), path)
        for struct_name, paths in (
            ("parent", layout.parent_fields),
            ("record", layout.fields),
        )
        for name, path in paths.items()
    }
    strings_df = records_df.withColumn(
        "_texts", to_scalar_strings(F.array(*field_values.values()))
    )
    flattened_df = strings_df.withColumns(
        {name: F.get("_texts", index) for index, name in enumerate(field_values)}
    )
    return flattened_df.drop("parent", "record", "_texts")


def _get_nested_field(struct_col: Column, path: str) -> Column:
    return reduce(lambda node, key: node[key], path.split("."), struct_col)


def _is_valid_json(text: Column) -> Column:
    """Return whether the text is a single JSON value. Only then does it parse both in an array and after a key."""

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped_json = F.concat(
            F.lit(f'{{"skipped":{prefix}'),
            text,
            F.lit(f'{suffix},"{_END_MARKER}":true}}'),
        )
        parsed = F.from_json(
            wrapped_json,
            build_schema(**{_END_MARKER: FLAG}, _flawed=TEXT),
            _STRICT_JSON_OPTIONS,
        )
        return parsed.eqNullSafe(
            F.struct(
                F.lit(True).alias(_END_MARKER), F.lit(None).cast(TEXT).alias("_flawed")
            )
        )

    return parses_when_wrapped("[", "]") & parses_when_wrapped("", "")


def _build_variant_schema(paths: Collection[str]) -> StructType:
    """Build a nested struct schema with a variant leaf for each dot-separated path."""
    subpaths_by_key: dict[str, list[str]] = {}
    for path in paths:
        key, _, subpath = path.partition(".")
        subpaths_by_key.setdefault(key, []).extend([subpath] if subpath else [])
    return build_schema(
        **{
            key: _build_variant_schema(subpaths) if subpaths else VariantType()
            for key, subpaths in subpaths_by_key.items()
        }
    )
