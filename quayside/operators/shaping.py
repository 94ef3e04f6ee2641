"""Flatten issue records into typed warehouse rows with one column per field, named after its display name."""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get_json_object,
    json_object_keys,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

from quayside.functions.json_text import (
    may_contain_member,
    null_empty_objects,
    times_to_utc,
)
from quayside.functions.names import spark_identifier, spark_literal
from quayside.functions.times import TRACKER_OFFSET
from quayside.operators.inference import to_storable_type
from quayside.operators.schemas import convert_type_sql, merge_types

# The routing metadata struct and its fields other than `digest`. Nesting avoids name collisions with record fields.
ROUTE = "_issue"
ROUTE_COLUMNS = ["project_key", "table_name", "type_name", "jira"]

# Positions of the envelope fields relative to the entries of `fields`, which are numbered from 1.
_ENVELOPE_POSITIONS = {"key": 0, "id": 0, "changelog": 2**31 - 1}


def build_route_sql(digest_sql: str = "digest") -> str:
    return f"struct({', '.join(ROUTE_COLUMNS)}, {digest_sql} AS digest) AS {ROUTE}"


def normalize_payload(payload: Column, offset: str | None = TRACKER_OFFSET) -> Column:
    """Convert local timestamps to UTC and empty-object fields to null, at any depth of a valid JSON payload."""
    return times_to_utc(null_empty_objects(payload), offset)


@dataclass(frozen=True, eq=False)
class _FieldMapping:
    """Mapping from a source field to its target column. Methods return SQL expressions over the parsed record."""

    name: str
    in_envelope: bool
    column_name: str
    data_type: DataType
    number: int

    @property
    def slot(self) -> str:
        """The field's alias in the parsed struct. Aliases are numbered because source names may differ only by case."""
        return f"member_{self.number}"

    def value(self, target_type: DataType | None = None) -> str:
        expr = (
            f"_typed.{self.slot}" if self.in_envelope else f"_typed.fields.{self.slot}"
        )
        if isinstance(self.data_type, VariantType):
            expr = f"if(is_variant_null({expr}), NULL, {expr})"
        return convert_type_sql(
            expr, self.data_type, self.data_type if target_type is None else target_type
        )

    def place(self) -> str:
        """Build SQL for the field's position in a record, or -1 if the field is absent."""
        if self.in_envelope:
            return str(_ENVELOPE_POSITIONS[self.name])
        return f"coalesce(nullifzero(array_position(_order, {spark_literal(self.name)})), -1)"


def _parse_payload(mappings: list[_FieldMapping]) -> Column:
    """Parse the payload into a struct whose fields are named by their `slot` aliases."""

    def build_schema(get_name: Callable[[_FieldMapping], str]) -> StructType:
        fields = [
            StructField(get_name(m), m.data_type) for m in mappings if not m.in_envelope
        ]
        envelope = [
            StructField(get_name(m), m.data_type) for m in mappings if m.in_envelope
        ]
        return StructType([StructField("fields", StructType(fields)), *envelope])

    return from_json("payload", build_schema(lambda mapping: mapping.name)).cast(
        build_schema(lambda mapping: mapping.slot)
    )


def _get_field_order(collision_groups: list[list[_FieldMapping]]) -> Column:
    """Return the keys of `fields` in payload order, or null if the record cannot have a column collision.

    A collision occurs when two payload fields map to the same column, or a null field overrides the envelope.
    """
    payload = col("payload")
    may_collide = lit(False)
    for mappings in collision_groups:
        names = [mapping.name for mapping in mappings if not mapping.in_envelope]
        if len(names) > 1:
            may_collide |= (
                sum(may_contain_member(payload, name).cast("int") for name in names) > 1
            )
        if len(names) < len(mappings):
            may_collide |= reduce(
                or_,
                (may_contain_member(payload, name, "null") for name in names),
                lit(False),
            )
    return when(may_collide, json_object_keys(get_json_object(payload, "$.fields")))


def _build_column_sql(mappings: list[_FieldMapping]) -> str:
    """Build the SQL expression for a column that one or more fields map to.

    Among fields with identical column names, the last takes precedence even if it is null. Names
    that differ only by case also share the column, but resolve to the last non-null value.
    """
    if len(mappings) == 1:
        return mappings[0].value()

    def build_rank_sql(mapping: _FieldMapping) -> str:
        conflicts = (
            other
            for other in mappings
            if other is not mapping and other.column_name == mapping.column_name
        )
        conditions = [
            f"{mapping.value()} IS NOT NULL",
            *(f"{mapping.place()} > {other.place()}" for other in conflicts),
        ]
        return f"if({' AND '.join(conditions)}, {mapping.place()}, NULL)"

    merged_type = reduce(merge_types, (mapping.data_type for mapping in mappings))
    when_clauses = " ".join(
        f"WHEN {build_rank_sql(mapping)} THEN {mapping.value(merged_type)}"
        for mapping in mappings
    )
    no_collision_sql = f"coalesce({', '.join(mapping.value(merged_type) for mapping in reversed(mappings))})"
    return f"if(_order IS NULL, {no_collision_sql}, CASE greatest({', '.join(map(build_rank_sql, mappings))}) {when_clauses} END)"


@dataclass(frozen=True)
class IssueFlattener:
    """Flattens issue records into typed rows.

    `column_names` maps field ids to column names; unmapped fields keep their original names.
    `exclude_fields` is matched case-sensitively against the names after renaming.
    """

    column_names: Mapping[str, str]
    exclude_fields: Collection[str] = ()

    @property
    def update_column(self) -> str:
        return self.column_names.get("updated", "updated")

    def digest(self, payload: Column) -> Column:
        """Hash the normalised payload together with the column mapping and excluded fields."""
        config_json = json.dumps(
            [self.column_names, sorted(self.exclude_fields)], sort_keys=True
        )
        return xxhash64(lit(zlib.crc32(config_json.encode())), payload)

    def column_of(self, field_id: str) -> str:
        """Return a field's column name, appending `_` if it would collide with the routing or cursor column."""
        name = self.column_names.get(field_id, field_id)
        is_reserved = name.lower() in (ROUTE, self.update_column.lower())
        return f"{name}_" if is_reserved and field_id != "updated" else name

    def typed_rows(self, issues_df: DataFrame, schema: StructType) -> DataFrame:
        """Parse routed issue versions using the `schema` inferred from their normalised payloads.

        Each row has the routing struct, the update time (in UTC regardless of source offset), the key as
        `jira`, `id`, the fields and `changelog`. Renaming is a projection, so it adds no per-row cost.
        """
        mappings = self._members(schema)
        mappings_by_column = defaultdict(list)
        for mapping in mappings:
            mappings_by_column[mapping.column_name.lower()].append(mapping)
        collision_groups = [
            group for group in mappings_by_column.values() if len(group) > 1
        ]
        parsed_df = issues_df.withColumns(
            {
                "_typed": _parse_payload(mappings),
                "_order": _get_field_order(collision_groups),
            }
        )
        return parsed_df.selectExpr(
            build_route_sql(),
            f"updated AS {spark_identifier(self.update_column)}",
            *(
                f"{_build_column_sql(group)} AS {spark_identifier(group[0].column_name)}"
                for group in mappings_by_column.values()
            ),
        )

    def _members(self, schema: StructType) -> list[_FieldMapping]:
        """Return mappings for the fields to load, in the order key, id, fields, changelog."""
        envelope = {field.name: field for field in schema}
        fields = envelope["fields"].dataType if envelope else []
        candidates = [
            (envelope.get("id"), True),
            *(
                (field, False)
                for field in fields
                if field.name not in ("updated", "changelog")
            ),
            (envelope.get("changelog"), True),
        ]
        return [_FieldMapping("key", True, "jira", StringType(), 0)] + [
            _FieldMapping(
                field.name,
                in_envelope,
                self.column_of(field.name),
                to_storable_type(field.dataType),
                index,
            )
            for index, (field, in_envelope) in enumerate(candidates, start=1)
            if field
            and self.column_names.get(field.name, field.name) not in self.exclude_fields
        ]
