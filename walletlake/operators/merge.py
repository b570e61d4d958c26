"""Rule-based merges of incoming records into stored records, as pure DataFrame transformations.

Each side of a merge has at most one row per key and no null keys, so the joins can't be skewed.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from walletlake.functions.sets import union_ids
from walletlake.schemas import Table

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"

# The columns of one side of a merge, by name. All are null, including the key, when that side has no match.
Record = Mapping[str, Column]


@dataclass(frozen=True)
class MergeAction:
    """The result of applying a merge rule to one key.

    `values` are always written for a new key, and for an existing key only if `condition` holds. Other columns
    keep their stored values. `notes` are change metadata for downstream consumers and aren't part of the record.
    """

    values: Record
    condition: Column
    notes: Record = field(default_factory=dict)


# Called with the stored record and the incoming record.
MergeRule = Callable[[Record, Record], MergeAction]


def has_changes(old: Record, new: Record) -> Column:
    """Check whether any value in `new` differs from `old`, using null-safe equality."""
    return ~reduce(and_, (old[name].eqNullSafe(value) for name, value in new.items()))


def set_columns(*names: str) -> MergeRule:
    """Build a full or partial upsert rule that copies these columns from the incoming record if any differ."""

    def rule(stored: Record, incoming: Record) -> MergeAction:
        values = {name: incoming[name] for name in names}
        return MergeAction(values, has_changes(stored, values))

    return rule


def skip_unchanged(rule: MergeRule) -> MergeRule:
    """Wrap `rule` so that no-op updates are skipped and the record counts as kept."""

    def wrapped_rule(stored: Record, incoming: Record) -> MergeAction:
        action = rule(stored, incoming)
        return replace(
            action, condition=action.condition & has_changes(stored, action.values)
        )

    return wrapped_rule


def compute_upserts(
    layers: Sequence[DataFrame],
    incoming: DataFrame,
    table: Table,
    rule: MergeRule,
    observation: Observation | None = None,
) -> DataFrame:
    """Return only the records that `incoming` inserts or updates, with their `outcome` and the rule's notes.

    A key's stored record comes from the last of `layers` containing the key, and is absent if its `outcome` is
    deleted. All joins share one shuffle of `incoming`, and only the stored columns that the rule references are read.
    Evaluating the result populates `observation` with row counts: incoming `keys`, `inserted`, and `changed`
    (inserted or updated).
    """
    joined_df, new = _alias_with_columns(incoming, "incoming")
    old = {
        name: F.lit(None).cast(data_type) for name, data_type in table.columns.items()
    }
    for index, layer in enumerate(layers):
        layer_df, layer_record = _alias_with_columns(layer, f"layer_{index}")
        joined_df = joined_df.join(
            layer_df, _key_join_conditions(table, new, layer_record), "left"
        )
        has_key = ~_is_key_null(table, layer_record)
        if "outcome" in layer_record:
            layer_record = {
                name: F.when(layer_record["outcome"] != DELETED, layer_record[name])
                for name in old
            }
        old = (
            {
                name: F.when(has_key, layer_record[name]).otherwise(old[name])
                for name in old
            }
            if index
            else layer_record
        )

    action = rule(old, new)
    is_new = _is_key_null(table, old)
    is_changed = is_new | action.condition
    if observation is not None:
        metrics = {
            "keys": F.count("*"),
            "inserted": F.count_if(is_new),
            "changed": F.count_if(is_changed),
        }
        joined_df = joined_df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    columns = {
        **{name: new[name] for name in table.key},
        **{name: action.values.get(name, old[name]) for name in table.values},
        "outcome": F.when(is_new, INSERTED).otherwise(UPDATED),
        **action.notes,
    }
    return joined_df.filter(is_changed).select(
        *(value.alias(name) for name, value in columns.items())
    )


def merge(
    stored: DataFrame, incoming: DataFrame, table: Table, rule: MergeRule
) -> DataFrame:
    """Merge `incoming` into `stored` and return every resulting record with its `outcome`."""
    (stored_df, old), (incoming_df, new) = _alias_with_columns(
        stored, "stored"
    ), _alias_with_columns(incoming, "incoming")
    action = rule(old, new)
    outcome = (
        F.when(_is_key_null(table, new), KEPT)
        .when(_is_key_null(table, old), INSERTED)
        .when(action.condition, UPDATED)
        .otherwise(KEPT)
    )
    is_kept = F.col("outcome") == KEPT
    keys = (F.coalesce(new[name], old[name]).alias(name) for name in table.key)
    values = (
        F.when(is_kept, old[name])
        .otherwise(action.values.get(name, old[name]))
        .alias(name)
        for name in table.values
    )
    return (
        incoming_df.join(stored_df, _key_join_conditions(table, new, old), "full")
        .withColumn("outcome", outcome)
        .select(*keys, *values, "outcome")
    )


def diff_snapshots(before: DataFrame, after: DataFrame, table: Table) -> DataFrame:
    """Return the records that differ, with their new values, `outcome` and, for updates, the `changed` columns.

    Comparisons are null-safe, and arrays are compared as sets.
    """
    (before_df, old), (after_df, new) = _alias_with_columns(
        before, "before"
    ), _alias_with_columns(after, "after")

    def is_unchanged(name: str) -> Column:
        is_array = table.columns[name].startswith("array")
        return (
            union_ids(old[name]) == union_ids(new[name])
            if is_array
            else old[name].eqNullSafe(new[name])
        )

    changed_columns = F.concat_ws(
        ",", *(F.when(~is_unchanged(name), name) for name in sorted(table.values))
    )
    outcome = (
        F.when(_is_key_null(table, old), INSERTED)
        .when(_is_key_null(table, new), DELETED)
        .otherwise(UPDATED)
    )
    return (
        before_df.join(after_df, _key_join_conditions(table, old, new), "full")
        .select(
            *(F.coalesce(new[name], old[name]).alias(name) for name in table.key),
            *(new[name] for name in table.values),
            outcome.alias("outcome"),
            F.when(outcome == UPDATED, changed_columns).alias("changed"),
        )
        .filter(~F.col("changed").eqNullSafe(""))
    )


def _alias_with_columns(df: DataFrame, alias: str) -> tuple[DataFrame, Record]:
    return df.alias(alias), {name: F.col(f"{alias}.{name}") for name in df.columns}


def _is_key_null(table: Table, record: Record) -> Column:
    return record[table.key[0]].isNull()


def _key_join_conditions(table: Table, left: Record, right: Record) -> list[Column]:
    return [left[name] == right[name] for name in table.key]
