"""Detect structural faults in chat transcripts and repair them with minimum-cost edits.

Spark orders the messages and detects their faults, so :mod:`kinoptic.llm.edit_search` only receives a one-letter
code per message. No task collects more than ``part_rows`` messages of a conversation. Longer conversations are
split into parts, each part is condensed into a transition table, and a hierarchical search resolves the entry and
goal state of every part. The result is identical to that of a search over the whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from kinoptic.llm import edit_search
from kinoptic.llm.edit_search import (
    ANSWERED,
    END,
    OTHER,
    START,
    UNUSABLE,
    EditCosts,
    Transition,
)
from kinoptic.llm.frames import column
from kinoptic.operators.joins import lookup_join, salted_join
from kinoptic.operators.ordering import with_position
from kinoptic.session import checkpoint, new_scratch_path
from kinoptic.sources.parquet import write_and_read
from kinoptic.tasks import ship_package

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_WHITESPACE = " \t\n\x0b\x0c\r"
_STEP_TYPE = "array<array<struct<cost: long, audit: string, state: int>>>"
_REPAIR_TYPE = "struct<cost: long, audit: string, kept: array<struct<source: int, role: string, edit: string>>>"


def repair_conversations(
    turns: DataFrame,
    *,
    costs: EditCosts = EditCosts(),
    part_rows: int = 256,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return the repaired conversations, one row per ``part`` (0-based, out of ``n_parts``) of ``part_rows`` messages.

    Messages are ordered by turn (nulls first), role and text. Each is assigned at most one fault, the first match of
    ``blank``, ``duplicate`` (same role and text as an earlier message) and ``truncated`` (does not end in ``.``,
    ``!`` or ``?``). Each row counts these faults, missing turn numbers (``gaps``) and ``illegal`` role transitions.
    Blank and duplicate messages are always deleted. The rest are kept, deleted or reassigned to the expected role,
    and empty messages are inserted, so as to minimize ``cost``. ``audit`` lists the edits by initial; ties on cost
    are broken by the lexicographically smallest audit. ``messages`` holds the result: ``turn`` (null if inserted),
    ``role``, ``text`` and ``edit``.

    Roles are identified by their first character. A null role or text is treated as a single space, so null and
    empty texts are blank. Texts are compared in full regardless of length, and repeated rows count as duplicates.
    Rows with a null id form one conversation, other columns are ignored, and empty input yields empty output.
    """
    if part_rows < 2:
        raise ValueError(f"a part needs at least two rows, not {part_rows}")
    ship_package(turns.sparkSession)
    rows = turns.select(
        F.struct(column(id_col).alias("id")).alias("key"),
        column(turn_col).cast("long").alias("turn"),
        F.coalesce(column(role_col), F.lit(" ")).alias("role"),
        F.coalesce(column(text_col), F.lit(" ")).alias("text"),
    )
    long_conv_sizes = checkpoint(
        rows.groupBy("key")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > part_rows)
    )
    n_long_convs, n_long_rows = long_conv_sizes.agg(F.count("*"), F.sum("size")).first()
    if not n_long_convs:
        return _repair_parts(_whole(rows), costs, id_col)
    with_size = lookup_join(
        rows,
        long_conv_sizes,
        ["key"],
        spread_by=["turn", "text"],
        how="left",
        n_lookup_rows=n_long_convs,
    )
    parts = _split_into_parts(
        with_size.where("size is not null"), n_long_rows, part_rows, costs
    )
    return _repair_parts(_whole(with_size.where("size is null")), costs, id_col).union(
        _repair_parts(parts, costs, id_col)
    )


def summarise_repairs(repaired: DataFrame, *, id_col: str = "conv_id") -> DataFrame:
    """Return one row per conversation with the :data:`COUNT_COLUMNS`, the full ``audit`` and ``repaired_sha256``.

    ``repaired_sha256`` is the digest of the messages formatted as ``role:text`` lines. Partial digests cannot be
    merged, so the parts of a long conversation are streamed through the hash in order, one at a time.
    """
    lines = F.array_join(
        F.transform(
            "messages", lambda message: F.concat_ws(":", message.role, message.text)
        ),
        "\n",
    )
    parts = repaired.select(
        column(id_col).alias("id"),
        "part",
        "n_parts",
        *COUNT_COLUMNS,
        "audit",
        lines.alias("lines"),
    )
    single_part = parts.where("n_parts = 1").select(
        "id", *COUNT_COLUMNS, "audit", F.sha2("lines", 256).alias("repaired_sha256")
    )

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for batch in batches:
            for part in (
                batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)
            ):
                totals = {name: total + part[name] for name, total in totals.items()}
                audits.append(part["audit"])
                if part["lines"]:
                    digest.update(separator + part["lines"].encode())
                    separator = b"\n"
        summary = totals | {
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.record_batch(
            {"id": batch["id"][:1]} | {name: [value] for name, value in summary.items()}
        )

    sorted_parts = (
        parts.where("n_parts > 1").repartition("id").sortWithinPartitions("id", "part")
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in single_part.dtypes)
    return single_part.union(
        sorted_parts.groupBy("id").applyInArrow(merge_parts, schema)
    ).withColumnRenamed("id", id_col)


def _whole(rows: DataFrame) -> DataFrame:
    """Collect each short conversation into a single part."""
    grouped = rows.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows")
    )
    is_duplicate_expr = "array_position(said, said[at]) <= at as is_repeat"
    return grouped.selectExpr(
        "key", "rows", "transform(rows, row -> (row.role, row.text)) as said"
    ).selectExpr(
        "key",
        "0L as position",
        "1L as size",
        f"transform(rows, (row, at) -> struct(row.turn, row.role, row.text, {is_duplicate_expr})) as rows",
        "bigint(null) as turn_before",
        "string(null) as role_before",
        f"{START} as entry",
        f"{ANSWERED} as goal",
    )


def _split_into_parts(
    rows: DataFrame, n_rows: int, part_rows: int, costs: EditCosts
) -> DataFrame:
    """Split long conversations into parts, each with the preceding turn and role and its entry and goal states."""
    spark = rows.sparkSession
    sort_cols = ["turn", "role", "text", "row_no"]
    rows = write_and_read(
        rows.withColumn("row_no", F.monotonically_increasing_id()),
        new_scratch_path(spark, "long-chats"),
    )
    ranked = with_position(
        rows, order_by=sort_cols, partition_by=["key"], n_rows=n_rows
    )
    message_hash = F.concat(F.sha2("role", 256), F.sha2("text", 256)).alias("said")
    positions = checkpoint(ranked.select("key", "row_no", "position", message_hash))
    first_seen = positions.groupBy("key", "said").agg(F.min("position").alias("first"))
    positions = salted_join(
        positions, first_seen, ["key", "said"], spread_by=["position"]
    ).select("row_no", "position", "first")

    # Replicate the last message of each part to the next part, which needs its turn and role.
    in_part_expr = f"position div {part_rows} = part"
    row_expr = "struct(position, struct(turn, role, text, position > first as is_repeat) as row)"
    parts = (
        rows.join(positions, "row_no")
        .withColumn(
            "part",
            F.expr(
                f"explode(sequence(position div {part_rows}, (position + 1) div {part_rows}))"
            ),
        )
        .where(f"part * {part_rows} < size")
        .groupBy("key", "part")
        .agg(
            F.expr(f"ceil(max(size) / {part_rows}) as size"),
            F.expr(
                f"sort_array(collect_list({row_expr}) filter (where {in_part_expr})).row as rows"
            ),
            F.expr(f"max(turn) filter (where not {in_part_expr}) as turn_before"),
            F.expr(f"max(role) filter (where not {in_part_expr}) as role_before"),
        )
        .withColumnRenamed("part", "position")
    )
    parts = write_and_read(parts, new_scratch_path(spark, "chat-parts"))
    step = _apply_udf(partial(_condense_codes, costs), _STEP_TYPE, "codes").alias(
        "step"
    )
    steps = checkpoint(_add_fault_codes(parts).select("key", "position", "size", step))
    return parts.join(_resolve_boundary_states(steps, part_rows), ["key", "position"])


def _resolve_boundary_states(steps: DataFrame, fan_in: int) -> DataFrame:
    """Return the ``entry`` and ``goal`` state of every step on the optimal path through its conversation."""

    def condense_group(group_steps: list) -> list:
        return edit_search.condense_steps(_deserialize_steps(group_steps))

    def trace_states(group_steps: list, entry: int, goal: int) -> list[int]:
        return [
            entry,
            *(
                move.state
                for move in edit_search.find_best_path(
                    _deserialize_steps(group_steps), entry, goal
                )
            ),
        ]

    groups = (
        steps.groupBy("key", F.expr(f"position div {fan_in} as group"))
        .agg(
            F.expr(f"ceil(max(size) / {fan_in}) as size"),
            F.expr("sort_array(collect_list(struct(position, step))).step as steps"),
        )
        .withColumnRenamed("group", "position")
    )
    next_level = groups.where("size > 1")
    if next_level.isEmpty():
        groups = groups.withColumns({"entry": F.lit(START), "goal": F.lit(ANSWERED)})
    else:
        next_level = checkpoint(
            next_level.select(
                "key",
                "position",
                "size",
                _apply_udf(condense_group, _STEP_TYPE, "steps").alias("step"),
            )
        )
        groups = groups.join(
            _resolve_boundary_states(next_level, fan_in), ["key", "position"], "left"
        )
        groups = groups.fillna({"entry": START, "goal": ANSWERED})
    traced = groups.select(
        "key",
        "position",
        _apply_udf(trace_states, "array<int>", "steps", "entry", "goal").alias(
            "states"
        ),
    )
    exploded = traced.select(
        "*", F.posexplode(F.slice("states", 2, fan_in)).alias("at", "goal")
    )
    return exploded.selectExpr(
        "key", f"position * {fan_in} + at as position", "states[at] as entry", "goal"
    )


def _add_fault_codes(parts: DataFrame) -> DataFrame:
    """Add ``faults`` (the first fault of each message) and ``codes`` (one letter per message, for the edit search)."""

    def detect_fault(row: Column) -> Column:
        last_char = F.right(F.rtrim(row.text, F.lit(_WHITESPACE)), F.lit(1))
        return (
            F.when(last_char == "", "blank")
            .when(row.is_repeat, "duplicate")
            .when(~last_char.isin(*".!?"), "truncated")
        )

    def encode_message(role: Column, fault: Column) -> Column:
        initial = F.when(role.substr(1, 1).isin(*"sua"), role.substr(1, 1)).otherwise(
            OTHER
        )
        return (
            F.when(fault.isNull(), initial)
            .when(fault == "truncated", F.upper(initial))
            .otherwise(UNUSABLE)
        )

    end_marker = F.when(F.col("position") == F.col("size") - 1, END).otherwise("")
    codes = F.concat(
        F.array_join(F.zip_with("rows.role", "faults", encode_message), ""), end_marker
    )
    return parts.withColumn("faults", F.transform("rows", detect_fault)).withColumn(
        "codes", codes
    )


def _repair_parts(parts: DataFrame, costs: EditCosts, id_col: str) -> DataFrame:
    """Find and apply the optimal edits between each part's entry and goal states. The texts stay in the JVM."""

    def zip_with_previous(field: str, pair_expr: str) -> str:
        return f"zip_with(array_prepend(rows.{field}, {field}_before), rows.{field}, (before, own) -> {pair_expr})"

    turn_gaps = zip_with_previous("turn", "greatest(own - before - 1, 0)")
    role_changes = zip_with_previous(
        "role", "concat(left(before, 1), '>', left(own, 1))"
    )
    message_expr = """kept -> struct(
        get(rows, kept.source).turn as turn, coalesce(kept.role, get(rows, kept.source).role) as role,
        coalesce(get(rows, kept.source).text, '') as text, kept.edit as edit)"""
    repair = _apply_udf(
        partial(_compute_edits, costs), _REPAIR_TYPE, "codes", "entry", "goal"
    )
    return (
        _add_fault_codes(parts)
        .withColumn("repair", repair)
        .select(
            F.col("key.id").alias(id_col),
            F.col("position").alias("part"),
            F.col("size").alias("n_parts"),
            F.expr(f"aggregate({turn_gaps}, 0L, (total, n) -> total + n) as gaps"),
            *[
                F.expr(
                    f"bigint(size(filter(faults, fault -> fault = '{name}'))) as {name}"
                )
                for name in COUNT_COLUMNS[1:4]
            ],
            F.expr(
                f"bigint(size(filter({role_changes}, change -> change not in ('s>u', 'u>a', 'a>u')))) as illegal"
            ),
            "repair.cost",
            "repair.audit",
            F.expr(f"transform(repair.kept, {message_expr}) as messages"),
        )
    )


@lru_cache(maxsize=1 << 12)
def _compute_edits(costs: EditCosts, codes: str, entry: int, goal: int) -> dict:
    """Return a part's cost and audit, plus the source index, new role (if any) and edit of each output message."""
    moves = edit_search.find_best_path(
        [edit_search.step_of(code, costs) for code in codes], entry, goal
    )
    messages, state = [], entry
    for source_idx, move in enumerate(moves):
        for edit in move.audit.strip("D"):
            messages.append(
                (
                    None if edit == "I" else source_idx,
                    None if edit == "K" else edit_search.expected_role(state),
                    edit,
                )
            )
            state = edit_search.advance_turn(state)
        state = move.state
    return {
        "cost": edit_search.total_cost(moves),
        "audit": edit_search.audit_of(moves),
        "kept": messages,
    }


@lru_cache(maxsize=1 << 12)
def _condense_codes(costs: EditCosts, codes: str) -> list:
    return edit_search.condense_steps(
        [edit_search.step_of(code, costs) for code in codes]
    )


def _deserialize_steps(serialized: list) -> list[edit_search.Step]:
    return [
        [[Transition(**move) for move in moves] for moves in step]
        for step in serialized
    ]


def _apply_udf(function: Callable, return_type: str, *col_names: str) -> Column:
    """Apply ``function`` row by row as an Arrow UDF. Intended for columns with small values."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(values.to_pylist() for values in columns))), arrow_type
        )

    return F.arrow_udf(apply_batch, return_type)(*col_names)
