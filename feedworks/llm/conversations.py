"""Repair the structure of chat conversations with minimum-cost edits.

A valid conversation is either empty, or an optional system turn followed by one or more user/assistant turn
pairs. Spark sorts the rows and detects faults. The Python search receives only one letter per row, from which
``edit_lattice`` computes the edits using bidirectional Dijkstra.

A normal-sized conversation is a single *segment* and is shuffled once. A larger one is sorted across tasks
and split into segments. Each segment is summarized as one step of a coarser lattice, whose shortest path gives
the entry and exit state of each segment. Both approaches produce the same edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from feedworks.functions.evaluation import evaluate_once
from feedworks.llm.corpus import Workspace, if_small, limit_arrow_batches
from feedworks.llm.edit_lattice import (
    CLOSE,
    END,
    OTHER_ROLE,
    ROLE_INITIALS,
    START,
    UNUSABLE,
    Costs,
    Lattice,
    next_expected_turn,
)
from feedworks.operators.ordering import with_row_numbers

SEGMENT_ROWS = 256
SEGMENT_BYTES = 16 << 20
FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")

_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")
_SEGMENT_KEY = ["conversation", "segment_no"]
_EDITS_SCHEMA = (
    "struct<audit: string, cost: bigint, turns: array<struct<row: int, role: string>>>"
)
_SEARCH_CACHE_SIZE = 1 << 14


def repair_conversations(
    rows: DataFrame, costs: Costs = Costs(), *, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Repair the conversations in ``rows``, which has the columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per segment: ``conv_id``, a zero-based ``segment_no``, the conversation's number of ``segments``,
    the repaired ``turns`` (role and text), the ``audit`` string and the ``COUNTS``. See ``build_repair_report``.

    Rows are ordered by turn (nulls first), with ties broken by role and text. Roles are matched on their first
    character. Only a row's first fault is counted: ``blank`` if it contains only whitespace, ``duplicate`` if an
    earlier row has the same role and text, or ``truncated`` if it does not end in '.', '!' or '?'. Blank and
    duplicate rows are deleted. ``gaps`` counts skipped turn numbers, and ``illegal`` counts invalid role
    transitions between adjacent rows. The audit has one letter per edit: K (keep), R (reassign role), D (delete)
    or I (insert a turn with empty text). Ties in cost are broken by the lexicographically smallest audit.

    A null role or text is treated as empty, and rows with a null id form one conversation. Repeated rows count as
    duplicates. Text is never truncated, other columns are ignored, and empty input returns an empty DataFrame.
    """
    if segment_rows < 2:
        raise ValueError("A segment must have room for two rows.")
    rows = rows.selectExpr(
        "struct(conv_id) AS conversation",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    lattice = Lattice(costs)
    result_workspace = Workspace(rows.sparkSession)
    large_conversations = result_workspace.keep(
        _find_large_conversations(rows, segment_rows)
    )
    if large_conversations.isEmpty():
        return _repair_segments(_build_single_segments(rows), lattice)
    large_conversations = if_small(large_conversations)
    with Workspace(rows.sparkSession) as workspace:
        split_segments = result_workspace.keep(
            _split_into_segments(
                rows.join(large_conversations, "conversation"), workspace
            )
        )
        states = result_workspace.keep(
            _compute_boundary_states(
                split_segments.select(*_SEGMENT_KEY, "segments", "steps"),
                lattice,
                segment_rows,
                workspace,
            )
        )
    single_segments = _build_single_segments(
        rows.join(large_conversations, "conversation", "left_anti")
    )
    return _repair_segments(single_segments, lattice).unionByName(
        _repair_segments(split_segments.join(states, _SEGMENT_KEY), lattice)
    )


def get_repaired_turns(segments: DataFrame) -> DataFrame:
    """Return each repaired turn's ``conv_id``, ``role`` and ``text``, with sort keys ``segment_no`` and ``place``."""
    exploded = segments.select(
        "conv_id", "segment_no", F.posexplode("turns").alias("place", "turn")
    )
    return exploded.select("conv_id", "segment_no", "place", "turn.*")


def build_repair_report(segments: DataFrame) -> DataFrame:
    """Return each conversation's ``COUNTS``, ``audit`` and the SHA-256 of its repaired ``role:text`` lines.

    Partial hashes cannot be combined, so the segments of a large conversation are hashed sequentially.
    """
    limit_arrow_batches(segments.sparkSession)
    lines = F.expr(
        r"if(size(turns) > 0, array_join(transform(turns, t -> t.role || ':' || t.text), '\n'), NULL)"
    )
    serialized = segments.select(
        "conv_id",
        "segment_no",
        "segments",
        *COUNTS,
        "audit",
        lines.cast("binary").alias("lines"),
    )
    single_segments = (
        serialized.where("segments = 1")
        .withColumn("digest", F.expr("sha2(coalesce(lines, X''), 256)"))
        .drop("lines")
    )
    sorted_segments = (
        serialized.where("segments > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment_no")
    )
    return (
        single_segments.union(
            sorted_segments.mapInArrow(_with_running_digest, single_segments.schema)
        )
        .groupBy("conv_id")
        .agg(
            *(F.sum(name).alias(name) for name in COUNTS),
            F.expr(
                "array_join(sort_array(collect_list(struct(segment_no, audit))).audit, '') AS audit"
            ),
            F.max_by("digest", "segment_no").alias("repaired_sha256"),
        )
    )


def _with_running_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, separator = hashlib.sha256(), b""
    for batch in batches:
        digests = []
        for segment_no, lines in zip(
            batch["segment_no"].to_pylist(), batch["lines"].to_pylist(), strict=True
        ):
            if segment_no == 0:
                hasher, separator = hashlib.sha256(), b""
            if lines is not None:
                hasher.update(separator + lines)
                separator = b"\n"
            digests.append(hasher.hexdigest())
        yield batch.drop_columns("lines").append_column(
            "digest", pa.array(digests, pa.string())
        )


def _find_large_conversations(rows: DataFrame, segment_rows: int) -> DataFrame:
    """Return the conversations to split, with their number of ``segments`` and maximum rows per segment (``room``)."""
    capacity_expr = f"least(greatest({SEGMENT_BYTES} div (max(octet_length(text)) + 1), 1), {segment_rows}) AS room"
    sizes = rows.groupBy("conversation").agg(
        F.expr(capacity_expr), F.count("*").alias("rows")
    )
    return sizes.where("rows > room").selectExpr(
        "conversation", "room", "(rows + room - 1) div room AS segments"
    )


def _build_single_segments(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("conversation").agg(
        F.expr("sort_array(collect_list(struct(turn, role, text))) AS rows")
    )
    with_dedup_keys = grouped.select(
        "*", evaluate_once(said=F.expr("arrays_zip(rows.role, rows.text)"))
    )
    is_duplicate_expr = "array_position(said, said[at]) <= at AS is_repeat"
    segments = with_dedup_keys.selectExpr(
        "conversation",
        "0L AS segment_no",
        "1L AS segments",
        f"transform(rows, (row, at) -> struct(row.turn, row.role, row.text, {is_duplicate_expr})) AS rows",
        "CAST(NULL AS struct<turn: bigint, role: string>) AS before",
    )
    return _with_steps(segments).withColumns(
        {"entry": F.lit(START), "exit": F.lit(END)}
    )


def _split_into_segments(rows: DataFrame, workspace: Workspace) -> DataFrame:
    """Split large conversations into segments, each with the preceding row's turn and role in ``before``."""
    # The last sort key lets Spark spread even identical rows across partitions.
    sort_keys = ["conversation", "turn", "role", "text", "origin"]
    numbered = with_row_numbers(
        rows.withColumn("origin", F.spark_partition_id()),
        sort_keys,
        "number",
        workspace,
    )
    start_offsets = workspace.keep(
        numbered.groupBy("conversation").agg(F.min("number").alias("start"))
    )
    first_occurrences = numbered.groupBy(
        "conversation", "role", F.sha2("text", 256)
    ).agg(F.min("number").alias("number"))
    segmented_rows = (
        numbered.join(
            first_occurrences.selectExpr("number", "false AS is_repeat"),
            "number",
            "left",
        )
        .fillna(True, "is_repeat")
        .join(if_small(start_offsets), "conversation")
        .withColumn("segment_no", F.expr("(number - start) div room"))
    )
    sorted_rows_expr = "sort_array(collect_list(struct(number, struct(turn, role, text, is_repeat) AS row))).row AS rows"
    last_rows = numbered.join(if_small(start_offsets), "conversation").where(
        "(number - start + 1) % room = 0"
    )
    preceding_rows = last_rows.selectExpr(
        "conversation", "(number - start + 1) div room", "struct(turn, role)"
    )
    segments = segmented_rows.groupBy(*_SEGMENT_KEY, "segments").agg(
        F.expr(sorted_rows_expr)
    )
    return _with_steps(
        segments.join(
            preceding_rows.toDF(*_SEGMENT_KEY, "before"), _SEGMENT_KEY, "left"
        )
    )


def _with_steps(segments: DataFrame) -> DataFrame:
    """Add ``faults`` (the first fault of each row) and the segment's lattice ``steps``."""

    def classify_fault(row: Column) -> Column:
        last_char = F.right(F.rtrim(row["text"], F.lit(_WHITE_SPACE)), F.lit(1))
        return (
            F.when(last_char == "", "blank")
            .when(row["is_repeat"], "duplicate")
            .when(~last_char.isin(*_SENTENCE_ENDS), "truncated")
        )

    def encode_step(role: Column, fault: Column) -> Column:
        role_code = F.when(
            _role_initial(role).isin(*ROLE_INITIALS), _role_initial(role)
        ).otherwise(OTHER_ROLE)
        return (
            F.when(fault.isNull(), role_code)
            .when(fault == "truncated", F.upper(role_code))
            .otherwise(UNUSABLE)
        )

    close_step = F.when(
        F.expr("segment_no = segments - 1"), F.array(F.lit(CLOSE))
    ).otherwise(F.array())
    with_faults = segments.withColumn("faults", F.transform("rows", classify_fault))
    return with_faults.withColumn(
        "steps", F.concat(F.zip_with("rows.role", "faults", encode_step), close_step)
    )


def _compute_boundary_states(
    segments: DataFrame, lattice: Lattice, fan_in: int, workspace: Workspace
) -> DataFrame:
    """Compute each segment's ``entry`` and ``exit`` state on the minimum-cost path through its conversation."""
    summaries = segments.withColumn(
        "step", _apply_cached_search(lattice.summary, "string", "steps")
    )
    parent_segments = summaries.groupBy(
        "conversation",
        F.expr(f"segment_no div {fan_in}").alias("group_no"),
        F.expr(f"(segments + {fan_in - 1}) div {fan_in}").alias("groups"),
    ).agg(F.expr("sort_array(collect_list(struct(segment_no, step))).step"))
    parent_segments = workspace.keep(parent_segments.toDF(*segments.columns))
    resolved = parent_segments.where("segments = 1").withColumns(
        {"entry": F.lit(START), "exit": F.lit(END)}
    )
    if not (unresolved := parent_segments.where("segments > 1")).isEmpty():
        resolved = resolved.unionByName(
            unresolved.join(
                _compute_boundary_states(unresolved, lattice, fan_in, workspace),
                _SEGMENT_KEY,
            )
        )
    path_schema = "array<struct<label: string, entry: int, exit: int, cost: bigint>>"
    paths = resolved.withColumn(
        "path",
        _apply_cached_search(
            lattice.cheapest_path, path_schema, "steps", "entry", "exit"
        ),
    )
    return paths.selectExpr(*_SEGMENT_KEY, "posexplode(path) AS (at, edge)").selectExpr(
        "conversation",
        f"segment_no * {fan_in} + at AS segment_no",
        "edge.entry",
        "edge.exit",
    )


def _repair_segments(segments: DataFrame, lattice: Lattice) -> DataFrame:
    def sum_pairwise(
        field: str, count_fn: Callable[[Column, Column], Column]
    ) -> Column:
        """Sum ``count_fn(previous, current)`` over consecutive ``field`` values. Null or negative counts add 0."""
        values = F.col("rows")[field]
        counts = F.zip_with(
            F.concat(F.array(F.col("before")[field]), values), values, count_fn
        )
        return F.aggregate(
            counts,
            F.lit(0).cast("bigint"),
            lambda acc, x: acc + F.greatest(x, F.lit(0)),
        )

    def is_invalid_transition(previous_role: Column, current_role: Column) -> Column:
        return (
            ~F.concat(_role_initial(previous_role), _role_initial(current_role)).isin(
                *_VALID_ROLE_TRANSITIONS
            )
        ).cast("int")

    def build_turn(edit: Column) -> Column:
        row = F.get("rows", edit["row"])
        role = F.coalesce(edit["role"], row["role"])
        text = F.coalesce(row["text"], F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"))

    edits = _apply_cached_search(
        partial(_compute_edits, lattice), _EDITS_SCHEMA, "steps", "entry", "exit"
    )
    return segments.withColumn("edits", edits).select(
        "conversation.conv_id",
        "segment_no",
        "segments",
        sum_pairwise("turn", lambda previous, current: current - previous - 1).alias(
            "gaps"
        ),
        *(
            F.expr(f"bigint(size(filter(faults, fault -> fault = '{name}'))) AS {name}")
            for name in FAULTS
        ),
        sum_pairwise("role", is_invalid_transition).alias("illegal"),
        "edits.cost",
        "edits.audit",
        F.transform("edits.turns", build_turn).alias("turns"),
    )


def _compute_edits(
    lattice: Lattice, steps: Sequence[str], entry: int, exit: int
) -> tuple[str, int, list[tuple]]:
    """Return the audit string, the total cost and a (source row index, new role) pair for each repaired turn.

    The index is None for inserted turns, and the role is None for unchanged turns.
    """
    path = lattice.cheapest_path(steps, entry, exit)
    turns = []
    for row_index, edge in enumerate(path):
        state = edge.entry
        for edit in edge.label.removesuffix("D"):
            role, state = next_expected_turn(state)
            turns.append(
                (None if edit == "I" else row_index, None if edit == "K" else role)
            )
    return "".join(edge.label for edge in path), sum(edge.cost for edge in path), turns


def _role_initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def _apply_cached_search(
    search_fn: Callable[..., Any], schema: str, *columns: str
) -> Column:
    """Apply ``search_fn`` to the steps and any states in ``columns``, caching per task because inputs often repeat."""
    result_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_search = lru_cache(_SEARCH_CACHE_SIZE)(search_fn)
        for batch in batches:
            arguments = zip(
                *(field.to_pylist() for field in batch.flatten()), strict=True
            )
            yield pa.array(
                [cached_search(tuple(steps), *states) for steps, *states in arguments],
                arrow_type,
            )

    return F.arrow_udf(search_batches, result_type)(F.struct(*columns))
