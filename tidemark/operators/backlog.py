"""Batch a backlog into size-limited extraction runs without splitting commits."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.changes import deduplicate_changes
from tidemark.operators.skew import BLOCK_COL, SkewAwareGroups, join_lookup
from tidemark.operators.tracking import filter_pending
from tidemark.sources.scratch import materialize

_ENTITY_BLOCK_KEY = ["entity_id", BLOCK_COL]


def plan_runs(journal: DataFrame, version_log: DataFrame, limit: int) -> DataFrame:
    """Plan each entity's next extraction runs.

    A run holds as many complete versions as fit in ``limit`` changes, and always at least one.

    A run's boundary depends on all earlier runs, but only through the open run's change count
    (``fill``). Hot entities are therefore split into blocks, and each block computes a small state
    transition table covering every possible fill. Chaining these tables gives each block's start
    state, so run numbers can be assigned to all blocks in parallel.
    """
    if limit < 1:
        raise ValueError("A run must be allowed at least one change.")
    pending = filter_pending(journal, version_log)
    entities = SkewAwareGroups(pending, ["entity_id"])
    regular_rows, hot_rows = entities.split(pending)

    # Start with zero runs and the fill at the limit, so an entity's first commit opens a new run.
    initial_state = f"0 AS {BLOCK_COL}", f"{limit}L AS fill", "0L AS runs"
    run_numbers = _with_run_numbers(
        _commit_sizes(regular_rows).selectExpr("*", *initial_state), limit
    )
    if hot_rows is not None:
        blocks = entities.cut(_commit_sizes(hot_rows), ["version"])
        blocks = blocks.join(_block_start_states(blocks, limit), _ENTITY_BLOCK_KEY)
        run_numbers = run_numbers.union(
            _with_run_numbers(blocks.repartition(*_ENTITY_BLOCK_KEY), limit)
        )

    numbered_changes = join_lookup(
        pending, materialize(run_numbers), ["entity_id", "version"]
    )
    runs = materialize(
        deduplicate_changes(numbered_changes, "run_no", "mark")
        .groupBy("entity_id", "run_no", "mark")
        .agg(
            F.max("version").alias("until_version"),
            F.count("*").alias("raw_changes"),
            F.count_distinct("row_key").alias("change_count"),
        )
    )
    return entities.preceding(
        runs, ["run_no"], previous=(F.max, "until_version")
    ).selectExpr(
        "entity_id",
        "run_no",
        "coalesce(previous, mark) AS since_version",
        "until_version",
        "raw_changes",
        "change_count",
    )


def _commit_sizes(journal: DataFrame) -> DataFrame:
    commits = deduplicate_changes(journal).groupBy("entity_id", "version")
    return commits.agg(F.count("*").alias("changes"))


def _with_run_numbers(blocks: DataFrame, limit: int) -> DataFrame:
    """Assign a ``run_no`` to each commit. All rows of a block must be in the same partition."""
    return blocks.sortWithinPartitions(*_ENTITY_BLOCK_KEY, "version").mapInPandas(
        partial(_assign_run_numbers, limit),
        "entity_id bigint, version bigint, run_no int",
    )


def _assign_run_numbers(
    limit: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Assign sorted commits to runs, starting each block from its ``fill`` and ``runs`` columns."""
    current_key, fill, run_no = None, 0, 0
    for batch in batches:
        run_numbers = []
        columns = (
            batch[name].tolist()
            for name in (*_ENTITY_BLOCK_KEY, "fill", "runs", "changes")
        )
        for entity_id, block_id, start_fill, start_runs, commit_size in zip(*columns):
            if (entity_id, block_id) != current_key:
                current_key = (entity_id, block_id)
                fill = start_fill
                run_no = start_runs
            if fill + commit_size > limit:
                fill, run_no = 0, run_no + 1
            fill += commit_size
            run_numbers.append(run_no)
        yield batch[["entity_id", "version"]].assign(run_no=run_numbers)


def _block_start_states(hot_blocks: DataFrame, limit: int) -> DataFrame:
    """Compute each block's start state: the open run's ``fill`` and the count of ``runs`` so far."""

    def compute_transitions(block: pd.DataFrame) -> pd.DataFrame:
        sizes = block.sort_values("version")["changes"].to_numpy()
        end_fills, runs_opened = _compute_fill_transitions(sizes, limit)
        return (
            block[_ENTITY_BLOCK_KEY]
            .head(1)
            .assign(fills=[end_fills], opened=[runs_opened])
        )

    def chain_transitions(transitions: pd.DataFrame) -> pd.DataFrame:
        transitions = transitions.sort_values(BLOCK_COL)
        start_fills, start_runs = [limit], [0]
        for end_fills, runs_opened in zip(transitions["fills"], transitions["opened"]):
            start_runs.append(start_runs[-1] + runs_opened[start_fills[-1]])
            start_fills.append(end_fills[start_fills[-1]])
        return transitions[_ENTITY_BLOCK_KEY].assign(
            fill=start_fills[:-1], runs=start_runs[:-1]
        )

    key_ddl = f"entity_id bigint, {BLOCK_COL} int"
    return (
        hot_blocks.groupBy(*_ENTITY_BLOCK_KEY)
        .applyInPandas(
            compute_transitions, f"{key_ddl}, fills array<bigint>, opened array<bigint>"
        )
        .groupBy("entity_id")
        .applyInPandas(chain_transitions, f"{key_ddl}, fill bigint, runs bigint")
    )


def _compute_fill_transitions(
    sizes: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the final fill and the number of runs opened for each start fill up to ``limit``."""
    ends = np.cumsum(sizes)
    starts = ends - sizes
    first_beyond_limit = np.searchsorted(ends, starts + limit, "right")
    next_run_start = np.maximum(first_beyond_limit, np.arange(len(sizes)) + 1)
    start_fills = np.arange(limit + 1)
    end_fills = start_fills + ends[-1]
    runs_opened = np.zeros_like(start_fills)
    run_start = np.searchsorted(ends, limit - start_fills, "right")
    while (in_block := run_start < len(sizes)).any():
        runs_opened += in_block
        end_fills[in_block] = ends[-1] - starts[run_start[in_block]]
        run_start[in_block] = next_run_start[run_start[in_block]]
    return np.minimum(end_fills, limit), runs_opened
