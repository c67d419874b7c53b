"""A bounded-memory k-way merge of sorted runs of text lines, using loser trees.

Runs are stored as blocks of lines. Splitters define range partitions, and a task merges one partition of at most
``FAN_IN`` runs; more runs require additional passes. Spark sorts only the blocks, by the line after which each is
needed (Knuth's forecasting), so a task holds one block per run and no line is ever sorted twice.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, explode, lit

from fitwright.llm.frames import map_rows, materialize
from fitwright.parallelism import task_count

# ``after`` is the last line of the run's previous block. Runs may share an id, and are then merged together.
BLOCK_SCHEMA = "run bigint, after string, lines array<string>"

# Tuning parameters; none of them affects the sort order.
FAN_IN = 1_024
BLOCK_CHARS = 2**15
LINES_PER_PART = 4_096, 2**21
_MAX_PARTITIONS = 2**14
_SAMPLES_PER_PARTITION = 16
_SPLITTER_CHARS = 512


def loser_tree_merge(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge one or more sorted runs. Each node stores its match's loser, so a line costs one comparison per level."""
    n_runs = len(runs)
    heads = [next(run, None) for run in runs]

    def sorts_before(run: int, other: int) -> bool:
        return (
            heads[other] is None or heads[run] is not None and heads[run] < heads[other]
        )

    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (left, right) if sorts_before(left, right) else (right, left)
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(runs[winner], None), winner + n_runs
        while node := node // 2:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]


def split_into_blocks(run: int, lines: Iterable[str]) -> Iterator[tuple]:
    """Split a sorted run into ``BLOCK_SCHEMA`` rows."""
    after, block, n_chars = None, [], 0
    for line in lines:
        block.append(line)
        n_chars += len(line) + 1
        if n_chars >= BLOCK_CHARS:
            yield run, after, block
            after, block, n_chars = line, [], 0
    if block:
        yield run, after, block


def merge_runs(
    blocks: DataFrame,
    finalize: Callable[[int, Iterator[str]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Merge sorted runs and return the rows produced by ``finalize(part, lines)``.

    ``blocks`` holds materialized ``BLOCK_SCHEMA`` rows, with runs numbered from 0. ``finalize`` receives the sorted
    lines of each non-empty partition, and every line of a partition sorts before those of the next.
    """
    spark = blocks.sparkSession
    last_run, n_lines = blocks.selectExpr(
        "coalesce(max(run), 0)", "coalesce(sum(size(lines)), 0)"
    ).first()
    n_partitions = min(task_count(spark, n_lines, *LINES_PER_PART), _MAX_PARTITIONS)
    splitters = spark.sparkContext.broadcast(
        _sample_splitters(blocks, n_lines, n_partitions)
    )
    # Passes with multiple groups of runs use fewer splitters per group to keep the task size constant.
    stride = 1
    while stride * FAN_IN <= last_run:
        stride *= FAN_IN

    while True:
        partitioned = map_rows(
            blocks,
            partial(_partition_blocks, splitters=splitters, stride=stride),
            f"part int, {BLOCK_SCHEMA}",
        )
        shuffled = partitioned.repartition(n_partitions, "run", "part")
        shuffled = shuffled.sortWithinPartitions(
            "run", "part", "after", element_at("lines", -1)
        )
        if stride == 1:
            return map_rows(
                shuffled,
                partial(
                    _merge_partitions, emit=lambda _, part, lines: finalize(part, lines)
                ),
                schema,
            )
        merged = map_rows(
            shuffled,
            partial(
                _merge_partitions,
                emit=lambda run, _, lines: split_into_blocks(run, lines),
            ),
            BLOCK_SCHEMA,
        )
        blocks = materialize(merged)
        stride = stride // FAN_IN


def _sample_splitters(blocks: DataFrame, n_lines: int, n_partitions: int) -> list[str]:
    """Pick evenly spaced line prefixes from a bounded sample. The choice does not affect the sort order."""
    sample_size = _SAMPLES_PER_PARTITION * n_partitions
    sampled_lines = blocks.select(explode("lines").alias("line")).sample(
        min(sample_size / (n_lines + 1), 1.0), seed=0
    )
    prefixes = sorted(
        sampled_lines.select(F.left("line", lit(_SPLITTER_CHARS)))
        .toArrow()[0]
        .to_pylist()
    )
    return sorted(
        {
            prefixes[len(prefixes) * part // n_partitions]
            for part in range(1, n_partitions)
            if prefixes
        }
    )


def _partition_blocks(
    blocks: Iterable[tuple], splitters: Broadcast, stride: int
) -> Iterator[tuple]:
    """Split blocks at the splitters and assign each an output run. ``after`` resets at every partition boundary."""
    get_partition = partial(bisect_right, splitters.value[stride - 1 :: stride])
    for run, after, lines in blocks:
        for part, part_lines in groupby(lines, get_partition):
            yield part, run // FAN_IN, (
                after if after is not None and get_partition(after) == part else None
            ), list(part_lines)


def _merge_partitions(blocks: Iterable[tuple], emit: Callable) -> Iterator[tuple]:
    for (part, run), part_blocks in groupby(blocks, itemgetter(0, 1)):
        yield from emit(run, part, _merge_blocks(map(itemgetter(2, 3), part_blocks)))


def _merge_blocks(blocks: Iterator[tuple[str | None, list[str]]]) -> Iterator[str]:
    """Merge blocks that arrive in consumption order: the first block of every run, then the remaining blocks."""
    next_block = next(blocks)

    def take_block(after: str | None) -> list[str] | None:
        nonlocal next_block
        if next_block is None or next_block[0] != after:
            return None
        lines, next_block = next_block[1], next(blocks, None)
        return lines

    def iter_run(lines: list[str] | None) -> Iterator[str]:
        while lines:
            yield from lines
            lines = take_block(lines[-1])

    return loser_tree_merge(
        [iter_run(first_block) for first_block in iter(partial(take_block, None), None)]
    )
