"""Estimate the minimum fleet size needed to serve each day's trips.

Each vehicle serves a daily chain of trips, where every trip is reachable in time from the previous
one. The plan is a table of *links*, from one trip's drop-off to the next trip's pick-up. A link with
a null drop-off starts a chain, so counting those gives the fleet size. A null pick-up ends a chain.

Any subset of links can be rematched independently. Each pass therefore partitions every day's links
into blocks of bounded size, by time and location, and finds a maximum bipartite matching in each.
A pass never increases the fleet size, and the blocking strategy changes between passes so that idle
vehicles can be matched to trips that were in other blocks.

Blocks are small because matching has quadratic cost, so one task can hold many. A day whose links
fit in one task is shuffled once and runs all its passes locally. Only the links of larger days are
reshuffled for each pass.
"""

import math
import random
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, stack, struct, xxhash64

from cabtrace.functions.geo import haversine_m_numpy
from cabtrace.functions.times import DAY_S, HOUR_S, duration_s, time_bucket, utc_date
from cabtrace.operators.curve import curve_positions, with_curve_position
from cabtrace.operators.matching import largest_bipartite_matching
from cabtrace.operators.ordered import number_rows_per_group
from cabtrace.operators.tracks import MIN_VALID_FIXES, with_endpoints
from cabtrace.session import get_shuffle_partitions
from cabtrace.sources.scratch import (
    materialize,
    materialize_only,
    release,
    replace_materialized,
)

_ROWS_PER_BATCH = 64


class _BlockingStrategy(NamedTuple):
    """Sort order for blocking links: by the time bucket of `side`, then by location or randomly."""

    side: str
    slot_s: int
    by_place: bool
    links: str = "true"


_UNMATCHED_ENDS_STRATEGY = _BlockingStrategy(
    "pick_up", 100 * DAY_S, False, "pick_up IS NULL OR drop_off IS NULL"
)
# The last strategy covers all links, so every `anchor` is up to date at the end of a cycle.
_BLOCKING_STRATEGIES = (
    _UNMATCHED_ENDS_STRATEGY,
    _BlockingStrategy("drop_off", 2 * HOUR_S, by_place=True),
    _BlockingStrategy("pick_up", 2 * HOUR_S, by_place=False),
    _BlockingStrategy("drop_off", HOUR_S // 2, by_place=True),
    _UNMATCHED_ENDS_STRATEGY,
    _BlockingStrategy("pick_up", 2 * HOUR_S, by_place=True),
    _BlockingStrategy("drop_off", 2 * HOUR_S, by_place=False),
    _BlockingStrategy("pick_up", HOUR_S // 2, by_place=True),
)


def plan_minimum_fleet(
    raw: DataFrame,
    speed_m_s: float = 5,
    block_links: int = 2048,
    tolerance: float = 0.01,
    task_blocks: int = 128,
) -> DataFrame:
    """Assign each valid trip a vehicle_no within its start_date and a trip_no on that vehicle.

    Vehicles travel in a straight line from a drop-off to the next pick-up at `speed_m_s`, and may
    wait indefinitely. A block has at most `block_links` links, and a task at most `task_blocks`
    blocks. Iteration stops when a full cycle of blocking strategies reduces the fleet size by a
    fraction of at most `tolerance`. A day that fits in one block, at two links per trip, is optimal
    after the first pass.
    """

    def endpoint_struct(epoch: Column, side: str) -> Column:
        coordinates = [col(f"{side}_{axis}").alias(axis) for axis in ("lon", "lat")]
        return struct("record_no", epoch.alias("epoch"), *coordinates)

    start, null = col("start_epoch"), lit(None)
    unlinked = with_endpoints(raw, MIN_VALID_FIXES).select(
        time_bucket(start, DAY_S).alias("day"),
        stack(
            lit(2),
            endpoint_struct(start + duration_s(), "end"),
            null,
            null,
            endpoint_struct(start, "start"),
        ),
    )
    run_pass = partial(
        _run_matching_pass, block_links, speed_m_s, tolerance, random.Random(0)
    )
    initial_links = materialize(unlinked.toDF("day", "drop_off", "pick_up"), "links")
    first_pass = run_pass(initial_links, _BLOCKING_STRATEGIES[-1], task_blocks)

    links = first_pass.filter("NOT settled")
    previous_size = math.inf
    while (
        0
        < (fleet_size := links.filter("drop_off IS NULL").count()) * (1 + tolerance)
        < previous_size
    ):
        previous_size = fleet_size
        for strategy in _BLOCKING_STRATEGIES:
            links = run_pass(links, strategy)
    return _number_chains(first_pass.filter("settled").union(links))


def _run_matching_pass(
    block_links: int,
    speed_m_s: float,
    tolerance: float,
    chance: random.Random,
    links: DataFrame,
    cut: _BlockingStrategy,
    task_blocks: int = 1,
) -> DataFrame:
    """Run one matching pass, materialize the result and release the input `links`.

    A day with at most `task_blocks` blocks also runs its remaining passes and is marked `settled`.
    """
    endpoint = coalesce(cut.side, "pick_up", "drop_off")
    offset_s = chance.randrange(cut.slot_s)
    seed = chance.getrandbits(31)
    random_key = xxhash64("drop_off.record_no", lit(seed), "pick_up.record_no")
    keyed_links = links.filter(cut.links).select(
        "day",
        "drop_off",
        "pick_up",
        time_bucket(endpoint["epoch"] + offset_s, cut.slot_s).alias("slot"),
        random_key.alias("lot"),
        (endpoint["lon"] + chance.random()).alias("longitude"),
        (endpoint["lat"] + chance.random()).alias("latitude"),
    )
    sort_keys = ["slot", *["curve"] * cut.by_place, "lot"]
    link_ddl = (
        keyed_links.select("day", "drop_off", "pick_up").schema.toNullable().toDDL()
    )
    schema = (
        f"{link_ddl}, settled boolean, anchor bigint, hops bigint, anchored boolean"
    )
    fits_in_task = f"group_size <= {block_links * task_blocks}"

    def match_block(task_links: pa.Table) -> pa.Table:
        plan = _run_local_passes(
            task_links.sort_by("rank"), block_links, speed_m_s, tolerance
        )
        constant_cols = {
            name: pa.repeat(task_links[name][0], len(plan))
            for name in ("day", "settled")
        }
        return pa.table({**constant_cols, **_with_anchors(plan)})

    def rematch_blocks() -> DataFrame:
        blocks = number_rows_per_group(
            with_curve_position(keyed_links), "day", sort_keys, "rank"
        ).selectExpr(
            "day",
            f"if({fits_in_task}, 0, (rank - 1) DIV {block_links}) AS block",
            "rank",
            "drop_off",
            "pick_up",
            f"{fits_in_task} AS settled",
        )
        partitioned = blocks.repartition(
            get_shuffle_partitions(links.sparkSession), "day", "block"
        )
        matched = partitioned.groupBy("day", "block").applyInArrow(match_block, schema)
        return (
            matched
            if cut.links == "true"
            else matched.union(links.filter(f"NOT ({cut.links})"))
        )

    updated_links = materialize_only(rematch_blocks, "links")
    release(links)
    return updated_links


def _run_local_passes(
    links: pa.Table, block_links: int, speed_m_s: float, tolerance: float
) -> pa.Table:
    """Run all matching passes within one task. `links` must already be sorted for the first pass."""
    rng = np.random.default_rng(0)

    def rematch_blocks(sorted_links: pa.Table) -> list[pa.Table]:
        offsets = range(0, len(sorted_links), block_links)
        return [
            _rematch_block(sorted_links.slice(offset, block_links), speed_m_s)
            for offset in offsets
        ]

    previous_size = math.inf if len(links) > block_links else 0
    links = pa.concat_tables(rematch_blocks(links))
    while (fleet_size := links["drop_off"].null_count) * (
        1 + tolerance
    ) < previous_size:
        previous_size = fleet_size
        for strategy in _BLOCKING_STRATEGIES:
            is_matched = pc.and_(
                links["drop_off"].is_valid(), links["pick_up"].is_valid()
            )
            is_excluded = pc.and_(is_matched, strategy is _UNMATCHED_ENDS_STRATEGY)
            sorted_links = _sort_by_strategy(
                links.filter(pc.invert(is_excluded)), strategy, rng
            )
            links = pa.concat_tables(
                [*rematch_blocks(sorted_links), links.filter(is_excluded)]
            )
    return links


def _sort_by_strategy(
    links: pa.Table, cut: _BlockingStrategy, chance: np.random.Generator
) -> pa.Table:
    endpoint = pc.coalesce(links[cut.side], links["pick_up"], links["drop_off"])
    epoch, *coordinates = (field.to_numpy() for field in endpoint.flatten()[1:])
    slot = (epoch + chance.integers(cut.slot_s)) // cut.slot_s
    spatial_keys = (
        [curve_positions(*(axis + chance.random() for axis in coordinates))]
        if cut.by_place
        else []
    )
    return links.take(np.lexsort([chance.random(len(links)), *spatial_keys, slot]))


def _rematch_block(block: pa.Table, speed_m_s: float) -> pa.Table:
    """Rematch a block's drop-offs and pick-ups to minimize the number of links.

    Prefer to leave early drop-offs and late pick-ups unmatched, as they are the easiest to match in
    other blocks.
    """
    drop_offs = (
        block["drop_off"].drop_null().combine_chunks().sort("descending", by="epoch")
    )
    pick_ups = block["pick_up"].drop_null().combine_chunks().sort(by="epoch")
    matching = largest_bipartite_matching(
        _build_reachability_matrix(drop_offs, pick_ups, speed_m_s)
    )
    unmatched = sorted(set(range(len(drop_offs))) - set(matching.values()))
    return pa.table(
        {
            "drop_off": _take_endpoints(
                drop_offs, [*map(matching.get, range(len(pick_ups))), *unmatched]
            ),
            "pick_up": _take_endpoints(
                pick_ups, [*range(len(pick_ups)), *[None] * len(unmatched)]
            ),
        }
    )


def _with_anchors(links: pa.Table) -> dict[str, Sequence]:
    """Return the link columns plus `anchor`, `hops` and `anchored`.

    `anchor` is the earliest trip of the chain traceable within `links`, `hops` is the distance to
    it, and `anchored` is true if it is known to start the chain.
    """
    links = links.take(pc.sort_indices(pc.struct_field(links["pick_up"], "epoch")))
    endpoints = {side: links[side] for side in ("drop_off", "pick_up")}
    chains, anchor_rows = {}, []
    for previous_trip, trip in zip(
        *(endpoint.flatten()[0].to_pylist() for endpoint in endpoints.values())
    ):
        anchor, hops, anchored = chains.get(previous_trip, (previous_trip, 0, False))
        chains[trip] = (
            (trip, 0, True) if previous_trip is None else (anchor, hops + 1, anchored)
        )
        anchor_rows.append(chains[trip])
    return endpoints | dict(zip(("anchor", "hops", "anchored"), zip(*anchor_rows)))


def _take_endpoints(endpoints: pa.Array, indices: list[int | None]) -> pa.Array:
    return endpoints.take(pa.array(indices, pa.int64()))


def _build_reachability_matrix(
    drop_offs: pa.StructArray, pick_ups: pa.StructArray, speed_m_s: float
) -> np.ndarray:
    """Return a boolean matrix of which pick-ups are reachable in time from each drop-off."""
    end_epochs, *origin = (field.to_numpy() for field in drop_offs.flatten()[1:])
    start_epochs, *destination = (field.to_numpy() for field in pick_ups.flatten()[1:])
    reachable = np.zeros((len(end_epochs), len(start_epochs)), bool)
    for offset in range(0, len(end_epochs), _ROWS_PER_BATCH):
        rows = slice(offset, offset + _ROWS_PER_BATCH)
        cols = slice(start_epochs.searchsorted(end_epochs[rows].min()), None)
        distance_m = haversine_m_numpy(
            *(a[rows, None] for a in origin), *(b[cols] for b in destination)
        )
        reachable[rows, cols] = (
            distance_m <= (start_epochs[cols] - end_epochs[rows, None]) * speed_m_s
        )
    return reachable


def _number_chains(links: DataFrame) -> DataFrame:
    """Find each chain's first trip by pointer jumping, then assign vehicle and trip numbers."""
    trips = links.filter("pick_up IS NOT NULL").select(
        "day", "pick_up.record_no", "pick_up.epoch", "anchor", "hops", "anchored"
    )
    while not trips.filter("NOT anchored").isEmpty():
        anchor_lookup = trips.selectExpr(
            "record_no AS anchor", "(anchor, hops, anchored) AS further"
        )
        updated_trips = trips.join(anchor_lookup, "anchor").selectExpr(
            *trips.columns[:3],
            "further.anchor",
            "hops + further.hops AS hops",
            "further.anchored",
        )
        trips = replace_materialized(trips, updated_trips, "chains")
    first_trips = trips.filter("hops = 0").select("day", "epoch", "anchor")
    vehicles = number_rows_per_group(
        first_trips, "day", ["epoch", "anchor"], "vehicle_no"
    )
    return trips.join(vehicles.select("anchor", "vehicle_no"), "anchor").select(
        "record_no",
        utc_date(col("day") * DAY_S).alias("start_date"),
        "vehicle_no",
        expr("hops + 1 AS trip_no"),
    )
