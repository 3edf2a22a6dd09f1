"""Track simplification and Hausdorff distance, as NumPy Arrow UDFs since both loop per track."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, flatten

from cabtrace.functions.geo import EARTH_RADIUS_M, METRES_PER_DEGREE

# Distances between two tracks are computed in batches of about this many pairs of fixes.
_PAIRS_PER_BATCH = 1_000_000


def _unpack_tracks(tracks: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack flattened tracks into (longitude, latitude) rows and the offsets of each track."""
    offsets = tracks.offsets.to_numpy()
    return tracks.flatten().to_numpy().reshape(-1, 2), (offsets - offsets[0]) // 2


def simplified_track_indices(track: str, tolerance_m: float) -> Column:
    """Return the indices of the fixes kept by Douglas-Peucker. The track must be non-empty."""

    def simplify(tracks: pa.Array) -> pa.Array:
        fixes, offsets = _unpack_tracks(tracks)
        starts = np.repeat(offsets[:-1], np.diff(offsets))
        xy_m = (fixes - fixes[starts]) * METRES_PER_DEGREE
        xy_m[:, 0] *= np.cos(np.radians(fixes[starts, 1]))
        indices = np.flatnonzero(_douglas_peucker(xy_m, offsets, tolerance_m))
        return pa.ListArray.from_arrays(
            np.searchsorted(indices, offsets).astype(np.int32),
            (indices - starts[indices]).astype(np.int32),
        )

    return arrow_udf(simplify, "array<int>")(flatten(track))


def _douglas_peucker(
    xy: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of fixes to keep. Each iteration splits the pending segments of all tracks."""
    keep_mask = np.zeros(len(xy), dtype=bool)
    first, last = offsets[:-1], offsets[1:] - 1
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        segment_offsets = np.cumsum(sizes) - sizes
        segment_ids = np.repeat(np.arange(len(sizes)), sizes)
        interior_idx = (
            np.arange(len(segment_ids)) + (first + 1 - segment_offsets)[segment_ids]
        )

        segment_vec = (xy[last] - xy[first])[segment_ids]
        point_vec = xy[interior_idx] - xy[first][segment_ids]
        sq_length = np.maximum(
            (segment_vec * segment_vec).sum(axis=1), np.finfo(float).tiny
        )
        projection = np.clip((point_vec * segment_vec).sum(axis=1) / sq_length, 0, 1)
        distance = np.hypot(*(point_vec - segment_vec * projection[:, None]).T)

        max_distance = np.maximum.reduceat(distance, segment_offsets)[segment_ids]
        peaks = np.flatnonzero((distance == max_distance) & (distance > tolerance))
        to_split, first_peak = np.unique(segment_ids[peaks], return_index=True)
        split_idx = interior_idx[peaks[first_peak]]
        keep_mask[split_idx] = True
        first = np.concatenate([first[to_split], split_idx])
        last = np.concatenate([split_idx, last[to_split]])
    return keep_mask


def _to_unit_vectors(fixes: np.ndarray) -> np.ndarray:
    lon, lat = np.radians(fixes).T
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )


def hausdorff_m(
    track: Column | str, reference_track: Sequence[Sequence[float]]
) -> Column:
    """Return the Hausdorff distance in metres between a non-empty track and `reference_track`."""
    reference = _to_unit_vectors(
        np.unique(np.array(reference_track, dtype=float), axis=0)
    )
    # Use a reference fix as the origin, so that squared chords stay precise over short distances.
    origin = reference[0].copy()
    reference -= origin

    def compute_distances(tracks: pa.Array) -> pa.Array:
        fixes, offsets = _unpack_tracks(tracks)
        sq_chords = _squared_hausdorff_chords(
            _to_unit_vectors(fixes) - origin, offsets, reference
        )
        return pa.array(
            2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.clip(sq_chords, 0, 4)) / 2)
        )

    return arrow_udf(compute_distances, "double")(flatten(track))


def _squared_hausdorff_chords(
    fixes: np.ndarray, offsets: np.ndarray, model: np.ndarray
) -> np.ndarray:
    """Compute each track's squared Hausdorff chord to the reference `model`, batching the fixes."""
    track_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    track_to_model, model_to_track = np.zeros((2, len(offsets) - 1))
    model_sq_norms = (model * model).sum(axis=1)
    batch_size = max(1, _PAIRS_PER_BATCH // len(model))
    prev_track, prev_nearest = -1, None
    for start in range(0, len(fixes), batch_size):
        batch = fixes[start : start + batch_size]
        sq_chords = (
            (batch * batch).sum(axis=1)[:, None] + model_sq_norms - 2 * batch @ model.T
        )
        batch_tracks, track_starts = np.unique(
            track_ids[start : start + batch_size], return_index=True
        )
        np.maximum.at(
            track_to_model, track_ids[start : start + batch_size], sq_chords.min(axis=1)
        )
        nearest = np.minimum.reduceat(sq_chords, track_starts)
        if batch_tracks[0] == prev_track:
            nearest[0] = np.minimum(nearest[0], prev_nearest)
        model_to_track[batch_tracks] = nearest.max(axis=1)
        prev_track = batch_tracks[-1]
        prev_nearest = nearest[-1]
    return np.maximum(track_to_model, model_to_track)
