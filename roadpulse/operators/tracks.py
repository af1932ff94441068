"""Separate vehicles that share a device id into tracks.

A device saves a reading about once a minute, and the distance travelled roughly matches the
reported speed. Each reading of a shared id is linked to the earlier reading that best fits these
assumptions, and a chain of links forms a track. Readings contain nothing that re-identifies a
vehicle after it has been parked, so a track covers one continuous drive.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from roadpulse.functions.clock import seconds_between, to_micros
from roadpulse.functions.geo import EARTH_RADIUS_KM, HAS_POSITION, distance_km
from roadpulse.functions.rules import DEFAULT_LIMITS
from roadpulse.functions.sql import struct
from roadpulse.operators.features import (
    BY_DEVICE,
    BY_TRACK,
    HAS_DEVICE_AND_TIME,
    build_device_series,
)
from roadpulse.operators.frames import with_sql_columns, summarize
from roadpulse.operators.joins import look_up
from roadpulse.schemas import POSITION
from roadpulse.sources.workspace import materialize

# Minimum time between two readings saved by the same physical device.
MIN_STEP_SECONDS = 55

# Require several conflicts, since a single one may be a position outlier.
MIN_POSITION_CONFLICTS = 3

_MAX_SPEED = DEFAULT_LIMITS.speed[1]
_HAS_VALID_TIME_AND_POSITION = f"{HAS_DEVICE_AND_TIME} AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND {HAS_POSITION}"

# Earth-centred Cartesian coordinates in km avoid special cases at the poles and the date line.
_CARTESIAN_COORDS = {
    "x": f"{EARTH_RADIUS_KM} * cos(radians(latitude)) * cos(radians(longitude))",
    "y": f"{EARTH_RADIUS_KM} * cos(radians(latitude)) * sin(radians(longitude))",
    "z": f"{EARTH_RADIUS_KM} * sin(radians(latitude))",
}
_POINT_RESOLUTION_KM = 0.05


class _SearchPass(NamedTuple):
    """Lookback limit (seconds) and speed limits (km/h) for one matching pass.

    A vehicle may exceed its reported speed by ``margin``, capped at ``top_speed``.
    """

    max_step: int
    margin: int = 60
    top_speed: int = _MAX_SPEED


# Each pass links the endpoints left unmatched by earlier passes. Stationary and slow vehicles are
# matched first, using small grid cells, because they cluster densely in depots. The last passes
# bridge gaps caused by missing readings.
_SEARCH_PASSES = (
    _SearchPass(70, 2, 4),
    _SearchPass(70, 10, 30),
    _SearchPass(70),
    _SearchPass(135),
    _SearchPass(320),
)

# Deviations that each add one unit of link cost: km/h between implied and reported speed, degrees
# of coolant temperature change, and seconds from a whole-minute interval.
_SPEED_UNIT = 10
_COOLANT_UNIT = 5
_TIMING_UNIT = 5


def find_shared_devices(
    readings: DataFrame, min_conflicts: int = MIN_POSITION_CONFLICTS
) -> DataFrame:
    """Return device ids that report conflicting positions, with the count in ``clashes``."""
    positions = readings.filter(_HAS_VALID_TIME_AND_POSITION).select(
        "id", "device_id", "date_time", *POSITION
    )
    deltas = with_sql_columns(
        build_device_series(readings).previous(positions, ["date_time", *POSITION]),
        seconds=seconds_between("previous.date_time", "date_time"),
        km=distance_km("previous", struct(POSITION)),
    )
    conflicts = deltas.filter(
        f"seconds < {MIN_STEP_SECONDS} AND km > greatest(1, {_MAX_SPEED} * seconds / 3600)"
    )
    conflict_counts = summarize(
        conflicts, ["device_id"], clashes="count(DISTINCT date_time)"
    )
    return conflict_counts.filter(f"clashes >= {min_conflicts}")


def assign_tracks(readings: DataFrame) -> DataFrame:
    """Add a ``shared`` flag and a ``track`` that splits each ``device_id`` into feature series.

    An unshared id has a single track, 0. For a shared id, ``track`` is the id of the track's first
    reading, or null for readings without a valid time or position.
    """
    shared_devices = with_sql_columns(
        find_shared_devices(readings).select("device_id"), shared="true"
    )
    flagged = look_up(readings, materialize(shared_devices), ["device_id"], "left")
    shared_readings = with_sql_columns(
        flagged.filter(f"shared AND {_HAS_VALID_TIME_AND_POSITION}"),
        second=f"{to_micros('date_time')} div 1000000",
        **_CARTESIAN_COORDS,
    )
    # Deduplicate readings with the same second and quantized position into one point. This bounds
    # a point's candidates by the size of its search space, regardless of the number of duplicates.
    point_key = struct(
        [
            "device_id",
            "second",
            *(f"floor({axis} / {_POINT_RESOLUTION_KM})" for axis in _CARTESIAN_COORDS),
        ]
    )
    keyed_readings = materialize(
        shared_readings.selectExpr(
            "id", f"{point_key} AS spot", *_CARTESIAN_COORDS, "speed", "coolant_temp"
        )
    )
    first_reading_agg = (
        f"min({struct(['id', *_CARTESIAN_COORDS, 'speed', 'coolant_temp'])})"
    )
    points = materialize(
        summarize(keyed_readings, ["spot"], first=first_reading_agg).select(
            "spot", "spot.device_id", "spot.second", "first.*"
        )
    )

    links = materialize(_find_best_links(points, points, _SEARCH_PASSES[0]))
    for search_pass in _SEARCH_PASSES[1:]:
        track_starts = points.join(links, "id", "left_anti")
        track_ends = points.join(links.selectExpr("earlier AS id"), "id", "left_anti")
        links = materialize(
            links.unionByName(_find_best_links(track_starts, track_ends, search_pass))
        )

    point_roots = materialize(
        points.join(_resolve_chain_roots(links), "id", "left").selectExpr(
            "spot", "coalesce(earlier, id) AS origin"
        )
    )
    reading_roots = look_up(keyed_readings, point_roots, ["spot"]).select(
        "id", "origin"
    )
    return flagged.join(reading_roots, "id", "left").selectExpr(
        *readings.columns,
        "shared IS NOT NULL AS shared",
        "IF(shared, origin, 0) AS track",
    )


def resolve_series_keys(
    readings: DataFrame, by_track: bool
) -> tuple[DataFrame, Sequence[str]]:
    """Return the readings and their series keys, splitting shared ids if ``by_track`` is set."""
    return (
        (materialize(assign_tracks(readings)), BY_TRACK)
        if by_track
        else (readings, BY_DEVICE)
    )


def _find_best_links(
    track_starts: DataFrame, track_ends: DataFrame, search_pass: _SearchPass
) -> DataFrame:
    """Match points in ``track_starts`` to their predecessor (``earlier``) in ``track_ends``.

    Each point searches the grid cells within its radius and selects the lowest-cost candidate. If
    several points select the same predecessor, only the lowest-cost link is kept.
    """
    max_step, margin, top_speed = search_pass
    cell_km = f"{top_speed * max_step / 3600}D"
    if top_speed < _MAX_SPEED:
        track_starts = track_starts.filter(f"speed BETWEEN 0 AND {top_speed - margin}")
    # ``least`` ignores nulls, so a missing speed falls back to the top speed.
    speed_bound = f"least(abs(bigint(speed)) + {margin}, {top_speed})"
    search_ranges = {
        axis: (f"{axis} - reach", f"{axis} + reach", cell_km)
        for axis in _CARTESIAN_COORDS
    }
    search_ranges["second"] = (
        f"second - {max_step}",
        f"second - {MIN_STEP_SECONDS}",
        2 * (max_step - MIN_STEP_SECONDS),
    )
    start_cells = with_sql_columns(
        track_starts.drop("spot"), reach=f"{speed_bound} * {max_step} / 3600"
    )
    for name, (low, high, width) in search_ranges.items():
        cells_expr = (
            f"explode(sequence(floor(({low}) / {width}), floor(({high}) / {width})))"
        )
        start_cells = with_sql_columns(start_cells, **{f"{name}_cell": cells_expr})
    end_cells = track_ends.selectExpr(
        "device_id",
        *(
            f"floor({name} / {width}) AS {name}_cell"
            for name, (_, _, width) in search_ranges.items()
        ),
        f"{struct(['id', 'second', *_CARTESIAN_COORDS, 'coolant_temp'])} AS other",
    )

    squared_distance = " + ".join(
        f"pow({axis} - other.{axis}, 2)" for axis in _CARTESIAN_COORDS
    )
    candidates = with_sql_columns(
        start_cells.join(
            end_cells, ["device_id", *(f"{name}_cell" for name in search_ranges)]
        ),
        step="second - other.second",
        km=f"sqrt({squared_distance})",
    ).filter(
        f"step BETWEEN {MIN_STEP_SECONDS} AND {max_step} AND km <= reach * step / {max_step}"
    )
    cost_expr = (
        f"coalesce(abs(km * 3600 / step - speed) / {_SPEED_UNIT}, 1)"
        f" + coalesce(abs(double(coolant_temp) - other.coolant_temp) / {_COOLANT_UNIT}, 1)"
        f" + abs(step - 60 * round(step / 60)) / {_TIMING_UNIT}"
    )
    best_matches = summarize(
        candidates,
        ["id"],
        best=f"min(struct({cost_expr} AS misfit, other.id AS earlier))",
    )
    return summarize(
        best_matches.select("id", "best.*"),
        ["earlier"],
        id="min(struct(misfit, id)).id",
    )


def _resolve_chain_roots(links: DataFrame) -> DataFrame:
    """Return the links with ``earlier`` replaced by the root (first point) of its chain.

    Uses pointer jumping: each iteration doubles the distance a link spans, so a chain of n points
    takes log2(n) iterations.
    """
    while True:
        parent_links = links.selectExpr("id AS earlier", "earlier AS further")
        two_hop_links = materialize(links.join(parent_links, "earlier", "left"))
        if two_hop_links.filter("further IS NOT NULL").isEmpty():
            return links
        links = two_hop_links.selectExpr("id", "coalesce(further, earlier) AS earlier")
