"""SQL expressions for distances between coordinates in degrees."""

EARTH_RADIUS_KM = 6371

# A device reports (0, 0) until its first satellite fix.
HAS_POSITION = "(latitude <> 0 OR longitude <> 0)"


def distance_km(start: str, end: str) -> str:
    """Return the great-circle distance between two structs with latitude and longitude fields."""
    haversine = (
        f"pow(sin(radians({end}.latitude - {start}.latitude) / 2), 2)"
        f" + cos(radians({start}.latitude)) * cos(radians({end}.latitude))"
        f" * pow(sin(radians({end}.longitude - {start}.longitude) / 2), 2)"
    )
    return f"(2 * {EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1))))"
