"""Repair coordinates that fall outside the bounding box because of data entry errors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct

from pinpost.operators.nearest import PostcodeIndex

# Common data entry errors, mapped to SQL expressions for the corrected latitude and longitude.
COORDINATE_CORRECTIONS = {
    "swapped": ("lon", "lat"),
    "lat_sign": ("-lat", "lon"),
    "lon_sign": ("lat", "-lon"),
}


def repair_outside_points(df: DataFrame, index: PostcodeIndex) -> DataFrame:
    """Return the out-of-bounds rows that match a postcode after a single coordinate correction.

    Most of the bounding box is sea, so a corrected point must also be near a postcode. If several
    corrections match, the one closest to its postcode is used.
    """
    stack_args = ", ".join(
        f"'{name}', {lat}, {lon}" for name, (lat, lon) in COORDINATE_CORRECTIONS.items()
    )
    candidates = df.filter(~index.box.contains()).selectExpr(
        "row_id",
        "lat AS given_lat",
        "lon AS given_lon",
        f"stack({len(COORDINATE_CORRECTIONS)}, {stack_args}) AS (slip, lat, lon)",
    )
    geocoded = index.with_nearest(
        candidates.filter(index.box.contains()), key=["row_id", "slip"]
    )
    repair = struct(
        "given_lat", "given_lon", "slip", "lat", "lon", "postcode", "distance_m"
    )
    return (
        geocoded.filter("postcode IS NOT NULL")
        .groupBy("row_id")
        .agg(min_by(repair, struct("distance_m", "slip")).alias("repair"))
        .select("row_id", "repair.*")
    )
