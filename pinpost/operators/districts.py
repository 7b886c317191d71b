"""Predict a point's district from the coordinates in the postcode directory."""

from pyspark.sql import DataFrame

from pinpost.functions.geo import UNITED_KINGDOM, Box
from pinpost.operators.nearest import PostcodeIndex
from pinpost.operators.site_tree import find_nearest_unbounded
from pinpost.sources.scratch import materialize


def predict_district(
    points: DataFrame, gazetteer: DataFrame, box: Box = UNITED_KINGDOM
) -> DataFrame:
    """Assign each point the district of the nearest postcode with a non-null district.

    Points must be distinct and inside the bounding box. This nearest-neighbour classifier handles
    boundaries of any shape. It uses only postcodes inside the box and has no distance limit.
    """
    labelled_df = (
        gazetteer.filter(box.contains("result_lat", "result_lon"))
        .filter("admin_district IS NOT NULL")
        .select("postcode", "admin_district", "result_lat", "result_lon")
    )
    output_cols = ["lat", "lon", "admin_district AS predicted_district"]
    nearby = PostcodeIndex(labelled_df, box=box).with_nearest(
        points.select("lat", "lon")
    )
    nearby = materialize(nearby.selectExpr(*output_cols), "districts")
    fallback = find_nearest_unbounded(
        nearby.filter("predicted_district IS NULL"), labelled_df
    )
    return nearby.filter("predicted_district IS NOT NULL").union(
        fallback.selectExpr(*output_cols)
    )
