"""Distribution profiling for float columns. Distributions exclude non-finite values."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from pinpost.functions.values import is_finite, quote_identifier
from pinpost.operators.cleaning import columns_of_type
from pinpost.operators.ordering import exact_percentiles
from pinpost.operators.quality import column_statistics
from pinpost.sources.scratch import materialize

DENSITY_POINTS = 200
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Densities below _MIN_DENSITY are reported as zero. Kernel contributions below
# _NEGLIGIBLE_DENSITY are skipped, as they are beyond double precision at _MIN_DENSITY.
_MIN_DENSITY = 1e-12
_NEGLIGIBLE_DENSITY = 1e-28


class FloatProfile:
    """Distribution profile of a DataFrame's numeric columns (default: all double columns).

    The summary, histogram and density share one scan for counts, moments and ranges. The tables
    they broadcast have one row per column, or per column and bin.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str] | None = None):
        self.columns = list(columns or columns_of_type(rows))
        if not self.columns:
            raise ValueError(f"There is no float column among {rows.columns}")
        self._floats = rows.selectExpr(
            *(
                f"CAST({quote_identifier(name)} AS DOUBLE) AS v{i}"
                for i, name in enumerate(self.columns)
            )
        )

    @cached_property
    def moments(self) -> DataFrame:
        """One row per column with its counts, mean, sample standard deviation, range and skewness.

        Skewness is corrected for sample bias and rounded to two decimal places.
        """
        column_stats = [
            struct(
                lit(i).alias("place"), lit(name).alias("column_name"), _moments(f"v{i}")
            )
            for i, name in enumerate(self.columns)
        ]
        aggregated = self._floats.agg(array(*column_stats).alias("columns")).select(
            inline("columns")
        )
        skewness = expr("""CASE WHEN n < 3 THEN NULL
                    WHEN min_value = max_value THEN 0D
                    ELSE round(skewness * sqrt(n * (n - 1D)) / (n - 2), 2) + 0D END""")
        flattened = aggregated.select("place", "column_name", "moments.*").withColumn(
            "skewness", skewness
        )
        return materialize(flattened, "moments")

    def _values(self) -> DataFrame:
        num_columns = len(self.columns)
        stack_args = ", ".join(f"{i}, v{i}" for i in range(num_columns))
        stacked = self._floats.selectExpr(
            f"stack({num_columns}, {stack_args}) AS (place, value)"
        )
        return stacked.filter(is_finite(col("value")))

    def summary(self) -> DataFrame:
        """Return each column's moments, exact distinct count and exact quartiles."""
        quartiles = exact_percentiles(self._values(), ["place"], QUARTILES)
        return self.moments.join(broadcast(quartiles), "place", "left").selectExpr(
            "column_name",
            "row_count",
            "null_count",
            "row_count - null_count - n AS infinite_count",
            "coalesce(distinct_count, 0) + distinct_infinite AS distinct_count",
            "mean",
            "stddev",
            "min_value",
            "q1",
            "median",
            "q3",
            "max_value",
            "skewness",
        )

    def histogram(self, bins: int | None = None) -> DataFrame:
        """Count values in equal-width bins, including empty ones. Defaults to Sturges' rule.

        Bins include their lower edge; the last includes both edges. A constant column has one bin.
        """
        if bins is not None and bins < 1:
            raise ValueError("A histogram needs at least one bin")
        low = col("min_value")
        high = col("max_value")
        value = col("value")
        # The bit length of n - 1 equals ceil(log2(n)) and avoids floating-point error.
        num_bins = lit(bins) if bins else length(F.bin(col("n") - 1)) + 1
        ranges = self.moments.filter("n > 0")
        ranges = ranges.withColumn("bins", when(low == high, 1).otherwise(num_bins))

        def bin_edge(index: Column) -> Column:
            inner_edge = low + index * ((high - low) / col("bins"))
            return when(index < col("bins"), inner_edge).otherwise(high)

        # Rounding can put the estimate off by one bin, so correct it against the reported edges.
        estimate = floor(
            coalesce(try_divide(value - low, high - low), lit(0)) * col("bins")
        )
        too_high = (value < bin_edge(col("guess"))).cast("int")
        too_low = (value >= bin_edge(col("guess") + 1)).cast("int")
        bin_no = least(col("guess") - too_high + too_low + 1, "bins").cast("int")
        binned = (
            self._values()
            .join(broadcast(ranges), "place")
            .withColumn("guess", estimate)
        )
        counts = binned.groupBy("place", bin_no.alias("bin_no")).count()

        all_bins = ranges.withColumn("bin_no", explode(sequence(lit(1), "bins")))
        return all_bins.join(broadcast(counts), ["place", "bin_no"], "left").select(
            "column_name",
            "bin_no",
            bin_edge(col("bin_no") - 1).alias("bin_low"),
            bin_edge(col("bin_no")).alias("bin_high"),
            coalesce("count", lit(0)).alias("value_count"),
        )

    def density(self, num_points: int = DENSITY_POINTS) -> DataFrame:
        """Compute a Gaussian kernel density estimate from min to max, using Scott's bandwidth.

        Each value's kernel is evaluated only at grid points where its contribution is
        non-negligible. There are fewer such points as the data grows and the bandwidth shrinks.
        """
        if num_points < 2:
            raise ValueError("A density curve needs at least two points")
        max_idx = num_points - 1
        low = col("min_value")
        value = col("value")
        bandwidth = col("bandwidth")
        width = col("max_value") - low
        peak = 1 / (bandwidth * math.sqrt(2 * math.pi))
        cutoff = bandwidth * sqrt(
            2 * log(greatest(peak / _NEGLIGIBLE_DENSITY, lit(1.0)))
        )
        kde_params = (
            self.moments.filter("min_value < max_value AND stddev > 0")
            .withColumn("bandwidth", col("stddev") * col("n") ** -0.2)
            .withColumn("reach", cutoff)
        )

        x = low + col("point_no") * width / max_idx
        start_idx = greatest(
            floor((value - col("reach") - low) / width * max_idx), lit(0)
        )
        end_idx = least(
            ceil((value + col("reach") - low) / width * max_idx), lit(max_idx)
        )
        grid_indices = sequence(start_idx.cast("int"), end_idx.cast("int"))
        kernel = exp(-(((value - x) / bandwidth) ** 2) / 2)
        kernel_sums = (
            self._values()
            .groupBy("place", "value")
            .count()
            .join(broadcast(kde_params), "place")
            .withColumn("point_no", explode(grid_indices))
            .groupBy("place", "point_no")
            .agg(F.sum(col("count") * kernel).alias("kernel_sum"))
        )

        grid = kde_params.withColumn(
            "point_no", explode(sequence(lit(0), lit(max_idx)))
        )
        density = col("kernel_sum") / col("n") * peak
        return grid.join(broadcast(kernel_sums), ["place", "point_no"], "left").select(
            "column_name",
            "point_no",
            x.alias("x"),
            when(density >= _MIN_DENSITY, density).otherwise(0.0).alias("density"),
        )


def table_profile(rows: DataFrame) -> DataFrame:
    """Return data quality metrics for every column, plus distribution statistics for doubles."""
    quality_stats = column_statistics(rows).drop("column_count", "non_null_count")
    distributions = (
        FloatProfile(rows).summary().drop("row_count", "null_count", "distinct_count")
    )
    return quality_stats.join(distributions, "column_name", "left")


def _moments(value_col: str) -> Column:
    finite = f"IF(abs({value_col}) < double('inf'), {value_col}, NULL)"
    return expr(f"""struct(
            count(*) AS row_count,
            count_if(nanvl({value_col}, NULL) IS NULL) AS null_count,
            count({finite}) AS n,
            IF(bool_or({value_col} = double('inf')), 1, 0)
                + IF(bool_or({value_col} = double('-inf')), 1, 0) AS distinct_infinite,
            avg({finite}) AS mean,
            stddev_samp({finite}) AS stddev,
            min({finite}) AS min_value,
            max({finite}) AS max_value,
            skewness({finite}) AS skewness
        ) AS moments""")
