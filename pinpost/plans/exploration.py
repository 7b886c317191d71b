"""Profiling job: summarise a raw table before any cleaning."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline, lit

from pinpost.operators.correlation import pearson_correlation
from pinpost.operators.profiling import FloatProfile
from pinpost.operators.quality import table_shape
from pinpost.plans.together import run_concurrently
from pinpost.sources.csv_files import write_csv, write_report


def profile_table(
    df: DataFrame, output_dir: str, numeric_cols: Sequence[str] | None = None
) -> DataFrame:
    """Write five CSV reports and return the ``profile`` of the float columns or ``numeric_cols``.

    The other reports are ``columns`` (shape, names and types), ``histogram``, ``density`` and
    ``correlation``. The size of each report depends only on the number of columns.
    """
    profile = FloatProfile(df, numeric_cols)
    names, types = map(list, zip(*df.dtypes))
    fields = arrays_zip(lit(names).alias("column_name"), lit(types).alias("data_type"))
    columns_df = table_shape(df).select("*", inline(fields))

    def write_sorted(name: str, report_df: DataFrame, *sort_cols: str) -> None:
        write_csv(
            report_df.repartition(1).sortWithinPartitions(*sort_cols),
            f"{output_dir}/{name}",
        )

    summary_df, *_ = run_concurrently(
        df.sparkSession,
        lambda: write_report(
            profile.summary(), f"{output_dir}/profile", ["column_name"]
        ),
        partial(write_csv, columns_df, f"{output_dir}/columns"),
        partial(
            write_sorted, "histogram", profile.histogram(), "column_name", "bin_no"
        ),
        partial(write_sorted, "density", profile.density(), "column_name", "point_no"),
        partial(
            write_sorted, "correlation", pearson_correlation(df), "column_a", "column_b"
        ),
    )
    return summary_df
