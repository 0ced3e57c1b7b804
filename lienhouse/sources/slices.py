"""Read records partitioned into year/state slices. Each release holds a subset of the slices."""

from pyspark.sql import DataFrame

from lienhouse.sources import files
from lienhouse.sources.releases import Release

RECORDS = "records"

# Only two-letter uppercase state codes can be resubmitted, so all other values, including null,
# share one partition.
SLICE_PARTITION_EXPRS = {
    "slice_year": "activity_year",
    "slice_state": r"IF(state_code RLIKE r'\A[A-Z]{2}\z', state_code, 'other')",
}


def read_latest_slices(release: Release) -> DataFrame:
    """Read the latest version of each year/state partition as of `release`."""
    spark = release.spark
    latest_paths = {}
    for table_path in reversed(release.history(RECORDS)):
        for year_dir in files.list_names(spark, table_path):
            if year_dir.startswith("slice_year="):
                for state_dir in files.list_names(spark, f"{table_path}/{year_dir}"):
                    latest_paths[year_dir, state_dir] = (
                        f"{table_path}/{year_dir}/{state_dir}"
                    )
    return release.read(RECORDS, latest_paths.values()).drop(*SLICE_PARTITION_EXPRS)
