"""End-to-end jobs. Each takes a SparkSession and the warehouse folder that
holds one Parquet dataset per table (``<folder>/<table>.parquet``), writes what
the job writes under the shared checkpoint folder, and returns its result."""
