"""Landing files, bronze loading and the Parquet table store."""
