"""Named jobs and reports.  Each public function with the signature
``(spark, table_dir)`` reads its input tables from ``table_dir`` (one Parquet
dataset per table) and returns a DataFrame; the builders they compose take
and return DataFrames."""
