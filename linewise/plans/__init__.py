"""Jobs wired to a folder of landed Parquet tables: ``f(spark, folder) -> DataFrame``."""
