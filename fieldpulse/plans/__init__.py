"""Jobs over a folder of tables, one per report or stream: (spark, data_dir) -> DataFrame."""
