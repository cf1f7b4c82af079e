"""Jobs of (spark, data_dir) over the input tables, with SQL statements of their results in sql/."""
