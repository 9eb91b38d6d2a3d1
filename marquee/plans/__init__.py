"""Jobs: each takes (spark, tables_dir), reads the landed raw tables, writes its lake
tables and returns its result as a DataFrame."""
