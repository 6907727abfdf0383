"""One function per query: (spark, folder of raw tables, parameters) -> DataFrame."""
