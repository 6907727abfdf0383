"""Domain plans of the annual and toll audits, each with equivalent DuckDB SQL for the tests."""
