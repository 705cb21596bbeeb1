"""Column-level helpers: each returns a ``pyspark.sql.Column`` built only from
built-in functions, so it stays inside whole-stage code generation."""
