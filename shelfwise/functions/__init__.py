"""Column rules: pure ``Column -> Column`` functions built from Spark built-ins."""
