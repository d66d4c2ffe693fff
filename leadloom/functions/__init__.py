"""Scalar expression builders. Each function composes a Spark SQL expression string from its argument expressions."""
