"""Scalar and aggregate expressions, built as Spark SQL strings.

Tables have up to fifty columns and every ``Column`` operator is a JVM call, so parsing a single
expression per column keeps plan construction time well below execution time.
``draws`` is the exception: it operates on NumPy arrays inside Spark tasks.
"""
