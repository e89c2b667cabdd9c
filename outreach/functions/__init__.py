"""Spark SQL expression builders.

Tables in this project have one column per channel and metric, so hundreds of expressions are
generated. They are built as SQL strings, which take one JVM call per column, whereas `Column`
objects take several per operator. Everything runs as generated JVM code; there are no Python UDFs.
"""
