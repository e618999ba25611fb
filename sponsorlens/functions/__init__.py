"""Column expressions composed entirely of Spark's built-in functions.

Arguments of type `str` are SQL expressions, as in `F.expr`. Passing an expression to the JVM
as a single string is many times faster than building it one Column operation at a time.
"""
