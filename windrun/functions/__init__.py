"""Column functions implemented with built-in Spark SQL expressions.

Arguments are strings: a column name, a field path, or a parenthesized SQL expression. Each function
passes Spark a single expression to parse, which keeps wide plans fast to build.
"""
