"""Column expressions for numbers, seasons, names, CSV text and HTML tables.

Helpers applied to many columns take a column name or SQL expression and are implemented in SQL. Every
``Column`` operation is a call into the JVM, so building a wide plan with that API takes seconds.
"""
