"""Column expressions composed from Spark's built-in functions.

None of them fails on invalid values or depends on the session's time zone or ANSI mode.

Functions named ``..._sql`` return SQL strings. Every ``Column`` operation makes several JVM calls,
which adds up to seconds in a projection that applies a long expression to dozens of columns.
"""
