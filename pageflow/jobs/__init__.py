"""Runnable jobs: each reads the named tables of a folder and runs one plan
with its default parameters. Each module also holds, for the jobs whose result
can be stated in plain SQL, an equivalent SQL statement over the same tables
(registered as views under their table names); the tests compare the two."""
