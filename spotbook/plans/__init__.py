"""Ready-made queries: functions of a session and a folder of exported tables.

Those that run a job do so on a working copy under the shared folder, so the export never changes.
The ``*_sql`` modules state what the queries beside them return in plain DuckDB SQL, for the tests.
"""
