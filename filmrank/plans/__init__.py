"""End-to-end jobs over a folder of stored tables.

Each function takes a session and the folder holding the input tables
(``movie_ratings.parquet`` and so on) and returns the job's result as a
DataFrame.  Jobs that store tables take a ``store`` folder as well; when it
is not given they write under the session's shared folder.
"""
