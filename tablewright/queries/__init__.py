"""Ready-made jobs over a folder of source tables, one function per report or load.

Each function takes a session and the folder holding the source tables as
``<name>.parquet`` and returns a DataFrame. Jobs that write (targets, load records,
exports) keep their files under the session's shared working folder, in a
place named after the source folder, so runs over different folders never mix.
"""
