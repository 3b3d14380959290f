"""Jobs: each function takes a session and the folder holding the stored tables
(``<name>.parquet`` per table) and returns the job's result as a DataFrame."""
