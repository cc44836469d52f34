"""Named jobs over the storm-event tables.

Each job takes a Spark session and the folder that holds the input tables
(``storm_details``, ``landing_files``, ``dim_state``, ``dim_event_type`` and
``quality_rules``, one Parquet file each) and returns a DataFrame. Jobs that
store tables write them under the session's shared folder
(``spark.checkpoint.dir``).
"""
