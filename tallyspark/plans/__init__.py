"""Jobs: each takes a Spark session and a folder of source tables and
returns the DataFrame of one report, audit, stream or model."""
