"""Named end-to-end jobs over a folder of tables.

Every job takes the SparkSession and the folder holding the tables
(``<root>/<table>.parquet``) and returns a lazy DataFrame; report jobs take
``as_of`` (a UTC instant) and ``tz`` (an IANA zone) as well.
"""
