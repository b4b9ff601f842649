"""starforge: star-schema ETL for football match exports on Apache Spark.

Raw CSV-style exports (games, clubs, competitions, players), zip archives of
them and a change feed of match results become validated star schemas and
match analytics, as Spark DataFrame plans that scale out with the data.
"""

__version__ = "0.1.0"
