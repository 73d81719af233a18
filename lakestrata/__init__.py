"""lakestrata: lakehouse modelling and data quality on Spark.

Raw date-partitioned sources ("bronze") become cleaned tables ("silver") and
analytical tables ("gold") through reusable DataFrame operators, with
quality checks after each step. Two domains are built from them: hourly
weather readings rolled up per city and day, and country profiles reconciled
with yearly socioeconomic indicators.
"""

__version__ = "0.1.0"
