"""Passenger travel analytics on Spark.

Lazy DataFrame transformations over a table of flight legs (one passenger on
one leg) and a passenger list: monthly traffic, frequent flyers, journeys and
runs of stops outside a country, co-travel pairs and graphs, data-quality
checks, CSV landing and report jobs, and streaming versions of the reports.
"""

__version__ = "0.1.0"
