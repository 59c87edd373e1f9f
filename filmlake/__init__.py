"""filmlake: batch modelling, normalisation, integrity checks and reports for film catalogues on Spark.

The library turns raw catalogue tables (people, titles, crews, credits, ratings and a regional film
catalogue that shares no identifier with them) into modelled and normalised tables, checks their keys,
and answers ranking, aggregate and cross-catalogue questions. Every step is a DataFrame plan; nothing
passes through the Spark driver except small per-check summaries.
"""

__version__ = "0.1.0"
