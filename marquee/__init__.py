"""marquee: film-market analytics on Apache Spark.

Box-office reports become monthly and seasonal revenue, the film catalogue
becomes searchable cards, festival award exports are loaded incrementally and
linked to films and people, and the write rules of the original relational
schema (generated keys, defaults, integrity constraints) run as distributed
DataFrame jobs.
"""

__version__ = "0.1.0"
