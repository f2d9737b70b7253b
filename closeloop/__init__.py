"""closeloop: deal-to-delivery analytics on Spark.

Cleans a sales CRM and a professional-services (PSA) system, matches people
across them, builds a star schema (one deal-delivery fact, four dimensions)
and answers pipeline, delivery, margin and customer-value questions over it,
all as DataFrame transformations on built-in Spark.
"""

__version__ = "0.1.0"
