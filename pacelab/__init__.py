"""pacelab: road-race timing analytics on Spark.

Turns stored result pages and crawler records of marathon editions into one
clean runner table, repairs and imputes checkpoint splits, adds weather and
dropout features, builds model datasets and computes report and evaluation
tables. Every job is a DataFrame plan over all races and years at once.
"""

__all__ = ["course"]
