"""wayfarer: Spark-native features, training and ranking for new-user destination prediction.

The library turns a site clickstream and new-account tables into per-user activity
summaries, per-account features, class-weighted multi-class models and ranked
top-five destination lists. Every step is a DataFrame transformation planned by
Catalyst; only small fitted statistics and model weights ever reach the driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
