"""Customer segmentation on Spark.

Turns the raw exports of an online marketplace (orders, accounts, geocoded
points, items, products, categories, reviews, payments, sellers) into a cleaned
order table and one row of behaviour features per person, profiles their
quality, groups persons with k-means, DBSCAN and Ward clustering, scores the
segments, and backtests how long a fitted segmentation stays valid.

Every operator takes and returns Spark DataFrames; only bounded statistics
(scaling constants, centres, small merge trees) ever reach the driver.
"""

__version__ = "0.1.0"
