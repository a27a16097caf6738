"""Retail RFM segmentation on Spark.

Turns a point-of-sale purchase feed into per-customer recency, frequency and
monetary features, fits and applies k-means segment models, profiles the
segments with targeting strategies, and publishes a BI star schema.
"""
