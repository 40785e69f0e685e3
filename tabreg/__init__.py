"""tabreg: a tabular regression workflow on Spark.

The library turns a feed of house-sale records into a priced, validated
modelling table, profiles it, prepares features (median / mode fills,
standard scaling, ordinal label codes), makes an exact reproducible
train/test split, fits least squares and a random forest, and
scores and ranks them by root mean squared logarithmic error.  Every
operator is a function from DataFrame to DataFrame; only small fitted
statistics ever reach the Spark driver.
"""

from tabreg.spec import FeatureSpec, SALES_SPEC

__all__ = ["FeatureSpec", "SALES_SPEC"]
