"""Predictive jobs built with Spark ML on features derived by DataFrame aggregates.

Features are computed with the same distributed aggregates as the reports;
training uses Spark ML estimators (distributed L-BFGS for logistic regression),
so neither training data nor scoring passes through the driver.
"""
