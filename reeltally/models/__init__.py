"""Adjusted averages, forecasts and anomaly detectors.

All passes over the data run in Spark; only parameters are collected to the driver.
"""
