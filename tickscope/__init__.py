"""Tick-data microstructure analytics and flash-crash detection on Spark.

Load vendor trade and quote files, merge them into one event table, sign trades,
measure price response and order-flow autocorrelation, label crashes, and run and score
walk-forward crash detectors, for many tickers and sessions in one Spark job.
"""
