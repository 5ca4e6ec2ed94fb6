"""Models trained on rates and positions.

Spark aggregates the data into sums or one short series per symbol. Only model parameters are
collected to the driver.
"""
