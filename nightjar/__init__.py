"""nightjar: security analytics over fleet telemetry, written as Spark DataFrame jobs.

Operators take and return DataFrames and never pull data to the driver. Jobs in
``nightjar.plans`` read the fleet tables from a folder and return the result of one
named analysis; ``nightjar.streaming`` holds the continuous forms of the same analyses.
"""

__version__ = "0.1.0"
