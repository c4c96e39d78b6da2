"""tablelens: profiling, cleaning, statistics and baseline models for customer
purchase tables, written as Spark DataFrame jobs.

Subpackages:
  sources    - reading tables, CSV export files and change feeds
  functions  - column expressions shared by the operators
  operators  - DataFrame -> DataFrame building blocks (profiling, cleaning,
               quantiles, distributions, features, models, evaluation)
  plans      - the analysis jobs over a folder of purchase tables
  streaming  - Structured Streaming forms of the change-feed and CSV jobs
"""

__version__ = "0.1.0"
