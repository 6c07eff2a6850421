"""orderstar: an order and delivery warehouse built from Spark DataFrame jobs.

``orderstar.jobs`` runs each job over a folder of landed tables;
``orderstar.plans`` holds the jobs as functions from DataFrames to a
DataFrame; ``orderstar.operators``, ``orderstar.functions`` and
``orderstar.sources`` are the building blocks they share.
"""

__version__ = "0.1.0"
