"""Runnable jobs: each function takes ``(spark, root)``, reads the landed
tables under ``root`` and returns its result as a DataFrame.  Jobs that
maintain tables write them under a fresh folder of the session's warehouse
(see :mod:`marketlake.session`) and return what they wrote."""
