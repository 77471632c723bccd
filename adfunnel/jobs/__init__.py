"""Ready-made jobs over an impression data set folder.

Every job takes ``(spark, base)`` where ``base`` is a folder holding the
``impressions``, ``score_impressions``, ``cross_codes`` and ``stage_scores``
Parquet tables, and returns a lazy DataFrame.  Jobs whose purpose is a side
effect (a written table or file) perform it and return what they wrote, read
back.
"""
