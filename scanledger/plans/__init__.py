"""Jobs: each reads the tables of a store folder and runs the operators for one report.

Every job takes ``(spark, store)`` and returns a lazy DataFrame; optional
keyword parameters default to the documented choice.
"""
