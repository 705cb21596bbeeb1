"""Indicator jobs.

Each public job takes ``(spark, root)`` - ``root`` being the folder that holds
the input tables - plus keyword parameters with documented defaults, and
returns a lazy DataFrame.  The transformations they are built from take and
return DataFrames, so they can be reused on other inputs.
"""
