"""DataFrame-to-DataFrame operators of the chain.

Each operator takes its input tables as DataFrames (usually through a
mapping ``db`` from table name to DataFrame) and returns a lazy DataFrame.
Operators never collect rows and never write; the jobs in
:mod:`boxoffice.plans` do the writing.
"""
